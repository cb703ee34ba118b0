"""Time features and per-card aggregate features for transactions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    rank,
    row_number,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from riskloom.functions.clock import WEEK, day_of_week, hour_of_day, period_number
from riskloom.functions.missing import finite_or_null, is_present_sql
from riskloom.operators.lookup import KEY_BUCKETS, Lookup
from riskloom.schema import AMOUNT, CARD, ID, TIME
from riskloom.session import materialize

# Rows are partitioned by card and sorted in partitions of up to about SORT_ROWS rows.
# A card is treated as a skewed key if it would fill more than BUSY_SHARE of a partition.
SORT_ROWS = 100_000
BUSY_SHARE = 0.25


def time_features(df: DataFrame) -> dict[str, Column]:
    """Return the ``transaction_hour`` and ``transaction_day`` expressions. Both are 0 if there is no time column."""
    seconds = f"bigint({TIME})" if TIME in df.columns else "0"
    return {
        "transaction_hour": hour_of_day(seconds),
        "transaction_day": day_of_week(seconds),
    }


def with_time_features(df: DataFrame) -> DataFrame:
    """Add the ``time_features`` columns."""
    return df.withColumns(time_features(df))


def has_card(df: DataFrame) -> Column:
    """Return a predicate matching rows with a non-missing card."""
    return expr(is_present_sql(CARD, dict(df.dtypes)[CARD]))


def card_statistics(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each card's mean and count of non-missing amounts, and its total transaction count (``card_rows``)."""
    return (
        df.filter(has_card(df))
        .groupBy(*by, CARD)
        .agg(
            avg(finite_or_null(AMOUNT)).alias("amt_per_card"),
            F.count(finite_or_null(AMOUNT)).alias("transaction_count_per_card"),
            F.count("*").alias("card_rows"),
        )
    )


def with_card_features(
    df: DataFrame, by: Sequence[str] = (), id_cols: Sequence[str] = (ID,)
) -> DataFrame:
    """Add each card's mean amount and count, computed from ``df`` itself within each ``by`` group."""
    if CARD not in df.columns:
        return with_default_card_features(df)
    return Lookup.of(card_statistics(df, by).drop("card_rows"), [*by, CARD]).attach(
        df, id_cols
    )


def with_default_card_features(df: DataFrame) -> DataFrame:
    """Add card features to data without a card column, treating each transaction as a separate card."""
    return df.withColumns(
        {
            "amt_per_card": finite_or_null(AMOUNT),
            "transaction_count_per_card": lit(1).cast("bigint"),
        }
    )


def with_prior_card_features(df: DataFrame) -> DataFrame:
    """Add the all-time and trailing 7-day count and mean of the card's amounts before the transaction's second.

    The 7-day window is the calendar week to date plus the remainder of the previous week. Sums are never subtracted,
    so a very large amount leaves no rounding error once it is outside the window. Rows without a card or time get
    nulls. Splitting a card across partitions takes several shuffles, so only skewed cards are split.
    """
    # Count rows per card hash bucket, including nulls, to limit the broadcast to KEY_BUCKETS values.
    bucket = pmod(xxhash64(CARD), lit(KEY_BUCKETS))
    bucket_counts = materialize(df.groupBy(bucket.alias("_bucket")).count())
    row_count = bucket_counts.agg(F.sum("count")).first()[0] or 0
    num_partitions = _sort_partition_count(df.sparkSession, row_count)
    skewed_buckets = broadcast(
        bucket_counts.filter(
            col("count") > BUSY_SHARE * row_count / num_partitions
        ).select("_bucket")
    )
    skewed_df, non_skewed_df = (
        df.join(skewed_buckets, bucket == col("_bucket"), how)
        for how in ("left_semi", "left_anti")
    )
    return _prior_features_by_second(skewed_df).unionByName(
        _prior_features_by_card(non_skewed_df, num_partitions)
    )


def _sort_partition_count(spark: SparkSession, size: int) -> int:
    """Return the number of partitions for sorting ``size`` rows.

    Spark would coalesce partitions by compressed size, but rows take far more memory during a sort.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    min_partitions = (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(size / SORT_ROWS))


def _has_card_and_time(df: DataFrame) -> Column:
    return has_card(df) & col(TIME).isNotNull()


def _totals_per_second(df: DataFrame) -> DataFrame:
    return (
        df.filter(_has_card_and_time(df))
        .groupBy(CARD, TIME)
        .agg(
            F.count(finite_or_null(AMOUNT)).alias("n"),
            F.sum(finite_or_null(AMOUNT)).alias("amount"),
        )
        .withColumns(
            {"week": period_number(TIME, WEEK), "second": pmod(TIME, lit(WEEK))}
        )
    )


def _totals_per_week(seconds: DataFrame) -> DataFrame:
    return seconds.groupBy(CARD, "week").agg(
        F.sum("n").alias("n"), F.sum("amount").alias("amount")
    )


def _prior_features_by_card(df: DataFrame, num_partitions: int) -> DataFrame:
    """Repartition transactions and weekly totals by card, and compute the features directly on the rows.

    Amounts are summed per second, then per week, so a very large amount and its reversal cancel out before they can
    reduce the precision of other amounts.
    """
    week_window = Window.partitionBy(CARD, "_week").orderBy("_second")
    same_second = week_window.rangeBetween(Window.currentRow, Window.currentRow)
    week_to_date = week_window.rangeBetween(Window.unboundedPreceding, -1)
    rest_of_week = week_window.orderBy(desc("_second")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prior_weeks = (
        Window.partitionBy(CARD)
        .orderBy("_week")
        .rangeBetween(Window.unboundedPreceding, -1)
    )

    has_keys = _has_card_and_time(df)
    is_first_in_second = row_number().over(week_window) == rank().over(week_window)
    weekly_totals = _totals_per_week(_totals_per_second(df)).selectExpr(
        CARD, "week AS _week", "amount AS _week_total"
    )
    week_to_date_df = (
        df.unionByName(
            weekly_totals.filter("_week_total IS NOT NULL"), allowMissingColumns=True
        )
        .repartition(num_partitions, CARD)
        .withColumn(
            "_week", when(has_keys, period_number(TIME, WEEK)).otherwise(col("_week"))
        )
        .withColumns(
            {
                "_second": pmod(TIME, lit(WEEK)),
                "_amount": when(has_keys, finite_or_null(AMOUNT)),
            }
        )
        .sortWithinPartitions(CARD, "_week", "_second")
        .withColumn(
            "_second_total",
            when(is_first_in_second, F.sum("_amount").over(same_second)),
        )
        .withColumns(
            {
                "_this_week_n": when(
                    col("_week").isNotNull(), F.count("_amount").over(week_to_date)
                ),
                "_this_week_sum": zeroifnull(F.sum("_second_total").over(week_to_date)),
            }
        )
    )
    prior_stats_df = _with_window_stats(
        week_to_date_df, "prior", col("_amount"), col("_week_total"), prior_weeks
    )

    # Carry a copy of each row forward to the next week. A sliding frame would re-aggregate all 7 days for every row.
    is_carryover = col("_carried")
    exploded_df = prior_stats_df.filter("_week_total IS NULL").withColumn(
        "_carried", explode(lit([False, True]))
    )
    timeline = exploded_df.withColumn("_week", col("_week") + is_carryover.cast("int"))
    amounts, totals = (
        when(is_carryover, col(name)) for name in ("_amount", "_second_total")
    )
    features = _with_window_stats(
        timeline, "week", amounts, totals, rest_of_week
    ).filter(~is_carryover)
    return features.drop(
        "_week",
        "_second",
        "_amount",
        "_second_total",
        "_week_total",
        "_this_week_n",
        "_this_week_sum",
        "_carried",
    )


def _with_window_stats(
    df: DataFrame, prefix: str, amounts: Column, totals: Column, window: WindowSpec
) -> DataFrame:
    """Add the count and mean over the week to date plus ``window``, where ``totals`` are subtotals of ``amounts``."""
    count = col("_this_week_n") + F.count(amounts).over(window)
    total = col("_this_week_sum") + zeroifnull(F.sum(totals).over(window))
    totals_df = df.withColumns({f"{prefix}_count": count, "_sum": total})
    return totals_df.withColumn(
        f"{prefix}_mean_amt", try_divide("_sum", f"{prefix}_count")
    ).drop("_sum")


def _prior_features_by_second(df: DataFrame) -> DataFrame:
    """Compute the features once per card and second, and join them back to the rows.

    Amounts are pre-aggregated per card and second, so a window over one card and calendar week has at most 604,800 rows
    regardless of skew.
    """
    second_totals = _totals_per_second(df)
    prior_weeks = (
        Window.partitionBy(CARD)
        .orderBy("week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    opening_totals = _totals_per_week(second_totals).select(
        CARD,
        "week",
        lit(-1).alias("second"),
        *(
            F.sum(name).over(prior_weeks).alias(f"opening_{name}")
            for name in ("n", "amount")
        ),
    )
    carryover = second_totals.selectExpr(
        CARD, "week + 1 AS week", "second", "n AS carried_n", "amount AS carried_amount"
    )
    timeline = second_totals.unionByName(
        opening_totals, allowMissingColumns=True
    ).unionByName(carryover, allowMissingColumns=True)

    week_window = Window.partitionBy(CARD, "week")
    week_to_date = week_window.orderBy("second").rangeBetween(
        Window.unboundedPreceding, -1
    )
    rest_of_week = week_window.orderBy(desc("second")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {}
    for name in ("n", "amount"):
        this_week_sum = zeroifnull(F.sum(name).over(week_to_date))
        sums[f"prior_{name}"] = this_week_sum + zeroifnull(
            F.sum(f"opening_{name}").over(week_to_date)
        )
        sums[f"week_{name}"] = this_week_sum + zeroifnull(
            F.sum(f"carried_{name}").over(rest_of_week)
        )
    features = (
        timeline.withColumns(sums)
        .filter(col(TIME).isNotNull())
        .selectExpr(
            CARD,
            TIME,
            "prior_n AS prior_count",
            "try_divide(prior_amount, prior_n) AS prior_mean_amt",
            "week_n AS week_count",
            "try_divide(week_amount, week_n) AS week_mean_amt",
        )
    )
    return Lookup.of(features, [CARD, TIME]).never_broadcast().attach(df, [ID])
