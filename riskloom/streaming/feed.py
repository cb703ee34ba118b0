"""Streaming jobs on the production feed."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    lit,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.clock import DAY, period_number, seconds_since_origin
from riskloom.functions.missing import finite_or_null
from riskloom.functions.vectors import pack_transaction
from riskloom.operators import quality, stability
from riskloom.operators.deliveries import (
    DELIVERY_ORDER,
    AmountStatistics,
    first_deliveries,
    with_nulls_for_missing,
)
from riskloom.operators.ordering import running_totals
from riskloom.operators.value_counts import COLUMN, melt
from riskloom.plans import inputs
from riskloom.schema import AMOUNT, CARD, ID, TABLE_SCHEMAS, TIME, TRANSACTION_COLUMNS
from riskloom.session import run_concurrently, materialize, resolve_output_dir
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.store import KeyedTable, Table, VersionedTable, lookup_by_keys
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    EVENT_DATE,
    Pace,
    dedup_state_table,
    deduplicate_and_append,
    add_stored_totals,
    read_stream,
    run_stream,
)

_FEED = "live_transactions"

# A delivery that arrives more than this many seconds after its transaction is late.
ALLOWED_DELAY = DAY


class OutOfOrderError(RuntimeError):
    """Raised when an out-of-order delivery would change results that have already been written."""


def stream_upsert_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest delivery of each transaction and quarantine deliveries with a null transaction ID."""
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream_upsert_transactions')}/current_transactions"
    transactions_table = VersionedTable(
        spark, f"{job_dir}/transactions", [ID], DELIVERY_ORDER, TABLE_SCHEMAS[_FEED]
    )
    quarantine_table = dedup_state_table(spark, f"{job_dir}/quarantine", "delivery_id")

    def upsert_batch(batch_df: DataFrame, tag: str) -> None:
        run_concurrently(
            spark,
            lambda: transactions_table.upsert(
                with_nulls_for_missing(batch_df.filter(col(ID).isNotNull())), tag
            ),
            lambda: deduplicate_and_append(
                batch_df.filter(col(ID).isNull()),
                quarantine_table,
                "delivery_id",
                "received_at",
                tag,
            ),
        )

    run_stream(
        read_stream(spark, data_dir, _FEED, pace),
        f"{job_dir}/checkpoint",
        pace,
        upsert_batch,
    )
    return transactions_table.read().select(
        "delivery_id", "received_at", *pack_transaction()
    )


def stream_validate_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain data quality results per arrival date. The minimum row count is not enforced for individual days."""
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream_validate_deliveries')}/daily_quality"
    thresholds = replace(settings.quality, min_rows=0)
    metrics_ddl = ", ".join(
        f"{name} {'double' if name == 'label_sum' else 'bigint'}"
        for name in quality.FIGURES
    )
    schema = f"received_date date, {metrics_ddl}, fraud_rate double, passed boolean"
    dedup_table = dedup_state_table(spark, f"{job_dir}/deliveries", "delivery_id")
    daily_table = KeyedTable(spark, f"{job_dir}/days", ["received_date"], schema)

    def validate_batch(batch_df: DataFrame, tag: str) -> None:
        new_df = deduplicate_and_append(
            batch_df, dedup_table, "delivery_id", "received_at", tag
        )
        increments_df = new_df.groupBy(col(EVENT_DATE).alias("received_date")).agg(
            *quality.totals()
        )
        results_df = quality.with_checks(
            quality.with_fraud_rate(add_stored_totals(increments_df, daily_table)),
            thresholds,
        )
        daily_table.upsert(results_df.drop("checks", "failed_checks"), tag)

    deliveries_df = quality.with_row_figures(
        read_stream(spark, data_dir, _FEED, pace), TRANSACTION_COLUMNS
    )
    run_stream(
        deliveries_df.select("delivery_id", "received_at", *quality.FIGURES),
        f"{job_dir}/checkpoint",
        pace,
        validate_batch,
    )
    bad_amounts_expr = "nonpositive_amounts + missing_amounts AS bad_amounts"
    return daily_table.read().selectExpr(
        "received_date",
        "row_count",
        "bad_labels",
        bad_amounts_expr,
        "empty_rows",
        "fraud_rate",
        "passed",
    )


def stream_card_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each card's daily count and mean amount, using the first on-time delivery of each transaction.

    Lateness depends only on a delivery's own event and arrival times. The ``late_counts`` table records the number of
    late deliveries per day.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream_card_stats')}/daily_card_statistics"
    statistics = AmountStatistics(spark, job_dir, [CARD, "day_no"], keep_first=True)
    late_deliveries_table = dedup_state_table(
        spark, f"{job_dir}/late_deliveries", "delivery_id"
    )
    late_counts_table = KeyedTable(
        spark,
        f"{job_dir}/late_counts",
        [EVENT_DATE],
        f"{EVENT_DATE} date, late_count bigint",
    )

    def update_late_counts(batch_df: DataFrame, tag: str) -> None:
        late_df = deduplicate_and_append(
            batch_df.filter("is_late"),
            late_deliveries_table,
            "delivery_id",
            "received_at",
            tag,
        )
        increments_df = late_df.groupBy(EVENT_DATE).agg(count("*").alias("late_count"))
        late_counts_table.upsert(
            add_stored_totals(increments_df, late_counts_table), tag
        )

    def update_stats(batch_df: DataFrame, tag: str) -> None:
        run_concurrently(
            spark,
            lambda: statistics.merge(batch_df.filter("NOT is_late"), tag),
            lambda: update_late_counts(batch_df, tag),
        )

    feed_df = read_stream(spark, data_dir, _FEED, pace).withColumn(
        AMOUNT, finite_or_null(AMOUNT)
    )
    deliveries_df = feed_df.dropna(subset=[ID, TIME, CARD, AMOUNT]).select(
        ID,
        *DELIVERY_ORDER,
        CARD,
        AMOUNT,
        period_number(TIME, DAY).alias("day_no"),
        (seconds_since_origin("received_at") - ALLOWED_DELAY > col(TIME)).alias(
            "is_late"
        ),
    )
    run_stream(deliveries_df, f"{job_dir}/checkpoint", pace, update_stats)
    return statistics.table.read().filter("transaction_count > 0").drop("bands")


def stream_running_card_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Compute the per-card running count and mean amount up to and including each new transaction, seeded from history.

    Files must arrive in delivery order, though order within a micro-batch does not matter. A delivery that would change
    rows already written raises ``OutOfOrderError``. Totals for a heavily skewed card are computed across many tasks,
    which per-key streaming state would not allow.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream_running_card_features')}/running_card_features"
    history_df = inputs.history(spark, data_dir)
    sort_key_ddl = "place struct<received_at: timestamp_ntz, delivery_id: bigint>"
    totals_table = KeyedTable(
        spark,
        f"{job_dir}/cards",
        [CARD],
        f"{CARD} bigint, n bigint, total double, {sort_key_ddl}",
    )
    features_ddl = "transaction_count_per_card bigint, amt_per_card double"
    schema = (
        f"{ID} bigint, {CARD} bigint, {AMOUNT} double, {sort_key_ddl}, {features_ddl}"
    )
    features_table = Table(spark, f"{job_dir}/features", schema, cluster_by=[ID])
    amount_exprs = {
        "n": finite_or_null(AMOUNT).isNotNull().cast("bigint"),
        "total": zeroifnull(finite_or_null(AMOUNT)),
    }

    def aggregate_card_totals(increments_df: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in amount_exprs)
        return (
            increments_df.dropna(subset=CARD)
            .groupBy(CARD)
            .agg(*sum_exprs, F.max("place").alias("place"))
        )

    def union_stored_totals(df: DataFrame) -> DataFrame:
        return df.withColumns(amount_exprs).unionByName(
            totals_table.read_matching(df), allowMissingColumns=True
        )

    def compute_features(batch_df: DataFrame) -> DataFrame:
        # Restrict the stored IDs to this batch first, so they are filtered at the scan instead of being shuffled.
        existing_df = lookup_by_keys(
            history_df.select(ID, "place").union(
                features_table.read().select(ID, "place")
            ),
            batch_df,
            [ID],
        )
        processed_df = existing_df.selectExpr(ID, "place AS used", "true AS is_known")
        deduped_df = materialize(
            first_deliveries(batch_df)
            .join(processed_df, ID, "left")
            .filter("is_known IS NULL OR place < used")
        )
        increments_df = materialize(union_stored_totals(deduped_df.dropna(subset=CARD)))
        max_stored_sort_key = F.max(when(col(ID).isNull(), col("place")))
        order_bounds_df = increments_df.groupBy(CARD).agg(
            F.min("place").alias("place"), max_stored_sort_key.alias("used")
        )
        if (
            violation := order_bounds_df.drop(CARD)
            .union(deduped_df.select("place", "used"))
            .filter("place < used")
            .first()
        ):
            raise OutOfOrderError(
                f"Delivery {violation.place.delivery_id} came after the later {violation.used.delivery_id}"
            )
        running_df = running_totals(
            increments_df, [CARD], ["place"], list(amount_exprs)
        ).dropna(subset=ID)
        mean_expr = "try_divide(total_running, n_running) AS amt_per_card"
        features_df = running_df.selectExpr(
            ID,
            CARD,
            AMOUNT,
            "place",
            "n_running AS transaction_count_per_card",
            mean_expr,
        )
        # Store transactions with a null card too, so that a redelivery is not mistaken for their first delivery.
        null_card_df = deduped_df.filter(col(CARD).isNull()).select(
            ID, CARD, AMOUNT, "place"
        )
        return features_df.unionByName(null_card_df, allowMissingColumns=True)

    def update_features(batch_df: DataFrame, tag: str) -> None:
        features_table.append(compute_features(batch_df), tag)
        totals_table.upsert(
            aggregate_card_totals(union_stored_totals(features_table.read_tagged(tag))),
            tag,
        )

    history_df = history_df.withColumn(
        "place", lit(None).cast(totals_table.schema["place"].dataType)
    )
    totals_table.replace(
        aggregate_card_totals(history_df.withColumns(amount_exprs)), "history"
    )
    deliveries_df = read_stream(spark, data_dir, _FEED, pace).select(
        ID, *DELIVERY_ORDER, CARD, AMOUNT
    )
    run_stream(
        deliveries_df.withColumn("place", struct(*DELIVERY_ORDER)),
        f"{job_dir}/checkpoint",
        pace,
        update_features,
    )
    return features_table.read().dropna(subset=CARD).drop(AMOUNT, "place")


def stream_drift_psi(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain the population stability index (PSI) of the tracked columns for each trailing week of deliveries.

    Daily bin counts are added to every sliding window that contains the day, so the stored state is ten counts per
    window and column. The reference bins are fixed on the first run because the stored counts depend on them.
    """
    job_dir = (
        f"{resolve_output_dir(spark, output_dir, 'stream_drift_psi')}/window_stability"
    )
    tracked_columns = settings.drift.tracked_columns
    window_days = settings.drift.window_days
    reference_table = Table(spark, f"{job_dir}/reference")
    if not reference_table.exists():
        reference_table.replace(
            stability.reference_bins(inputs.history(spark, data_dir), tracked_columns)
        )
    reference_df = reference_table.read()
    bin_columns = [f"bin_{index}" for index in range(stability.DECILE_BINS)]
    metrics_ddl = f"{', '.join(f'{name} bigint' for name in bin_columns)}, value_count bigint, psi double, drifted boolean"
    psi_table = KeyedTable(
        spark,
        f"{job_dir}/windows",
        ["window_end", COLUMN],
        f"window_end date, {COLUMN} string, {metrics_ddl}",
    )

    def update_psi(batch_df: DataFrame, tag: str) -> None:
        daily_df = stability.aggregate_bin_counts(
            melt(batch_df, tracked_columns, [EVENT_DATE]), reference_df, [EVENT_DATE]
        )
        increments_df = (
            daily_df.withColumn(
                "window_end",
                expr(
                    f"explode(sequence({EVENT_DATE}, {EVENT_DATE} + {window_days - 1}))"
                ),
            )
            .groupBy(*psi_table.keys)
            .agg(
                *(
                    expr(f"sum(bins[{index}]) AS {name}")
                    for index, name in enumerate(bin_columns)
                )
            )
        )
        totals_df = add_stored_totals(materialize(increments_df), psi_table).withColumn(
            "bins", array(*bin_columns)
        )
        metric_exprs = stability.sum_bin_counts("bins").alias(
            "value_count"
        ), stability.population_stability_index().alias("psi")
        psi_df = totals_df.join(broadcast(reference_df), COLUMN).select(
            *psi_table.keys, *bin_columns, *metric_exprs
        )
        psi_table.upsert(
            psi_df.withColumn("drifted", col("psi") >= settings.drift.psi_threshold),
            tag,
        )

    feed_df = read_stream(spark, data_dir, _FEED, pace).selectExpr(
        f"date(received_at) AS {EVENT_DATE}", *tracked_columns
    )
    run_stream(feed_df, f"{job_dir}/checkpoint", pace, update_psi)
    return psi_table.read().drop(*bin_columns)
