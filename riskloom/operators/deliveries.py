"""Deduplicate the production feed, which can redeliver transactions, and maintain the tables derived from it."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from riskloom.functions.missing import finite_or_null, value_or_null_sql
from riskloom.functions.risk import MAX_AMOUNT
from riskloom.schema import AMOUNT, COLUMN_TYPES, ID, LABEL, TIME
from riskloom.session import materialize
from riskloom.sources.sizing import estimate_input_bytes
from riskloom.sources.store import KeyedTable

DELIVERY_ORDER = ("received_at", "delivery_id")

# Feeds larger than SMALL_FEED_BYTES on disk are sorted in partitions of about SORT_ROWS deliveries (60 MB).
SMALL_FEED_BYTES = 8 * 1024 * 1024
SORT_ROWS = 100_000

# Amounts are summed separately per magnitude band, each spanning this many powers of two.
BAND_WIDTH = 12


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key.

    Spark also applies the rank filter before the shuffle, so each task shuffles only one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def latest_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivery of each transaction, dropping deliveries without a transaction id."""
    return _deduplicate_deliveries(feed, [desc(name) for name in DELIVERY_ORDER])


def first_deliveries(feed: DataFrame) -> DataFrame:
    """Return the first delivery of each transaction, dropping deliveries without a transaction id."""
    return _deduplicate_deliveries(feed, DELIVERY_ORDER)


def _deduplicate_deliveries(
    feed: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep one delivery per transaction, sizing the partitions of large feeds by row count.

    Spark sizes partitions by compressed bytes, but deliveries take many times more memory during a sort.
    """
    df = feed.filter(col(ID).isNotNull())
    if (
        estimate_input_bytes(feed) <= SMALL_FEED_BYTES
        or (row_count := feed.count()) <= SORT_ROWS
    ):
        return first_per_key(df, [ID], order_by)
    # Deduplicate skewed ids map-side, as each would fill a partition on its own.
    skewed_ids = materialize(
        df.groupBy(col(ID).alias("_crowded")).count().filter(col("count") > SORT_ROWS)
    )
    if not skewed_ids.isEmpty():
        is_skewed = col(ID) == col("_crowded")
        non_skewed_df, skewed_df = (
            df.join(broadcast(skewed_ids), is_skewed, how)
            for how in ("left_anti", "left_semi")
        )
        df = non_skewed_df.union(first_per_key(skewed_df, [ID], order_by))
    num_partitions = max(
        math.ceil(row_count / SORT_ROWS),
        feed.sparkSession.sparkContext.defaultParallelism,
    )
    return first_per_key(df.repartition(num_partitions, ID), [ID], order_by)


def filter_new_transactions(history: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the ``deliveries`` whose transactions are not in ``history``.

    Spark badly underestimates the size of one column of a wide table and would broadcast millions of ids. First or
    latest deliveries are already sorted by id, so a sort-merge join only adds the cost of sorting the history ids.
    """
    return deliveries.join(history.select(ID).hint("merge"), ID, "left_anti")


def upsert_deliveries(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Return ``history`` with the latest delivery of each transaction upserted."""
    unchanged_df = history.join(feed.select(ID).distinct(), ID, "left_anti")
    return unchanged_df.unionByName(latest_deliveries(feed).select(*history.columns))


def with_null_delivery_order(history: DataFrame) -> DataFrame:
    """Add null delivery order columns, so history rows sort before every real delivery."""
    return history.selectExpr(
        "bigint(NULL) AS delivery_id", "CAST(NULL AS TIMESTAMP_NTZ) AS received_at", "*"
    )


def with_nulls_for_missing(df: DataFrame) -> DataFrame:
    """Replace missing values in the transaction columns with null."""
    return df.selectExpr(
        *(
            (
                f"{value_or_null_sql(name, dtype)} AS {name}"
                if name in COLUMN_TYPES
                else name
            )
            for name, dtype in df.dtypes
        )
    )


def reject_reason() -> Column:
    """Return the reason a delivery is rejected from the history, or null if it is valid."""
    amount = finite_or_null(AMOUNT)
    return (
        when(col(ID).isNull(), "missing_id")
        .when(col(TIME).isNull(), "missing_time")
        .when(amount.isNull(), "missing_amount")
        .when((amount <= 0) | (amount > MAX_AMOUNT), "amount_out_of_range")
        .when(~col(LABEL).isin(0, 1), "bad_label")
    )


def get_superseding_deliveries(
    target: KeyedTable,
    feed: DataFrame,
    recall: Sequence[str] = (),
    keep_first: bool = False,
) -> DataFrame:
    """Return the deliveries to upsert into ``target``: the latest per transaction, or the first with ``keep_first``.

    ``previous`` holds the ``recall`` columns of the replaced row and is null for a new transaction. Precedence depends
    only on delivery order, so loads are idempotent and can be applied in any order.
    """
    candidates = first_deliveries(feed) if keep_first else latest_deliveries(feed)
    current = target.read_matching(feed).select(
        ID, struct(*DELIVERY_ORDER, *recall).alias("previous")
    )
    new_order = struct(*DELIVERY_ORDER)
    old_order = struct(*(f"previous.{name}" for name in DELIVERY_ORDER))
    supersedes = new_order < old_order if keep_first else new_order > old_order
    return candidates.join(current, ID, "left").filter(
        col("previous").isNull() | supersedes
    )


class AmountStatistics:
    """The count and mean of amounts per key, updated incrementally from new transactions and corrections.

    A ledger records each transaction's contribution, so a correction can retract the old amount. Amounts are summed
    per magnitude band; otherwise retracting a very large one would leave its rounding error in the mean.
    A key with no remaining transactions keeps its row, with empty ``bands``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        keep_first: bool = False,
    ) -> None:
        self.keys = list(keys)
        self.keep_first = keep_first
        key_schema = ", ".join(f"{name} bigint" for name in keys)
        entry_schema = f"received_at timestamp_ntz, delivery_id bigint, {key_schema}, {AMOUNT} double"
        band_type = "struct<band bigint, members bigint, n bigint, total double>"
        stats_schema = (
            f"transaction_count bigint, mean_amt double, bands array<{band_type}>"
        )
        self.ledger = KeyedTable(
            spark,
            f"{path}/ledger",
            [ID],
            f"{ID} bigint, {entry_schema}, previous struct<{entry_schema}>",
        )
        self.table = KeyedTable(
            spark, f"{path}/statistics", keys, f"{key_schema}, {stats_schema}"
        )

    def start_from(self, history: DataFrame, tag: str) -> None:
        """Bootstrap from transactions with unique ids, ahead of any delivery. This is idempotent."""
        entries = self._entries(with_null_delivery_order(history))
        null_previous = lit(None).cast(self.ledger.read().schema["previous"].dataType)
        self._apply(entries.withColumn("previous", null_previous), tag)

    def merge(self, feed: DataFrame, tag: str) -> None:
        """Merge a batch of deliveries into the ledger and statistics."""
        self._apply(
            get_superseding_deliveries(
                self.ledger, self._entries(feed), [*self.keys, AMOUNT], self.keep_first
            ),
            tag,
        )

    def _entries(self, feed: DataFrame) -> DataFrame:
        return feed.select(
            ID, *DELIVERY_ORDER, *self.keys, finite_or_null(AMOUNT).alias(AMOUNT)
        )

    def _apply(self, entries: DataFrame, tag: str) -> None:
        """Recover any interrupted load, then write the ledger before syncing the statistics from it."""
        self._catch_up()
        self.ledger.upsert(entries, tag)
        self._catch_up()

    def _catch_up(self) -> None:
        latest_tags = self.ledger.tags()[-1:]
        if latest_tags != self.table.tags()[-1:]:
            self.table.upsert(
                self._updated(self.ledger.read_tagged(*latest_tags)), *latest_tags
            )

    def _updated(self, entries: DataFrame) -> DataFrame:
        additions = entries.select(*self.keys, AMOUNT, lit(1).alias("sign"))
        retractions = entries.select("previous.*").select(
            *self.keys, AMOUNT, lit(-1).alias("sign")
        )
        deltas = (
            additions.unionByName(retractions)
            .dropna(subset=self.keys)
            .selectExpr(
                *self.keys,
                f"floor(log2(abs({AMOUNT})) / {BAND_WIDTH}) AS band",
                "bigint(sign) AS members",
                f"IF({AMOUNT} IS NULL, 0L, sign) AS n",
                f"sign * {AMOUNT} AS total",
            )
        )
        existing_bands = self.table.read_matching(deltas).select(
            *self.keys, inline("bands")
        )
        return (
            deltas.unionByName(existing_bands)
            .groupBy(*self.keys, "band")
            .agg(
                *map(
                    expr,
                    (
                        "sum(members) AS members",
                        "sum(n) AS n",
                        "IF(sum(n) > 0, sum(total), NULL) AS total",
                    ),
                )
            )
            .groupBy(*self.keys)
            .agg(
                F.sum("n").alias("transaction_count"),
                try_divide(F.sum("total"), F.sum("n")).alias("mean_amt"),
                collect_list(
                    expr("IF(members > 0, struct(band, members, n, total), NULL)")
                ).alias("bands"),
            )
        )
