"""Jobs that ingest CSV exports and feed deliveries into persisted tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.vectors import pack_transaction
from riskloom.operators.deliveries import (
    AmountStatistics,
    with_null_delivery_order,
    reject_reason,
    get_superseding_deliveries,
    with_nulls_for_missing,
)
from riskloom.plans import inputs
from riskloom.schema import CARD, ID, TABLE_SCHEMAS
from riskloom.session import run_concurrently, resolve_output_dir
from riskloom.sources.sizing import repartition_if_needed
from riskloom.sources.store import KeyedTable, Table

_HISTORY = "history"


def export_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the model features in each CSV export, noting which appear in all exports and which are categorical."""
    return inputs.load_exports(spark, data_dir).feature_columns()


def upsert_live_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert valid feed deliveries into a persisted copy of the history and quarantine invalid ones.

    The history is copied on the first run only. Each upsert writes only the changed rows.
    """
    output_path = resolve_output_dir(spark, output_dir, "upsert_live_transactions")
    table = KeyedTable(
        spark,
        f"{output_path}/transactions",
        [ID],
        f"{TABLE_SCHEMAS['live_transactions']}, change_kind string",
    )
    feed_df = inputs.feed(spark, data_dir)
    validated_df = feed_df.withColumn("reject_reason", reject_reason())

    def upsert_valid_deliveries() -> None:
        history_df = with_nulls_for_missing(
            with_null_delivery_order(
                repartition_if_needed(inputs.history(spark, data_dir), ID)
            )
        )
        table.replace(history_df.withColumn("change_kind", lit("kept")), _HISTORY)
        updates_df = get_superseding_deliveries(
            table, validated_df.filter("reject_reason IS NULL"), recall=["change_kind"]
        )
        change_kind_expr = "IF(previous.change_kind != 'inserted', 'updated', 'inserted') AS change_kind"
        table.upsert(
            with_nulls_for_missing(
                updates_df.selectExpr(*feed_df.columns, change_kind_expr)
            )
        )

    def quarantine_invalid_deliveries() -> None:
        invalid_df = validated_df.filter("reject_reason IS NOT NULL").distinct()
        Table(spark, f"{output_path}/quarantined_deliveries").append_new(
            invalid_df, ["delivery_id"]
        )

    run_concurrently(spark, upsert_valid_deliveries, quarantine_invalid_deliveries)
    return table.read().select(*pack_transaction(), "change_kind")


def refresh_card_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Seed the card statistics from the history once, then incrementally apply the feed's inserts and updates."""
    output_path = resolve_output_dir(spark, output_dir, "refresh_card_stats")
    card_stats = AmountStatistics(spark, f"{output_path}/card_statistics", [CARD])
    card_stats.start_from(inputs.history(spark, data_dir), _HISTORY)
    card_stats.merge(inputs.feed(spark, data_dir), f"load.{uuid.uuid4().hex}")
    previous_counts_df = card_stats.table.read_tagged(_HISTORY).selectExpr(
        CARD, "transaction_count AS previous_count"
    )
    return (
        card_stats.table.read()
        .join(previous_counts_df, CARD, "left")
        .filter("previous_count IS NOT NULL OR size(bands) > 0")
        .selectExpr(
            CARD,
            "coalesce(previous_count, 0) AS previous_count",
            "transaction_count AS transaction_count_per_card",
            "mean_amt AS amt_per_card",
        )
    )
