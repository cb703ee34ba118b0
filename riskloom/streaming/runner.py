"""Helpers for reading and running streams, and for managing deduplication and aggregation state."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, explode
from pyspark.sql.streaming import DataStreamReader

from riskloom.schema import TABLE_SCHEMAS
from riskloom.session import configure_wide_row_codegen
from riskloom.sources.files import glob
from riskloom.sources.store import KeyedTable, Table
from riskloom.sources.tables import table_path

EVENT_DATE = "event_date"


@dataclass(frozen=True)
class Pace:
    """Micro-batch size and trigger settings. With an ``interval`` such as ``"1 minute"``, a job runs until stopped."""

    files_per_batch: int | None = None
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger, if set."""
        options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return spark.readStream.options(**options)


AVAILABLE_NOW = Pace()


def read_stream(
    spark: SparkSession, data_dir: str, table_name: str, trigger: Pace
) -> DataFrame:
    """Stream a table's files, oldest first, using its declared schema."""
    configure_wide_row_codegen(spark)
    if not glob(spark, table_path(data_dir, table_name)):
        raise FileNotFoundError(f"There is no table {table_name} in {data_dir}")
    # The file source requires a directory unless the path is a glob, so use a glob to support single-file tables.
    return (
        trigger.reader(spark)
        .schema(TABLE_SCHEMAS[table_name])
        .parquet(f"{data_dir.rstrip('/')}/{{{table_name}}}.parquet")
    )


def run_stream(
    stream_df: DataFrame,
    checkpoint_dir: str,
    trigger: Pace,
    handler: Callable[[DataFrame, str], object],
    mode: str = "append",
) -> None:
    """Run the stream until it terminates, calling ``handler`` with each micro-batch and its commit tag."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        handler(batch_df, f"batch-{batch_id}")

    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .foreachBatch(process_batch)
        .trigger(**trigger_options)
    )
    writer.start(checkpointLocation=checkpoint_dir).awaitTermination()


def dedup_state_table(spark: SparkSession, path: str, key: str) -> Table:
    """Return a state table for ``deduplicate_and_append``, clustered by event date and key for data skipping."""
    return Table(spark, path, cluster_by=[EVENT_DATE, key])


def deduplicate_and_append(
    batch_df: DataFrame, dedup_table: Table, key: str, time_column: str, tag: str
) -> DataFrame:
    """Append the distinct rows whose ``key`` is not already in ``dedup_table``, and return them.

    Duplicates are exact copies, so they share the original's ``time_column`` value. Only the dates in the batch need to
    be looked up, which keeps the cost per batch from growing over the lifetime of the stream.
    """
    dated_df = batch_df.withColumn(EVENT_DATE, col(time_column).cast("date"))
    new_df = dated_df.distinct()
    if dedup_table.exists():
        new_df = new_df.join(
            read_by_event_dates(dedup_table, dated_df).select(key), key, "left_anti"
        )
    return dedup_table.append(new_df, tag).read_tagged(tag)


def read_by_event_dates(
    table: Table, df: DataFrame, day_offsets: Sequence[int] = (0,)
) -> DataFrame:
    """Read ``table`` for the event dates in ``df`` shifted by each of ``day_offsets``, skipping other dates' files."""
    dates_df = df.select(
        explode(array(*(date_add(EVENT_DATE, offset) for offset in day_offsets)))
    ).distinct()
    return table.read().filter(
        col(EVENT_DATE).isin([day for (day,) in dates_df.collect()])
    )


def add_stored_totals(increments_df: DataFrame, totals_table: KeyedTable) -> DataFrame:
    """Add the matching stored totals to the non-key columns of ``increments_df``, which must have one row per key."""
    if not totals_table.exists():
        return increments_df
    metric_columns = [
        name for name in increments_df.columns if name not in totals_table.keys
    ]
    combined_df = increments_df.unionByName(
        totals_table.read_matching(increments_df).select(*increments_df.columns)
    )
    return combined_df.groupBy(*totals_table.keys).agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    )
