"""Parallelism tuning based on input size. These helpers read only file metadata and never trigger a Spark job."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.files import get_directory_size, count_row_groups

# Spark never splits Parquet below one row group (typically at most this size) or below a minimum split size.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_SPLIT_BYTES = 4 * 1024 * 1024

# Minimum input that justifies another task, for expensive per-row work and for count-only scans respectively.
MIN_TASK_BYTES = 128 * 1024
MIN_SCAN_BYTES = 768 * 1024
MIN_GROUP_COLUMNS = 3


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total on-disk size of the source tables of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    relations = {
        leaf.semanticHash(): leaf for leaf in map(leaves.apply, range(leaves.size()))
    }
    return sum(
        _get_stored_bytes(df.sparkSession, relation) for relation in relations.values()
    )


def repartition_if_needed(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` before expensive per-row work if there are too few row groups to use the cluster's cores.

    Input that already uses at least half of the cores is returned unchanged, so only small inputs are shuffled.
    """
    input_bytes = estimate_input_bytes(df)
    num_tasks = min(_get_default_parallelism(df), input_bytes // MIN_TASK_BYTES)
    return (
        df.repartition(num_tasks, key)
        if num_tasks > 2 and num_tasks > 2 * _estimate_scan_tasks(df, input_bytes)
        else df
    )


def split_column_groups(df: DataFrame, columns: Sequence[str]) -> list[Sequence[str]]:
    """Split ``columns`` round-robin into groups to scan in parallel when too few row groups would leave cores idle.

    Parquet is columnar, so the groups together read no more data than a single scan, and no shuffle is needed.
    """
    input_bytes = 0 if df.isStreaming else estimate_input_bytes(df)
    num_groups = min(input_bytes // MIN_SCAN_BYTES, len(columns) // MIN_GROUP_COLUMNS)
    if num_groups > 1:
        num_groups = min(
            num_groups,
            round(_get_default_parallelism(df) / _estimate_scan_tasks(df, input_bytes)),
        )
    if num_groups <= 1 or not _are_parquet(df.inputFiles()):
        return [columns]
    return [columns[offset::num_groups] for offset in range(num_groups)]


def _get_stored_bytes(spark: SparkSession, relation: Any) -> int:
    """Return a relation's size from plan statistics, or from disk for checkpoints, whose statistics are estimates."""
    if (
        relation.nodeName() == "LogicalRDD"
        and relation.rdd().getCheckpointFile().isDefined()
    ):
        return get_directory_size(spark, relation.rdd().getCheckpointFile().get())
    return int(relation.stats().sizeInBytes())


def _get_default_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def _estimate_scan_tasks(df: DataFrame, input_bytes: int) -> int:
    """Estimate the parallelism of a scan, reading at most the footers of a few small files."""
    num_cores = _get_default_parallelism(df)
    if (
        input_bytes >= num_cores * ROW_GROUP_BYTES
        or len(files := df.inputFiles()) >= num_cores
    ):
        return num_cores
    if not _are_parquet(files):
        return max(len(files), 1 + input_bytes // ROW_GROUP_BYTES)
    num_row_groups = sum(count_row_groups(df.sparkSession, path) for path in files)
    return max(1, min(num_row_groups, len(files) + input_bytes // MIN_SPLIT_BYTES))


def _are_parquet(files: Sequence[str]) -> bool:
    return bool(files) and all(path.endswith(".parquet") for path in files)
