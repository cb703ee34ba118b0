"""Exact drift statistics for many time windows against one reference.

Comparing each window separately would shuffle the reference once per window. Instead, each distinct value is shuffled
once with its per-period counts, and each task computes partial statistics for all windows over a sorted run of values.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    expr,
    inline,
    sqrt,
    zeroifnull,
)

from riskloom.operators.ordering import RUN, run_offsets, with_sorted_runs
from riskloom.operators.value_counts import COLUMN, mixed_value_counts

_PARTIAL_STATS_SCHEMA = (
    "window_end int, reference_count bigint, current_count bigint, distinct_count bigint, is_numeric boolean, "
    "distance double, divergence double, variance double"
)


def compare_windows(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    date_col: str,
    window_days: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the statistics for ``judge_by_distance`` per group, column and window with values in both datasets.

    A window contains the ``current_df`` rows whose ``date_col`` falls within ``window_days`` consecutive days, and is
    identified by its end date. To compare weeks, pass the week start column as ``date_col``.
    """
    keys = [*by, COLUMN]
    combined_df = reference_df.selectExpr(
        *by, *columns, "int(NULL) AS day"
    ).unionByName(current_df.selectExpr(*by, *columns, f"unix_date({date_col}) AS day"))
    # Range partitioning first lets the per-value aggregation and the sort into runs share a single shuffle.
    value_counts_df = (
        mixed_value_counts(combined_df, columns, [count("*").alias("n")], [*by, "day"])
        .repartitionByRange(*keys, "number", "text")
        .groupBy(*keys, "number", "text")
        .agg(
            expr("sum(IF(day IS NULL, n, 0))").alias("reference_n"),
            expr("collect_list(IF(day IS NULL, NULL, struct(day, n)))").alias("days"),
        )
        .withColumn("reference_sum", col("reference_n") * col("number"))
    )
    runs_df = with_sorted_runs(value_counts_df, [*keys, "number", "text"])

    def compute_run_stats(run: pa.Table, offsets: pa.Table) -> pa.Table:
        stats = _compute_partial_stats(run, offsets, window_days)
        return pa.table(
            {
                **{
                    key: pa.repeat(run[key][0], len(stats["window_end"]))
                    for key in keys
                },
                **stats,
            }
        )

    key_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in runs_df.select(*keys).dtypes
    )
    partial_stats_df = (
        runs_df.select(*keys, RUN, "number", "reference_n", "days")
        .groupBy(*keys, RUN)
        .cogroup(_compute_daily_offsets(runs_df, keys).groupBy(*keys, RUN))
        .applyInArrow(compute_run_stats, f"{key_schema}, {_PARTIAL_STATS_SCHEMA}")
    )
    return partial_stats_df.groupBy(
        *keys, date_from_unix_date("window_end").alias(date_col)
    ).agg(
        *(
            F.max(name).alias(name)
            for name in ("reference_count", "current_count", "is_numeric")
        ),
        *(
            F.sum(name).alias(name)
            for name in ("distinct_count", "distance", "divergence")
        ),
        sqrt(F.sum("variance")).alias("reference_std"),
    )


def _compute_daily_offsets(runs_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each column, run and day, count the reference values and that day's values in preceding runs and in total."""
    run_counts_df = (
        runs_df.select(*keys, RUN, inline("days"))
        .groupBy(*keys, RUN, "day")
        .agg(F.sum("n").alias("n"))
    )
    daily_totals_df = run_counts_df.groupBy(*keys, "day").agg(
        F.sum("n").alias("day_total")
    )
    preceding_runs = (
        Window.partitionBy(*keys, "day")
        .orderBy(RUN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        run_offsets(runs_df, keys, ["reference_n", "reference_sum"], last="number")
        .filter("reference_n_total > 0")
        .join(daily_totals_df, list(keys))
        .join(run_counts_df, [*keys, RUN, "day"], "left")
        .withColumn("day_before", zeroifnull(F.sum("n").over(preceding_runs)))
    )
    return offsets_df.toDF(*offsets_df.columns)


def _compute_partial_stats(
    run: pa.Table, offsets: pa.Table, window_days: int
) -> dict[str, np.ndarray]:
    """Compute one sorted run's contribution to the statistics of every window."""
    observed_days, day_offsets, day_totals = (
        offsets[name].to_numpy() for name in ("day", "day_before", "day_total")
    )
    window_ends = np.unique(
        observed_days[:, None] + np.arange(window_days, dtype=np.int32)
    )
    counts = {
        name: np.zeros(len(window_ends), np.int64)
        for name in ("reference_count", "current_count", "distinct_count")
    }
    sums = {
        name: np.zeros(len(window_ends))
        for name in ("distance", "divergence", "variance")
    }
    stats = {
        "window_end": window_ends,
        **counts,
        "is_numeric": np.full(len(window_ends), run["number"].null_count == 0),
        **sums,
    }
    if not len(window_ends):
        return stats

    run = run.sort_by("number").combine_chunks()
    run_metadata = offsets.slice(0, 1).to_pylist()[0]
    reference_total = run_metadata["reference_n_total"]
    values = run["number"].fill_null(0).to_numpy()
    reference_counts = run["reference_n"].to_numpy()
    widths = np.diff(
        values,
        prepend=(
            values[0]
            if run_metadata["number_previous"] is None
            else run_metadata["number_previous"]
        ),
    )
    reference_cdf = (
        run_metadata["reference_n_before"]
        + reference_counts.cumsum()
        - reference_counts
    ) / reference_total
    in_reference = reference_counts > 0
    stats["reference_count"][:] = reference_total
    stats["variance"][:] = (
        reference_counts[in_reference]
        / reference_total
        @ (
            values[in_reference]
            - (run_metadata["reference_sum_total"] or 0) / reference_total
        )
        ** 2
    )

    # Sort by day once so that each window's entries form a contiguous slice.
    entries = *pc.list_flatten(run["days"]).flatten(), pc.list_parent_indices(
        run["days"]
    )
    day_order = pc.sort_indices(entries[0])
    entry_days, entry_counts, value_indices = (
        field.take(day_order).to_numpy() for field in entries
    )
    for i, end in enumerate(window_ends):
        in_window = (observed_days > end - window_days) & (observed_days <= end)
        window_slice = slice(
            *np.searchsorted(entry_days, [end - window_days, end], side="right")
        )
        current_counts = np.bincount(
            value_indices[window_slice], entry_counts[window_slice], len(values)
        )
        current_total = day_totals[in_window].sum()
        current_cdf = (
            day_offsets[in_window].sum() + current_counts.cumsum() - current_counts
        ) / current_total
        stats["current_count"][i] = current_total
        stats["distinct_count"][i] = np.count_nonzero(reference_counts + current_counts)
        stats["distance"][i] = np.abs(reference_cdf - current_cdf) @ widths
        stats["divergence"][i] = _partial_js_divergence(
            reference_counts / reference_total, current_counts / current_total
        )
    return stats


def _partial_js_divergence(
    reference_probs: np.ndarray, current_probs: np.ndarray
) -> float:
    """Sum the Jensen-Shannon divergence terms over a subset of the support of two distributions."""
    shared_support = (reference_probs > 0) & (current_probs > 0)
    r = reference_probs[shared_support]
    c = current_probs[shared_support]
    disjoint_term = np.log(2) * (reference_probs + current_probs)[~shared_support].sum()
    return (
        disjoint_term
        + (r * np.log(2 * r / (r + c)) + c * np.log(2 * c / (r + c))).sum()
    ) / 2
