"""Exact running totals for groups of any size.

A window over ``partitionBy(group).orderBy(value)`` processes each group in a single task. This module instead splits
the sorted rows into *runs* of bounded length. Windows are evaluated within each run, and only one summary row per run
is accumulated across the group. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from riskloom.session import materialize

RUN = "_run"
RUN_BITS = 17


def with_sorted_runs(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add a ``RUN`` id that increases with ``order_by`` and is shared by at most ``2 ** RUN_BITS`` consecutive rows.

    Range partitioning samples its boundaries, so the result is materialised to ensure that all consumers and retried
    tasks see the same runs.
    """
    return materialize(
        df.orderBy(*order_by).withColumn(
            RUN, shiftright(monotonically_increasing_id(), RUN_BITS)
        )
    )


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column | str],
    weight_cols: Sequence[str],
    lag_col: str | None = None,
) -> DataFrame:
    """Add ``<weight>_running``, the inclusive cumulative sum, and ``<weight>_total`` within each group.

    ``order_by`` must be unique within a group; aggregate ties first. If it is a single ascending column, passing it as
    ``lag_col`` also adds ``<column>_previous``, its value in the preceding row.
    """
    runs = with_sorted_runs(df, [*by, *order_by])
    run_window = Window.partitionBy(*by, RUN).orderBy(*order_by)
    cumulative_window = run_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    new_cols = {
        f"{name}_running": col(f"{name}_before") + F.sum(name).over(cumulative_window)
        for name in weight_cols
    }
    if lag_col:
        new_cols[f"{lag_col}_previous"] = coalesce(
            lag(lag_col).over(run_window), f"{lag_col}_previous"
        )
    joined = runs.join(run_offsets(runs, by, weight_cols, lag_col), [*by, RUN], "left")
    temp_cols = [
        f"{name}_{suffix}" for name in weight_cols for suffix in ("before", "in_run")
    ]
    return joined.withColumns(new_cols).drop(RUN, *temp_cols)


def run_offsets(
    runs: DataFrame,
    by: Sequence[str],
    weight_cols: Sequence[str],
    last: str | None = None,
) -> DataFrame:
    """For each group and run, sum each weight over the run, the preceding runs and the whole group.

    If ``last`` is given, also include that column's maximum in the previous run.
    """
    group_window = Window.partitionBy(*by).orderBy(RUN)
    prior_runs = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_runs = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    agg_exprs, offsets = [], {}
    for name in weight_cols:
        agg_exprs.append(F.sum(name).alias(f"{name}_in_run"))
        offsets[f"{name}_before"] = coalesce(
            F.sum(f"{name}_in_run").over(prior_runs), lit(0)
        )
        offsets[f"{name}_total"] = F.sum(f"{name}_in_run").over(all_runs)
    if last:
        agg_exprs.append(F.max(last).alias(f"{last}_previous"))
        offsets[f"{last}_previous"] = lag(f"{last}_previous").over(group_window)
    return runs.groupBy(*by, RUN).agg(*agg_exprs).withColumns(offsets)
