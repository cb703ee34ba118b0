"""Exact medians, deciles and cut points, computed without sorting or shuffling the values.

The first pass builds a histogram whose bin width grows with the magnitude of the values. Each later pass splits only
the bins containing a target rank into about a thousand sub-bins, until each holds one distinct value. This usually takes
two or three passes and at most seven. Only histograms are collected, and their size is bounded regardless of row count.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.operators.value_counts import COLUMN, melt_with_column_index
from riskloom.sources.tables import create_literal_df

BINS_PER_SPAN = 1_024

# The 256th root approximates a log scale at a fraction of the cost. Each bin is about 1% wide, and a million bins cover
# the full double range.
_INITIAL_BIN_SQL = (
    f"int(signum(value) * {'sqrt(' * 8}abs(double(value)){')' * 8} * 32768)"
)

Ranks = Callable[[int], Sequence[int]]


class Bracket(NamedTuple):
    """An inclusive range from ``low`` to ``high`` containing ``size`` values, preceded by ``below`` smaller values."""

    low: float
    high: float
    below: int
    size: int


class OrderStatistics(NamedTuple):
    """The ``size`` of a series and, for each requested rank, the bracket of all values tied at that rank."""

    size: int
    found: list[Bracket | None]

    def median(self) -> float:
        """Return the median. Only valid if the statistics were computed with ``middle_ranks``."""
        low, high = (bracket.low for bracket in self.found)
        return low if low == high else low / 2 + high / 2


def middle_ranks(size: int) -> tuple[int, int]:
    """Return the ranks of the two middle values, which are equal when ``size`` is odd."""
    return (size + 1) // 2, size // 2 + 1


def column_values_at_ranks(
    df: DataFrame, columns: Sequence[str], ranks_fn: Ranks, weight: str = "1"
) -> dict[str, OrderStatistics]:
    """Apply ``values_at_ranks`` to numeric columns, ignoring missing values. Later passes scan only unresolved columns."""
    weighted_df = df.selectExpr(*columns, f"{weight} AS n")

    def melt_series(series_ids: Sequence[int]) -> DataFrame:
        long_df = melt_with_column_index(
            weighted_df, [columns[series_id] for series_id in series_ids], ["n"]
        )
        return long_df.selectExpr(
            f"array({', '.join(map(str, series_ids))})[{COLUMN}] AS series",
            "value",
            "n",
        )

    return {
        columns[i]: stats
        for i, stats in values_at_ranks(
            melt_series, range(len(columns)), ranks_fn
        ).items()
    }


def values_at_ranks(
    load_values: Callable[[Sequence[int]], DataFrame],
    series_ids: Sequence[int],
    ranks_fn: Ranks,
) -> dict[int, OrderStatistics]:
    """Return the values at a few 1-based ranks for each of a small number of series. Empty series are omitted.

    ``load_values`` must return at least the rows of the requested series, with columns ``series`` (the id), ``value`` (a
    finite double or bigint) and ``n`` (its weight). ``ranks_fn`` maps a series size to its ranks; rank 0 yields None.
    """
    histograms = (
        _build_histograms(load_values(series_ids), "series", _INITIAL_BIN_SQL)
        if series_ids
        else {}
    )
    sizes = {
        series_id: int(histogram["size"].sum())
        for series_id, histogram in histograms.items()
    }
    brackets = {
        (series_id, rank): _find_rank_bin(histograms[series_id], rank, 0)
        for series_id, size in sizes.items()
        for rank in ranks_fn(size)
        if rank
    }
    while unresolved := {
        target: bracket
        for target, bracket in brackets.items()
        if bracket.low < bracket.high
    }:
        spans = sorted(
            {
                (series_id, bracket.low, bracket.high)
                for (series_id, _), bracket in unresolved.items()
            }
        )
        histograms = _span_histograms(
            load_values(sorted({series_id for series_id, _ in unresolved})), spans
        )
        for (series_id, rank), bracket in unresolved.items():
            brackets[series_id, rank] = _find_rank_bin(
                histograms[series_id, bracket.low, bracket.high], rank, bracket.below
            )
    return {
        series_id: OrderStatistics(
            size, [brackets.get((series_id, r)) for r in ranks_fn(size)]
        )
        for series_id, size in sizes.items()
    }


def _span_histograms(
    values_df: DataFrame, spans: Sequence[tuple[int, float, float]]
) -> dict[tuple, np.ndarray]:
    data_type = dict(values_df.dtypes)["value"]
    schema = f"span int, series int, low {data_type}, high {data_type}"
    spans_df = create_literal_df(
        values_df.sparkSession,
        [(span_id, *span) for span_id, span in enumerate(spans)],
        schema,
    )
    in_range_df = values_df.join(broadcast(spans_df), "series").filter(
        "value BETWEEN low AND high"
    )
    histograms = _build_histograms(
        in_range_df, "span", f"int((value - low) / (high - low) * {BINS_PER_SPAN})"
    )
    return {spans[span_id]: histogram for span_id, histogram in histograms.items()}


def _build_histograms(
    values_df: DataFrame, key_col: str, bin_sql: str
) -> dict[int, np.ndarray]:
    """Return a histogram per ``key_col`` value, with each bin's ``low``, ``high`` and ``size``, in ascending order."""
    aggs = map(expr, ("min(value) AS low", "max(value) AS high", "sum(n) AS size"))
    table = (
        values_df.groupBy(key_col, expr(f"{bin_sql} AS bin"))
        .agg(*aggs)
        .drop("bin")
        .toArrow()
        .sort_by("low")
    )
    bins = np.rec.fromarrays(
        [column.to_numpy() for column in table.columns], names=table.column_names
    )
    return {
        key: bins[bins[key_col] == key] for key in np.unique(bins[key_col]).tolist()
    }


def _find_rank_bin(histogram: np.ndarray, rank: int, rank_offset: int) -> Bracket:
    """Return the bin containing ``rank``. ``rank_offset`` is the number of values below the histogram's range."""
    end_ranks = rank_offset + histogram["size"].cumsum()
    bin_index = np.searchsorted(end_ranks, rank)
    if bin_index == len(end_ranks):
        raise ValueError(
            f"Rank {rank} lies beyond the rows, or the rows changed between passes"
        )
    low, high, size = (
        histogram[name][bin_index].item() for name in ("low", "high", "size")
    )
    return Bracket(low, high, end_ranks[bin_index].item() - size, size)
