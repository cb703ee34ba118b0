"""Population stability index (PSI) over reference deciles."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    expr,
    greatest,
    lit,
    log,
    transform,
    zip_with,
)

from riskloom.operators.quantiles import column_values_at_ranks
from riskloom.operators.value_counts import COLUMN
from riskloom.sources.tables import create_literal_df

DECILE_BINS = 10

# Lower bound on bin proportions, since an empty bin would make the PSI infinite.
MIN_SHARE = 0.0001


def reference_bins(reference_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per non-empty numeric column, with its bin ``edges`` and ``reference_bins`` counts.

    The edges are the deduplicated deciles: the smallest values with at least 10%, 20%, ... 90% of all values at or
    below them.
    """

    def decile_ranks(count: int) -> list[int]:
        return [
            (decile * count + DECILE_BINS - 1) // DECILE_BINS
            for decile in range(1, DECILE_BINS)
        ]

    rows = []
    for name, deciles in column_values_at_ranks(
        reference_df, columns, decile_ranks
    ).items():
        edges = sorted(set(deciles.found))
        cumulative_counts = [
            0,
            *(edge.below + edge.size for edge in edges),
            *[deciles.size] * (DECILE_BINS - len(edges)),
        ]
        rows.append(
            (
                name,
                [edge.low for edge in edges],
                [end - start for start, end in pairwise(cumulative_counts)],
            )
        )
    schema = f"{COLUMN} string, edges array<double>, reference_bins array<bigint>"
    return create_literal_df(reference_df.sparkSession, rows, schema)


def aggregate_bin_counts(
    counts_df: DataFrame, edges_df: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Sum value counts into a ``bins`` array per column. A value's bin index is the number of edges strictly below it.

    ``edges_df`` has one small row per column, so it is broadcast. ``counts_df`` may be a streaming DataFrame.
    """
    bin_counts_sql = ", ".join(f"sum(IF(bin = {i}, n, 0L))" for i in range(DECILE_BINS))
    bin_index_sql = " + ".join(
        f"IF(get(edges, {i}) < value, 1, 0)" for i in range(DECILE_BINS - 1)
    )
    return (
        counts_df.join(broadcast(edges_df.select(COLUMN, "edges")), COLUMN)
        .withColumn("bin", expr(bin_index_sql))
        .groupBy(COLUMN, *by)
        .agg(expr(f"array({bin_counts_sql})").alias("bins"))
    )


def sum_bin_counts(bins_col: str) -> Column:
    """Return the sum of an array of bin counts."""
    return expr(f"aggregate({bins_col}, 0L, (total, n) -> total + n)")


def population_stability_index(
    reference_col: str = "reference_bins", current_col: str = "bins"
) -> Column:
    """Compute the PSI between two arrays of bin counts. A bin that is empty in both contributes zero."""

    def bin_proportions(bins_col: str) -> Column:
        return transform(
            bins_col, lambda n: greatest(n / sum_bin_counts(bins_col), lit(MIN_SHARE))
        )

    terms = zip_with(
        bin_proportions(reference_col),
        bin_proportions(current_col),
        lambda r, c: (c - r) * log(c / r),
    )
    return aggregate(terms, lit(0.0), lambda acc, term: acc + term)
