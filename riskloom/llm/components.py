"""Distributed connected components using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is a per-node minimum with map-side
aggregation and a join that splits hot keys. A node's neighbours are never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least

from riskloom.llm.frames import skew_join, checkpoint_without_stats


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``) for each non-root node in the two-column edge list ``input_edges``.

    ``root`` is the smallest node in the component. Duplicate edges, self-loops and edges with a null endpoint are
    ignored.
    """
    pairs = input_edges.toDF("a", "b").filter("a <> b")
    edges = checkpoint_without_stats(
        pairs.select(
            greatest("a", "b").alias("high"), least("a", "b").alias("low")
        ).distinct()
    )
    while True:
        min_neighbours = checkpoint_without_stats(_min_neighbours(edges))
        if not min_neighbours.filter("has_others").count():
            return edges.toDF("node", "root")
        edges = checkpoint_without_stats(
            _small_star(checkpoint_without_stats(_large_star(edges, min_neighbours)))
        )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    """Return the minimum neighbour of each node that has a smaller neighbour.

    ``has_others`` flags nodes with additional neighbours, and is false everywhere once the graph converges to stars.
    """
    symmetric_edges = edges.selectExpr("stack(2, high, low, low, high) AS (low, other)")
    bounds = symmetric_edges.groupBy("low").agg(
        F.min("other").alias("lowest"), F.max("other").alias("highest")
    )
    return bounds.filter("lowest < low").selectExpr(
        "low", "lowest", "lowest < highest AS has_others"
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour, if it has a smaller one."""
    return edges.join(min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = skew_join(
        edges, edges.groupBy("high").agg(F.min("low").alias("lowest")), ["high"]
    )
    return joined.selectExpr(
        "IF(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()
