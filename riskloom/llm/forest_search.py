"""Approximate nearest neighbour search using a forest of random-projection trees.

The trees are fitted on a bounded sample, and every vector is then assigned to one leaf per tree. A query runs a
best-first traversal of all trees with a shared priority queue, ordered by distance to the hyperplanes crossed. It is
routed only to the leaves it probes, and the candidates in those leaves are ranked by exact Euclidean distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from riskloom.llm.batches import slices
from riskloom.llm.exact_search import exact_top_k
from riskloom.llm.frames import checkpoint_without_stats
from riskloom.llm.top_lists import EUCLIDEAN, as_matrix, search_cells, clean_vectors
from riskloom.sources.tables import create_literal_df

DIRECTION_REFINEMENTS = 3


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, indexed by (tree, node).

    Node ``i`` has children ``2i + 1`` (on or below its hyperplane) and ``2i + 2`` (above it).
    """

    normals: np.ndarray
    offsets: np.ndarray

    def leaves(self, vectors: pa.Array) -> np.ndarray:
        """Return each vector's leaf ID in each tree. Leaf IDs are unique across the forest."""
        points, (num_trees, num_internal) = self._points(vectors), self.offsets.shape
        nodes_by_tree = np.zeros((num_trees, len(points)), np.int32)
        for tree, nodes in enumerate(nodes_by_tree):
            for _ in range(num_internal.bit_length()):
                is_above = (
                    np.einsum("ij,ij->i", points, self.normals[tree, nodes])
                    > self.offsets[tree, nodes]
                )
                nodes[:] = 2 * nodes + 1 + is_above
        return (
            nodes_by_tree.T
            - num_internal
            + np.arange(num_trees, dtype=np.int32) * (num_internal + 1)
        )

    def walks(self, vectors: pa.Array) -> Iterator[Iterator[int]]:
        """Return one iterator per vector that yields all leaf IDs in best-first order."""
        return (
            self._walk((self.normals @ point - self.offsets).tolist())
            for point in self._points(vectors)
        )

    def _walk(self, margins: list[list[float]]) -> Iterator[int]:
        """Yield leaf IDs by ascending cost: the sum of squared distances to the hyperplanes crossed to reach them."""
        num_trees, num_internal = self.offsets.shape
        queue = [(0.0, tree, 0) for tree in range(num_trees)]
        while queue:
            cost, tree, node = heapq.heappop(queue)
            while node < num_internal:
                margin = margins[tree][node]
                heapq.heappush(
                    queue, (cost + margin * margin, tree, 2 * node + 2 - (margin > 0))
                )
                node = 2 * node + 1 + (margin > 0)
            yield tree * (num_internal + 1) + node - num_internal

    def _points(self, vectors: pa.Array) -> np.ndarray:
        num_dims = self.normals.shape[2]
        return as_matrix(vectors, width=num_dims)[:, :num_dims]


@dataclass(frozen=True)
class ForestIndex:
    """A fitted forest, the indexed vectors with their ``leaves`` column, and the vector count per leaf."""

    forest: Forest
    rows: DataFrame
    leaf_sizes: np.ndarray


def build_index(
    vectors_df: DataFrame,
    num_trees: int = 4,
    min_leaf_size: int = 32,
    sample_size: int = 32_768,
    seed: int = 42,
) -> ForestIndex:
    """Build a forest index over ``vectors_df`` (``vec_id``, ``embedding``).

    Hyperplanes are fitted on at most ``sample_size`` vectors, with at least ``min_leaf_size`` sampled vectors per leaf,
    so the forest size is independent of the table size. Rows with a null ID or vector, or a null or non-finite
    component, are dropped. Rows are deduplicated by ID, keeping the smallest vector. Shorter vectors are zero-padded.
    """
    valid_df = clean_vectors(vectors_df)
    sample = as_matrix(
        _sample_vectors(valid_df, sample_size, seed)
        .toArrow()
        .sort_by("vec_id")["embedding"]
    )
    depth = max(0, (len(sample) // min_leaf_size).bit_length() - 1)
    rng = np.random.default_rng(seed)
    forest = Forest(
        *map(
            np.array, zip(*(_build_tree(sample, depth, rng) for _ in range(num_trees)))
        )
    )

    @arrow_udf("array<int>")
    def assign_leaves(embeddings: pa.Array) -> pa.Array:
        leaf_ids = np.concatenate(
            [forest.leaves(batch) for batch in slices(embeddings)]
        )
        return pa.FixedSizeListArray.from_arrays(leaf_ids.ravel(), num_trees).cast(
            pa.list_(pa.int32())
        )

    indexed_df = checkpoint_without_stats(
        valid_df.withColumn("leaves", assign_leaves("embedding"))
    )
    return ForestIndex(
        forest, indexed_df, _count_rows_per_leaf(indexed_df, num_trees << depth)
    )


def tune_probes(
    index: ForestIndex,
    k: int,
    target_recall: float = 0.97,
    sample_size: int = 256,
    seed: int = 7,
) -> int:
    """Estimate the number of leaves a query must probe to reach ``target_recall`` for its ``k`` nearest neighbours.

    Runs a brute-force search over all rows for ``sample_size`` indexed vectors to get the ground truth, then finds the
    first probe at which each true neighbour is retrieved.
    """
    sample_df = checkpoint_without_stats(_sample_vectors(index.rows, sample_size, seed))
    ground_truth_df = broadcast(
        exact_top_k(sample_df, index.rows, k, EUCLIDEAN).select("query_id", "vec_id")
    )
    neighbours_by_query = index.rows.join(ground_truth_df, "vec_id").groupBy(
        col("query_id").alias("vec_id")
    )
    queries = sample_df.join(
        neighbours_by_query.agg(collect_list("leaves").alias("homes")), "vec_id"
    ).toArrow()
    first_hit_ranks = []
    for probe_order, neighbour_leaves in zip(
        index.forest.walks(queries["embedding"]), queries["homes"].to_pylist()
    ):
        first_hit_ranks += (
            np.argsort(list(probe_order))[np.array(neighbour_leaves)]
            .min(axis=1)
            .tolist()
        )
    return 1 + int(np.quantile(first_hit_ranks or [0], target_recall, method="higher"))


def search_index(
    index: ForestIndex,
    queries_df: DataFrame,
    k: int,
    num_probes: int | None = None,
    cell_size: int = 16_384,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query, breaking ties by the smaller ``vec_id``.

    The output has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact distance). Each query probes
    ``num_probes`` leaves, estimated by ``tune_probes`` by default, and more if needed to get ``k`` candidates.
    Self-matches are excluded by ID, and invalid queries are dropped as in ``build_index``. A skewed leaf with more than
    ``cell_size`` vectors or queries, e.g. from duplicate vectors, is still searched in full but is split across tasks.
    """
    forest, sizes = index.forest, index.leaf_sizes
    num_probes = num_probes or tune_probes(index, k)

    @arrow_udf("array<int>")
    def select_probes(embeddings: pa.Array) -> pa.Array:
        probe_orders = chain.from_iterable(map(forest.walks, slices(embeddings)))
        row_counts = sizes.tolist()
        leaves_per_tree = len(sizes) // len(forest.offsets)
        return pa.array(
            [
                _select_leaves(order, row_counts, leaves_per_tree, num_probes, k)
                for order in probe_orders
            ],
            pa.list_(pa.int32()),
        )

    probes_df = checkpoint_without_stats(
        clean_vectors(queries_df).withColumn("leaves", select_probes("embedding"))
    )
    blocks = -(-_count_rows_per_leaf(probes_df, len(sizes)) // cell_size)
    shards = -(-sizes // cell_size)
    probed_leaves = np.flatnonzero(blocks)
    layout = np.column_stack(
        [np.arange(len(sizes)), blocks, shards, np.cumsum(shards) - shards]
    )[probed_leaves].tolist()
    schema = "leaf int, blocks bigint, shards bigint, first_part bigint"
    layout_df = broadcast(create_literal_df(queries_df.sparkSession, layout, schema))
    total_shards = int(shards.sum())

    def assign_cells(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        """Hash each row into one ``salt_col`` bucket per leaf and replicate it across all ``replica_col`` buckets."""
        return (
            df.select("vec_id", "embedding", explode("leaves").alias("leaf"))
            .join(layout_df, "leaf")
            .withColumn(salt_col, pmod(xxhash64("vec_id"), col(f"{salt_col}s")))
            .withColumn(replica_col, _explode_range(col(f"{replica_col}s")))
            .withColumn("part", col("first_part") + col("shard"))
            .select(
                (col("block") * total_shards + col("part")).alias("cell"),
                "part",
                "vec_id",
                "embedding",
            )
        )

    candidates_df = assign_cells(index.rows, "shard", "block").drop("part")
    return search_cells(
        assign_cells(probes_df, "block", "shard"),
        candidates_df,
        k,
        EUCLIDEAN,
        total_shards,
    )


def measure_recall(approx_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact (``query_id``, ``vec_id``) pairs found in ``approx_df``, or 1 if there are none."""
    joined_df = exact_df.join(
        approx_df.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    hits, total = joined_df.agg(F.count("hit"), F.count("*")).first()
    return hits / total if total else 1.0


def _sample_vectors(df: DataFrame, sample_size: int, seed: int) -> DataFrame:
    return (
        df.select("vec_id", "embedding")
        .orderBy(xxhash64(lit(seed), "vec_id"), "vec_id")
        .limit(sample_size)
    )


def _explode_range(count: Column) -> Column:
    return explode(sequence(lit(0).cast("bigint"), count - 1))


def _count_rows_per_leaf(df: DataFrame, num_leaves: int) -> np.ndarray:
    counts = (
        df.select(explode("leaves").alias("leaf")).groupBy("leaf").count().toArrow()
    )
    sizes = np.zeros(num_leaves, np.int64)
    sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return sizes


def _build_tree(
    sample: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree of median splits along random directions, each refined towards the direction of greatest spread."""
    num_internal = 2**depth - 1
    normals = rng.normal(size=(num_internal, sample.shape[1]))
    offsets = np.zeros(num_internal)
    node_points = {0: sample}
    for node, normal in enumerate(normals):
        points = node_points.pop(node)
        centred = points - points.mean(axis=0) if len(points) else points
        for _ in range(DIRECTION_REFINEMENTS):
            refined_normal = np.sign(centred @ normal) @ centred
            normal[:] = refined_normal if refined_normal.any() else normal
        normal /= np.linalg.norm(normal) or 1
        projections = points @ normal
        offsets[node] = np.median(projections) if len(points) else 0
        node_points[2 * node + 1], node_points[2 * node + 2] = (
            points[projections <= offsets[node]],
            points[projections > offsets[node]],
        )
    return normals, offsets


def _select_leaves(
    probe_order: Iterable[int],
    row_counts: list[int],
    leaves_per_tree: int,
    num_probes: int,
    k: int,
) -> np.ndarray:
    """Select the non-empty leaves among the first ``num_probes``.

    Keeps probing until the leaves selected from a single tree contain ``k`` vectors in addition to the query itself.
    """
    selected = []
    candidates_per_tree = [0] * (len(row_counts) // leaves_per_tree)
    for num_visited, leaf in enumerate(probe_order, 1):
        if row_counts[leaf]:
            selected.append(leaf)
            candidates_per_tree[leaf // leaves_per_tree] += row_counts[leaf]
        if num_visited >= num_probes and max(candidates_per_tree) > k:
            break
    return np.array(selected, np.int32)
