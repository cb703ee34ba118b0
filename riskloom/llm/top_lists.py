"""Shared helpers for both vector searches: vector validation, per-tile top-k selection and per-query top-k merging.

A top-k list is an array of (``cost``, ``vec_id``) in ascending order, so ties on cost are broken by id.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    expr,
    flatten,
    forall,
    posexplode,
    sort_array,
)

TILE_QUERIES = 256
TILE_CANDIDATES = 4096
PAIR_BATCH_SIZE = 16_384
MERGE_FAN_IN = 32
MAX_LONG = 2**63 - 1


class Measure(NamedTuple):
    """A metric whose ``select(queries, candidates, k)`` returns rows, columns and costs covering each query's top k."""

    select: Callable[
        [np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray, np.ndarray]
    ]
    dtype: type
    sign: int


def clean_vectors(df: DataFrame) -> DataFrame:
    """Return one ``embedding`` per ``vec_id``, dropping rows where either is null or any component is not finite.

    If an id has multiple vectors, the lexicographically smallest is kept.
    """
    is_finite = forall(
        "embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    )
    valid_df = df.select(col("vec_id").cast("bigint"), "embedding").filter(
        col("vec_id").isNotNull() & is_finite
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, dtype: type = np.float64, width: int = 0
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector or ``width``, whichever is larger."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(width, lengths.max(initial=0))), dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, measure: Measure, num_parts: int
) -> DataFrame:
    """Return each query's top ``k`` among the candidates that share a ``cell`` with it.

    Both inputs have ``cell``, ``vec_id`` and ``embedding``, and a cell must fit in memory. Each of a query's rows has
    a distinct ``part`` less than ``num_parts``. Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be positive")

    def search_cell(cell_queries: pa.Table, cell_candidates: pa.Table) -> pa.Table:
        return _top_k_in_cell(cell_queries, cell_candidates, k, measure)

    cost_type = "bigint" if measure.dtype is np.int64 else "double"
    schema = f"query_id bigint, part bigint, top array<struct<cost: {cost_type}, vec_id: bigint>>"
    aliased_queries = queries.select(
        *(col(name).alias(name) for name in ("cell", "vec_id", "embedding", "part"))
    )
    top_lists = (
        aliased_queries.groupBy("cell")
        .cogroup(candidates.groupBy("cell"))
        .applyInArrow(search_cell, schema)
    )
    while num_parts > 1:
        merged = F.slice(array_distinct(sort_array(flatten(collect_list("top")))), 1, k)
        top_lists = top_lists.groupBy(
            "query_id", expr(f"part div {MERGE_FAN_IN}").alias("part")
        ).agg(merged.alias("top"))
        num_parts = -(-num_parts // MERGE_FAN_IN)
    ranked = top_lists.select("query_id", posexplode("top").alias("place", "hit"))
    return ranked.selectExpr(
        "query_id",
        "place + 1 AS rank",
        "hit.vec_id",
        f"{measure.sign} * hit.cost AS score",
    )


def _top_k_in_cell(
    cell_queries: pa.Table, cell_candidates: pa.Table, k: int, measure: Measure
) -> pa.Table:
    """Compute each query's top-k list within one cell, tile by tile, excluding self-matches by id."""
    cell_candidates = cell_candidates.sort_by("vec_id")
    query_ids = cell_queries["vec_id"].to_numpy()
    candidate_ids = cell_candidates["vec_id"].to_numpy()
    width = max(
        pc.max(pc.list_value_length(table["embedding"])).as_py() or 0
        for table in (cell_queries, cell_candidates)
    )
    queries, candidates = (
        as_matrix(table["embedding"], measure.dtype, width)
        for table in (cell_queries, cell_candidates)
    )
    empty_result = (
        np.empty(0, np.intp),
        np.empty(0, np.int64),
        np.empty(0, measure.dtype),
    )
    results = [empty_result]
    for row_offset in range(0, len(queries), TILE_QUERIES):
        tile_results = [empty_result]
        for col_offset in range(0, len(candidates), TILE_CANDIDATES):
            tile = (
                queries[row_offset : row_offset + TILE_QUERIES],
                candidates[col_offset : col_offset + TILE_CANDIDATES],
            )
            rows, columns, costs = measure.select(*tile, min(k + 1, len(tile[1])))
            not_self = (
                query_ids[rows + row_offset] != candidate_ids[columns + col_offset]
            )
            tile_results.append(
                _select_lowest_cost(
                    rows[not_self] + row_offset,
                    candidate_ids[columns[not_self] + col_offset],
                    costs[not_self],
                    k,
                )
            )
        results.append(_select_lowest_cost(*map(np.concatenate, zip(*tile_results)), k))
    rows, neighbor_ids, costs = map(np.concatenate, zip(*results))
    hits = pa.StructArray.from_arrays([costs, neighbor_ids], ["cost", "vec_id"])
    top_lists = pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(queries) + 1)).astype(np.int32), hits
    )
    return pa.table(
        {
            "query_id": cell_queries["vec_id"],
            "part": cell_queries["part"].cast(pa.int64()),
            "top": top_lists,
        }
    )


def _select_lowest_cost(
    rows: np.ndarray, ids: np.ndarray, costs: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, costs, rows))
    order = order[np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k]
    return rows[order], ids[order], costs[order]


def _partial_selection(
    costs: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select exactly the ``k`` lowest costs in each row without sorting, breaking ties by lowest column index."""
    kth_cost = np.partition(costs, k - 1, axis=1)[:, k - 1 : k]
    selected = costs <= kth_cost
    tied_rows = np.flatnonzero(selected.sum(axis=1) > k)
    is_lower = costs[tied_rows] < kth_cost[tied_rows]
    is_tied = costs[tied_rows] == kth_cost[tied_rows]
    selected[tied_rows] = is_lower | is_tied & (
        np.cumsum(is_tied, axis=1) <= k - is_lower.sum(axis=1, keepdims=True)
    )
    return *np.nonzero(selected), costs[selected]


def _top_inner_products(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    return _partial_selection(-(queries @ candidates.T), k)


def _top_integer_inner_products(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Select each query's ``k`` largest integer inner products.

    Doubles are fastest and exact below 2 ** 53. Vectors that could exceed that use arbitrary-precision integers.
    """
    left = queries.astype(float)
    right = candidates.astype(float)
    large_left, large_right = (
        np.flatnonzero(np.einsum("ij,ij->i", matrix, matrix) >= 2.0**52)
        for matrix in (left, right)
    )
    left[large_left], right[large_right] = 0, 0
    products = (left @ right.T).astype(np.int64)
    if len(large_left):
        products[large_left] = _saturated_products(queries[large_left], candidates)
    if len(large_right):
        products[:, large_right] = _saturated_products(queries, candidates[large_right])
    return _partial_selection(-products, k)


def _saturated_products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    return np.clip(
        queries.astype(object) @ candidates.astype(object).T, -MAX_LONG, MAX_LONG
    )


def _smallest_distances(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Shortlist pairs by matrix product, allowing for rounding error, then compute Euclidean distances directly."""
    squared_norms = np.add.outer(
        *(np.einsum("ij,ij->i", matrix, matrix) for matrix in (queries, candidates))
    )
    approx_sq_dist = squared_norms - 2 * (queries @ candidates.T)
    error_bound = squared_norms * (4 * (queries.shape[1] + 2) * np.finfo(float).eps)
    rows, columns = np.nonzero(
        ~(
            approx_sq_dist - error_bound
            > np.partition(approx_sq_dist + error_bound, k - 1, axis=1)[:, k - 1 : k]
        )
    )
    distances = np.empty(len(rows))
    for start in range(0, len(rows), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        squared_diffs = np.square(queries[rows[batch]] - candidates[columns[batch]])
        # Sum sequentially so that a pair has the same distance in every cell, regardless of the cell's matrix width.
        distances[batch] = np.sqrt(np.cumsum(squared_diffs, axis=1)[:, -1:].sum(axis=1))
    return rows, columns, distances


INNER_PRODUCT = Measure(_top_inner_products, np.float64, -1)
INTEGER_INNER_PRODUCT = Measure(_top_integer_inner_products, np.int64, -1)
EUCLIDEAN = Measure(_smallest_distances, np.float64, 1)
