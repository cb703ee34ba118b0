"""Exact (brute-force) top-k vector search.

Queries are hash-partitioned into blocks and candidates into shards. Each block-shard pair is scored in one task by
tiled matrix multiplication, keeping only each tile's top results. Per-shard results are then tree-merged per query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.top_lists import INNER_PRODUCT, Measure, search_cells, clean_vectors

MIN_SHARD_ROWS = 1024


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    metric: Measure = INNER_PRODUCT,
    block_rows: int = 65_536,
    shard_rows: int = 65_536,
) -> DataFrame:
    """Return up to ``k`` top candidates per query, breaking ties by the smaller ``vec_id``.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.
    Each task holds about ``block_rows`` queries and ``shard_rows`` candidates, partitioned by id so that identical
    vectors cause no skew. Integer scores are exact and saturate at the maximum long value.

    Self-matches are excluded by id. Rows with a null id or vector, or a null or non-finite component, are ignored.
    Rows are deduplicated by id, keeping the smallest vector. Shorter vectors are zero-padded.
    """
    num_queries = queries.count()
    num_candidates = candidates.count()
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, -(-num_queries // block_rows))
    num_shards = max(
        1,
        -(-num_candidates // shard_rows),
        min(cores // num_blocks, num_candidates // MIN_SHARD_ROWS),
    )
    replicated_queries = (
        clean_vectors(queries)
        .withColumn("part", _explode_range(num_shards))
        .withColumn("cell", _hash_bucket(num_blocks) * num_shards + col("part"))
    )
    replicated_candidates = (
        clean_vectors(candidates)
        .withColumn("block", _explode_range(num_blocks))
        .select(
            (col("block") * num_shards + _hash_bucket(num_shards)).alias("cell"),
            "vec_id",
            "embedding",
        )
    )
    return search_cells(
        replicated_queries, replicated_candidates, k, metric, num_shards
    )


def quantize(vector: Column, scale: int) -> Column:
    """Compute ``floor(scale * x)`` for each component in double precision. Non-finite components become null."""

    def quantize_component(x: Column) -> Column:
        return when(
            F.abs(x.cast("double")) < float("inf"), floor(x.cast("double") * scale)
        )

    return transform(vector, quantize_component)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(count - 1)))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_buckets))
