"""SimHash near-duplicate detection using covering locality-sensitive hashing, which has no false negatives.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016). Each of the 64 bits is assigned a
non-zero vector of ``radius + 1`` bits, and mask ``v`` keeps the bits whose vector has an odd dot product with ``v``.
The vectors of any ``radius`` bits cannot span the whole space, so some mask clears all of those bits, and two
fingerprints that differ only in them collide in that mask's hash table.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from riskloom.llm.batches import values
from riskloom.llm.components import connected_components
from riskloom.llm.frames import skew_join, checkpoint_without_stats, utf8_bytes

HASH_SEED = 42
MAX_RADIUS = 8
BUCKET_LIMIT = 8192
SAMPLES_PER_FULL_BUCKET = 64
SHINGLE_BATCH_SIZE = 32_768
COMPARISON_BATCH_SIZE = 1 << 20


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of UTF-8 bytes as a signed long.

    ASCII letters are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of
    more than half the shingles, including duplicates. Text with fewer than ``shingle_words`` words forms one shingle,
    and text with no words hashes to zero.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")

    @arrow_udf("bigint")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_fingerprint(value or b"", shingle_words) for value in values(texts)),
            pa.int64(),
        )

    return compute_fingerprints(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``text_crc32``, ``fingerprint``, ``root`` and ``component_id`` for each input row.

    Fingerprints within Hamming distance ``radius`` share an edge. ``component_id`` is the minimum ``doc_id`` in the
    connected component, and ``root`` is its minimum fingerprint. Null and empty texts have fingerprint zero and are
    matched like any other. Each row is a separate document, even if its ``doc_id`` is duplicated or null; a component
    with only null ids has a null ``component_id``.
    """
    text = utf8_bytes("text")
    hashed_docs = checkpoint_without_stats(
        docs.select(
            "doc_id",
            crc32(text).alias("text_crc32"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    vertices = checkpoint_without_stats(
        hashed_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(find_spanning_edges(vertices, radius)).toDF(
        "fingerprint", "root"
    )
    with_roots = vertices.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    components = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = skew_join(with_roots, components, ["root"]).drop("first_id")
    return skew_join(hashed_docs, labels, ["fingerprint"]).select(
        *hashed_docs.columns, "root", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the input row with the minimum ``doc_id`` in each near-duplicate group, unchanged.

    Exactly one row per group is kept, even with duplicate or null ids; ties are broken by checksum.
    """
    candidates = find_near_duplicate_groups(docs, shingle_words, radius).filter(
        "doc_id <=> component_id"
    )
    canonical_keys = candidates.groupBy("root").agg(
        F.min(struct("doc_id", "text_crc32")).alias("key")
    )
    join_key = struct("doc_id", crc32(utf8_bytes("text")).alias("text_crc32"))
    matched = docs.select(join_key.alias("key"), struct("*").alias("row")).join(
        canonical_keys, "key", "left_semi"
    )
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
    )
    return matched.withColumn("place", row_number).filter("place = 1").select("row.*")


def covering_masks(radius: int, seed: int = 0) -> list[int]:
    """Return ``2 ** (radius + 1) - 1`` signed 64-bit masks such that any ``radius`` bits are all zero in some mask."""
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"The radius must lie between 0 and {MAX_RADIUS}")
    rng = np.random.default_rng(seed)
    vectors = np.arange(1, 2 ** (radius + 1))
    bit_vectors = rng.permutation(np.resize(rng.permutation(vectors), 64))
    return (
        np.packbits(np.bitwise_count(vectors[:, None] & bit_vectors) & 1, axis=1)
        .view("<i8")
        .ravel()
        .tolist()
    )


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Return edges between distinct ``fingerprint`` values giving the same components as all pairs within ``radius``.

    Each bucket yields fewer edges than it has members. Buckets with more than about ``bucket_limit`` members are split
    before searching, using another family of covering masks that halves the bits in which members can differ. Bucket
    sizes are estimated from a sample, which affects where a pair collides but never whether it does.
    """
    sample_mod = max(1, bucket_limit // SAMPLES_PER_FULL_BUCKET)
    rows = fingerprints.select(lit(0).cast("bigint").alias("mask"), "fingerprint")
    searchable = []
    for level in count():
        rows = rows.withColumn("more", explode(lit(covering_masks(radius, level))))
        rows = rows.selectExpr(
            "mask | more AS mask",
            "fingerprint & (mask | more) AS bucket",
            "fingerprint",
        )
        sizes = (
            rows.filter(pmod(xxhash64("fingerprint"), lit(sample_mod)) == 0)
            .groupBy("mask", "bucket")
            .count()
        )
        oversized_buckets = checkpoint_without_stats(
            sizes.filter(col("count") * sample_mod > bucket_limit)
        )
        if not oversized_buckets.count():
            return _search_buckets(
                reduce(DataFrame.unionByName, searchable, rows), radius
            )
        flagged = checkpoint_without_stats(
            rows.join(oversized_buckets, ["mask", "bucket"], "left")
        )
        searchable.append(flagged.filter(col("count").isNull()).drop("count"))
        rows = flagged.filter(col("count").isNotNull())


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _search_buckets(df: DataFrame, radius: int) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in _iter_candidate_buckets(batches):
            if edge_batches := [
                edges
                for members in buckets
                for edges in _iter_star_edges(members, radius)
            ]:
                yield pa.record_batch(
                    [np.concatenate(endpoints) for endpoints in zip(*edge_batches)],
                    names=["a", "b"],
                )

    bucket_keys = col("mask"), col("fingerprint").bitwiseAND(col("mask"))
    sorted_df = (
        df.select("mask", "fingerprint")
        .repartition(*bucket_keys)
        .sortWithinPartitions(*bucket_keys[::-1])
    )
    return sorted_df.mapInArrow(search_partition, "a bigint, b bigint")


def _iter_candidate_buckets(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[list[np.ndarray]]:
    """For each sorted batch, yield the fingerprints of completed buckets with more than one member.

    The final bucket is yielded last, regardless of its size.
    """
    rows = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.hstack([rows, [column.to_numpy() for column in batch.columns]])
        keys = rows & rows[0]
        starts = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))
        )
        yield [
            rows[1, starts[i] : starts[i + 1]]
            for i in np.flatnonzero(np.diff(starts) > 1)
        ]
        rows = rows[:, starts[-1] :]
    yield [rows[1]]


def _iter_star_edges(
    members: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search a bucket breadth-first and yield edges from each component's root to its other members."""
    unseen = np.unique(members)
    while len(unseen) > 1:
        root = unseen[0]
        frontier = unseen[:1]
        unseen = unseen[1:]
        while len(frontier) and len(unseen):
            batch_size = 1 + COMPARISON_BATCH_SIZE // len(unseen)
            in_radius = (
                np.bitwise_count((frontier[:batch_size, None] ^ unseen).view(np.uint64))
                <= radius
            ).any(axis=0)
            neighbors = unseen[in_radius]
            unseen = unseen[~in_radius]
            frontier = np.concatenate([frontier[batch_size:], neighbors])
            if len(neighbors):
                yield np.full(len(neighbors), root), neighbors
