"""Substring deduplication: remove passages that occur in an earlier document, using seed-and-extend matching.

1. *Anchors.* Winnowing selects the n-gram of ``anchor_words`` words with the smallest hash in each window. The
   selection depends only on the window's words, so identical windows share an anchor at the same offset.
2. *Seeds.* Each occurrence of an anchor is joined to that anchor's first occurrence in the corpus, so the number
   of seeds grows linearly, not quadratically, with the number of documents that share a passage.
3. *Extension.* Each seed is extended word by word in both directions, as far as a window containing the anchor reaches.
   Matches at least one window long are kept, and overlapping matches are merged into maximal duplicate spans.
4. *Unresolved windows.* A window that differs from its anchor's first occurrence may still match a later one, which
   then also differs from the first. Only these windows are compared with each other, using a 128-bit digest.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    crc32,
    expr,
    flatten,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.batches import map_rows, slices
from riskloom.llm.frames import (
    skew_join,
    quoted_col,
    get_shuffle_partitions,
    checkpoint_without_stats,
    utf8_bytes,
)

EXCERPT_WORDS = 256
SEEDS_AT_ONCE = 8192
WINDOWS_AT_ONCE = 65_536

# Rows that share a doc_id are distinguished by variant, a checksum of their text.
_DOCUMENT = ["doc_id", "variant"]
_EXCERPT = ["source_id", "source_variant", "block"]
_CUT = "text binary, n_words bigint, n_removed bigint, removed_spans array<struct<begin: int, end: int>>"
_ADDED = ("n_words", "n_removed", "removed_spans")


def remove_duplicate_spans(
    docs: DataFrame, window_words: int = 50, anchor_words: int = 20
) -> DataFrame:
    """Remove each word covered by ``window_words`` consecutive words that also occur under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the original
    input. Returns every input row with duplicates removed from ``text``, plus ``n_words``, ``n_removed`` and
    ``removed_spans`` (maximal duplicate spans as half-open word ranges). Retained text keeps its original whitespace.

    Null text has no words and stays null. A row with a null ``doc_id`` cannot be ordered, so it is left unchanged and
    does not affect other rows. Rows that share a ``doc_id`` are all returned and not deduplicated against each other.
    """
    if window_words < 1 or anchor_words < 1:
        raise ValueError("A window and an anchor need at least one word")
    winnower = _Winnower(window_words, min(anchor_words, window_words))
    input_cols = [name for name in docs.columns if name.lower() not in _ADDED]
    aliases = {
        name: f"other_{i}"
        for i, name in enumerate(input_cols)
        if name.lower() not in ("doc_id", "text")
    }
    rows = docs.select(
        (
            "doc_id"
            if ("doc_id", "bigint") in docs.dtypes
            else col("doc_id").cast("bigint").alias("doc_id")
        ),
        crc32(utf8_bytes("text")).alias("variant"),
        col("text").cast("string").cast("binary").alias("text"),
        *(quoted_col(name).alias(alias) for name, alias in aliases.items()),
    )
    # All three joins use the same columns of ``texts``, so Spark shuffles the corpus once and reuses the exchange. Even
    # a redundant cast of the id would make the plan below the union differ from the other two.
    texts = rows.where(col("doc_id").isNotNull())
    seeds = checkpoint_without_stats(_find_seeds(texts, winnower))
    spans = _find_duplicate_spans(_extend_seeds(texts, seeds, winnower))
    null_id_rows = rows.where(col("doc_id").isNull())
    docs_with_spans = texts.join(spans, _DOCUMENT, "left").unionByName(
        null_id_rows, allowMissingColumns=True
    )
    deduped = _remove_spans(
        docs_with_spans.select("text", "spans", "doc_id", *aliases.values())
    )
    deduped = deduped.withColumn("text", col("text").cast("string"))
    return deduped.select(
        *(col(aliases.get(name, name)).alias(name) for name in input_cols), *_ADDED
    )


@dataclass(frozen=True)
class _Winnower:
    window: int
    anchor: int

    @property
    def reach(self) -> int:
        """Maximum number of words a window can extend on either side of its anchor."""
        return self.window - self.anchor

    def pick(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram hash at each position and the anchor position of each window."""
        weights = np.cumprod(np.full(self.anchor, 0x9E3779B97F4A7C15, np.uint64))
        ngram_hashes = sliding_window_view(hashes, self.anchor) @ weights
        windows = sliding_window_view(ngram_hashes, self.reach + 1)
        offsets = [
            windows[i : i + WINDOWS_AT_ONCE].argmin(axis=1)
            for i in range(0, len(windows), WINDOWS_AT_ONCE)
        ]
        return ngram_hashes, np.concatenate(offsets) + np.arange(len(windows))

    def extend(
        self, doc_hashes: np.ndarray, source_hashes: np.ndarray, seeds: np.ndarray
    ) -> np.ndarray:
        """Extend (document position, source position) seeds both ways; return document spans at least a window long."""
        offsets = np.arange(-self.reach, self.window)
        doc_pos = seeds[:, :1] + offsets
        source_pos = seeds[:, 1:] + offsets
        in_bounds = (
            (doc_pos >= 0)
            & (doc_pos < len(doc_hashes))
            & (source_pos >= 0)
            & (source_pos < len(source_hashes))
        )
        equal = in_bounds & (
            doc_hashes.take(doc_pos, mode="clip")
            == source_hashes.take(source_pos, mode="clip")
        )
        left = np.logical_and.accumulate(equal[:, : self.reach][:, ::-1], axis=1).sum(
            axis=1
        )
        right = np.logical_and.accumulate(equal[:, self.reach :], axis=1).sum(axis=1)
        return np.column_stack([seeds[:, 0] - left, seeds[:, 0] + right])[
            left + right >= self.window
        ]


def _hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _find_anchors(texts: DataFrame, winnower: _Winnower) -> DataFrame:
    def extract_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            results = []
            for row, text in enumerate(batch["text"].to_pylist()):
                if len(words := (text or b"").split()) >= winnower.window:
                    ngram_hashes, anchor_positions = winnower.pick(_hash_words(words))
                    positions = anchor_positions[
                        np.append(True, anchor_positions[1:] != anchor_positions[:-1])
                    ]
                    results.append(
                        (
                            np.full(len(positions), row),
                            ngram_hashes[positions].view(np.int64),
                            positions.astype(np.int32),
                        )
                    )
            if results:
                row_indices, anchors, positions = (
                    pa.array(np.concatenate(column)) for column in zip(*results)
                )
                yield batch.select(_DOCUMENT).take(row_indices).append_column(
                    "anchor", anchors
                ).append_column("at", positions)

    return texts.select(*_DOCUMENT, "text").mapInArrow(
        extract_anchors, "doc_id bigint, variant bigint, anchor bigint, at int"
    )


def _find_seeds(texts: DataFrame, winnower: _Winnower) -> DataFrame:
    """Collect (anchor position, first occurrence position) pairs for each document and source block."""
    anchors = _find_anchors(texts, winnower)
    occurrence = struct(*_DOCUMENT, "at")
    first_occurrences = anchors.groupBy("anchor").agg(
        F.min(occurrence).alias("first"), F.max("doc_id").alias("last_id")
    )
    shared_anchors = first_occurrences.where("first.doc_id < last_id").drop("last_id")
    return (
        skew_join(anchors, shared_anchors, ["anchor"])
        .where(occurrence != col("first"))
        .groupBy(
            *_DOCUMENT,
            col("first.doc_id").alias("source_id"),
            col("first.variant").alias("source_variant"),
            expr(f"first.at div {EXCERPT_WORDS}").alias("block"),
        )
        .agg(flatten(collect_set(array("at", "first.at"))).alias("seeds"))
    )


def _excerpt_start(block: int, winnower: _Winnower) -> int:
    return max(0, block * EXCERPT_WORDS - winnower.reach)


def _extract_excerpts(
    texts: DataFrame, seeds: DataFrame, winnower: _Winnower
) -> DataFrame:
    """Extract the word blocks that seeds reference, to avoid shuffling a full source to every matching document."""

    def extract_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, variant, text, *_, blocks in rows:
            words = text.split()
            for block in blocks:
                excerpt = words[
                    _excerpt_start(block, winnower) : (block + 1) * EXCERPT_WORDS
                    + winnower.window
                ]
                yield doc_id, variant, block, b" ".join(excerpt)

    source_blocks = (
        seeds.groupBy("source_id", "source_variant")
        .agg(collect_set("block"))
        .toDF(*_DOCUMENT, "blocks")
    )
    schema = "source_id bigint, source_variant bigint, block bigint, excerpt binary"
    return map_rows(texts.join(source_blocks, _DOCUMENT), extract_blocks, schema)


def _extend_seeds(texts: DataFrame, seeds: DataFrame, winnower: _Winnower) -> DataFrame:
    """Return flat (begin, end) span lists: confirmed duplicates with a null digest, unresolved windows with theirs."""

    def extend_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, variant, text, *_, sources in rows:
            words = text.split()
            hashes = _hash_words(words)
            has_seed = np.zeros(len(words), bool)
            matches = [np.empty((0, 2), np.int64)]
            for source in sources:
                pairs = np.reshape(source["seeds"], (-1, 2)) - (
                    0,
                    _excerpt_start(source["block"], winnower),
                )
                has_seed[pairs[:, 0]] = True
                if source["source_id"] < doc_id:
                    source_hashes = _hash_words(source["excerpt"].split())
                    for i in range(0, len(pairs), SEEDS_AT_ONCE):
                        matches.append(
                            winnower.extend(
                                hashes, source_hashes, pairs[i : i + SEEDS_AT_ONCE]
                            )
                        )
            spans = np.concatenate(matches)
            if len(spans):
                yield doc_id, variant, None, _merge_spans(spans).ravel().tolist()
            anchor_positions = winnower.pick(hashes)[1]
            is_confirmed = _coverage_mask(
                spans - (0, winnower.window - 1), len(anchor_positions)
            )
            unresolved = defaultdict(list)
            for start in np.flatnonzero(
                has_seed[anchor_positions] & ~is_confirmed
            ).tolist():
                end = start + winnower.window
                unresolved[xxhash.xxh3_128_digest(b" ".join(words[start:end]))] += (
                    start,
                    end,
                )
            for digest, bounds in unresolved.items():
                yield doc_id, variant, digest, bounds

    sources = (
        seeds.join(_extract_excerpts(texts, seeds, winnower), _EXCERPT)
        .groupBy(*_DOCUMENT)
        .agg(
            collect_set(struct("source_id", "block", "seeds", "excerpt")).alias(
                "sources"
            )
        )
    )
    schema = "doc_id bigint, variant bigint, digest binary, spans array<int>"
    return map_rows(texts.join(sources, _DOCUMENT), extend_partition, schema)


def _find_duplicate_spans(matches: DataFrame) -> DataFrame:
    """Collect each document's confirmed spans and the unresolved windows that also occur under a smaller ``doc_id``.

    Documents that share a window are first compared within salted buckets, then only each bucket's earliest is compared
    globally. Confirmed duplicates are partitioned by their own ``doc_id``, so a hot window does not cause skew.
    """
    matches = matches.withColumn("repeated", col("digest").isNull())
    for num_buckets in (get_shuffle_partitions(matches), 1):
        salt = when(col("repeated"), col("doc_id")).otherwise(
            pmod(xxhash64("doc_id"), lit(num_buckets))
        )
        min_doc_id = F.min("doc_id").over(Window.partitionBy("digest", salt))
        matches = matches.withColumn(
            "repeated", col("repeated") | (min_doc_id < col("doc_id"))
        )
    return (
        matches.where("repeated")
        .groupBy(*_DOCUMENT)
        .agg(flatten(collect_list("spans")).alias("spans"))
    )


def _remove_spans(docs_with_spans: DataFrame) -> DataFrame:
    """Remove the spans (second column) from the text (first column), passing the other columns through."""
    result_fields = StructType.fromDDL(_CUT)
    schema = StructType([*result_fields, *docs_with_spans.schema[2:]])
    types = to_arrow_schema(result_fields).types

    def remove_from_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, batches)):
            results = zip(
                *map(
                    _remove_spans_from_text,
                    batch["text"].to_pylist(),
                    batch["spans"].to_pylist(),
                )
            )
            yield pa.record_batch(
                [*map(pa.array, results, types), *batch.columns[2:]], names=schema.names
            )

    return docs_with_spans.mapInArrow(remove_from_batches, schema)


def _remove_spans_from_text(
    text: bytes | None, bounds: list[int] | None
) -> tuple[bytes | None, int, int, list[tuple[int, int]]]:
    if not bounds:
        return text, len((text or b"").split()), 0, []
    spans = _merge_spans(np.reshape(bounds, (-1, 2)))
    words = re.findall(rb"\S+\s*", text)
    retained_spans = (
        np.concatenate([[0], spans.ravel(), [len(words)]]).reshape(-1, 2).tolist()
    )
    indent = text[: len(text) - len(text.lstrip())]
    deduped = indent + b"".join(
        b"".join(words[begin:end]) for begin, end in retained_spans
    )
    deduped = deduped.rstrip() if spans[-1, 1] == len(words) else deduped
    return (
        deduped,
        len(words),
        int(np.diff(spans).sum()),
        list(map(tuple, spans.tolist())),
    )


def _merge_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping or adjacent half-open spans."""
    spans = spans[np.argsort(spans[:, 0])]
    ends = np.maximum.accumulate(spans[:, 1])
    has_gap = spans[1:, 0] > ends[:-1]
    return np.column_stack(
        [spans[np.append(True, has_gap), 0], ends[np.append(has_gap, True)]]
    )


def _coverage_mask(spans: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by any of the half-open spans."""
    start_counts, end_counts = (
        np.bincount(endpoints, minlength=length + 1) for endpoints in spans.T
    )
    return np.cumsum(start_counts - end_counts)[:length] > 0
