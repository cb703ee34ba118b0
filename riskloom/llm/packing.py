"""Pack tokenised documents into fixed-size windows using Karmarkar-Karp multiway differencing.

Each piece starts as a partial partition, with that piece in one window and all other windows empty. The two partitions
with the largest imbalance are merged repeatedly, pairing the fullest window of one with the emptiest of the other so
that their imbalances cancel. The result is a single partition of balanced windows. If any window exceeds the capacity,
packing is retried with more windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskloom.llm.batches import batch_by_size, map_rows
from riskloom.llm.frames import utf8_bytes
from riskloom.llm.tokenizing import ID_TYPE, broadcast_encoder

TEXT_BATCH_BYTES = 128 * 1024
SEQUENCE_BITS = 33
FILLERS_PER_WINDOW = 16


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_ids: bytes

    @property
    def doc_tokens(self) -> int:
        return len(self.doc_ids) // ID_TYPE.itemsize

    @property
    def token_ids(self) -> bytes:
        return self.doc_ids[
            self.start
            * ID_TYPE.itemsize : (self.start + self.length)
            * ID_TYPE.itemsize
        ]

    def cut(self, most: int) -> list[_Piece]:
        end = self.start + self.length
        return [
            _Piece(self.doc_id, pos, min(most, end - pos), self.doc_ids)
            for pos in range(self.start, end, most)
        ]


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    eos_id: int = 1,
    max_padding: float = 0.01,
    pool_windows: int = 1024,
) -> DataFrame:
    """Tokenise ``text`` with a ``tokenizers`` JSON definition, append ``eos_id``, and pack the tokens into sequences.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` within the document's ``doc_tokens`` tokens,
    ``token_ids`` as little-endian 32-bit integers, ``sequence_id``, and the ``offset`` within that sequence. A sequence
    holds at most ``capacity`` tokens. Documents are split every ``capacity`` tokens, and further only as needed to
    reduce padding to about ``max_padding``. With ``max_padding=1.0``, documents that fit in a sequence are never split.

    No shuffle is required: each task packs consecutive pieces in pools of about ``pool_windows`` windows, so input
    order is preserved across pools. Sequence ids are unique and increase within a partition, but have gaps between
    partitions. Rows with a null or duplicate ``doc_id`` are also packed, and null text is treated as empty.
    """
    if capacity < 1 or pool_windows < 1:
        raise ValueError("The capacity and the pool must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)
    eos_bytes = eos_id.to_bytes(ID_TYPE.itemsize, "little")

    def iter_pieces(rows: Iterator[tuple]) -> Iterator[_Piece]:
        for batch in batch_by_size(
            rows, lambda row: 64 + len(row[1]), TEXT_BATCH_BYTES
        ):
            for (doc_id, _), ids in zip(
                batch, encoder().encode([text for _, text in batch])
            ):
                yield from _Piece(
                    doc_id, 0, len(ids) // ID_TYPE.itemsize + 1, ids + eos_bytes
                ).cut(capacity)

    def pack_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        sequence_ids = count(TaskContext.get().partitionId() << SEQUENCE_BITS)
        min_size = capacity // FILLERS_PER_WINDOW
        for pool in batch_by_size(
            iter_pieces(rows),
            lambda p: max(p.length, min_size),
            pool_windows * capacity,
        ):
            for window, sequence_id in zip(
                _pack_pool(pool, capacity, max_padding), sequence_ids
            ):
                offset = 0
                for piece in window:
                    yield *piece[
                        :3
                    ], piece.token_ids, piece.doc_tokens, sequence_id, offset
                    offset += piece.length

    schema = (
        "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint,"
        " offset bigint"
    )
    return map_rows(
        docs.select(col("doc_id").cast("bigint"), utf8_bytes("text")),
        pack_partition,
        schema,
    )


def partition_by_differencing(
    sizes: Sequence[int], num_windows: int
) -> list[tuple[int, list[int]]]:
    """Partition items into at most ``num_windows`` balanced windows and return each one's total and item indices."""
    # A partial partition is (-imbalance, tie-breaker, maximum window total, heap of non-empty windows).
    partials = [
        (-size, item, size, [(size, [item])]) for item, size in enumerate(sizes)
    ]
    heapq.heapify(partials)
    while len(partials) > 1:
        (_, order, max_total, larger), (_, _, other_max, smaller) = heapq.heappop(
            partials
        ), heapq.heappop(partials)
        if len(larger) < len(smaller):
            larger, smaller = smaller, larger
        smaller.sort(reverse=True)
        for i in range(num_windows - len(larger), len(smaller)):
            total, items = heapq.heappop(larger)
            items += smaller[i][1]
            smaller[i] = total + smaller[i][0], items
        for window in smaller:
            heapq.heappush(larger, window)
        max_total = max(max_total, other_max, max(smaller)[0])
        min_total = larger[0][0] if len(larger) == num_windows else 0
        heapq.heappush(partials, (min_total - max_total, order, max_total, larger))
    return partials[0][3] if partials else []


def fill_windows(
    sizes: Sequence[int], capacity: int, most: int
) -> list[list[int]] | None:
    """Return the item indices per window, or None if packing into ``most`` windows fails.

    No size may exceed ``capacity``. The window count starts at the lower bound given by the total size and increases
    in doubling steps until no window is over capacity.
    """

    def try_pack(num_windows: int) -> list[list[int]] | None:
        partition = partition_by_differencing(sizes, num_windows)
        fits = all(total <= capacity for total, _ in partition)
        return sorted(sorted(items) for _, items in partition) if fits else None

    fallback, num_windows, step = try_pack(most), -(-sum(sizes) // capacity), 1
    while fallback and num_windows < most:
        if packed := try_pack(num_windows):
            return packed
        num_windows, step = num_windows + step, 2 * step
    return fallback


def _pack_pool(
    pool: list[_Piece], capacity: int, max_padding: float
) -> list[list[_Piece]]:
    """Pack pieces into windows, doubling the number split into small fillers until padding is low enough.

    Trailing pieces of already split documents are split first, followed by the longest documents.
    """
    full = [[piece] for piece in pool if piece.length == capacity]
    partial = [piece for piece in pool if piece.length < capacity]
    tokens = sum(piece.length for piece in pool)
    budget = (
        len(pool)
        if max_padding >= 1
        else max(int(tokens / (1 - max_padding) / capacity), -(-tokens // capacity))
    )
    split_order = sorted(
        range(len(partial)), key=lambda i: (partial[i].start == 0, -partial[i].length)
    )
    filler_size = -(-capacity // FILLERS_PER_WINDOW)
    num_to_split = 0
    while True:
        to_split = set(split_order[:num_to_split])
        items = [
            part
            for i, p in enumerate(partial)
            for part in (p.cut(filler_size) if i in to_split else [p])
        ]
        max_windows = budget - len(full) if num_to_split < len(partial) else len(items)
        if (
            windows := fill_windows(
                [item.length for item in items], capacity, max_windows
            )
        ) is not None:
            return full + [
                _merge_adjacent_pieces([items[i] for i in window]) for window in windows
            ]
        num_to_split = 2 * num_to_split or 1 + len(partial) // 128


def _merge_adjacent_pieces(window: list[_Piece]) -> list[_Piece]:
    """Merge adjacent pieces that are contiguous in the same document."""
    merged = window[:1]
    for piece in window[1:]:
        last = merged[-1]
        if piece.doc_ids is last.doc_ids and piece.start == last.start + last.length:
            merged[-1] = last._replace(length=last.length + piece.length)
        else:
            merged.append(piece)
    return merged
