"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<u4")

# The direct-mapped word cache has 2 ** TABLE_BITS slots (64 MB for 16-bit ids). A collision evicts the existing entry.
TABLE_BITS = 21
SLOT_BYTES = 15
SLOT_IDS = 7

WORDS_AT_ONCE = 256

_PROBE = " Two  words,\tit's\n\n4 2 ́a\r\n- -\x0b\x0cΟΔΟΣ end. ".encode()
_DIVIDER = b" ^ "


def read_tokenizer(name: str, directory: str | None = None) -> str:
    """Read the tokenizer JSON from a local ``directory`` (default ``$TOKENIZER_DIR``). Executors do not need a copy."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name).read_text(
        encoding="utf-8"
    )


def broadcast_encoder(spark: SparkSession, definition: str) -> Callable[[], Encoder]:
    """Broadcast the tokenizer definition and return a function that gets or creates the worker's ``Encoder``.

    Workers reuse broadcast values across tasks, so the encoder's word cache is reused too.
    """
    broadcast_state = spark.sparkContext.broadcast({"definition": definition})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


class Encoder:
    """Encodes UTF-8 texts to little-endian 32-bit ids, without special tokens.

    If the tokenizer discards whitespace, encoding a text is equivalent to encoding its words in order. Most words
    repeat, so token ids are cached per word for such tokenizers.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._keys = np.zeros((2**TABLE_BITS, 2), np.uint64)
        id_type = np.min_scalar_type(max(self._tokenizer.get_vocab().values()))
        self._ids_and_count = np.zeros((2**TABLE_BITS, SLOT_IDS + 1), id_type)
        self._divider = self._encode(_DIVIDER)
        self._by_word = np.array_equal(
            self._encode(_PROBE),
            np.concatenate(list(map(self._encode, _PROBE.split()))),
        )

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token ids of each text, packed as bytes."""
        if not self._by_word:
            return [self._encode(text).tobytes() for text in texts]
        joined = b" ".join([*texts, b" " * SLOT_BYTES])
        data = np.frombuffer(joined, np.uint8)
        in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
        starts, ends = (
            np.flatnonzero(np.diff(in_word, prepend=False)).reshape(-1, 2).T.copy()
        )
        id_buffer, offsets, counts = self._look_up(joined, starts, ends)
        out_offsets = np.append(0, np.cumsum(counts))
        ids = id_buffer[
            np.repeat(offsets - out_offsets[:-1], counts) + np.arange(out_offsets[-1])
        ].astype(ID_TYPE)
        bounds = out_offsets[
            np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in texts)]))
        ]
        return [ids[begin:end].tobytes() for begin, end in pairwise(bounds)]

    def _look_up(
        self, text: bytes, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a token id buffer and each word's offset and token count in it, encoding any cache misses."""
        keys, slots = _keys_and_slots(text, starts, ends)
        cached_keys = self._keys.take(slots, axis=0)
        cached_values = self._ids_and_count.take(slots, axis=0)
        offsets = np.arange(0, cached_values.size, SLOT_IDS + 1)
        counts = cached_values[:, SLOT_IDS].astype(np.intp)
        misses = np.flatnonzero(
            (cached_keys[:, 0] != keys[:, 0]) | (cached_keys[:, 1] != keys[:, 1])
        )
        if not len(misses):
            return cached_values.ravel(), offsets, counts
        uncached_words: dict[bytes, int] = {}
        word_indices = [
            uncached_words.setdefault(text[start:end], len(uncached_words))
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        ids, sizes = map(
            np.concatenate,
            zip(*map(self._encode_words, batched(uncached_words, WORDS_AT_ONCE))),
        )
        offsets[misses], counts[misses] = np.array(
            [cached_values.size + np.cumsum(sizes) - sizes, sizes]
        )[:, word_indices]
        id_buffer = np.concatenate(
            [cached_values.ravel(), ids.astype(cached_values.dtype)]
        )

        to_cache = misses[
            (ends[misses] - starts[misses] <= SLOT_BYTES) & (counts[misses] <= SLOT_IDS)
        ]
        to_cache = to_cache[np.unique(slots[to_cache], return_index=True)[1]]
        entry_ids = id_buffer.take(
            offsets[to_cache, None] + np.arange(SLOT_IDS), mode="clip"
        )
        self._keys[slots[to_cache]], self._ids_and_count[slots[to_cache]] = keys[
            to_cache
        ], np.column_stack([entry_ids, counts[to_cache]])
        return id_buffer, offsets, counts

    def _encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each word.

        Uses a single tokenizer call with a delimiter after each word, unless the delimiter's id also occurs elsewhere.
        """
        if len(self._divider) == 1:
            ids = self._encode(_DIVIDER.join(words) + _DIVIDER)
            if len(ends := np.flatnonzero(ids == self._divider)) == len(words):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        ids_per_word = list(map(self._encode, words))
        return np.concatenate(ids_per_word), np.array(list(map(len, ids_per_word)))

    def _encode(self, text: bytes) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode(errors="replace")], add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE)


def _keys_and_slots(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's cache key (its bytes and length) and slot. Oversized words never match a stored key."""
    sizes = np.minimum(ends - starts, SLOT_BYTES + 1)
    uint64_view = np.ndarray(len(text) - 7, "<u8", text, strides=1)
    masks = np.array([256**size - 1 for size in range(9)], np.uint64)
    low = uint64_view[starts] & masks.take(sizes, mode="clip")
    high = (
        uint64_view[starts + 8] & masks[:8].take(sizes - 8, mode="clip")
        | sizes.astype(np.uint64) << 56
    )
    hashes = low * 0x9E3779B97F4A7C15 + high
    return np.column_stack([low, high]), (
        (hashes ^ hashes >> 32) * 0xC2B2AE3D27D4EB4F >> 64 - TABLE_BITS
    ).astype(np.intp)
