"""Tests that the differencing method balances context windows and packing preserves each document's token ids."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import tokenizing
from riskloom.llm.packing import partition_by_differencing, fill_windows, pack_documents
from riskloom.llm.tokenizing import Encoder, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)


def _encode_token_ids(tokenizer_json, texts):
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def test_differencing_matches_known_results():
    assert sorted(
        total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 2)
    ) == [14, 16]
    assert sorted(
        total for total, _ in partition_by_differencing([8, 7, 6, 5, 4], 3)
    ) == [8, 11, 11]
    assert (
        fill_windows([8, 7, 6, 5, 4], 15, most=2) is None
        and len(fill_windows([8, 7, 6, 5, 4], 15, most=5)) == 3
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=40), st.integers(1, 8))
def test_assigns_each_item_once_with_imbalance_bounded_by_largest_item(
    sizes, num_windows
):
    partition = partition_by_differencing(sizes, num_windows)
    totals = [
        total
        for total, items in partition
        if total == sum(sizes[item] for item in items)
    ]
    assert sorted(item for _, items in partition for item in items) == list(
        range(len(sizes))
    )
    assert len(totals) == min(num_windows, len(sizes)) and max(totals) - min(
        totals
    ) <= max(sizes)
    assert all(
        sum(sizes[item] for item in items) <= 40
        for items in fill_windows(sizes, 40, len(sizes))
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_does_not_change_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "TABLE_BITS", 8)
    texts = [text or "" for _, text in EDGE_CASE_TEXTS] + [
        "e ́ á we 'll 12,5% a^ ^ ^^ <|endoftext|>x",
        "x" * 5_000,
    ]
    texts += [
        "x" * 14,
        "x" * 15,
        "x" * 16,
        "x" * 15 + "y",
        "x",
        "x\x00",
        "1234567 12345678",
    ] * 2
    encoder = Encoder(read_tokenizer(name))
    actual = [
        np.frombuffer(encoder.encode([text.encode()])[0], "<u4").tolist()
        for text in texts
    ]
    assert actual == _encode_token_ids(read_tokenizer(name), texts)


@pytest.mark.parametrize("max_padding", [0.01, 1.0])
def test_segments_cover_documents_and_sequences_without_gaps_or_overlap(
    spark, max_padding
):
    tokenizer = read_tokenizer("word_bpe_49k.json")
    texts = [
        *((doc_id, generate_text(60 + doc_id % 20, doc_id)) for doc_id in range(300)),
        *EDGE_CASE_TEXTS,
    ]
    packed_df = pack_documents(
        documents(spark, texts),
        tokenizer,
        256,
        max_padding=max_padding,
        pool_windows=200,
    )
    rows = packed_df.collect()
    sequence_lengths = defaultdict(int)
    tokens = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[
            row.sequence_id
        ] and 0 < 4 * row.length == len(row.token_ids)
        sequence_lengths[row.sequence_id] += row.length
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        tokens.update(
            (row.doc_id, row.doc_tokens, *token) for token in enumerate(ids, row.start)
        )
    encoded_docs = zip(texts, _encode_token_ids(tokenizer, [text for _, text in texts]))
    assert tokens == Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in encoded_docs
        for token in enumerate([*ids, 1])
    )
    assert max(
        sequence_lengths.values()
    ) == 256 and "Exchange" not in get_physical_plan(packed_df)
    if max_padding < 1:
        assert sum(sequence_lengths.values()) >= 0.985 * 256 * len(sequence_lengths)
    else:
        assert all(row.start % 256 == 0 for row in rows)
