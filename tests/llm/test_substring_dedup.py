"""Tests that seed-and-extend deduplication removes the same words as a brute-force comparison of all windows."""

import random
from collections import Counter

import pytest

from riskloom.llm import substring_dedup
from riskloom.llm.substring_dedup import remove_duplicate_spans
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    documents,
    brute_force_substring_dedup,
    get_physical_plan,
    generate_text,
    split_words,
)


def _assert_matches_brute_force(rows, texts, window):
    assert Counter(
        (row.doc_id, tuple(split_words(row.text))) for row in rows
    ) == Counter(brute_force_substring_dedup(texts, window))
    for row in rows:
        assert (
            row.n_words - len(split_words(row.text))
            == row.n_removed
            == sum(end - start for start, end in row.removed_spans)
        )


@pytest.mark.parametrize(
    ("window", "anchor", "letters"), [(9, 2, "ab"), (4, 4, "abcde")]
)
def test_matches_brute_force_on_small_vocabulary(
    spark, monkeypatch, window, anchor, letters
):
    monkeypatch.setattr(substring_dedup, "EXCERPT_WORDS", 8)
    monkeypatch.setattr(substring_dedup, "SEEDS_AT_ONCE", 3)
    rng = random.Random(window)
    texts = [
        (rng.randrange(40), " ".join(rng.choices(letters, k=rng.randrange(45))))
        for _ in range(50)
    ]
    _assert_matches_brute_force(
        remove_duplicate_spans(documents(spark, texts), window, anchor).collect(),
        texts,
        window,
    )


def test_removes_duplicate_passages_and_shuffles_text_once(spark):
    passage = generate_text(120, 10).split()
    other_passage = generate_text(50, 11).split()
    edited_passage = [*passage[:40], "x", *passage[41:80], "y", *passage[81:]]
    texts = [
        (1, " ".join(passage)),
        (2, "  head\tline\n" + "\n".join(passage[10:60]) + " tail  end\n"),
        (3, " ".join(passage[10:59])),
        # These two share every anchor with the first document, but no full window.
        (4, " ".join(edited_passage)),
        (5, " ".join(edited_passage)),
        (6, " ".join(other_passage + other_passage)),
        (7, " ".join(passage).upper()),
        *(
            (100 + i, f"{generate_text(9, i)} {' '.join(passage[:70])}")
            for i in range(40)
        ),
        *EDGE_CASE_TEXTS,
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = remove_duplicate_spans(documents(session, texts))
    rows = result_df.collect()
    _assert_matches_brute_force(rows, texts, 50)

    by_id = {row.doc_id: row for row in rows}
    assert (by_id[2].text, by_id[2].removed_spans) == (
        "  head\tline\ntail  end\n",
        [(2, 52)],
    )
    assert [by_id[doc_id].n_removed for doc_id in (1, 3, 4, 5, 6, 7)] == [
        0,
        0,
        0,
        120,
        0,
        0,
    ]
    assert (by_id[-3].text, by_id[-1].text) == (None, " \t\r\n\x0b\x0c")
    assert all(
        by_id[2][name] == name for name in CONFLICTING_COLUMN_NAMES if name != "n_words"
    )
    assert get_physical_plan(result_df).count("ReusedExchange [doc_id") >= 2
