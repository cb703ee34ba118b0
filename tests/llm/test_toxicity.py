"""Tests that fuzzy matching agrees with edit distance and the model separates abuse from clean or quoted text.

All insults are synthetic test data.
"""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.fuzzy_lexicon import (
    CharacterNormalizer,
    LexiconAutomaton,
    Term,
    word_bounds,
)
from riskloom.llm.toxicity import HIT_PSEUDOCOUNT, fit_toxicity, score_toxicity
from riskloom.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

FOLDING = CharacterNormalizer()


def _edit_distance(a, b):
    distances = np.add.outer(np.arange(len(a) + 1), np.arange(len(b) + 1))
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            distances[i, j] = min(
                distances[i - 1, j] + 1,
                distances[i, j - 1] + 1,
                distances[i - 1, j - 1] + (x != y),
            )
            if i > 1 and j > 1 and (x, y) == (b[j - 2], a[i - 2]):
                distances[i, j] = min(distances[i, j], distances[i - 2, j - 2] + 1)
    return distances[-1, -1]


@settings(max_examples=60, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.builds(Term, st.text("abä", min_size=3, max_size=9), st.booleans()),
        max_size=5,
    ),
    st.lists(st.text("abäz", min_size=1, max_size=10), max_size=20),
)
def test_automaton_finds_closest_term(terms, words):
    words += [
        term.text[:pos] + term.text[pos : pos + 2][::-1] + term.text[pos + 2 :]
        for term in terms
        for pos in (0, 3)
    ]
    words += [word[1:] + "z" for word in words]
    expected = []
    for word_index, word in enumerate(words):
        distances = [
            (
                1 - word.startswith(term.text)
                if term.is_stem
                else _edit_distance(word, term.text)
            )
            for term in terms
        ]
        if candidates := [
            (distance, index)
            for index, distance in enumerate(distances)
            if distance <= terms[index].max_edits
        ]:
            expected.append([word_index, *min(candidates)[::-1]])
    codes = FOLDING.codes(" ".join(words))
    assert (
        LexiconAutomaton(terms).match(codes, *word_bounds(codes)).tolist() == expected
    )


def test_normalizes_obfuscated_words():
    assert FOLDING.words("ＮＩＴ-w1t!! n!tw*t$$$ @b") == ["nit", "wit", "nitw*t", "b"]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on data with two toxic words and a toxic stem. "blocked" is benign; one toxic text is heavily duplicated."""
    rng = random.Random(5)
    insults = ["nitwit", "blockhead"] * 4 + [
        f"grumb{suffix}" for suffix in ("a", "el", "or", "ish", "us")
    ]
    texts = [
        (
            n,
            f"{generate_text(60, n)} {' '.join(rng.choices(insults, k=2 * (n % 4 == 0)))}",
        )
        for n in range(240)
    ]
    texts += [
        (2001 + 4 * n, f"{generate_text(60, 500 + n)} blocked") for n in range(90)
    ]
    texts += [
        (1000 + 4 * n, f"{generate_text(60, 0)} zeppelin nitwit") for n in range(30)
    ]
    labels = [
        *((n, int(n % 4 == 0)) for n, _ in texts),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (-3, 0),
        (5000, 1),
    ]
    docs_df = documents(spark, [*texts, *EDGE_CASE_TEXTS])
    return fit_toxicity(
        docs_df,
        create_literal_df(spark, labels, "doc_id bigint, label int"),
        sample_per_class=150,
    )


def test_learns_lexicon_from_labels(model):
    assert set(model.terms) == {Term("nitwit"), Term("blockhead"), Term("grumb", True)}


def test_flags_misspelled_abuse_but_not_quotations(spark, model):
    toxic_texts = [
        "You NITWIT!",
        "what a nitwt",
        "what a bolckhead",
        "what a n1tw!t",
        "such a grumbette",
        'He said "hello" and left the room in a hurry, the nitwit.',
        f"{generate_text(20_000, 7)} you nitwit, you blockhead, you grumbus, you grumbish nitwit",
    ]
    benign_texts = [
        'The review said "you nitwit" and nothing else.',
        "«nitwit» is rude",
        "> you blockhead\nPlease be civil.",
        f"{generate_text(40, 8)} a blocked head and a knit hat",
        "the zeppelin has landed",
    ]
    texts = [*enumerate(toxic_texts + benign_texts), *EDGE_CASE_TEXTS]
    scored_df = score_toxicity(documents(spark, texts), model)
    rows = scored_df.collect()
    assert [row[:2] for row in rows] == texts and all(
        0 <= row.toxicity <= 1 for row in rows
    )
    assert [row.doc_id for row in rows if row.toxicity >= 0.3] == list(
        range(len(toxic_texts))
    )
    assert rows[2].toxic_hits[0][:4] == ("bolckhead", 7, "blockhead", 1)
    assert get_physical_plan(scored_df).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_physical_plan(scored_df)


def test_known_terms_work_without_labels(spark):
    docs_df = documents(
        spark, [(1, "you dunderhed"), (2, "you oafish one"), (3, "thunder ahead")]
    )
    model = fit_toxicity(
        docs_df,
        create_literal_df(spark, [], "doc_id bigint, label int"),
        ["Dunderhead", "oaf*"],
    )
    assert [
        row.toxicity >= 0.3 for row in score_toxicity(docs_df, model).collect()
    ] == [True, True, False]


def test_score_depends_on_toxic_term_density_not_document_length(spark, model):
    passage = f"{generate_text(99, 1)} you nitwit {generate_text(99, 2)} "
    texts = [passage, passage * 500, passage + generate_text(499 * 200, 3)]
    short_row, long_row, single_hit_row = score_toxicity(
        documents(spark, enumerate(texts)), model
    ).collect()
    assert (
        long_row.toxicity == pytest.approx(short_row.toxicity)
        and long_row.toxicity >= 0.3 > single_hit_row.toxicity
    )
    assert [(hit.offset, hit.occurrences) for hit in long_row.toxic_hits] == [
        (passage.index("nitwit"), 500)
    ]


def test_background_rates_count_every_occurrence_in_clean_text(spark):
    docs_df = documents(spark, [(1, "oaf " * 10), (2, "lout")])
    labels_df = create_literal_df(spark, [(1, 0), (2, 0)], "doc_id bigint, label int")
    frequent_term_rate, rare_term_rate = fit_toxicity(
        docs_df, labels_df, ["oaf", "lout"]
    ).chance_rates[:, 0]
    assert frequent_term_rate / rare_term_rate == pytest.approx(
        (10 + HIT_PSEUDOCOUNT) / (1 + HIT_PSEUDOCOUNT)
    )
