"""Tests for the quality model's gradient and its ability to separate prose from synthetic low-quality text."""

import numpy as np
import pytest

from riskloom.llm import quality
from riskloom.llm.fitting import sample_per_label
from riskloom.llm.quality import QualityModel, fit_quality, score_quality
from riskloom.sources.tables import create_literal_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
)

_TEXT_CORRUPTIONS = (
    lambda words: "!! ".join(words).upper(),
    " | ".join,
    lambda words: " ".join(word for word in words[::15] for _ in range(15)),
)


def _make_text(doc_id):
    words = generate_text(40 + doc_id * 7 % 200, doc_id).split()
    return " ".join(words) if doc_id % 4 else _TEXT_CORRUPTIONS[doc_id // 4 % 3](words)


def _make_labels_df(spark, rows):
    return create_literal_df(spark, rows, "doc_id bigint, label int")


def test_log_loss_gradient_matches_finite_difference(monkeypatch):
    monkeypatch.setattr(quality, "CELLS_AT_ONCE", 3)
    rng = np.random.default_rng(0)
    params = [rng.normal(0, 0.3, shape) for shape in ((4, 258, 5), (2, 5), 1)]
    text = rng.bytes(500) + b"ab " * 20
    gradient = [np.zeros_like(param) for param in params]
    QualityModel(*params).add_gradient(text, 1, QualityModel(*gradient))
    direction = [rng.normal(size=param.shape) * 1e-6 for param in params]
    prob_minus, prob_plus = (
        QualityModel(*map(op, params, direction)).probability(text)
        for op in (np.subtract, np.add)
    )
    assert np.log(prob_minus / prob_plus) / 2 == pytest.approx(
        sum(map(np.vdot, gradient, direction)), rel=1e-3
    )


def test_detects_byte_pattern_across_chunk_boundaries():
    filters = np.zeros((2, 258, 1))
    filters[0, ord("<")], filters[1], filters[1, ord(">")] = 1, -1, 0
    model = QualityModel(filters, np.array([[20.0], [0]]), np.array([-10.0]))
    filler = generate_text(1500, 1).encode()
    assert model.probability(filler) < 0.01
    for offset in (0, 63, 127, 4095, len(filler)):
        assert model.probability(filler[:offset] + b"<>" + filler[offset:]) > 0.99


def test_rejects_held_out_low_quality_text(spark):
    texts = [*((doc_id, _make_text(doc_id)) for doc_id in range(300)), *EDGE_CASE_TEXTS]
    docs_df = documents(spark, texts)
    labels_df = _make_labels_df(
        spark,
        [
            *((doc_id, min(doc_id % 4, 1)) for doc_id in range(200)),
            (2**62, 1),
            (-3, None),
        ],
    )
    scored_df = score_quality(
        docs_df, fit_quality(docs_df, labels_df, sample_bytes=200_000)
    )
    rows = scored_df.collect()
    assert [row[:2] for row in rows] == texts and all(
        0 <= row.quality <= 1 for row in rows
    )
    assert (
        np.mean([(row.quality >= 0.7) == bool(row.doc_id % 4) for row in rows[200:300]])
        >= 0.97
    )
    assert len({row.quality for row in rows if not row.text}) == 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_stratified_sample_is_capped_and_weighted(spark):
    docs_df = documents(spark, [(i % 50, f"text {i}") for i in range(100)])
    sample_df = sample_per_label(
        docs_df,
        _make_labels_df(spark, [(doc_id, int(doc_id < 5)) for doc_id in range(60)]),
        9,
    )
    assert sorted(sample_df.groupBy("label", "weight").count().collect()) == [
        (0, 5, 9),
        (1, 1, 5),
    ]
