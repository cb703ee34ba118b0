"""Tests that every prefix of a source mixture stays within one block of the target weights."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, length

from riskloom.llm import mixing
from riskloom.llm.mixing import (
    balanced_weights,
    mix_sources,
    schedule_pfair_period,
    to_integer_shares,
)
from riskloom.sources.tables import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, documents


def _assert_proportional_order(schedule, weights):
    for source, weight in weights.items():
        expected_counts = (
            np.arange(1, len(schedule) + 1) * weight / sum(weights.values())
        )
        assert (
            np.abs(
                np.cumsum([slot_source == source for slot_source in schedule])
                - expected_counts
            ).max()
            < 1
        )


def _make_docs_with_sources(spark):
    docs_df = documents(
        spark,
        [*((doc_id, "x" * (doc_id % 9)) for doc_id in range(600)), *EDGE_CASE_TEXTS],
    )
    source_expr = "CASE WHEN doc_id < 400 THEN 'hot' WHEN doc_id < 520 THEN 'b' WHEN doc_id < 590 THEN 'c' END"
    return docs_df.withColumn("source", expr(source_expr))


def _make_docs_by_source_size(spark, sizes):
    sources_df = create_literal_df(spark, sizes.items(), "source string, documents int")
    return sources_df.selectExpr(
        "source", "explode(sequence(1, documents)) AS doc_id", "source AS text"
    )


def _assert_quotas_are_met(spark, sizes):
    """Assert that each source has its exact weight, meets its quota and stays less than one document from its share."""
    limit = round(sum(sizes.values()) / len(sizes))
    quotas = {source: min(size, limit) for source, size in sizes.items()}
    docs_df = _make_docs_by_source_size(spark, sizes)
    period = sum(quotas.values())
    scheduled_counts = Counter()
    rows = mix_sources(docs_df, balanced_weights(docs_df)).toArrow().to_pylist()
    mixed_rows = sorted(
        (row for row in rows if row["in_mix"]), key=lambda row: row["slot"]
    )
    assert len(rows) == sum(sizes.values()) and all(
        row["slot"] == slot for slot, row in enumerate(mixed_rows)
    )
    assert not Counter(quotas) - Counter(row["source"] for row in mixed_rows[:period])
    for slot, row in enumerate(mixed_rows):
        quota, block = quotas[row["source"]], scheduled_counts[row["source"]]
        assert row["target_weight"] == quota / period
        assert (row["release"], row["deadline"]) == (
            block * period // quota,
            -(-(block + 1) * period // quota),
        )
        assert all(
            abs((block + step) * period - (slot + step) * quota) < period
            for step in (0, 1)
        )
        scheduled_counts[row["source"]] += 1


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=12).filter(any))
def test_pfair_schedule_keeps_lag_below_one_block(shares):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(schedule_pfair_period(shares))
        for slot in slots
    }
    _assert_proportional_order(
        [source_by_slot[slot] for slot in range(sum(shares))] * 2,
        dict(enumerate(shares)),
    )


def test_converts_weights_to_small_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_shares([1 / 3] * 3) == [1, 1, 1]
    assert to_integer_shares([1, 1e-9]) == [mixing.MAX_PERIOD, 1]


def test_mixture_is_partition_invariant_and_proportional_until_source_is_exhausted(
    spark,
):
    weights = {"hot": 0.5, "b": 0.3, "c": 0.2}
    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", 3)
    rows = mix_sources(
        _make_docs_with_sources(spark), {**weights, "absent": 4}
    ).collect()
    assert Counter(rows) == Counter(
        mix_sources(
            _make_docs_with_sources(other_session).repartition(5), weights
        ).collect()
    )

    mixed_rows = sorted((row for row in rows if row.in_mix), key=lambda row: row.slot)
    assert len(rows) == 600 + len(EDGE_CASE_TEXTS) and [
        row.slot for row in mixed_rows
    ] == list(range(len(mixed_rows)))
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == weights[row.source]
        for row in mixed_rows
    )
    assert (
        sum(row.source == "c" for row in mixed_rows) == 70
        and rows[0]["a.b`c"] == "a.b`c"
    )
    assert all(row.slot is None for row in rows if row.source is None)
    _assert_proportional_order([row.source for row in mixed_rows], weights)


def test_mixes_character_blocks_across_epochs(spark):
    weights = {"hot": 2, None: 1}
    pdf = mix_sources(
        _make_docs_with_sources(spark).where("doc_id < 600"),
        weights,
        40,
        length("text"),
        epochs=2,
    ).toPandas()
    assert set(Counter(pdf.doc_id).values()) == {2}
    mixed_pdf = pdf[pdf.in_mix].assign(
        size=pdf.text.str.len(), is_hot=pdf.source == "hot"
    )
    blocks_pdf = mixed_pdf.groupby(["slot", "is_hot", "block"], as_index=False)[
        "size"
    ].sum()
    assert blocks_pdf.slot.is_unique and blocks_pdf["size"].max() < 40 + 8
    for step in (0, 1):
        assert (
            blocks_pdf.block
            + step
            - (blocks_pdf.slot + step) * (1 + blocks_pdf.is_hot) / 3
        ).abs().max() < 1
    assert mixed_pdf.is_hot.sum() == (pdf.source == "hot").sum() and set(
        mixed_pdf[~mixed_pdf.is_hot].epoch
    ) == {0, 1}


def test_balanced_weights_cap_only_large_sources(spark):
    assert dict(balanced_weights(_make_docs_with_sources(spark)).collect()) == {
        "hot": 153,
        "b": 120,
        "c": 70,
        None: 19,
    }


def test_meets_quotas_for_thousands_of_skewed_sources(spark):
    _assert_quotas_are_met(
        spark,
        {f"s{n}": 200 if n < 300 else 1 + n % 13 for n in range(3000)}
        | {None: 3, "": 2},
    )


@pytest.mark.parametrize("large", [1_000, 70_000])
def test_rare_and_null_sources_are_not_downsampled(spark, large):
    sizes = {
        "a": large,
        "b": large,
        "c": large,
        "d": large // 3,
        "rare": 1,
        "few": 5,
        None: 1,
    }
    _assert_quotas_are_met(spark, sizes | {"e": large // 2})


@pytest.mark.parametrize("stretch", [1, 37])
def test_schedule_is_independent_of_chunk_size(spark, monkeypatch, stretch):
    docs_df = _make_docs_by_source_size(
        spark,
        {
            f"s{n}": size
            for n, size in enumerate([1, 1, 1, 2, 3, 3, 7, 7, 7, 30, 59, 101, 240])
        },
    )
    weights_df = balanced_weights(docs_df, max_ratio=5)
    single_pass_result = Counter(mix_sources(docs_df, weights_df, epochs=2).collect())
    monkeypatch.setattr("riskloom.llm.pfair.STRETCH_SLOTS", stretch)
    assert (
        Counter(mix_sources(docs_df, weights_df, epochs=2).collect())
        == single_pass_result
    )


def test_dataframe_weights_match_dict_weights(spark):
    weights_dict = {"b": 5, "c": 3, "hot": 0, "absent": 4}
    weights_df = create_literal_df(
        spark, weights_dict.items(), "source string, weight int"
    )
    mixtures = [
        mix_sources(
            _make_docs_with_sources(spark), weights, 40, length("text"), epochs=2
        )
        for weights in (weights_dict, weights_df)
    ]
    dict_result, df_result = (
        Counter(row for row in df.collect() if row.slot is not None) for df in mixtures
    )
    assert df_result == dict_result


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        mix_sources(_make_docs_with_sources(spark), {"hot": -1})
