"""Tests comparing Shapley values with a brute-force reference implementation."""

from datetime import datetime

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import batches, trees
from riskloom.plans import explanation
from riskloom.plans.features_sql import PREPARE_LIVE_FEATURES
from riskloom.schema import FEATURES, ID
from riskloom.sources.tables import read_table
from tests import brute_force
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    data_dir,
    load_preprocessed_history,
    read_rows,
    run_sql,
    write_tables,
)


def _make_right_deep_tree(*splits):
    """Build a right-deep tree in which every left child and the final right child are leaves."""
    empty_node = dict.fromkeys(
        ("feature_name", "split_value", "left_node", "right_node", "leaf_value")
    )
    nodes, cover = [], 1_000.0
    for depth, (name, value) in enumerate(splits):
        children = {"left_node": len(nodes) + 1, "right_node": len(nodes) + 2}
        nodes.append(
            {
                **empty_node,
                **children,
                "feature_name": name,
                "split_value": value,
                "node_cover": cover,
            }
        )
        nodes.append(
            {
                **empty_node,
                "leaf_value": (-1) ** depth * (0.3 + depth / 7),
                "node_cover": cover / 4,
            }
        )
        cover *= 0.75
    return [*nodes, {**empty_node, "leaf_value": 0.2, "node_cover": cover}]


# Edge cases: a single leaf, a feature repeated on one path, an all-null feature and a path too long for a lookup table.
TREES = [
    _make_right_deep_tree(),
    _make_right_deep_tree(
        ("transaction_amt", 20.0),
        ("product_cd", 2.0),
        ("transaction_amt", 90.0),
        ("dist2", 1.0),
    ),
    _make_right_deep_tree(
        *((f"v{i}", -1.0) for i in range(1, 7)),
        ("c1", 1.0),
        ("d1", 5.0),
        ("amt_per_card", 60.0),
    ),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    transaction_tables = {
        name: [
            {**row, "dist2": None}
            for row in (
                *read_rows(data_dir("sf0.001"), name)[:40],
                *EDGE_CASE_ROWS[name],
            )
        ]
        for name in ("card_transactions", "live_transactions")
    }
    version = {
        "version_id": 1,
        "model_name": "card_risk",
        "version_no": 1,
        "current_stage": "Production",
    }
    return write_tables(
        tmp_path_factory.mktemp("explained"),
        model_versions=[{**version, "created_at": datetime(2025, 1, 1)}],
        model_trees=[
            {"tree_id": n, "version_id": 1, "tree_no": n, "tree_nodes": tree}
            for n, tree in enumerate(TREES)
        ],
        **transaction_tables,
    )


@pytest.fixture(scope="module")
def expected(folder):
    _, matrix, _ = load_preprocessed_history(folder)
    return np.array(
        [
            list(brute_force.shapley_values(TREES, dict(zip(FEATURES, row))).values())
            for row in matrix
        ]
    )


def test_row_attributions(spark, folder, expected):
    actual = sorted(explanation.row_attributions(spark, folder).collect())
    np.testing.assert_allclose(
        [row.attributions for row in actual], expected, atol=1e-12
    )
    assert actual[0].base_value == pytest.approx(
        sum(brute_force.expected_value(tree, {}, ()) for tree in TREES)
    )


def test_base_value_and_attributions_sum_to_margin(spark, odd_dir):
    actual = explanation.row_attributions(spark, odd_dir).collect()
    assert len(actual) == len(read_rows(odd_dir, "card_transactions"))
    assert (
        max(abs(row.base_value + sum(row.attributions) - row.margin) for row in actual)
        < 1e-9
    )


def test_importance_ranking(spark, folder, expected):
    ranking = sorted(zip(-np.abs(expected).mean(axis=0), FEATURES))
    expected_rows = [
        (name, pytest.approx(-neg_mean, abs=1e-12), rank)
        for rank, (neg_mean, name) in enumerate(ranking, 1)
    ]
    assert (
        explanation.explain_production_model(spark, folder)
        .orderBy("importance_rank")
        .collect()
        == expected_rows
    )


def test_coalesce_batches_preserves_all_rows():
    actual = batches.coalesce_batches(pa.table({"n": range(11)}).to_batches(2), 4)
    assert [batch["n"].to_pylist() for batch in actual] == [
        [0, 1, 2, 3],
        [4, 5, 6, 7],
        [8, 9, 10],
    ]


def test_top_reasons(spark, folder):
    expected_rows = []
    for row in run_sql(PREPARE_LIVE_FEATURES, folder).sort_by(ID).to_pylist():
        features = dict(zip(FEATURES, np.array(row["feature_vector"], float)))
        if (
            sum(brute_force.expected_value(tree, features, FEATURES) for tree in TREES)
            >= 0
        ):
            values = brute_force.shapley_values(TREES, features)
            reasons = sorted(
                (name for name in values if values[name] > 1e-9),
                key=lambda name: (-values[name], name),
            )
            expected_rows += [
                (row[ID], rank, name, pytest.approx(values[name]))
                for rank, name in enumerate(reasons[:3], 1)
            ]
    actual_df = explanation.top_risk_reasons(spark, folder).select(
        ID, "reason_rank", "feature_name", "attribution"
    )
    assert expected_rows and sorted(actual_df.collect()) == expected_rows


def test_rejects_model_too_large_to_broadcast(spark, folder, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 10)
    with pytest.raises(ValueError, match="too large"):
        trees.TreeEnsemble.load(read_table(spark, folder, "model_trees"))
