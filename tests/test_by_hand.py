"""Tests that run jobs on small synthetic datasets and compare them with hand-computed results."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pytest

from riskloom.operators import trees
from riskloom.operators.runs import open_registry
from riskloom.plans import (
    drift,
    evaluation,
    ingestion,
    performance,
    registry,
    sampling,
    versioning,
)
from riskloom.schema import (
    AMOUNT,
    CARD,
    FEATURES,
    ID,
    LABEL,
    PROBABILITY,
    TIME,
    TRANSACTION_COLUMNS,
)
from riskloom.sources.store import json_report
from tests.support import write_tables

MONDAY = datetime(2025, 7, 7)


def _make_rows(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def _make_feed(rows):
    arrival_times = (MONDAY + timedelta(row.pop("day", 0)) for row in rows)
    return [
        {"received_at": ts, "delivery_id": i, **row}
        for i, (ts, row) in enumerate(zip(arrival_times, rows))
    ]


def _make_split_node(feature, threshold, left, right):
    return {
        "feature_name": feature,
        "split_value": threshold,
        "left_node": left,
        "right_node": right,
    }


def _make_stump(feature, left_value, right_value):
    return [
        _make_split_node(feature, 1, 1, 2),
        {"leaf_value": left_value},
        {"leaf_value": right_value},
    ]


def _make_model_tables(*models):
    """Build the model tables from ``(stage, *trees)`` tuples, numbering the versions from 1."""
    versioned_models = list(enumerate(models, 1))
    version_rows = [
        (version, "card_risk", version, stage)
        for version, (stage, *_) in versioned_models
    ]
    tree_rows = [
        (9 * version + i, version, i, tree)
        for version, (_, *ensemble) in versioned_models
        for i, tree in enumerate(ensemble)
    ]
    return {
        "model_versions": _make_rows(
            "version_id model_name version_no current_stage", *version_rows
        ),
        "model_trees": _make_rows("tree_id version_id tree_no tree_nodes", *tree_rows),
    }


def _make_export_lines(files):
    rows = [
        (name, line_no, text)
        for name, lines in files.items()
        for line_no, text in enumerate(lines)
    ]
    return _make_rows(
        "line_id file_name line_no line_text",
        *((line_id, *row) for line_id, row in enumerate(rows)),
    )


def _feature_vector_exprs(*names):
    return [f"feature_vector[{FEATURES.index(name)}]" for name in names]


def _assert_rows(actual_df, *expected):
    assert [tuple(row) for row in sorted(actual_df.collect())] == [
        pytest.approx(row) for row in expected
    ]


def _parametrize_jobs(cases):
    return pytest.mark.parametrize(
        ("job", "expected"), cases.items(), ids=[job.__name__ for job in cases]
    )


@pytest.fixture(scope="module")
def four_and_four(tmp_path_factory):
    """Write four historical and four live rows, with transaction 5 delivered twice.

    In the live rows, c1 increases by 2 and the proportion of T in m1 drops from 3/4 to 1/4.
    """
    columns = f"{ID} {TIME} {CARD} {AMOUNT} c1 m1 {LABEL}"
    week_seconds = 7 * 86_400
    history = _make_rows(
        columns,
        (1, 0, 7, 10, 1, "T", 0),
        (2, 0, 7, 20, 2, "T", 1),
        (3, week_seconds, 7, 60, 3, "T", None),
        (4, week_seconds + 1, 7, math.nan, 4, "F", 1),
    )
    feed = _make_rows(
        columns,
        (5, 0, 7, 100, 3, "T", None),
        (5, -1, 7, 4, 4, "F", 0),
        (6, 90_000, 7, 8, 5, "F", 0),
        (7, None, None, 1, 6, "F", None),
    )
    return write_tables(
        tmp_path_factory.mktemp("four"),
        card_transactions=history,
        live_transactions=_make_feed(feed),
    )


@_parametrize_jobs(
    {
        drift.drift_wasserstein: ("c1", 4, 4, 2, 2 / math.sqrt(5 / 4), True),
        drift.drift_ks: (
            "c1",
            4,
            4,
            1 / 2,
            2 * (math.exp(-1) - math.exp(-4) + math.exp(-9) - math.exp(-16)),
            False,
        ),
        drift.drift_psi: (
            "c1",
            5,
            2 * 0.2499 * math.log(2500) + 0.4999 * math.log(5000),
            True,
        ),
        drift.drift_jensen_shannon: (
            "m1",
            2,
            0,
            math.sqrt(3 / 4 * math.log(3 / 2) + math.log(1 / 2) / 4),
            True,
        ),
        drift.drift_chi_square: (
            "m1",
            0,
            4 / 3 + 4,
            1,
            math.erfc(math.sqrt(8 / 3)),
            True,
        ),
        drift.drift_proportion_z: ("m1", 4, 4, 3 / 4, 1 / 4, -math.sqrt(2), False),
    }
)
def test_single_column_drift_metrics(spark, four_and_four, job, expected):
    _assert_rows(
        job(spark, four_and_four).filter(f"column_name = '{expected[0]}'"), expected
    )


@_parametrize_jobs(
    {
        sampling.holdout_class_balance: [
            ("holdout", 1, 4, 4, 1, 1, 1),
            ("train", 3, 1, 3, 2, 1, 1 / 2),
        ],
    }
)
def test_transaction_metrics(spark, four_and_four, job, expected):
    _assert_rows(job(spark, four_and_four), *expected)


@pytest.fixture(scope="module")
def two_weeks(tmp_path_factory):
    """Write a prediction log for a model version that ranks correctly in week 1 and incorrectly in week 2.

    The log includes a failed prediction, an unlabeled prediction and a duplicate row.
    """
    next_monday = MONDAY + timedelta(7)
    first_week = (
        (0, 1, MONDAY, 0.9, 1),
        (1, 1, MONDAY, 0.5, 0),
        (2, 1, MONDAY, math.nan, 1),
    )
    second_week = (
        (3, 2, next_monday, 0.5, 1),
        (4, 2, next_monday, 0.7, 0),
        (5, 3, next_monday, 1 / 32, None),
    )
    log = _make_rows(
        f"prediction_id batch_id scored_at {PROBABILITY} {LABEL}",
        *first_week,
        *second_week,
        first_week[0],
    )
    return write_tables(
        tmp_path_factory.mktemp("weeks"),
        prediction_log=[{**row, "version_id": 1} for row in log],
    )


@_parametrize_jobs(
    {
        performance.assign_risk_levels: [
            (0, True, "CRITICAL", 0.9),
            (1, True, "HIGH", 0.5),
            (2, None, None, None),
            (3, True, "HIGH", 0.5),
            (4, True, "HIGH", 0.7),
            (5, False, "LOW", 0.0312),
        ],
        performance.batch_summary: [
            (1, 3, 1, 2, 0.9),
            (2, 2, 0, 2, 0.7),
            (3, 1, 0, 0, 1 / 32),
        ],
        performance.precision_recall_curve: [
            (0.5, 4, 2, 1 / 2, 1),
            (0.7, 2, 1, 1 / 2, 1 / 2),
            (0.9, 1, 1, 1, 1 / 2),
            (2, 0, 0, 1, 0),
        ],
        performance.roc_curve: [
            (0.5, 2, 2, 1, 1),
            (0.7, 1, 1, 1 / 2, 1 / 2),
            (0.9, 1, 0, 1 / 2, 0),
            (2, 0, 0, 0, 0),
        ],
        performance.risk_level_outcomes: [
            ("CRITICAL", 1, 0.9, 1, 1, 1, 1 / 2),
            ("HIGH", 3, 1.7 / 3, 3, 1, 1 / 3, 1 / 2),
            ("LOW", 1, 1 / 32, 0, 0, None, 0),
        ],
        performance.weekly_model_performance: [
            (date(2025, 7, 7), 2, 1, 1, 1, 2 / 3, 1),
            (date(2025, 7, 14), 2, 1, 1 / 2, 0, 2 / 3, 1 / 2),
        ],
        drift.prediction_drift: [
            (date(2025, 7, 7), 2, 0.7, 1, 0, False),
            (
                date(2025, 7, 14),
                3,
                (1.2 + 1 / 32) / 3,
                2 / 3,
                (15 / 32 / 3 + 0.2 / 6 + 0.2 / 2) / 0.2,
                True,
            ),
        ],
    }
)
def test_prediction_log_reports(spark, two_weeks, job, expected):
    _assert_rows(job(spark, two_weeks).drop("version_id", "first_scored_at"), *expected)


@_parametrize_jobs(
    {
        evaluation.evaluate_production_model: [(2, 2, 1, 1 / 2, 1, 1, 1, 1, 1)],
        evaluation.early_stopping_curve: [(2, 1, 1 / 2, False), (2, 2, 1, True)],
        registry.latest_model_per_stage: [("card_risk", "Production", 2, 2, None, 2)],
    }
)
def test_model_where_second_tree_corrects_first(spark, tmp_path, job, expected):
    history = [{ID: i, "v1": 2 * (i % 2), LABEL: i % 2} for i in range(10)]
    models = _make_model_tables(
        ("Production",),
        ("Production", _make_stump("v1", 1, -1), _make_stump("v1", -2, 2)),
    )
    _assert_rows(
        job(spark, write_tables(tmp_path, card_transactions=history, **models)),
        *expected,
    )


@_parametrize_jobs(
    {
        ingestion.export_feature_columns: [
            ("a.csv", CARD, 1, 2, "numeric", False),
            ("a.csv", AMOUNT, 0, 2, "numeric", True),
            ("b.csv", "product_cd", 1, 1, "categorical", False),
            ("b.csv", AMOUNT, 0, 1, "numeric", True),
        ],
    }
)
def test_files_with_different_columns(spark, tmp_path, job, expected):
    files = {
        "a.csv": ["card1,TransactionDT,TransactionAmt", "7,3600,2", "7.0,-1,4"],
        "b.csv": ["TransactionAmt,ProductCD", "5,W"],
    }
    _assert_rows(
        job(spark, write_tables(tmp_path, export_lines=_make_export_lines(files))),
        *expected,
    )


def test_stratified_split_writes_class_balance_report(spark, tmp_path):
    folder = write_tables(
        tmp_path, card_transactions=[{ID: i, LABEL: int(i < 25)} for i in range(100)]
    )
    sampling.stratified_split(spark, folder, f"{tmp_path}/out")
    balance_df = sampling.split_class_balance(spark, folder)
    for df in (
        balance_df,
        json_report(spark, f"{tmp_path}/out/split_balance")
        .read()
        .select(*balance_df.columns),
    ):
        _assert_rows(
            df,
            ("test", 20, 5, 1 / 4),
            ("train", 72, 18, 1 / 4),
            ("validation", 8, 2, 1 / 4),
        )


@pytest.fixture(scope="module")
def logged(tmp_path_factory):
    """Write live transactions and a prediction log for two model versions.

    By descending score, version 1 ranks fraud, legitimate, fraud, legitimate. Version 2 scores only the first two
    transactions and inverts their ranking.
    """
    predictions = [
        (1, 1, 0.9, 1),
        (1, 2, 0.6, 0),
        (1, 3, 0.4, 1),
        (1, 4, 0.1, 0),
        (2, 1, 0.3, 1),
        (2, 2, 0.7, 0),
    ]
    columns = f"prediction_id scored_at version_id {ID} {PROBABILITY} {LABEL}"
    log = _make_rows(
        columns, *((i, MONDAY, *prediction) for i, prediction in enumerate(predictions))
    )
    feed = _make_feed(
        _make_rows(
            f"{ID} product_cd {AMOUNT}",
            (1, "X", 1),
            (1, "W", 10),
            (2, "W", 20),
            (3, "W", 30),
        )
    )
    return write_tables(
        tmp_path_factory.mktemp("logged"),
        prediction_log=log + log[:1],
        live_transactions=feed,
    )


def test_best_f1_threshold(spark, logged):
    actual_df = performance.best_f1_threshold(spark, logged)
    _assert_rows(
        actual_df, (1, 0.4, 4 / 5, 2 / 3, 1, 3, 1 / 2), (2, 0.3, 2 / 3, 1 / 2, 1, 2, 0)
    )


def test_compare_model_versions(spark, logged):
    _assert_rows(
        performance.compare_model_versions(spark, logged),
        (1, 2, 2, 1, 1, 1, 0, 1, 1 / 2),
    )


def test_metrics_by_product(spark, logged):
    actual_df = performance.metrics_by_product(spark, logged)
    version_1_rows = (1, "W", 3, 2, 2, 5 / 6, 10, 30), (
        1,
        "unknown",
        1,
        0,
        0,
        None,
        0,
        0,
    )
    _assert_rows(actual_df, *version_1_rows, (2, "W", 2, 1, 1, 0.5, 0, 10))


def test_column_drift_table(spark, tmp_path):
    def make_transactions(true_count):
        return [
            {ID: i, "product_cd": "W", "m1": "TF"[i >= true_count]} for i in range(8)
        ]

    folder = write_tables(
        tmp_path,
        card_transactions=make_transactions(2),
        live_transactions=_make_feed(make_transactions(6)),
    )
    # The proportions differ by 1/2 with a standard error of 1/4.
    _assert_rows(
        drift.column_drift_table(spark, folder),
        ("W", "m1", 8, "z", math.erfc(math.sqrt(2)), True),
    )


def test_model_info(spark, tmp_path):
    deep_tree = [
        _make_split_node("v1", 0, 4, 3),
        {"leaf_value": 1},
        {"leaf_value": 2},
        _make_split_node("c2", 0, 1, 2),
        {"leaf_value": 3},
    ]
    models = _make_model_tables(
        ("Production", deep_tree, _make_stump("v1", 0, 1)),
        ("None", [{"leaf_value": 1}]),
        ("Staging",),
    )
    actual_df = registry.model_info(spark, write_tables(tmp_path, **models)).drop(
        "model_name", "feature_names"
    )
    assert sorted(actual_df.collect()) == [
        (1, 1, "Production", True, 2, 8, 5, 2, 62, ["c2", "v1"]),
        (2, 2, "None", False, 1, 1, 1, 0, 62, []),
    ]


@pytest.mark.parametrize(
    ("served", "figures", "stages"),
    [
        (_make_stump("v1", 1, 0), (1 / 2, 0), ["Archived", "Staging", "Production"]),
        (_make_stump("v1", 0, 5), (1, 1), ["Production", "Staging", "None"]),
    ],
    ids=["newest_best_wins", "a_tie_changes_nothing"],
)
def test_challenge_production_model(spark, tmp_path, served, figures, stages):
    challenger = _make_stump("v1", 0, 1)
    models = _make_model_tables(
        ("Production", served),
        ("Staging", challenger),
        ("None", challenger),
        ("None",),
        ("Archived", challenger),
    )
    rows = _make_rows(
        f"{ID} v1 {LABEL}", (1, 0, 1), (2, 0, 0), (3, 2, 0), (3, 2, 1), (4, 2, None)
    )
    folder = write_tables(
        tmp_path,
        card_transactions=rows[:1],
        live_transactions=_make_feed(rows),
        **models,
    )
    actual = sorted(
        registry.challenge_production_model(spark, folder, f"{tmp_path}/out").collect()
    )
    assert [row[3:] for row in actual] == [
        (2, 1, *metrics, stage)
        for metrics, stage in zip([figures, (1, 1), (1, 1)], stages)
    ]
    production_df = (
        open_registry(spark, f"{tmp_path}/out")
        .read()
        .filter("current_stage = 'Production'")
    )
    assert [row.version_no for row in production_df.collect()] == [3] * (
        stages[0] == "Archived"
    )


def test_training_data_versioning(spark, tmp_path):
    history = _make_rows(f"{ID} {AMOUNT} {LABEL}", (1, 5, None), (2, math.nan, 0))
    output_dir = f"{tmp_path}/out"
    deliveries = (
        (0, 1, 9, 0),
        (6, 1, 5, 1),
        (1, 2, None, 0),
        (8, None, 1, 1),
        (21, 1, 6, 0),
        (21, 3, 7, 0),
    )
    feed = _make_feed(_make_rows(f"day {ID} {AMOUNT} {LABEL}", *deliveries))
    for load_index, row_count in enumerate((4, 6, 6)):
        folder = write_tables(
            tmp_path / str(load_index),
            card_transactions=history,
            live_transactions=feed[:row_count],
        )
        versioned_df = versioning.version_training_data(spark, folder, output_dir)
    assert sorted(versioned_df.drop("card1").collect()) == [
        (1, 0, 1, None, [], 5, None),
        (1, 1, 3, date(2025, 7, 7), [LABEL], 5, 1),
        (1, 3, None, date(2025, 7, 28), [AMOUNT, LABEL], 6, 0),
        (2, 0, None, None, [], None, 0),
        (3, 3, None, date(2025, 7, 28), [], 7, 0),
    ]
    snapshot_df = versioning.read_training_version(spark, output_dir, 2)
    assert tuple(snapshot_df.columns) == TRANSACTION_COLUMNS and sorted(
        snapshot_df[ID, LABEL].collect()
    ) == [(1, 1), (2, 0)]
    with pytest.raises(LookupError, match="no version 4"):
        versioning.read_training_version(spark, output_dir, 4)


def test_deep_tree_traversal_matches_evaluating_all_splits(monkeypatch):
    rng = np.random.default_rng(0)
    internal_nodes = np.arange(1023)
    tree = np.zeros(2047, trees.NODE)
    tree["feature"] = np.append(internal_nodes % 5, np.full(1024, trees.LEAF))
    tree["left"][internal_nodes], tree["right"][internal_nodes] = (
        2 * internal_nodes + 1,
        2 * internal_nodes + 2,
    )
    tree["split"], tree["value"] = rng.integers(0, 4, (2, 2047))
    columns = rng.choice([0, 1, 2, 3, np.nan], (5, 300))
    traversal_values = trees.predict_leaf_values(tree, columns)
    monkeypatch.setattr(trees, "COLUMNS_PER_PICK", 1_000)
    np.testing.assert_array_equal(
        traversal_values, trees.predict_leaf_values(tree, columns)
    )


def _staircase(depth):
    """Build a tree that predicts the floor of its only feature, capped at ``depth``."""
    levels = [
        ((0, n + 1, 2 * n + 1, 2 * n + 2, 0, 0), (trees.LEAF, 0, 0, 0, n, 0))
        for n in range(depth)
    ]
    return np.array(
        [
            *(node for level in levels for node in level),
            (trees.LEAF, 0, 0, 0, depth, 0),
        ],
        trees.NODE,
    )


@pytest.mark.parametrize("size", [0, 1, 61])
def test_staged_margins_are_correct_at_any_depth_and_reuse_comparisons(size):
    class SpyArray(np.ndarray):
        def __lt__(self, split):
            if np.isscalar(split):
                compared_splits.append(split)
            return np.asarray(self) < split

    compared_splits = []
    depths = (0, 1, 8, 9, 16, 17, 25)
    values = np.append(np.nan, np.arange(60) / 2)[:size]
    actual = list(
        trees.iter_staged_margins(
            list(map(_staircase, depths)), values[None].view(SpyArray)
        )
    )
    np.testing.assert_array_equal(
        actual, np.cumsum([np.fmin(values // 1, depth) for depth in depths], axis=0)
    )
    assert compared_splits and len(compared_splits) == len(set(compared_splits))
