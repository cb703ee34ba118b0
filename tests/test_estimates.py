"""Tests that approximate metrics stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from riskloom.functions.missing import MISSING_TOKENS
from riskloom.operators import ranking
from riskloom.plans import drift, performance
from riskloom.schema import LABEL, NUMERIC_FEATURES, PROBABILITY, STORED_FEATURES
from tests import brute_force
from tests.support import read_finite_values, data_dir


@pytest.fixture(params=["odd", "sf0.01"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir(request.param)


def _read_pandas_table(folder, table_name):
    return pd.read_parquet(f"{folder}/{table_name}.parquet")


def _assert_quantile_within_tolerance(values, estimate, quantile):
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).mean() <= quantile + 0.001 and (
        values > estimate
    ).mean() <= 1 - quantile + 0.001


def test_distinct_counts(spark, folder):
    tables = [
        _read_pandas_table(folder, name)
        for name in ("card_transactions", "live_transactions")
    ]
    actual = drift.approx_distinct_counts(spark, folder).collect()
    assert sorted(row.column_name for row in actual) == sorted(STORED_FEATURES)
    for name, estimate, drift_test in actual:
        exact = len(
            {value for table in tables for value in table[name].dropna()}
            - {*MISSING_TOKENS, np.inf, -np.inf}
        )
        assert abs(estimate - exact) <= 0.05 * exact
        assert drift_test == (
            "wasserstein"
            if name in NUMERIC_FEATURES and exact > 5
            else "jensen_shannon"
        )


def test_weekly_ks(spark, folder):
    feed = _read_pandas_table(folder, "live_transactions")
    expected = []
    for name in NUMERIC_FEATURES:
        reference = read_finite_values(folder, "card_transactions", name)
        finite_rows = feed[np.isfinite(feed[name].astype(float))]
        for week, values in finite_rows.groupby(
            finite_rows.received_at.dt.to_period("W")
        )[name]:
            statistic = pytest.approx(
                brute_force.ks_statistic(reference, values), abs=0.005
            )
            expected.append(
                (week.start_time.date(), name, len(reference), len(values), statistic)
            )
    assert sorted(drift.approx_drift_ks(spark, folder).collect()) == sorted(expected)


def test_latency_percentiles(spark, folder):
    log = _read_pandas_table(folder, "prediction_log").drop_duplicates("prediction_id")
    log = log[np.isfinite(log.latency_ms) & (log.latency_ms >= 0)]
    groups = log.groupby(["version_id", log.scored_at.dt.date]).latency_ms
    actual = performance.approx_latency_percentiles(spark, folder).collect()
    assert len(actual) == len(groups)
    for row in actual:
        values = groups.get_group((row.version_id, row.scored_date))
        assert (row.row_count, row.slow_count) == (len(values), (values >= 50).sum())
        _assert_quantile_within_tolerance(values, row.p50_ms, 0.5)
        _assert_quantile_within_tolerance(values, row.p99_ms, 0.99)


def test_ranking_metrics(spark, folder):
    log = _read_pandas_table(folder, "prediction_log").drop_duplicates("prediction_id")
    expected = []
    for version, rows in log[
        log[PROBABILITY].between(0, 1) & log[LABEL].isin([0, 1])
    ].groupby("version_id"):
        metrics = [None, None]
        if rows[LABEL].nunique() == 2:
            metrics = [
                pytest.approx(
                    brute_force.roc_auc(rows[LABEL], rows[PROBABILITY]), abs=0.002
                ),
                pytest.approx(
                    brute_force.average_precision(rows[LABEL], rows[PROBABILITY]),
                    abs=0.01,
                ),
            ]
        expected.append((version, len(rows), rows[LABEL].sum(), *metrics))
    assert (
        sorted(performance.approx_ranking_metrics(spark, folder).collect()) == expected
    )


def test_scores_closer_than_histogram_resolution_are_ranked_exactly(spark):
    scores_df = spark.range(200).selectExpr(
        "1 AS key", f"0.3D + id / 1e9 AS {PROBABILITY}", f"int(id >= 190) AS {LABEL}"
    )
    metrics = ranking.approx_ranking_metrics(scores_df, ["key"]).first()
    assert (metrics.roc_auc, metrics.average_precision) == (1, 1)
