"""Parity tests between Spark jobs and their DuckDB reference queries."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from riskloom.cli import discover_commands
from tests.support import assert_same_rows, data_dir, read_rows, run_sql, write_tables


def _collect_jobs_with_sql():
    """Pair each job in module ``x`` with the uppercase constant of the same name in ``x_sql``, if there is one."""
    jobs = {}
    for job in discover_commands().values():
        sql_module = f"{job.__module__}_sql"
        if find_spec(sql_module) and (
            sql := getattr(import_module(sql_module), job.__name__.upper(), None)
        ):
            jobs[job.__name__] = job, sql
    return jobs


JOBS_WITH_SQL = _collect_jobs_with_sql()


def _check(spark, name, folder):
    job, sql = JOBS_WITH_SQL[name]
    actual_df = job(spark, folder)
    assert_same_rows(actual_df, run_sql(sql, folder))
    plan = actual_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node
        for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if node in plan
    ]


@pytest.fixture(scope="module")
def checks(request, spark, odd_dir):
    """Return a future per selected parity check. Query planning dominates these small jobs, so run them concurrently."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(_check, spark, name, odd_dir) for name in names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_sample_with_edge_case_rows(checks, name):
    checks[name].result()


@pytest.mark.parametrize(
    "name",
    [
        "evaluate_production_model",
        "holdout_class_balance",
        "stream_card_stats",
        "version_training_data",
    ],
)
def test_empty_tables(spark, tmp_path, name):
    _check(spark, name, write_tables(tmp_path))


@pytest.mark.parametrize(
    "name", ["daily_window_drift", "drift_ks", "drift_psi", "monitor_drift"]
)
def test_history_with_mostly_null_columns(spark, tmp_path, name):
    table_names = ("live_transactions", "model_versions", "model_trees")
    tables = {table: read_rows(data_dir("sf0.001"), table) for table in table_names}
    tables["live_transactions"][0]["card6"] = "unknown"
    history = [
        {"transaction_id": i, "transaction_dt": i, "c1": 4, "card1": 8157}
        for i in range(3)
    ]
    _check(spark, name, write_tables(tmp_path, card_transactions=history, **tables))
