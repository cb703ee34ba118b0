"""Tests for batch job outputs and rerun behavior."""

import re

import pyarrow.parquet as pq
import pytest
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.registry import Registry
from riskloom.plans import (
    drift,
    ingestion,
    ingestion_sql,
    inputs,
    performance,
    registry,
    registry_sql,
)
from riskloom.schema import ID
from riskloom.settings import DEFAULTS
from riskloom.sources.documents import read_document
from riskloom.sources.store import KeyedTable, Table
from tests.support import Stopped, assert_same_rows, read_rows, run_sql, write_tables


def _write_column_subset(data_dir, table_name, columns, output_path):
    pq.write_table(
        pq.read_table(f"{data_dir}/{table_name}.parquet", columns=columns), output_path
    )
    return str(output_path)


def test_preprocessor_save_is_atomic(spark, odd_dir, tmp_path, stop_before_write):
    df = inputs.history(spark, odd_dir).select(ID, "transaction_amt", "card1", "card4")
    original = Preprocessor.fit(df)
    original.save(str(tmp_path))
    stop_before_write("/fill_values")
    with pytest.raises(Stopped):
        Preprocessor.fit(df.filter(f"{ID} < 0")).save(str(tmp_path))
    assert_same_rows(
        Preprocessor.load(spark, str(tmp_path)).transform(df), original.transform(df)
    )


def test_monitoring_compares_shared_columns_and_alerts(spark, odd_dir, tmp_path):
    reference = _write_column_subset(
        odd_dir,
        "card_transactions",
        ["v1", "c1", "card4"],
        tmp_path / "reference.parquet",
    )
    current = str(tmp_path / "current")
    spark.read.parquet(reference).selectExpr(
        "v1 + 5 AS v1", "card4", "1 AS c2"
    ).write.parquet(current)
    drift.monitor(spark, reference, current, f"{tmp_path}/out")

    report = read_document(spark, f"{tmp_path}/out/drift_metrics")
    drifted = {column["column_name"]: column["drifted"] for column in report["columns"]}
    assert drifted == {"v1": True, "card4": False}
    assert (report["share_drifted_columns"], report["dataset_drift"]) == (0.5, True)
    (archive_path,) = (tmp_path / "out/drift_reports").glob("*/*/*/*")
    assert (
        re.search(r"/\d{4}/\d\d/\d\d/\d{6}$", str(archive_path))
        and read_document(spark, str(archive_path)) == report
    )

    assert (
        not drift.monitor(spark, reference, reference, f"{tmp_path}/out")
        .first()
        .drift_detected
    )
    (alert,) = Table(spark, f"{tmp_path}/out/alerts").read().collect()
    assert "1 of 2 columns" in alert.message and "v1: wasserstein" in alert.message


def test_monitoring_uses_only_supplied_derived_columns(spark):
    dfs = (
        spark.range(9).selectExpr(
            f"{hour} AS transaction_hour", "2D AS transaction_amt"
        )
        for hour in (3, 20)
    )
    results = drift.drift_summary(*dfs, DEFAULTS).first()["columns"]
    assert {row.column_name: row.drifted for row in results} == {
        "transaction_hour": True,
        "transaction_amt": False,
    }


def test_monitoring_fails_without_shared_features(spark, odd_dir, tmp_path):
    with pytest.raises(ValueError, match="no feature in common"):
        drift.monitor(
            spark,
            f"{odd_dir}/card_transactions.parquet",
            f"{odd_dir}/export_lines.parquet",
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_rerunning_a_date_replaces_only_its_report(spark, odd_dir, tmp_path):
    backfill_df = drift.daily_window_drift(spark, odd_dir, str(tmp_path))
    original_reports = {
        row.report_date.isoformat(): row for row in backfill_df.collect()
    }
    lenient_settings = DEFAULTS.updated({"drift": {"reliable_window_rows": 1}})
    (rerun_report,) = drift.daily_window_drift(
        spark, odd_dir, str(tmp_path), lenient_settings, "2025-07-21"
    ).collect()
    assert rerun_report[:-1] == original_reports["2025-07-21"][:-1]

    stored_reports = (
        KeyedTable(spark, f"{tmp_path}/daily_drift", ["report_date"]).read().collect()
    )
    assert len(stored_reports) == len(original_reports)
    assert [row.report_date.isoformat() for row in stored_reports if row.reliable] == [
        "2025-07-21"
    ]


@pytest.mark.parametrize(
    ("job", "table", "rows_per_entry"),
    [
        (drift.drift_alerts, "weekly_alerts", 3),
    ],
)
def test_rerun_appends_no_duplicates(
    spark, odd_dir, tmp_path, job, table, rows_per_entry
):
    row_counts = [job(spark, odd_dir, str(tmp_path)).count() for _ in range(2)]
    assert (
        0
        < row_counts[0]
        == row_counts[1]
        == rows_per_entry * Table(spark, f"{tmp_path}/{table}").read().count()
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (ingestion.upsert_live_transactions, ingestion_sql.UPSERT_LIVE_TRANSACTIONS),
        (ingestion.refresh_card_stats, ingestion_sql.REFRESH_CARD_STATS),
    ],
    ids=["upsert", "refresh"],
)
def test_handles_overlapping_and_out_of_order_loads(spark, odd_dir, tmp_path, job, sql):
    history = read_rows(odd_dir, "card_transactions")
    feed = sorted(
        read_rows(odd_dir, "live_transactions"), key=lambda row: row["delivery_id"]
    )
    # The only delivery for card 5 is superseded by a later correction.
    superseded_rows = [row for row in feed if row["card1"] == 5]
    for batch_id, batch in enumerate(
        [superseded_rows, feed[1::2], feed[::2] + feed[1::4]]
    ):
        input_dir = write_tables(
            tmp_path / f"load-{batch_id}",
            card_transactions=history,
            live_transactions=batch,
        )
        result_df = job(spark, input_dir, f"{tmp_path}/out")
    assert_same_rows(result_df, run_sql(sql, odd_dir))


def test_promotion_commits_once_across_retries(
    spark, odd_dir, tmp_path, stop_before_write
):
    stop_before_write("/done")
    with pytest.raises(Stopped):
        registry.promote_model_version(spark, odd_dir, str(tmp_path))
    for _ in range(2):
        promoted_df = registry.promote_model_version(spark, odd_dir, str(tmp_path))
        assert_same_rows(
            promoted_df, run_sql(registry_sql.PROMOTE_MODEL_VERSION, odd_dir)
        )
    stored_df = (
        Registry(spark, f"{tmp_path}/registry")
        .read()
        .selectExpr("version_id", "current_stage AS new_stage")
    )
    assert_same_rows(stored_df, promoted_df.select("version_id", "new_stage"))
    assert len(list((tmp_path / "registry").iterdir())) == 1


def test_each_evaluation_is_appended_with_a_timestamp(spark, odd_dir, tmp_path):
    first_df, second_df = (
        performance.evaluation_summary(spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    stored_df = Table(spark, f"{tmp_path}/version_metrics").read()
    assert_same_rows(stored_df.drop("evaluated_at"), first_df.union(second_df))
    assert stored_df.select("evaluated_at").distinct().count() == 2
