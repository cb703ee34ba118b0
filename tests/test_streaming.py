"""Tests that streaming results are independent of micro-batch boundaries, input order and restarts."""

import os
from collections import Counter
from datetime import datetime, timedelta
from math import isfinite
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources.store import KeyedTable, Table
from riskloom.streaming import feed, feed_sql, serving, serving_sql
from riskloom.streaming.exports import ingest_csv_folder
from riskloom.streaming.runner import Pace
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    read_rows,
    run_sql,
    write_tables,
)

FEED = "live_transactions"
LOG = "prediction_log"
REQUESTS = "score_requests"


def _make_stream_input_dir(source_dir, input_dir, streamed_tables):
    """Create an input directory with copies of the static tables and empty directories for ``streamed_tables``."""
    input_dir.mkdir()
    for table_name in TABLE_SCHEMAS:
        if table_name in streamed_tables:
            (input_dir / f"{table_name}.parquet").mkdir()
        else:
            (input_dir / f"{table_name}.parquet").write_bytes(
                Path(source_dir, f"{table_name}.parquet").read_bytes()
            )
    return str(input_dir)


def _write_input_file(source_dir, input_dir, table_name, part, in_order):
    """Write one of three input files: a contiguous third in delivery order if ``in_order``, else every third row."""
    rows = read_rows(source_dir, table_name)
    if in_order:
        rows.sort(key=lambda row: (row["received_at"], row["delivery_id"]))
        rows = rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]
    else:
        rows = rows[2 - part :: 3]
    path = f"{input_dir}/{table_name}.parquet/{part}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), path)
    os.utime(path, (1_750_000_000 + part,) * 2)


def _run_stream_with_restart(
    spark, job, streamed_tables, source_dir, work_dir, inject_failure
):
    """Process the first file, fail partway through the second, then restart to process the second and third."""
    input_dir = _make_stream_input_dir(source_dir, work_dir / "inbox", streamed_tables)
    output_dir = str(work_dir / "out")
    in_order = job is feed.stream_running_card_features
    for table_name in streamed_tables:
        _write_input_file(source_dir, input_dir, table_name, 0, in_order)
    job(spark, input_dir, output_dir)
    for table_name in streamed_tables:
        for part in (1, 2):
            _write_input_file(source_dir, input_dir, table_name, part, in_order)
    inject_failure()
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job(spark, input_dir, output_dir, pace=Pace(files_per_batch=1))
    return job(spark, input_dir, output_dir, pace=Pace(files_per_batch=1))


@pytest.fixture
def in_pieces(spark, odd_dir, tmp_path, stop_before_write):
    """Return a ``_run_stream_with_restart`` wrapper that injects a failure before the write to ``last_table``."""

    def run(job, streamed_tables, last_table):
        return _run_stream_with_restart(
            spark,
            job,
            streamed_tables,
            odd_dir,
            tmp_path,
            lambda: stop_before_write(last_table),
        )

    return run


@pytest.mark.parametrize(
    ("job", "sql", "streamed", "last_table"),
    [
        (
            feed.stream_validate_deliveries,
            feed_sql.STREAM_VALIDATE_DELIVERIES,
            [FEED],
            "/days",
        ),
        (
            feed.stream_running_card_features,
            feed_sql.STREAM_RUNNING_CARD_FEATURES,
            [FEED],
            "/features",
        ),
        (feed.stream_drift_psi, feed_sql.STREAM_DRIFT_PSI, [FEED], "/windows"),
        (
            serving.stream_score_requests,
            serving_sql.STREAM_SCORE_REQUESTS,
            [REQUESTS],
            "/quarantine",
        ),
        (
            serving.stream_prediction_monitor,
            serving_sql.STREAM_PREDICTION_MONITOR,
            [LOG],
            "/hours",
        ),
        (
            serving.stream_match_predictions,
            serving_sql.STREAM_MATCH_PREDICTIONS,
            [FEED, LOG],
            "/matches",
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_restarted_stream_matches_reference_sql(
    odd_dir, in_pieces, job, sql, streamed, last_table
):
    assert_same_rows(in_pieces(job, streamed, last_table), run_sql(sql, odd_dir))


def test_upserts_transactions_and_quarantines_null_ids(
    spark, odd_dir, tmp_path, in_pieces
):
    result_df = in_pieces(feed.stream_upsert_transactions, [FEED], "/quarantine")
    assert_same_rows(result_df, run_sql(feed_sql.STREAM_UPSERT_TRANSACTIONS, odd_dir))
    quarantined_df = (
        Table(spark, f"{tmp_path}/out/current_transactions/quarantine")
        .read()
        .select("delivery_id")
    )
    null_id_deliveries = {
        (row["delivery_id"],)
        for row in read_rows(odd_dir, FEED)
        if row["transaction_id"] is None
    }
    assert sorted(quarantined_df.collect()) == sorted(null_id_deliveries)


def test_computes_card_stats_and_counts_late_deliveries(
    spark, odd_dir, tmp_path, in_pieces
):
    result_df = in_pieces(feed.stream_card_stats, [FEED], "/statistics")
    assert_same_rows(result_df, run_sql(feed_sql.STREAM_CARD_STATS, odd_dir))
    required_columns = ("transaction_id", "transaction_dt", "card1", "transaction_amt")
    late_delivery_dates = {
        row["delivery_id"]: row["received_at"].date()
        for row in read_rows(odd_dir, FEED)
        if all(
            row[name] is not None and isfinite(row[name]) for name in required_columns
        )
        and row["received_at"]
        > datetime(2025, 1, 7) + timedelta(seconds=row["transaction_dt"])
    }
    counts_df = KeyedTable(
        spark, f"{tmp_path}/out/daily_card_statistics/late_counts", ["event_date"]
    ).read()
    assert late_delivery_dates and dict(counts_df.collect()) == Counter(
        late_delivery_dates.values()
    )


@pytest.mark.parametrize(
    "ids_and_cards", [[(1, 7), (2, 7)], [(1, 7), (1, 8)]], ids=["card", "transaction"]
)
def test_out_of_order_files_fail_the_stream(spark, tmp_path, ids_and_cards):
    input_dir = _make_stream_input_dir(
        write_tables(tmp_path / "empty"), tmp_path / "inbox", [FEED]
    )
    for part, (txn_id, card) in enumerate(ids_and_cards):
        row = {
            "delivery_id": 9 - part,
            "received_at": datetime(2025, 7, 7),
            "transaction_id": txn_id,
            "card1": card,
        }
        pq.write_table(
            make_arrow_table(FEED, [row]),
            path := f"{input_dir}/{FEED}.parquet/{part}.parquet",
        )
        os.utime(path, (1_750_000_000 + part,) * 2)
    with pytest.raises(
        StreamingQueryException, match="Delivery 8 came after the later 9"
    ):
        feed.stream_running_card_features(
            spark, input_dir, pace=Pace(files_per_batch=1)
        )


def test_missing_input_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feed.stream_card_stats(spark, str(tmp_path))


def test_each_csv_file_is_ingested_exactly_once(spark, tmp_path, stop_before_write):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "out")
    input_dir.mkdir()
    # The malformed lines are synthetic test data.
    (input_dir / "a b+c.csv").write_text(
        'TransactionID,DeviceInfo\r\n1,"x, y"\r\n\r\n2,"cut\r\n'
    )
    ingest_csv_folder(spark, str(input_dir), output_dir)
    (input_dir / "second.csv").write_text(
        "isFraud,TransactionID\n1,3.0\n1,3.0\nisFraud,TransactionID\n"
    )
    stop_before_write("/quarantine")
    with pytest.raises(StreamingQueryException, match="Stopped"):
        ingest_csv_folder(spark, str(input_dir), output_dir)

    ingested_df = ingest_csv_folder(spark, str(input_dir), output_dir)
    assert Counter(
        ingested_df.select(
            "file_name", "reject_reason", "rejected_line", "transaction_id"
        ).collect()
    ) == {
        ("a b+c.csv", None, None, 1): 1,
        ("a b+c.csv", "field_count", '2,"cut', None): 1,
        ("second.csv", None, None, 3): 2,
        ("second.csv", "bad_number", "isFraud,TransactionID", None): 1,
    }
    assert (
        Table(spark, f"{output_dir}/exports/transactions")
        .read()
        .filter("device_info = 'x, y'")
        .count()
        == 1
    )
