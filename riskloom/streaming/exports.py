"""Exactly-once ingestion of a directory of CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.vectors import pack_transaction
from riskloom.schema import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from riskloom.session import run_concurrently, materialize, resolve_output_dir
from riskloom.sources.csv_files import as_exports, read_lines
from riskloom.sources.store import Table
from riskloom.streaming.runner import AVAILABLE_NOW, Pace, run_stream


def ingest_csv_folder(
    spark: SparkSession,
    input_path: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Load new CSV files into a typed table, quarantine malformed lines, and return all accepted and rejected rows."""
    job_dir = f"{resolve_output_dir(spark, output_dir, 'ingest_csv_folder')}/exports"
    accepted_table = Table(
        spark, f"{job_dir}/transactions", f"file_name string, {TRANSACTION_SCHEMA}"
    )
    quarantine_table = Table(
        spark,
        f"{job_dir}/quarantine",
        "file_name string, reject_reason string, rejected_line string",
    )

    def ingest_batch(lines_df: DataFrame, tag: str) -> None:
        rejected_line_expr = (
            "IF(reject_reason IS NULL, NULL, line_text) AS rejected_line"
        )
        parsed_df = as_exports(lines_df).transactions()
        records_df = materialize(
            parsed_df.selectExpr(
                "file_name", "reject_reason", rejected_line_expr, *TRANSACTION_COLUMNS
            )
        )
        valid_df = records_df.filter("reject_reason IS NULL")
        rejected_df = records_df.filter("reject_reason IS NOT NULL")
        run_concurrently(
            spark,
            lambda: accepted_table.append(
                valid_df.drop("reject_reason", "rejected_line"), tag
            ),
            lambda: quarantine_table.append(
                rejected_df.select("file_name", "reject_reason", "rejected_line"), tag
            ),
        )

    run_stream(
        read_lines(spark, input_path, pace.reader(spark)),
        f"{job_dir}/checkpoint",
        pace,
        ingest_batch,
    )
    combined_df = accepted_table.read().unionByName(
        quarantine_table.read(), allowMissingColumns=True
    )
    return combined_df.select(
        "file_name",
        "reject_reason",
        "rejected_line",
        *pack_transaction("reject_reason IS NULL"),
    )
