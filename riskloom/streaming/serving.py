"""Streaming jobs on scoring requests and logged predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from riskloom.functions.clock import hour_start
from riskloom.functions.risk import RISK_LEVELS, is_valid_probability, risk_level
from riskloom.operators.predictions import MATCH_SCHEMA, match_deliveries
from riskloom.operators.requests import (
    RECORD_KEY,
    RESPONSE_SCHEMA,
    select_invalid_records,
    parse_records,
    select_valid_records,
)
from riskloom.plans import inputs
from riskloom.schema import ID, LABEL, PROBABILITY
from riskloom.session import run_concurrently, materialize, resolve_output_dir
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.sizing import repartition_if_needed
from riskloom.sources.store import KeyedTable, Table
from riskloom.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    read_by_event_dates,
    dedup_state_table,
    deduplicate_and_append,
    add_stored_totals,
    read_stream,
    run_stream,
)


def stream_score_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Score the valid records of incoming requests with the Production model and quarantine the invalid ones.

    If there is no Production model, the stream is not started and the requests remain pending for a later run.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream_score_requests')}/scored_requests"
    dedup_table = dedup_state_table(spark, f"{job_dir}/requests", "request_id")
    quarantine_table = Table(spark, f"{job_dir}/quarantine")
    responses_table = Table(spark, f"{job_dir}/responses", RESPONSE_SCHEMA)
    scorer = inputs.load_request_scorer(spark, data_dir, settings)

    def score_batch(batch_df: DataFrame, tag: str) -> None:
        new_df = deduplicate_and_append(
            batch_df, dedup_table, "request_id", "received_at", tag
        )
        records_df = materialize(
            parse_records(repartition_if_needed(new_df, "request_id"))
        )
        run_concurrently(
            spark,
            lambda: responses_table.append(
                scorer.respond(select_valid_records(records_df)), tag
            ),
            lambda: quarantine_table.append(select_invalid_records(records_df), tag),
        )

    if scorer:
        run_stream(
            read_stream(spark, data_dir, "score_requests", pace),
            f"{job_dir}/checkpoint",
            pace,
            score_batch,
        )
    return responses_table.read().select(
        *RECORD_KEY, "version_no", PROBABILITY, LABEL, "risk_level"
    )


def stream_prediction_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain hourly prediction volume, failed call counts and risk level distribution per model version."""
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream_prediction_monitor')}/hourly_predictions"
    keys = ["version_id", "hour_start"]
    count_exprs = {
        "row_count": count("*"),
        "unscored": count_if(~is_valid_probability()),
        **{
            f"{level.lower()}_count": count_if(risk_level() == level)
            for level in reversed(RISK_LEVELS)
        },
    }
    metrics_ddl = f"{', '.join(f'{name} bigint' for name in count_exprs)}, probability_sum double, mean_probability double"
    hourly_table = KeyedTable(
        spark,
        f"{job_dir}/hours",
        keys,
        f"version_id bigint, hour_start timestamp_ntz, {metrics_ddl}",
    )
    dedup_table = dedup_state_table(spark, f"{job_dir}/predictions", "prediction_id")

    def update_metrics(batch_df: DataFrame, tag: str) -> None:
        new_df = deduplicate_and_append(
            batch_df, dedup_table, "prediction_id", "scored_at", tag
        )
        increments_df = new_df.groupBy(
            "version_id", hour_start("scored_at").alias("hour_start")
        ).agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.sum(when(is_valid_probability(), col(PROBABILITY))).alias(
                "probability_sum"
            ),
        )
        mean_expr = F.expr("try_divide(probability_sum, row_count - unscored)")
        hourly_table.upsert(
            add_stored_totals(increments_df, hourly_table).withColumn(
                "mean_probability", mean_expr
            ),
            tag,
        )

    log_df = read_stream(spark, data_dir, "prediction_log", pace)
    run_stream(
        log_df.select("prediction_id", "version_id", "scored_at", PROBABILITY),
        f"{job_dir}/checkpoint",
        pace,
        update_metrics,
    )
    return hourly_table.read().drop("probability_sum")


def stream_match_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Left join each delivery to the predictions made for its transaction within the following hour.

    An unmatched delivery is written immediately with null prediction columns. That row is replaced when a matching
    prediction arrives, no matter how late.
    """
    job_dir = f"{resolve_output_dir(spark, output_dir, 'stream_match_predictions')}/matched_deliveries"
    deliveries_table = dedup_state_table(spark, f"{job_dir}/deliveries", "delivery_id")
    predictions_table = dedup_state_table(
        spark, f"{job_dir}/predictions", "prediction_id"
    )
    matches_table = KeyedTable(
        spark, f"{job_dir}/matches", ["delivery_id"], MATCH_SCHEMA
    )
    feed_df = read_stream(spark, data_dir, "live_transactions", pace).select(
        "delivery_id", "received_at", ID
    )
    log_df = read_stream(spark, data_dir, "prediction_log", pace).filter(
        is_valid_probability()
    )
    log_df = log_df.select("prediction_id", "scored_at", ID, "version_id", PROBABILITY)

    def update_matches(batch_df: DataFrame, tag: str) -> None:
        def append_new_records(
            table: Table, key: str, time_column: str, *other_columns: str
        ) -> DataFrame:
            return deduplicate_and_append(
                batch_df.select(key, time_column, *other_columns).dropna(
                    subset=[key, ID]
                ),
                table,
                key,
                time_column,
                tag,
            )

        new_deliveries_df, new_predictions_df = run_concurrently(
            spark,
            lambda: append_new_records(deliveries_table, *feed_df.columns),
            lambda: append_new_records(predictions_table, *log_df.columns),
        )
        new_df = new_deliveries_df.unionByName(
            new_predictions_df, allowMissingColumns=True
        )
        # The join window can cross midnight, so include the previous day's deliveries and the next day's predictions.
        affected_df = read_by_event_dates(deliveries_table, new_df, (-1, 0)).join(
            new_df.select(ID).distinct(), ID, "left_semi"
        )
        matches_table.upsert(
            match_deliveries(
                affected_df, read_by_event_dates(predictions_table, new_df, (-1, 0, 1))
            ),
            tag,
        )

    run_stream(
        feed_df.unionByName(log_df, allowMissingColumns=True),
        f"{job_dir}/checkpoint",
        pace,
        update_matches,
    )
    return matches_table.read()
