"""Drift detection jobs that compare production data with historical data. The live feed is not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    get,
    inline,
    lit,
    sequence,
    size,
    when,
)

from riskloom.functions.clock import week_start
from riskloom.functions.missing import is_present_sql
from riskloom.functions.risk import is_flagged, is_valid_probability
from riskloom.operators import drift, sketches, stability
from riskloom.operators.lookup import Lookup
from riskloom.operators.predictions import deduplicate_predictions
from riskloom.operators.prepared_counts import prepared_counts
from riskloom.operators.value_counts import COLUMN, fill_missing_column_results, melt
from riskloom.operators.window_drift import compare_windows
from riskloom.plans import inputs
from riskloom.schema import (
    FEATURES,
    LABEL,
    NUMERIC_FEATURES,
    PROBABILITY,
    STORED_FEATURES,
    TEXT_FEATURES,
    TIME,
)
from riskloom.session import run_concurrently, materialize, resolve_output_dir
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.store import KeyedTable, Table, json_report
from riskloom.sources.tables import table_path
from riskloom.sources.transactions import read_transactions

_COUNTS = ["reference_count", "current_count"]
_VERDICT = [
    "number_drifted_columns",
    "share_drifted_columns",
    "dataset_drift",
    "drift_detected",
]

# Binary columns mapped to their (positive, negative) values.
TWO_VALUED_COLUMNS = {
    **{f"m{i}": ("T", "F") for i in (1, 2, 3, 5, 6, 7, 8, 9)},
    LABEL: (1, 0),
}


def drift_summary(
    reference_df: DataFrame,
    current_df: DataFrame,
    settings: Settings,
    processed: bool = False,
) -> DataFrame:
    """Return one row of dataset-level and per-column drift results for the model features and label in both inputs.

    Raw transactions are compared after preprocessing fitted on the reference. If ``processed`` is true, the inputs
    are compared as is.
    """
    common_cols = [
        name
        for name in (TIME, *FEATURES, LABEL)
        if name in reference_df.columns and name in current_df.columns
    ]
    if not set(common_cols) & set(FEATURES):
        raise ValueError("The reference and the current data have no feature in common")
    label_cols = [LABEL] if LABEL in common_cols else []
    if processed:
        counts_df = drift.paired_counts(
            reference_df,
            current_df,
            [*(name for name in FEATURES if name in common_cols), *label_cols],
        )
    else:
        counts_df = prepared_counts(
            reference_df.selectExpr(*common_cols),
            current_df.selectExpr(*common_cols),
            label_cols,
        )
    column_drift_df = drift.judge_by_distance(
        drift.compare_distributions(counts_df), settings.drift, [*TEXT_FEATURES, LABEL]
    )
    return drift.summarise_drift(column_drift_df, settings.drift)


def monitor(
    spark: SparkSession,
    reference_path: str,
    current_path: str,
    output_dir: str,
    settings: Settings = DEFAULTS,
    processed: bool = False,
) -> DataFrame:
    """Compare two datasets, write the report as JSON, archive a timestamped copy, and alert on drift."""
    now = datetime.now(UTC)
    input_dfs = (
        read_transactions(spark, path) for path in (reference_path, current_path)
    )
    summary_df = drift_summary(*input_dfs, settings, processed).select(
        lit(now.isoformat()).alias("reported_at"),
        lit(settings.drift.alert_share).alias("drift_threshold"),
        "*",
    )
    report_df = (
        json_report(spark, f"{output_dir}/drift_reports/{now:%Y/%m/%d/%H%M%S}")
        .replace(summary_df)
        .read()
    )
    run_concurrently(
        spark,
        lambda: json_report(spark, f"{output_dir}/drift_metrics").replace(report_df),
        lambda: Table(spark, f"{output_dir}/alerts").append(
            drift.alerts(report_df, settings.drift, ["reported_at"])
        ),
    )
    return report_df


def monitor_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compare live and historical data on every preprocessed feature, write the report and alert on drift."""
    paths = (
        table_path(data_dir, name)
        for name in ("card_transactions", "live_transactions")
    )
    report_df = monitor(
        spark, *paths, resolve_output_dir(spark, output_dir, "monitor_drift"), settings
    )
    return report_df.select(inline("columns"), *_VERDICT).withColumnRenamed(
        "drifted", "column_drifted"
    )


def _load_paired_counts(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return drift.paired_counts(
        inputs.history(spark, data_dir), inputs.feed(spark, data_dir), columns
    )


def drift_wasserstein(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in each numeric feature by Wasserstein distance, normalized by the reference standard deviation."""
    results_df = (
        drift.compare_distributions(
            _load_paired_counts(spark, data_dir, NUMERIC_FEATURES)
        )
        .select(
            COLUMN, *_COUNTS, "distance", drift.wasserstein_score().alias("drift_score")
        )
        .withColumn("drifted", col("drift_score") >= settings.drift.distance_threshold)
    )
    return fill_missing_column_results(results_df, NUMERIC_FEATURES, zero=_COUNTS)


def drift_ks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Test each numeric feature for drift with the two-sample Kolmogorov-Smirnov test."""
    results_df = (
        drift.compare_distributions(
            _load_paired_counts(spark, data_dir, NUMERIC_FEATURES)
        )
        .select(COLUMN, *_COUNTS, "ks_statistic", drift.ks_p_value().alias("p_value"))
        .withColumn("drifted", col("p_value") < settings.drift.p_value_threshold)
    )
    return fill_missing_column_results(results_df, NUMERIC_FEATURES, zero=_COUNTS)


def drift_jensen_shannon(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure drift in the distribution of each categorical feature by Jensen-Shannon distance."""
    results_df = (
        drift.compare_distributions(_load_paired_counts(spark, data_dir, TEXT_FEATURES))
        .withColumnsRenamed(
            {"distinct_count": "category_count", "new_values": "new_categories"}
        )
        .select(
            COLUMN,
            "category_count",
            "new_categories",
            drift.jensen_shannon_score().alias("drift_score"),
        )
        .withColumn("drifted", col("drift_score") >= settings.drift.distance_threshold)
    )
    return fill_missing_column_results(
        results_df, TEXT_FEATURES, zero=["category_count", "new_categories"]
    )


def drift_chi_square(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a chi-square goodness-of-fit test of live against historical frequencies for each categorical feature."""
    p_value = drift.goodness_of_fit_p_value().alias("p_value")
    results_df = (
        drift.compare_distributions(_load_paired_counts(spark, data_dir, TEXT_FEATURES))
        .select(COLUMN, "unseen_rows", "chi_square", "degrees_of_freedom", p_value)
        .withColumn("drifted", col("p_value") < settings.drift.p_value_threshold)
    )
    return fill_missing_column_results(results_df, TEXT_FEATURES)


def drift_proportion_z(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run a two-proportion z-test on the binary match flags and the fraud label."""
    input_dfs = inputs.history(spark, data_dir), inputs.feed(spark, data_dir)
    results_df = drift.compare_proportions(
        *input_dfs, TWO_VALUED_COLUMNS, settings.drift
    )
    return fill_missing_column_results(
        results_df, list(TWO_VALUED_COLUMNS), zero=_COUNTS
    )


def drift_psi(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each numeric feature's population stability index over its historical deciles."""
    reference_bins_df = stability.reference_bins(
        inputs.history(spark, data_dir), NUMERIC_FEATURES
    )
    current_bins_df = stability.aggregate_bin_counts(
        melt(inputs.feed(spark, data_dir), NUMERIC_FEATURES), reference_bins_df
    )
    results_df = (
        reference_bins_df.join(current_bins_df, COLUMN, "left")
        .select(
            COLUMN,
            (size("edges") + 1).alias("bin_count"),
            stability.population_stability_index().alias("psi"),
        )
        .withColumn("drifted", col("psi") >= settings.drift.psi_threshold)
    )
    return fill_missing_column_results(results_df, NUMERIC_FEATURES)


def column_drift_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report drift per product and feature, selecting each test by column type and reference sample size."""
    product_col = "product_cd"
    input_dfs = (
        read(spark, data_dir).filter(is_present_sql(product_col, "string"))
        for read in (inputs.history, inputs.feed)
    )
    counts_df = drift.paired_counts(
        *input_dfs,
        [name for name in STORED_FEATURES if name != product_col],
        [product_col],
    )
    column_drift_df = drift.judge_by_sample_size(
        drift.compare_distributions(counts_df, [product_col]), settings.drift
    )
    return column_drift_df.select(
        product_col, COLUMN, "reference_count", "stattest", "drift_score", "drifted"
    )


def _summarise_window_drift(
    reference_df: DataFrame,
    current_df: DataFrame,
    date_col: str,
    window_days: int,
    settings: Settings,
) -> DataFrame:
    column_drift_df = drift.judge_by_distance(
        compare_windows(
            reference_df, current_df, STORED_FEATURES, date_col, window_days
        ),
        settings.drift,
    )
    return drift.summarise_drift(column_drift_df, settings.drift, [date_col])


def daily_window_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    report_date: str | None = None,
) -> DataFrame:
    """Report drift over each day's trailing week of live data. Reports are upserted by date, so reruns replace them.

    All dates are backfilled unless a single ``report_date``, such as ``2025-07-21``, is given.
    """
    window_days = settings.drift.window_days
    current_df = inputs.feed(spark, data_dir).withColumn(
        "report_date", col("received_at").cast("date")
    )
    report_filter = col("youngest") == 0
    if report_date:
        end_date = date.fromisoformat(report_date)
        current_df = current_df.filter(
            col("report_date").between(end_date - timedelta(window_days - 1), end_date)
        )
        report_filter &= col("report_date") == end_date
    window_counts_df = (
        current_df.groupBy("report_date")
        .count()
        .select("*", explode(sequence(lit(0), lit(window_days - 1))).alias("age"))
        .groupBy(date_add("report_date", "age").alias("report_date"))
        .agg(F.sum("count").alias("window_rows"), F.min("age").alias("youngest"))
        .filter(report_filter)
    )
    summaries_df = _summarise_window_drift(
        inputs.history(spark, data_dir),
        current_df,
        "report_date",
        window_days,
        settings,
    )
    reports_df = materialize(
        window_counts_df.join(summaries_df, "report_date", "left")
        .select("report_date", "window_rows", "columns_compared", *_VERDICT, "columns")
        .withColumn(
            "reliable", col("window_rows") >= settings.drift.reliable_window_rows
        )
        .fillna(0)
        .fillna(False)
    )
    output_path = resolve_output_dir(spark, output_dir, "daily_window_drift")
    KeyedTable(
        spark,
        f"{output_path}/daily_drift",
        ["report_date"],
        partition_by=["report_date"],
    ).upsert(reports_df)
    return reports_df.drop("columns")


def drift_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Idempotently write one alert per drifted week of live data, with details on the tracked columns."""
    current_df = inputs.feed(spark, data_dir).withColumn(
        "week_start", week_start("received_at")
    )
    summaries_df = _summarise_window_drift(
        inputs.history(spark, data_dir), current_df, "week_start", 1, settings
    )
    alerts_df = materialize(drift.alerts(summaries_df, settings.drift, ["week_start"]))
    Table(
        spark, f"{resolve_output_dir(spark, output_dir, 'drift_alerts')}/weekly_alerts"
    ).append_new(alerts_df, ["week_start"])
    return (
        alerts_df.withColumn(COLUMN, explode(lit(list(settings.drift.tracked_columns))))
        .withColumn(
            "result",
            get(F.filter("tracked", lambda result: result[COLUMN] == col(COLUMN)), 0),
        )
        .selectExpr(
            "week_start",
            COLUMN,
            "share_drifted_columns",
            "number_drifted_columns",
            "result.stattest",
            "result.drift_score",
            "result.drifted AS column_drifted",
        )
    )


def prediction_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure weekly score drift for each model version, using its first week as the reference."""
    keys = ["version_id", "week_start"]
    valid_df = (
        inputs.prediction_log(spark, data_dir)
        .filter(is_valid_probability())
        .withColumn("week_start", week_start("scored_at"))
    )
    scores_df, first_week_lookup = run_concurrently(
        spark,
        lambda: materialize(deduplicate_predictions(valid_df, *keys, PROBABILITY)),
        lambda: Lookup.of(
            valid_df.groupBy("version_id").agg(F.min("week_start").alias("first_week")),
            ["version_id"],
        ),
    )
    reference_df = first_week_lookup.attach(scores_df, ["prediction_id"]).filter(
        "week_start = first_week"
    )
    distances_df = compare_windows(
        reference_df, scores_df, [PROBABILITY], "week_start", by=["version_id"]
    )
    weekly_stats_df = scores_df.groupBy(*keys).agg(
        count("*").alias("row_count"),
        avg(PROBABILITY).alias("mean_probability"),
        avg(is_flagged(settings.evaluation.threshold).cast("int")).alias(
            "flagged_share"
        ),
    )
    return weekly_stats_df.join(
        distances_df.select(*keys, drift.wasserstein_score().alias("drift_score")), keys
    ).withColumn("drifted", col("drift_score") >= settings.drift.distance_threshold)


def approx_distinct_counts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each feature's cardinality across historical and live data, and select its drift test."""
    combined_df = inputs.history(spark, data_dir).unionByName(
        inputs.feed(spark, data_dir), allowMissingColumns=True
    )
    estimates_df = fill_missing_column_results(
        sketches.approx_distinct(combined_df, STORED_FEATURES),
        STORED_FEATURES,
        ["approx_distinct"],
    )
    is_continuous = col(COLUMN).isin(*NUMERIC_FEATURES) & (
        col("approx_distinct") > settings.drift.max_discrete_values
    )
    return estimates_df.withColumn(
        "stattest", when(is_continuous, "wasserstein").otherwise("jensen_shannon")
    )


def approx_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the Kolmogorov-Smirnov statistic from sketches for each numeric feature and week of live data."""
    current_df = inputs.feed(spark, data_dir).withColumn(
        "week_start", week_start("received_at")
    )
    return sketches.approx_ks(
        inputs.history(spark, data_dir), current_df, NUMERIC_FEATURES, ["week_start"]
    )
