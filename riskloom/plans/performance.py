"""Jobs that report deployed model performance from the prediction log. Duplicate log rows are always counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    first,
    greatest,
    lit,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.clock import utc_now, week_start
from riskloom.functions.missing import finite_or_null, value_or_null_sql
from riskloom.functions.risk import (
    is_flagged,
    is_labelled,
    is_valid_probability,
    risk_level,
    rounded_probability,
)
from riskloom.operators import ranking
from riskloom.operators.categories import UNKNOWN
from riskloom.operators.deliveries import latest_deliveries
from riskloom.operators.lookup import Lookup
from riskloom.operators.predictions import (
    compare_versions,
    deduplicate_predictions,
    get_labelled_predictions,
)
from riskloom.plans import inputs
from riskloom.schema import AMOUNT, ID, LABEL, PROBABILITY
from riskloom.session import materialize, resolve_output_dir
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.store import Table

_VERSION = ["version_id"]

# Accuracy for percentile_approx: the relative rank error is at most 1 / LATENCY_ACCURACY.
LATENCY_ACCURACY = 10_000


def _load_labelled_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return get_labelled_predictions(inputs.prediction_log(spark, data_dir), *columns)


def assign_risk_levels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map each logged probability to a fraud flag, a risk level and the rounded value used in responses."""
    return deduplicate_predictions(
        inputs.prediction_log(spark, data_dir), PROBABILITY
    ).select(
        "prediction_id",
        is_flagged(settings.evaluation.threshold).alias("flagged"),
        risk_level().alias("risk_level"),
        rounded_probability().alias("rounded_probability"),
    )


def batch_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each scoring batch with its total, flagged and unscored record counts."""
    predictions_df = deduplicate_predictions(
        inputs.prediction_log(spark, data_dir), "batch_id", "scored_at", PROBABILITY
    )
    return predictions_df.groupBy("batch_id").agg(
        count("*").alias("total_transactions"),
        count_if(~is_valid_probability()).alias("unscored"),
        count_if(is_flagged(settings.evaluation.threshold)).alias("flagged_as_fraud"),
        F.max(when(is_valid_probability(), col(PROBABILITY))).alias("max_probability"),
        F.min("scored_at").alias("first_scored_at"),
    )


def confusion_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the confusion matrix for each model version."""
    return ranking.confusion_counts(
        _load_labelled_predictions(spark, data_dir),
        _VERSION,
        settings.evaluation.threshold,
    )


def evaluation_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute exact metrics for each model version and append them to a metrics table with a timestamp."""
    metrics_df = ranking.ranking_metrics(
        _load_labelled_predictions(spark, data_dir),
        _VERSION,
        settings.evaluation.threshold,
    )
    summary_df = materialize(
        metrics_df.select(
            "version_id", "row_count", "fraud_count", "fraud_rate", *ranking.METRICS
        )
    )
    output_path = resolve_output_dir(spark, output_dir, "evaluation_summary")
    Table(spark, f"{output_path}/version_metrics").append(
        summary_df.withColumn("evaluated_at", utc_now())
    )
    return summary_df


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each version's ROC-AUC (within 0.002) and average precision (within 0.01) from a score histogram."""
    return ranking.approx_ranking_metrics(
        _load_labelled_predictions(spark, data_dir), _VERSION
    ).selectExpr(
        "version_id",
        "row_count",
        "fraud_count",
        "roc_auc AS approx_roc_auc",
        "average_precision AS approx_average_precision",
    )


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's precision and recall at every distinct threshold."""
    return ranking.precision_recall_points(
        _load_labelled_predictions(spark, data_dir), _VERSION
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model version's true and false positive rates at every distinct threshold."""
    return ranking.roc_points(_load_labelled_predictions(spark, data_dir), _VERSION)


def best_f1_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the threshold with the best F1 for each model version and compare it with the configured threshold."""
    return ranking.best_f1(
        _load_labelled_predictions(spark, data_dir),
        _VERSION,
        settings.evaluation.threshold,
    )


def risk_level_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each risk level's observed fraud rate with its mean predicted probability."""
    valid_df = inputs.prediction_log(spark, data_dir).filter(is_valid_probability())
    predictions_df = deduplicate_predictions(valid_df, "version_id", PROBABILITY, LABEL)
    level_stats_df = predictions_df.groupBy(
        "version_id", risk_level().alias("risk_level")
    ).agg(
        count("*").alias("row_count"),
        avg(PROBABILITY).alias("mean_probability"),
        count_if(is_labelled()).alias("labelled_count"),
        count_if(col(LABEL) == 1).alias("fraud_count"),
    )
    return level_stats_df.withColumns(
        {
            "fraud_rate": try_divide("fraud_count", "labelled_count"),
            "share_of_frauds": try_divide(
                "fraud_count",
                F.sum("fraud_count").over(Window.partitionBy("version_id")),
            ),
        }
    )


def weekly_model_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each version's weekly ranking metrics, including average precision relative to its first week."""
    group_keys = ["version_id", "week_start"]
    predictions_df = _load_labelled_predictions(
        spark, data_dir, "scored_at"
    ).withColumn("week_start", week_start("scored_at"))
    version_window = Window.partitionBy("version_id").orderBy("week_start")
    first_week_avg_precision = first("average_precision", ignorenulls=True).over(
        version_window
    )
    return ranking.ranking_metrics(
        predictions_df, group_keys, settings.evaluation.threshold
    ).select(
        *group_keys,
        "row_count",
        "fraud_count",
        "average_precision",
        "roc_auc",
        "f1_score",
        (col("average_precision") / first_week_avg_precision).alias(
            "ratio_to_first_week"
        ),
    )


def compare_model_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare pairs of model versions on the transactions both scored, to inform promotion decisions."""
    return compare_versions(
        inputs.prediction_log(spark, data_dir), settings.evaluation.threshold
    )


def metrics_by_product(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute metrics by model version and product, including caught and missed fraud amounts."""
    threshold = settings.evaluation.threshold
    group_keys = ["version_id", "product_cd"]
    transactions_df = latest_deliveries(inputs.feed(spark, data_dir)).select(
        ID,
        expr(value_or_null_sql("product_cd", "string")).alias("product_cd"),
        greatest(finite_or_null(AMOUNT), lit(0.0)).alias("at_stake"),
    )
    fraud_amount = col(LABEL) * zeroifnull("at_stake")
    flagged = is_flagged(threshold).cast("int")
    amount_columns = {
        "caught_amount": fraud_amount * flagged,
        "missed_amount": fraud_amount * (1 - flagged),
    }
    predictions_df = Lookup.of(transactions_df, [ID]).attach(
        _load_labelled_predictions(spark, data_dir, ID), ["prediction_id"]
    )
    enriched_df = predictions_df.fillna({"product_cd": UNKNOWN}).withColumns(
        amount_columns
    )
    return ranking.ranking_metrics(
        enriched_df, group_keys, threshold, sums=list(amount_columns)
    ).select(
        *group_keys,
        "row_count",
        "fraud_count",
        "flagged_count",
        "average_precision",
        *amount_columns,
    )


def approx_latency_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each version's approximate daily p50 and p99 latency, and how many records missed the latency target."""
    valid_latency_df = inputs.prediction_log(spark, data_dir).filter(
        finite_or_null("latency_ms") >= 0
    )
    predictions_df = deduplicate_predictions(
        valid_latency_df, "version_id", "scored_at", "latency_ms"
    )
    percentiles = percentile_approx("latency_ms", [0.5, 0.99], LATENCY_ACCURACY)
    return predictions_df.groupBy(
        "version_id", col("scored_at").cast("date").alias("scored_date")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("latency_ms") >= settings.evaluation.latency_target_ms).alias(
            "slow_count"
        ),
        percentiles[0].alias("p50_ms"),
        percentiles[1].alias("p99_ms"),
    )
