"""Exact classification metrics and curves for any number of groups.

Every input row must have a valid ``fraud_probability`` and an ``is_fraud`` of 0 or 1. Tied scores are first aggregated
into one row per threshold, which defines how the metrics handle ties and reduces skew from very frequent scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, floor, inline, log, log1p

from riskloom.operators.ordering import running_totals
from riskloom.schema import LABEL, PROBABILITY
from riskloom.session import materialize
from riskloom.settings import DEFAULTS

METRICS = (
    "average_precision",
    "roc_auc",
    "precision_score",
    "recall_score",
    "f1_score",
)
TEST_METRICS_SCHEMA = (
    "test_rows bigint, test_fraud_count bigint, test_fraud_rate double, average_precision double, roc_auc double, "
    "f1_score double, precision_score double, recall_score double"
)

# Sentinel threshold above any probability, used for the extra endpoint of each curve.
UNREACHABLE_THRESHOLD = 2.0

BINS_PER_LOG_ODDS = 512
ROC_AUC_TOLERANCE = 0.002
AVERAGE_PRECISION_TOLERANCE = 0.01


def counts_by_threshold(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    score: str = PROBABILITY,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Count rows (``n``) and ``frauds`` per group and score (``threshold``), with running totals by descending score."""
    counts_df = scored_df.groupBy(*group_cols, col(score).alias("threshold")).agg(
        count("*").alias("n"),
        F.sum(LABEL).alias("frauds"),
        *(F.sum(name).alias(name) for name in sums),
    )
    return _descending_running_totals(counts_df, group_cols)


def ranking_metrics(
    scored_df: DataFrame,
    group_cols: Sequence[str] = (),
    threshold: float = DEFAULTS.evaluation.threshold,
    score: str = PROBABILITY,
    sums: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, ``METRICS`` and totals of the ``sums`` columns per group.

    Average precision is not interpolated, and ROC-AUC counts ties as half; both are null unless both classes occur.
    Precision, recall and F1 are evaluated at ``threshold`` and are 0 when the denominator is zero.
    """
    extra_aggs = [F.sum(name).alias(name) for name in sums]
    return _aggregate_metrics(
        counts_by_threshold(scored_df, group_cols, score, sums),
        group_cols,
        threshold,
        extra_aggs,
    )


def holdout_metrics(scored_df: DataFrame, threshold: float) -> DataFrame:
    """Return one ``TEST_METRICS_SCHEMA`` row for a test set, plus a ``confusion_matrix`` indexed [actual][predicted]."""
    false_positives_sql = "flagged_count - caught_count"
    return ranking_metrics(scored_df, threshold=threshold).selectExpr(
        "row_count AS test_rows",
        "fraud_count AS test_fraud_count",
        "fraud_rate AS test_fraud_rate",
        "average_precision",
        "roc_auc",
        "f1_score",
        "precision_score",
        "recall_score",
        f"""array(
            array(row_count - fraud_count - ({false_positives_sql}), {false_positives_sql}),
            array(fraud_count - caught_count, caught_count)
        ) AS confusion_matrix""",
    )


def approx_ranking_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Approximate ``ranking_metrics`` using a log-odds histogram whose size is independent of the row count.

    Scores in the same bin are treated as tied. The histogram also bounds the resulting error; groups whose scores are so
    tightly clustered that the bound exceeds the tolerance fall back to the exact computation.
    """
    log_odds = log(PROBABILITY) - log1p(-col(PROBABILITY))
    histogram_df = scored_df.groupBy(
        *group_cols, floor(log_odds * BINS_PER_LOG_ODDS), col(PROBABILITY) == 1
    ).agg(
        F.min(PROBABILITY).alias("threshold"),
        (F.min(PROBABILITY) < F.max(PROBABILITY)).alias("mixed"),
        count("*").alias("n"),
        F.sum(LABEL).alias("frauds"),
    )
    counts_df = _descending_running_totals(
        histogram_df.select(*group_cols, "threshold", "mixed", "n", "frauds"),
        group_cols,
    )
    best_precision = "frauds_running / (n_running - n + frauds)"
    worst_precision = "(frauds_running - frauds + 1) / (n_running - frauds + 1)"
    within_tolerance = expr(f"""
        sum(IF(mixed, double(frauds) * (n - frauds) / 2, 0))
            <= {ROC_AUC_TOLERANCE}D * sum(frauds) * sum(n - frauds)
        AND sum(IF(mixed AND frauds > 0, frauds * ({best_precision} - {worst_precision}), 0))
            <= {AVERAGE_PRECISION_TOLERANCE}D * sum(frauds)
    """)
    estimates_df = materialize(
        _aggregate_metrics(
            counts_df,
            group_cols,
            DEFAULTS.evaluation.threshold,
            [within_tolerance.alias("trusted")],
        )
    )
    accepted_df = estimates_df.filter("trusted").drop("trusted")
    fallback_df = estimates_df.filter("NOT trusted").select(*group_cols)
    if fallback_df.isEmpty():
        return accepted_df
    return accepted_df.unionByName(
        ranking_metrics(
            (
                scored_df.join(fallback_df, list(group_cols), "left_semi")
                if group_cols
                else scored_df
            ),
            group_cols,
        )
    )


def precision_recall_points(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Return precision and recall at each distinct score, plus the endpoint with precision 1 and recall 0."""
    return _curve_points(scored_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "flagged AS flagged_count",
        "caught AS true_positives",
        "coalesce(try_divide(caught, flagged), 1) AS precision_score",
        "coalesce(try_divide(caught, frauds_total), 0) AS recall_score",
    )


def roc_points(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return TPR and FPR at each distinct score, plus the origin. A rate is null if its class is absent."""
    return _curve_points(scored_df, group_cols).selectExpr(
        *group_cols,
        "threshold",
        "caught AS true_positives",
        "flagged - caught AS false_positives",
        "try_divide(caught, frauds_total) AS true_positive_rate",
        "try_divide(flagged - caught, n_total - frauds_total) AS false_positive_rate",
    )


def best_f1(
    scored_df: DataFrame,
    group_cols: Sequence[str],
    default_threshold: float = DEFAULTS.evaluation.threshold,
) -> DataFrame:
    """Return the highest F1-maximizing threshold, its metrics and F1 at ``default_threshold`` per group with fraud."""
    counts_df = counts_by_threshold(scored_df, group_cols).filter("frauds_total > 0")
    candidate = expr("""struct(
        2 * frauds_running / (n_running + frauds_total) AS f1_score,
        threshold AS best_threshold,
        frauds_running / n_running AS precision_score,
        frauds_running / frauds_total AS recall_score,
        n_running AS flagged_count
    )""")
    summary_df = _aggregate_metrics(
        counts_df, group_cols, default_threshold, [F.max(candidate).alias("best")]
    )
    best_fields = (
        "best_threshold",
        "f1_score",
        "precision_score",
        "recall_score",
        "flagged_count",
    )
    return summary_df.select(
        *group_cols,
        *(f"best.{name}" for name in best_fields),
        col("f1_score").alias("f1_at_default"),
    )


def confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Return four rows per group, with the ``row_count`` for each (``actual_class``, ``predicted_class``) pair."""
    cells_sql = ", ".join(
        f"named_struct('actual_class', {actual}, 'predicted_class', {predicted}, 'row_count', "
        f"count_if({LABEL} = {actual} AND int({PROBABILITY} >= {threshold}D) = {predicted}))"
        for actual in (0, 1)
        for predicted in (0, 1)
    )
    return (
        scored_df.groupBy(*group_cols)
        .agg(expr(f"array({cells_sql})").alias("cells"))
        .select(*group_cols, inline("cells"))
    )


def _descending_running_totals(
    counts_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    return running_totals(counts_df, group_cols, [desc("threshold")], ["n", "frauds"])


def _aggregate_metrics(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    threshold: float,
    extra_aggs: Sequence[Column],
) -> DataFrame:
    sum_terms = {
        "row_count": "n",
        "fraud_count": "frauds",
        "flagged_count": f"IF(threshold >= {threshold}D, n, 0)",
        "caught_count": f"IF(threshold >= {threshold}D, frauds, 0)",
        "average_precision": "frauds * (frauds_running / n_running)",
        "roc_auc": "(n - frauds) * (frauds_running - frauds / 2)",
    }
    has_both_classes = "fraud_count BETWEEN 1 AND row_count - 1"
    ratios = {
        "fraud_rate": "try_divide(fraud_count, row_count)",
        "average_precision": f"IF({has_both_classes}, average_precision / fraud_count, NULL)",
        "roc_auc": f"IF({has_both_classes}, roc_auc / fraud_count / (row_count - fraud_count), NULL)",
        "precision_score": "coalesce(try_divide(caught_count, flagged_count), 0)",
        "recall_score": "coalesce(try_divide(caught_count, fraud_count), 0)",
        "f1_score": "coalesce(try_divide(2 * caught_count, flagged_count + fraud_count), 0)",
    }
    return (
        counts_df.groupBy(*group_cols)
        .agg(
            *(
                expr(f"coalesce(sum({term}), 0) AS {name}")
                for name, term in sum_terms.items()
            ),
            *extra_aggs,
        )
        .withColumns({name: expr(sql) for name, sql in ratios.items()})
    )


def _curve_points(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return (threshold, flagged, caught) per distinct score, plus a point at ``UNREACHABLE_THRESHOLD`` per group."""
    point_sql = "named_struct('threshold', threshold, 'flagged', n_running, 'caught', frauds_running)"
    endpoint_sql = f"named_struct('threshold', {UNREACHABLE_THRESHOLD}D, 'flagged', 0L, 'caught', 0L)"
    all_points_sql = f"inline(IF(n_running = n, array({endpoint_sql}, {point_sql}), array({point_sql})))"
    return counts_by_threshold(scored_df, group_cols).selectExpr(
        *group_cols, "n_total", "frauds_total", all_points_sql
    )
