"""DuckDB SQL reference queries for the model performance jobs."""

from riskloom.plans.shared_sql import (
    LATEST_DELIVERIES,
    PREDICTIONS,
    count_where_sql,
    risk_level_sql,
    metrics,
)

# Check for NaN explicitly: Parquet min/max statistics exclude NaN, and DuckDB optimizes away
# a range predicate that those statistics suggest is always true.
VALIDATED_PREDICTIONS = f"""(
    SELECT *, IF(fraud_probability BETWEEN 0 AND 1 AND NOT isnan(fraud_probability), fraud_probability, NULL) AS p
    FROM {PREDICTIONS}
)"""
_LABELLED_PREDICTIONS = f"""(
    SELECT *, date_trunc('week', scored_at)::DATE AS week_start
    FROM {VALIDATED_PREDICTIONS} WHERE p IS NOT NULL AND is_fraud IN (0, 1)
)"""
_CURVE_POINTS = f"""(
    SELECT DISTINCT version_id, p AS threshold, count(is_fraud) OVER above AS flagged,
        {count_where_sql("is_fraud = 1")} OVER above AS caught,
        {count_where_sql("is_fraud = 1")} OVER whole AS frauds, {count_where_sql("is_fraud = 0")} OVER whole AS legitimate
    FROM (SELECT version_id, p, is_fraud FROM {_LABELLED_PREDICTIONS} UNION ALL SELECT DISTINCT version_id, 2, NULL FROM {_LABELLED_PREDICTIONS})
    WINDOW whole AS (PARTITION BY version_id), above AS (PARTITION BY version_id ORDER BY p DESC)
)"""

ASSIGN_RISK_LEVELS = f"""
SELECT prediction_id, p >= 0.5 AS flagged, {risk_level_sql("p")} AS risk_level, round_even(p, 4) AS rounded_probability
FROM {VALIDATED_PREDICTIONS}
"""

BATCH_SUMMARY = f"""
SELECT batch_id, count(*) AS total_transactions, count(*) - count(p) AS unscored,
    {count_where_sql("p >= 0.5")} AS flagged_as_fraud, max(p) AS max_probability, min(scored_at) AS first_scored_at
FROM {VALIDATED_PREDICTIONS} GROUP BY batch_id
"""

CONFUSION_MATRIX = f"""
SELECT version_id, actual_class, predicted_class, count(prediction_id) AS row_count
FROM (
    SELECT DISTINCT version_id, unnest([0, 0, 1, 1]) AS actual_class, unnest([0, 1, 0, 1]) AS predicted_class
    FROM {_LABELLED_PREDICTIONS}
) LEFT JOIN (
    SELECT *, is_fraud AS actual_class, (p >= 0.5)::INTEGER AS predicted_class FROM {_LABELLED_PREDICTIONS}
) USING (version_id, actual_class, predicted_class)
GROUP BY ALL
"""

EVALUATION_SUMMARY = f"SELECT * EXCLUDE (flagged_count, caught) FROM {metrics(_LABELLED_PREDICTIONS, 'version_id')}"

PRECISION_RECALL_CURVE = f"""
SELECT version_id, threshold, flagged AS flagged_count, caught AS true_positives,
    IF(flagged = 0, 1, caught / flagged) AS precision_score, IF(frauds = 0, 0, caught / frauds) AS recall_score
FROM {_CURVE_POINTS}
"""

ROC_CURVE = f"""
SELECT version_id, threshold, caught AS true_positives, flagged - caught AS false_positives,
    caught / nullif(frauds, 0) AS true_positive_rate, (flagged - caught) / nullif(legitimate, 0) AS false_positive_rate
FROM {_CURVE_POINTS}
"""

BEST_F1_THRESHOLD = f"""
SELECT version_id, threshold AS best_threshold, 2 * caught / (flagged + frauds) AS f1_score,
    caught / flagged AS precision_score, caught / frauds AS recall_score, flagged AS flagged_count, f1_at_default
FROM {_CURVE_POINTS} JOIN (SELECT version_id, f1_score AS f1_at_default FROM ({EVALUATION_SUMMARY})) USING (version_id)
WHERE frauds > 0 AND threshold <= 1
QUALIFY row_number() OVER (PARTITION BY version_id ORDER BY f1_score DESC, threshold DESC) = 1
"""

RISK_LEVEL_OUTCOMES = f"""
SELECT *, fraud_count / nullif(labelled_count, 0) AS fraud_rate,
    fraud_count / nullif(sum(fraud_count) OVER (PARTITION BY version_id), 0) AS share_of_frauds
FROM (
    SELECT version_id, {risk_level_sql("p")} AS risk_level, count(*) AS row_count, avg(p) AS mean_probability,
        {count_where_sql("is_fraud IN (0, 1)")} AS labelled_count, {count_where_sql("is_fraud = 1")} AS fraud_count
    FROM {VALIDATED_PREDICTIONS} WHERE p IS NOT NULL GROUP BY ALL
)
"""

WEEKLY_MODEL_PERFORMANCE = f"""
SELECT version_id, week_start, row_count, fraud_count, average_precision, roc_auc, f1_score,
    average_precision / arg_min(average_precision, week_start) OVER (PARTITION BY version_id) AS ratio_to_first_week
FROM {metrics(_LABELLED_PREDICTIONS, "version_id, week_start")}
"""

COMPARE_MODEL_VERSIONS = f"""
WITH kept AS (
    FROM {_LABELLED_PREDICTIONS} WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY version_id, transaction_id ORDER BY scored_at DESC, prediction_id DESC) = 1
), pairs AS (
    SELECT a.version_id AS version_a, b.version_id AS version_b, is_fraud, a.p AS pa, b.p AS pb
    FROM kept AS a JOIN kept AS b USING (transaction_id, is_fraud) WHERE a.version_id < b.version_id
)
SELECT version_a, version_b, a.row_count AS shared_count, a.fraud_count, both_flagged, only_a_flagged, only_b_flagged,
    a.average_precision AS average_precision_a, b.average_precision AS average_precision_b
FROM (
    SELECT version_a, version_b, {count_where_sql("pa >= 0.5 AND pb >= 0.5")} AS both_flagged,
        {count_where_sql("pa >= 0.5 AND pb < 0.5")} AS only_a_flagged,
        {count_where_sql("pa < 0.5 AND pb >= 0.5")} AS only_b_flagged
    FROM pairs GROUP BY ALL
)
JOIN {metrics("pairs", "version_a, version_b", "pa")} AS a USING (version_a, version_b)
JOIN {metrics("pairs", "version_a, version_b", "pb")} AS b USING (version_a, version_b)
"""

METRICS_BY_PRODUCT = f"""
WITH priced AS (
    SELECT version_id, fraud_probability, logged.is_fraud, coalesce(product_cd, 'unknown') AS product_cd,
        IF(logged.is_fraud = 1 AND transaction_amt > 0, transaction_amt, 0) AS loss
    FROM {_LABELLED_PREDICTIONS} AS logged LEFT JOIN {LATEST_DELIVERIES} USING (transaction_id)
)
SELECT version_id, product_cd, row_count, fraud_count, flagged_count, average_precision, caught_amount, missed_amount
FROM {metrics("priced", "version_id, product_cd")} JOIN (
    SELECT version_id, product_cd, sum(IF(fraud_probability >= 0.5, loss, 0)) AS caught_amount,
        sum(IF(fraud_probability < 0.5, loss, 0)) AS missed_amount
    FROM priced GROUP BY ALL
) USING (version_id, product_cd)
"""
