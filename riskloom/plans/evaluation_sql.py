"""DuckDB SQL reference queries for the evaluation jobs."""

from riskloom.plans.shared_sql import (
    HISTORY_WITH_SPLIT,
    PRODUCTION_VERSION,
    expand_template,
    leaves,
    metrics,
    preprocess_sql,
    score_sql,
)

_HOLDOUT = f"""(
    SELECT transaction_id, feature_vector, is_fraud
    FROM {preprocess_sql(f"(FROM {HISTORY_WITH_SPLIT} WHERE split_name = 'holdout' AND is_fraud IN (0, 1))")}
)"""

EVALUATE_PRODUCTION_MODEL = f"""
SELECT version_no, coalesce(row_count, 0) AS test_rows, coalesce(fraud_count, 0) AS test_fraud_count,
    fraud_rate AS test_fraud_rate, average_precision, roc_auc,
    {expand_template("coalesce(@, 0) AS @", ("f1_score", "precision_score", "recall_score"))}
FROM {PRODUCTION_VERSION} LEFT JOIN {metrics(score_sql(_HOLDOUT), "version_no")} USING (version_no)
"""

EARLY_STOPPING_CURVE = f"""
WITH RECURSIVE holdout AS MATERIALIZED (SELECT *, transaction_id AS row_no FROM {_HOLDOUT}), margins AS (
    SELECT version_id, is_fraud, CAST(row_number() OVER so_far AS INTEGER) AS round_no,
        list_sum(list(leaf_value) OVER so_far) AS margin
    FROM {leaves("holdout", "model_trees")} JOIN model_trees USING (tree_id) JOIN holdout USING (row_no)
    WINDOW so_far AS (PARTITION BY version_id, row_no ORDER BY tree_no, tree_id)
), curve AS MATERIALIZED (
    FROM {metrics("margins", "version_id, round_no", "margin")} WHERE average_precision IS NOT NULL
), replay AS (
    SELECT version_id, round_no, average_precision, round_no AS best_round, average_precision AS best
    FROM curve WHERE round_no = 1
    UNION ALL
    SELECT c.version_id, c.round_no, c.average_precision,
        IF(c.average_precision > best + 1e-9, c.round_no, best_round),
        IF(c.average_precision > best + 1e-9, c.average_precision, best)
    FROM replay AS r JOIN curve AS c ON c.version_id = r.version_id AND c.round_no = r.round_no + 1
    WHERE r.round_no - best_round < 50
)
SELECT version_id, round_no, average_precision, round_no = max(best_round) OVER (PARTITION BY version_id) AS is_best
FROM replay
"""
