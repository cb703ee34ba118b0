"""DuckDB SQL for the expected output of the request and prediction streaming jobs once all input has been processed."""

from riskloom.plans.performance_sql import VALIDATED_PREDICTIONS
from riskloom.plans.scoring_sql import RESPONSES
from riskloom.plans.shared_sql import count_where_sql, expand_template, risk_level_sql

STREAM_SCORE_REQUESTS = f"SELECT * EXCLUDE (transaction_amt) FROM {RESPONSES}"

STREAM_PREDICTION_MONITOR = f"""
SELECT version_id, date_trunc('hour', scored_at) AS hour_start, count(*) AS row_count, count(*) - count(p) AS unscored,
    {expand_template(count_where_sql(f"lower({risk_level_sql('p')}) = '@'") + " AS @_count", ("low", "medium", "high", "critical"))},
    avg(p) AS mean_probability
FROM {VALIDATED_PREDICTIONS} GROUP BY ALL
"""

STREAM_MATCH_PREDICTIONS = f"""
SELECT delivery_id, d.transaction_id, prediction_id, version_id, fraud_probability,
    date_diff('microsecond', received_at, scored_at) / 1e6 AS wait_seconds
FROM (SELECT DISTINCT delivery_id, received_at, transaction_id FROM live_transactions) AS d
LEFT JOIN (FROM {VALIDATED_PREDICTIONS} WHERE p IS NOT NULL) AS s
    ON s.transaction_id = d.transaction_id AND scored_at BETWEEN received_at AND received_at + INTERVAL 1 HOUR
WHERE d.transaction_id IS NOT NULL
"""
