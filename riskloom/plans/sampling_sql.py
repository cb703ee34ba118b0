"""DuckDB reference query for the sampling job that uses no randomness."""

from riskloom.plans.shared_sql import HISTORY_WITH_SPLIT, count_where_sql

HOLDOUT_CLASS_BALANCE = f"""
SELECT split_name, count(*) AS row_count, min(transaction_id) AS first_id, max(transaction_id) AS last_id,
    {count_where_sql("is_fraud IN (0, 1)")} AS labelled_count, {count_where_sql("is_fraud = 1")} AS fraud_count,
    fraud_count / nullif(labelled_count, 0) AS fraud_rate
FROM {HISTORY_WITH_SPLIT} GROUP BY split_name
"""
