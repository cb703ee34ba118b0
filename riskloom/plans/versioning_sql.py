"""DuckDB reference query for the versioning job."""

from riskloom.plans.shared_sql import FEED, HISTORY, expand_template
from riskloom.schema import TRANSACTION_COLUMNS

_DIFFERING = expand_template(
    "IF(@ IS DISTINCT FROM lag(@) OVER in_order, '@', NULL)", TRANSACTION_COLUMNS
)

VERSION_TRAINING_DATA = f"""
WITH dated AS (
    SELECT *, date_trunc('week', received_at)::DATE AS week_start,
        dense_rank() OVER (ORDER BY date_trunc('week', received_at))::INTEGER AS from_version
    FROM {FEED}
), offered AS (
    SELECT *, 0 AS from_version FROM {HISTORY}
    UNION ALL BY NAME
    FROM dated WHERE transaction_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY transaction_id, week_start ORDER BY received_at DESC, delivery_id DESC) = 1
), compared AS (
    SELECT *, row_number() OVER in_order = 1 AS is_first, [{_DIFFERING}] AS marks
    FROM offered WINDOW in_order AS (PARTITION BY transaction_id ORDER BY from_version)
)
SELECT transaction_id, from_version,
    lead(from_version) OVER (PARTITION BY transaction_id ORDER BY from_version) AS to_version, week_start,
    [name FOR name IN marks IF name IS NOT NULL AND NOT is_first] AS changed_columns, transaction_amt, card1, is_fraud
FROM compared WHERE is_first OR list_count(marks) > 0
"""
