"""DuckDB SQL for the expected output of the feed streaming jobs once all input has been processed."""

from riskloom.plans.drift_sql import TRACKED_COLUMNS, psi_sql
from riskloom.plans.shared_sql import (
    FEED,
    HISTORY,
    LATEST_DELIVERIES,
    count_where_sql,
    expand_template,
    deduplicate_deliveries_sql,
    packed_columns_sql,
)
from riskloom.schema import TRANSACTION_COLUMNS

STREAM_UPSERT_TRANSACTIONS = (
    f"SELECT delivery_id, received_at, {packed_columns_sql()} FROM {LATEST_DELIVERIES}"
)

STREAM_VALIDATE_DELIVERIES = f"""
SELECT received_at::DATE AS received_date, count(*) AS row_count, {count_where_sql("is_fraud NOT IN (0, 1)")} AS bad_labels,
    {count_where_sql("coalesce(transaction_amt, 0) <= 0")} AS bad_amounts,
    {count_where_sql(expand_template("@ IS NULL", TRANSACTION_COLUMNS, " AND "))} AS empty_rows, avg(is_fraud) AS fraud_rate,
    (bad_labels + bad_amounts + empty_rows = 0 AND fraud_rate BETWEEN 0.005 AND 0.05) IS TRUE AS passed
FROM (SELECT DISTINCT ON (delivery_id) * FROM {FEED}) GROUP BY received_date
"""

_ON_TIME_DELIVERIES = f"""(
    FROM {FEED} WHERE card1 IS NOT NULL AND transaction_amt IS NOT NULL
        AND date_diff('microsecond', TIMESTAMP '2025-01-07', received_at) <= 1000000 * transaction_dt::HUGEINT
)"""

STREAM_CARD_STATS = f"""
SELECT card1, floor(transaction_dt / 86400)::BIGINT AS day_no, count(*) AS transaction_count,
    avg(transaction_amt) AS mean_amt
FROM {deduplicate_deliveries_sql(_ON_TIME_DELIVERIES, "ASC")} GROUP BY ALL
"""

STREAM_RUNNING_CARD_FEATURES = f"""
SELECT transaction_id, card1, count(transaction_amt) OVER so_far AS transaction_count_per_card,
    avg(transaction_amt) OVER so_far AS amt_per_card
FROM (
    FROM {deduplicate_deliveries_sql(FEED, "ASC")} ANTI JOIN card_transactions USING (transaction_id)
    UNION ALL BY NAME FROM {HISTORY}
)
WHERE card1 IS NOT NULL WINDOW so_far AS (PARTITION BY card1 ORDER BY received_at NULLS FIRST, delivery_id)
QUALIFY delivery_id IS NOT NULL
"""

_WINDOWED = f"(SELECT *, received_at::DATE + unnest([0, 1, 2, 3, 4, 5, 6]) AS window_end FROM {FEED})"

STREAM_DRIFT_PSI = f"""
SELECT part AS window_end, column_name, value_count, psi, psi >= 0.2 AS drifted
FROM {psi_sql(_WINDOWED, TRACKED_COLUMNS, "window_end")}
"""
