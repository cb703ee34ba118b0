"""DuckDB SQL reference queries for the feature engineering jobs."""

from riskloom.plans.ingestion_sql import EXPORT_ROWS
from riskloom.plans.shared_sql import (
    DAY,
    HISTORY,
    HOUR,
    LATEST_DELIVERIES,
    HISTORY_WITH_SPLIT,
    cells,
    column_names,
    derive_features_sql,
    expand_template,
    preprocess_sql,
)
from riskloom.schema import (
    CARD_FEATURES,
    FEATURES,
    MEASURE_COLUMNS,
    TEXT_COLUMNS,
    TEXT_FEATURES,
    TIME_FEATURES,
)

PREPROCESS_TRANSACTIONS = (
    f"SELECT transaction_id, feature_vector, is_fraud FROM {preprocess_sql(HISTORY)}"
)

BASELINE_SNAPSHOT = f"{PREPROCESS_TRANSACTIONS} ORDER BY transaction_id LIMIT 10000"

PREPARE_LIVE_FEATURES = f"SELECT transaction_id, feature_vector, is_fraud FROM {preprocess_sql(LATEST_DELIVERIES)}"

PREPROCESS_WITHOUT_LEAKAGE = f"""
SELECT transaction_id, split_name, feature_vector, is_fraud
FROM {preprocess_sql(HISTORY_WITH_SPLIT, f"(FROM {HISTORY_WITH_SPLIT} WHERE split_name = 'train')")}
"""

CARD_STATS = f"""
SELECT card1, avg(transaction_amt) AS amt_per_card, count(transaction_amt) AS transaction_count_per_card
FROM {HISTORY} WHERE card1 IS NOT NULL GROUP BY card1
"""

ENGINEER_FEATURES = f"""
SELECT transaction_id, card1, transaction_hour, transaction_day, amt_per_card, transaction_count_per_card
FROM {derive_features_sql(LATEST_DELIVERIES, LATEST_DELIVERIES)}
"""

ENGINEER_EXPORT_FEATURES = f"""
SELECT file_name, line_no, transaction_id, transaction_amt,
    IF('TransactionDT' IN header, {HOUR}, 0) AS transaction_hour,
    IF('TransactionDT' IN header, {DAY}, 0) AS transaction_day,
    CASE WHEN 'card1' NOT IN header THEN transaction_amt WHEN card1 IS NOT NULL THEN avg(transaction_amt) OVER card END
        AS amt_per_card,
    CASE WHEN 'card1' NOT IN header THEN 1 WHEN card1 IS NOT NULL THEN count(transaction_amt) OVER card END
        AS transaction_count_per_card
FROM {EXPORT_ROWS} WHERE reject_reason IS NULL WINDOW card AS (PARTITION BY file_name, card1)
"""

POINT_IN_TIME_CARD_FEATURES = f"""
SELECT * FROM (SELECT transaction_id FROM card_transactions) LEFT JOIN (
    SELECT transaction_id,
        count(transaction_amt) OVER ever AS prior_count, avg(transaction_amt) OVER ever AS prior_mean_amt,
        count(transaction_amt) OVER lately AS week_count, avg(transaction_amt) OVER lately AS week_mean_amt
    FROM {HISTORY} WHERE card1 IS NOT NULL
    WINDOW ever AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        lately AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
) USING (transaction_id)
"""

_NUMERIC_COLUMNS = (*MEASURE_COLUMNS, *TIME_FEATURES, *CARD_FEATURES)

NUMERIC_MEDIANS = f"""
SELECT column_name, count(cell) AS value_count, median(cell) AS median_value
FROM {column_names(_NUMERIC_COLUMNS)} LEFT JOIN {cells(derive_features_sql(HISTORY, HISTORY), _NUMERIC_COLUMNS, "DOUBLE")} USING (column_name)
GROUP BY column_name
"""

CATEGORY_DICTIONARY = f"""
SELECT column_name, coalesce(cell, 'unknown') AS category_value,
    CAST(row_number() OVER (PARTITION BY column_name ORDER BY cell) - 1 AS INTEGER) AS category_code,
    count(cell) AS value_count
FROM {column_names(TEXT_COLUMNS)}
LEFT JOIN (FROM {cells(HISTORY, TEXT_COLUMNS, "VARCHAR")} WHERE cell IS NOT NULL) USING (column_name)
GROUP BY column_name, cell
"""

CATEGORY_MODES = f"""
SELECT column_name, first(category_value ORDER BY value_count DESC, category_value) AS mode_value,
    max(value_count) AS mode_count,
    CAST((SELECT count(*) FROM card_transactions) - sum(value_count) AS BIGINT) AS missing_count
FROM ({CATEGORY_DICTIONARY}) GROUP BY column_name
"""

FEATURE_METADATA = f"""
SELECT column_name AS feature_name,
    CAST(list_position([{expand_template("'@'", FEATURES)}], column_name) - 1 AS INTEGER) AS feature_slot,
    IF(column_name IN ({expand_template("'@'", TEXT_FEATURES)}), 'categorical', 'numeric') AS feature_kind, category_values,
    'is_fraud' AS target_column, (SELECT count(*) FROM card_transactions) AS total_rows,
    (SELECT avg(is_fraud) FROM card_transactions) AS fraud_rate
FROM {column_names(FEATURES)} LEFT JOIN (
    SELECT column_name, list(category_value ORDER BY category_code) AS category_values
    FROM ({CATEGORY_DICTIONARY}) GROUP BY column_name
) USING (column_name)
"""
