"""DuckDB reference queries for the scoring jobs."""

from riskloom.plans.ingestion_sql import number, try_cast_sql
from riskloom.plans.shared_sql import (
    HISTORY,
    LATEST_DELIVERIES,
    PRODUCTION_VERSION,
    count_where_sql,
    expand_template,
    risk_level_sql,
    preprocess_sql,
    score_sql,
)
from riskloom.schema import FEATURES

# Maps each feature to its (request field, data type, default value).
_FIELDS = {
    "transaction_amt": ("TransactionAmt", "double", "NULL"),
    "product_cd": ("ProductCD", "string", "'W'"),
    "card1": ("card1", "double", "0"),
    "card2": ("card2", "double", "0"),
    "card4": ("card4", "string", "'visa'"),
    "addr1": ("addr1", "double", "0"),
    "addr2": ("addr2", "double", "87"),
    "c1": ("C1", "double", "1"),
    "c2": ("C2", "double", "1"),
    "d1": ("D1", "double", "0"),
    "v1": ("V1", "double", "0"),
    "v2": ("V2", "double", "0"),
    "transaction_hour": ("TransactionHour", "bigint", "12"),
    "transaction_day": ("TransactionDay", "bigint", "3"),
    "amt_per_card": ("amt_per_card", "double", "NULL"),
    "transaction_count_per_card": ("transaction_count_per_card", "bigint", "1"),
}

_REQUESTS = """(
    SELECT DISTINCT request_id, endpoint_path, IF(json_valid(request_body), request_body, 'null') AS body
    FROM score_requests
)"""
_RECORDS = f"""(
    SELECT request_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS item_index, unnest(items) AS item
    FROM (
        SELECT request_id, CASE endpoint_path
            WHEN '/predict' THEN [body::JSON] WHEN '/predict/batch' THEN json_extract(body, '$.transactions[*]')
        END AS items
        FROM {_REQUESTS} WHERE json_type(body) = 'OBJECT'
    )
)"""
_FIELD_VALUES = f"""(
    SELECT *, IF(kind = 'VARCHAR', sent, NULL) AS as_string, {number("sent")} AS as_double,
        {try_cast_sql("sent", "bigint")} AS as_bigint
    FROM (
        SELECT *, json_type(item, '$.' || field_name) AS kind, json_extract_string(item, '$.' || field_name) AS sent
        FROM (
            SELECT *, unnest([{expand_template("'@'", (name for name, _, _ in _FIELDS.values()))}]) AS field_name,
                unnest([{expand_template("'@'", (data_type for _, data_type, _ in _FIELDS.values()))}]) AS data_type
            FROM {_RECORDS} WHERE json_type(item) = 'OBJECT'
        )
    )
)"""

VIOLATIONS = f"""(
    SELECT request_id, -1 AS item_index, '' AS field_name, 'no_records' AS rule_name
    FROM {_REQUESTS} ANTI JOIN {_RECORDS} USING (request_id)
    UNION ALL
    SELECT request_id, item_index, '', 'not_object' FROM {_RECORDS} WHERE json_type(item) IS DISTINCT FROM 'OBJECT'
    UNION ALL
    SELECT request_id, item_index, field_name, CASE
        WHEN coalesce(kind, 'NULL') = 'NULL' THEN IF(field_name = 'TransactionAmt', 'required', NULL)
        WHEN CASE data_type {expand_template("WHEN '@' THEN as_@ IS NULL", ("string", "double", "bigint"), " ")} END THEN 'type'
        WHEN field_name = 'TransactionAmt' AND (as_double <= 0 OR as_double > 1000000)
            OR field_name = 'TransactionHour' AND as_bigint NOT BETWEEN 0 AND 23
            OR field_name = 'TransactionDay' AND as_bigint NOT BETWEEN 0 AND 6 THEN 'range'
    END AS broken
    FROM {_FIELD_VALUES} WHERE broken IS NOT NULL
)"""


def _field_with_default_sql(feature: str) -> str:
    field_name, data_type, default = _FIELDS[feature]
    null_fallback = "NULL" if data_type == "string" or default == "NULL" else "0"
    return f"max(IF(field_name = '{field_name}', IF(kind IS NULL, {default}, coalesce(as_{data_type}, {null_fallback})), NULL))"


FILL_REQUEST_DEFAULTS = f"""
SELECT * REPLACE (
    transaction_hour::INTEGER AS transaction_hour, transaction_day::INTEGER AS transaction_day,
    coalesce(amt_per_card, transaction_amt) AS amt_per_card
)
FROM (
    SELECT request_id, item_index, {", ".join(f"{_field_with_default_sql(feature)} AS {feature}" for feature in _FIELDS)}
    FROM {_FIELD_VALUES} ANTI JOIN {VIOLATIONS} USING (request_id, item_index) GROUP BY request_id, item_index
)
"""

_REQUEST_VECTOR = f"[{expand_template('@', (name if name in _FIELDS else '0' for name in FEATURES))}]::DOUBLE[]"
_CATEGORY_CODE_TEMPLATE = f"""CAST(IF(@ IS NULL, 0, coalesce(list_position(
    (SELECT coalesce(list(DISTINCT @ ORDER BY @) FILTER (@ IS NOT NULL), ['unknown']) FROM {HISTORY}), @
), 0) - 1) AS INTEGER) AS @"""
_ENCODED_REQUESTS = f"""(
    SELECT *, {_REQUEST_VECTOR} AS feature_vector
    FROM (SELECT * REPLACE ({expand_template(_CATEGORY_CODE_TEMPLATE, ("product_cd", "card4"))}) FROM ({FILL_REQUEST_DEFAULTS}))
)"""

REQUEST_FEATURE_VECTORS = f"""
SELECT request_id, item_index, product_cd AS product_cd_code, card4 AS card4_code, feature_vector FROM {_ENCODED_REQUESTS}
"""

RESPONSES = f"""(
    SELECT request_id, item_index, version_no, transaction_amt, round(p, 4) AS fraud_probability,
        p >= 0.5 AS is_fraud, {risk_level_sql("p")} AS risk_level
    FROM (SELECT * RENAME (fraud_probability AS p) FROM {score_sql(_ENCODED_REQUESTS)})
)"""

SCORE_SINGLE_REQUESTS = f"""
SELECT request_id, item_index IS NOT NULL AS accepted, version_no, fraud_probability, is_fraud, risk_level
FROM {_REQUESTS} LEFT JOIN {RESPONSES} USING (request_id) WHERE endpoint_path = '/predict' AND EXISTS {PRODUCTION_VERSION}
"""

SCORE_BATCH_REQUESTS = f"""
SELECT request_id, coalesce(answers.item_index, -1) AS item_index, answers.item_index IS NOT NULL AS accepted,
    transaction_amt, fraud_probability, is_fraud, risk_level, total_transactions, flagged_as_fraud
FROM {_REQUESTS} LEFT JOIN (
    SELECT *, CAST(count(*) OVER request AS INTEGER) AS total_transactions,
        CAST({count_where_sql("is_fraud")} OVER request AS INTEGER) AS flagged_as_fraud
    FROM {RESPONSES} ANTI JOIN {VIOLATIONS} USING (request_id) WINDOW request AS (PARTITION BY request_id)
) AS answers USING (request_id)
WHERE endpoint_path = '/predict/batch' AND EXISTS {PRODUCTION_VERSION}
"""

BACKFILL_SCORES = f"""
SELECT transaction_id, version_no, margin, fraud_probability, fraud_probability >= 0.5 AS flagged,
    {risk_level_sql("fraud_probability")} AS risk_level
FROM {score_sql(preprocess_sql(LATEST_DELIVERIES))}
"""

_FULL_AND_REQUEST_VECTORS = f"""(
    SELECT transaction_id, is_fraud, unnest([true, false]) AS is_full,
        unnest([whole, {_REQUEST_VECTOR}]) AS feature_vector
    FROM (SELECT * RENAME (feature_vector AS whole) FROM {preprocess_sql(HISTORY)})
)"""

SERVING_SKEW = f"""
SELECT {risk_level_sql("on_all")} AS full_level, {risk_level_sql("on_request")} AS request_level, count(*) AS row_count,
    {count_where_sql("is_fraud = 1")} AS fraud_count, avg(abs(on_all - on_request)) AS mean_abs_difference
FROM (
    SELECT transaction_id, is_fraud, max(fraud_probability) FILTER (is_full) AS on_all,
        max(fraud_probability) FILTER (NOT is_full) AS on_request
    FROM {score_sql(_FULL_AND_REQUEST_VECTORS)} GROUP BY ALL
)
GROUP BY ALL
"""
