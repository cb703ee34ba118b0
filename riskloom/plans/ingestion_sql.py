"""DuckDB SQL reference queries for the ingestion jobs."""

from riskloom.plans.shared_sql import (
    FEED,
    HISTORY,
    LATEST_DELIVERIES,
    NULL_TOKENS,
    expand_template,
    deduplicate_deliveries_sql,
    packed_columns_sql,
)
from riskloom.schema import (
    COLUMN_TYPES,
    HEADER_NAMES,
    STORED_FEATURES,
    TRANSACTION_COLUMNS,
)

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",][^,]*|'


def number(expr: str) -> str:
    """Build SQL that parses a string expression as a finite double, yielding null on failure."""
    number_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    cast_expr = f"TRY_CAST({expr} AS DOUBLE)"
    return f"IF(regexp_full_match({expr}, '{number_pattern}') AND isfinite({cast_expr}), {cast_expr}, NULL)"


def try_cast_sql(expr: str, data_type: str) -> str:
    """Build SQL that casts a string expression to ``data_type``, yielding null on failure."""
    if data_type == "string":
        return expr
    if data_type == "double":
        return number(expr)
    return f"IF({number(expr)} % 1 = 0, TRY_CAST({expr} AS {data_type}), NULL)"


_SPLIT_LINES = f"""(
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
        IF(
            regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*'),
            list_transform(
                regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
                lambda f: IF(f[1] = '"', replace(f[2:-2], '""', '"'), f)
            ),
            NULL
        ) AS fields
    FROM export_lines
)"""
HEADERS = f"(SELECT file_name, fields AS header FROM {_SPLIT_LINES} WHERE is_header)"
_DATA_LINES = f"""(
    SELECT *, coalesce(len(fields) = len(header), false) AS fits
    FROM {_SPLIT_LINES} JOIN {HEADERS} USING (file_name) WHERE NOT is_header AND line_text != ''
)"""
_EXPECTED_COLUMNS = f"""(
    SELECT unnest([{expand_template("'@'", TRANSACTION_COLUMNS)}]) AS column_name,
        unnest([{expand_template("'@'", HEADER_NAMES.values())}]) AS header_name,
        unnest([{expand_template("'@'", COLUMN_TYPES.values())}]) AS data_type, unnest(range({len(COLUMN_TYPES)})) AS column_no
)"""
_COLUMN_POSITIONS = f"""(
    SELECT file_name, column_name, data_type, column_no, min(place) AS place
    FROM (SELECT file_name, unnest(header) AS header_name, generate_subscripts(header, 1) AS place FROM {HEADERS})
    JOIN {_EXPECTED_COLUMNS} USING (header_name) GROUP BY ALL
)"""
_CELLS = f"""(
    SELECT line_id, file_name, column_name, data_type, fields[place] AS cell
    FROM {_DATA_LINES} JOIN {_COLUMN_POSITIONS} USING (file_name) WHERE fits AND fields[place] NOT IN {NULL_TOKENS}
)"""
_TYPES = sorted(set(COLUMN_TYPES.values()))

EXPORT_ROWS = f"""(
    SELECT *, CASE WHEN NOT fits THEN 'field_count' WHEN has_bad_number THEN 'bad_number' END AS reject_reason
    FROM {_DATA_LINES} LEFT JOIN (
        SELECT line_id, bool_or(CASE data_type {expand_template("WHEN '@' THEN as_@ IS NULL", _TYPES, " ")} END) AS has_bad_number,
            {", ".join(f"max(IF(column_name = '{c}', as_{dtype}, NULL)) AS {c}" for c, dtype in COLUMN_TYPES.items())}
        FROM (SELECT *, {", ".join(f"{try_cast_sql('cell', dtype)} AS as_{dtype}" for dtype in _TYPES)} FROM {_CELLS})
        GROUP BY line_id
    ) USING (line_id)
)"""

EXPORT_FEATURE_COLUMNS = f"""
SELECT file_name, column_name AS feature_name,
    CAST(row_number() OVER (PARTITION BY file_name ORDER BY column_no) - 1 AS INTEGER) AS feature_slot,
    coalesce(texts, 0) AS value_count, IF(texts > numbers, 'categorical', 'numeric') AS column_kind,
    count(*) OVER (PARTITION BY column_name) = (SELECT count(DISTINCT file_name) FROM export_lines) AS in_all_files
FROM {_COLUMN_POSITIONS} LEFT JOIN (
    SELECT file_name, column_name, count(*) AS texts, count({number("cell")}) AS numbers FROM {_CELLS} GROUP BY ALL
) USING (file_name, column_name)
WHERE column_name IN ({expand_template("'@'", STORED_FEATURES)})
"""

_VALID_DELIVERIES = f"""(
    FROM {FEED} WHERE transaction_dt IS NOT NULL AND transaction_amt > 0 AND transaction_amt <= 1000000
        AND coalesce(is_fraud, 0) IN (0, 1)
)"""

UPSERT_LIVE_TRANSACTIONS = f"""
WITH winners AS {deduplicate_deliveries_sql(_VALID_DELIVERIES)}
SELECT {packed_columns_sql()},
    IF(transaction_id IN (SELECT transaction_id FROM card_transactions), 'updated', 'inserted') AS change_kind
FROM winners
UNION ALL
SELECT {packed_columns_sql()}, 'kept' FROM {HISTORY} ANTI JOIN winners USING (transaction_id)
"""

REFRESH_CARD_STATS = f"""
WITH afterwards AS (
    SELECT card1, transaction_amt FROM {LATEST_DELIVERIES}
    UNION ALL
    SELECT card1, transaction_amt FROM {HISTORY} ANTI JOIN live_transactions USING (transaction_id)
)
SELECT card1, coalesce(earlier, 0) AS previous_count, coalesce(n, 0) AS transaction_count_per_card, amt_per_card
FROM (SELECT card1, count(transaction_amt) AS earlier FROM {HISTORY} GROUP BY card1)
FULL JOIN (
    SELECT card1, count(transaction_amt) AS n, avg(transaction_amt) AS amt_per_card FROM afterwards GROUP BY card1
) USING (card1)
WHERE card1 IS NOT NULL
"""
