"""DuckDB reference queries for the validation jobs."""

from riskloom.plans.ingestion_sql import EXPORT_ROWS, HEADERS
from riskloom.plans.scoring_sql import VIOLATIONS
from riskloom.plans.shared_sql import (
    FEED,
    HISTORY,
    NULL_TOKENS,
    count_where_sql,
    expand_template,
)
from riskloom.schema import TRANSACTION_COLUMNS


def _dataset_stats_sql(dataset: str, source: str) -> str:
    return f"""
    SELECT '{dataset}' AS dataset, count(*) AS row_count, 76 AS column_count, avg(is_fraud) AS fraud_rate,
        1 - ({expand_template("count(@)", TRANSACTION_COLUMNS, " + ")}) / nullif(76 * count(*), 0) AS null_fraction,
        {count_where_sql("is_fraud NOT IN (0, 1)")} AS bad_labels,
        {count_where_sql("transaction_amt <= 0")} AS nonpositive_amounts,
        {count_where_sql("transaction_amt IS NULL")} AS missing_amounts,
        {count_where_sql(expand_template("@ IS NULL", TRANSACTION_COLUMNS, " AND "))} AS empty_rows
    FROM {source}
    """


VALIDATION_STATISTICS = f"{_dataset_stats_sql('card_transactions', HISTORY)} UNION ALL {_dataset_stats_sql('live_transactions', FEED)}"

_CHECKS = """[
    {check_name: 'target_column_is_binary', observed: bad_labels::DOUBLE, ok: bad_labels = 0},
    {
        check_name: 'transaction_amount_is_positive', observed: nonpositive_amounts + missing_amounts,
        ok: nonpositive_amounts + missing_amounts = 0
    },
    {check_name: 'fraud_rate_within_expected_range', observed: fraud_rate, ok: fraud_rate BETWEEN 0.005 AND 0.05},
    {check_name: 'no_completely_empty_rows', observed: empty_rows, ok: empty_rows = 0},
    {check_name: 'minimum_row_count', observed: row_count, ok: row_count >= 10000}
]"""

VALIDATE_TRANSACTIONS = f"""
SELECT dataset, check_name, observed, ok IS TRUE AS passed,
    bool_and(ok IS TRUE) OVER (PARTITION BY dataset) AS dataset_passed, null_fraction
FROM (SELECT dataset, null_fraction, unnest({_CHECKS}, recursive := true) FROM ({VALIDATION_STATISTICS}))
"""

VALIDATE_EXPORT_FILES = f"""
WITH parsed AS MATERIALIZED {EXPORT_ROWS}, figures AS (
    SELECT file_name, count(line_id) AS row_count,
        (SELECT count(reject_reason) FROM parsed WHERE parsed.file_name = files.file_name) AS malformed_lines,
        IF('isFraud' IN files.header, {count_where_sql("is_fraud NOT IN (0, 1)")}, NULL) AS bad_labels,
        avg(is_fraud) AS fraud_rate,
        IF('TransactionAmt' IN files.header, {count_where_sql("transaction_amt <= 0")}, NULL) AS nonpositive_amounts,
        IF('TransactionAmt' IN files.header, count(line_id) - count(transaction_amt), NULL) AS missing_amounts,
        {count_where_sql(f"len(list_filter(fields, lambda f: f NOT IN {NULL_TOKENS})) = 0")} AS empty_rows
    FROM {HEADERS} AS files LEFT JOIN (FROM parsed WHERE reject_reason IS NULL) USING (file_name)
    GROUP BY files.file_name, files.header
)
SELECT *, len(failed_checks) = 0 AS passed
FROM (SELECT *, list_sort([c.check_name FOR c IN {_CHECKS} IF c.ok IS NOT TRUE]) AS failed_checks FROM figures)
"""


def _missing_profile_sql(prefix: str, source: str) -> str:
    return f"""(
        SELECT column_name, total - found AS {prefix}_missing, (total - found) / nullif(total, 0) AS {prefix}_fraction
        FROM (
            SELECT count(*) AS total, unnest([{expand_template("'@'", TRANSACTION_COLUMNS)}]) AS column_name,
                unnest([{expand_template("count(@)", TRANSACTION_COLUMNS)}]) AS found
            FROM {source}
        )
    )"""


COLUMN_MISSING_PROFILE = f"""
SELECT * FROM {_missing_profile_sql("reference", HISTORY)} JOIN {_missing_profile_sql("current", FEED)} USING (column_name)
"""

REQUEST_RULE_VIOLATIONS = f"SELECT * FROM {VIOLATIONS}"
