"""DuckDB queries that compute the expected results of the drift jobs."""

from collections.abc import Sequence

from riskloom.plans.performance_sql import VALIDATED_PREDICTIONS
from riskloom.plans.shared_sql import (
    FEED,
    HISTORY,
    cells,
    column_names,
    count_where_sql,
    expand_template,
    preprocess_sql,
)
from riskloom.schema import FEATURES, NUMERIC_FEATURES, TEXT_FEATURES

TRACKED_COLUMNS = ("transaction_amt", "c1", "v1")
_BOTH_NON_EMPTY = "reference_count > 0 AND current_count > 0"


def _value_counts_sql(
    relation: str,
    numeric_cols: Sequence[str],
    text_cols: Sequence[str],
    group_expr: str = "0",
) -> str:
    """Build SQL for value counts per group (``part``) and column, with numeric values in ``x`` and text in ``t``."""
    type_specs = (numeric_cols, "DOUBLE", "cell + 0 AS x, NULL::VARCHAR AS t"), (
        text_cols,
        "VARCHAR",
        "NULL::DOUBLE AS x, cell AS t",
    )
    selects = (
        f"""SELECT part, column_name, {value_sql}, count(*) AS n
        FROM {cells(relation, columns, data_type, f"{group_expr} AS part,")} WHERE cell IS NOT NULL GROUP BY ALL"""
        for columns, data_type, value_sql in type_specs
        if columns
    )
    return f"({' UNION ALL '.join(selects)})"


def _two_sample_stats_sql(reference_sql: str, current_sql: str) -> str:
    """Build SQL for all two-sample statistics per group and column from the reference and current value counts."""
    return f"""(
        SELECT *, distance / greatest(0.001, spread) AS wasserstein, is_number AND k > 5 AS continuous
        FROM (
            SELECT part, column_name, sum(a)::BIGINT AS reference_count, sum(b)::BIGINT AS current_count,
                count(*) AS k, count(x) > 0 AS is_number, {count_where_sql("a = 0")} AS new_categories,
                sum(IF(a = 0, b, 0))::BIGINT AS unseen_rows, ({count_where_sql("a > 0")} - 1)::INTEGER AS freedom,
                sum(IF(a > 0, pow(b - r * total_b, 2) / (r * total_b), 0)) AS chi_square,
                sqrt(abs(sum(IF(r > 0, r * ln(2 * r / (r + c)), 0) + IF(c > 0, c * ln(2 * c / (r + c)), 0))) / 2)
                    AS jensen_shannon,
                max(abs(r - c)) AS share_gap, min((a + b) / (total_a + total_b)) AS pooled,
                max(gap) AS ks_statistic, sum(gap * width) AS distance, sqrt(sum(r * pow(x - mean, 2))) AS spread
            FROM (
                SELECT *, nullif(sum(a) OVER whole, 0) AS total_a, nullif(sum(b) OVER whole, 0) AS total_b,
                    a / total_a AS r, b / total_b AS c, sum(a * x) OVER whole / total_a AS mean,
                    abs(sum(a) OVER upward / total_a - sum(b) OVER upward / total_b) AS gap,
                    lead(x, 1, x) OVER upward - x AS width
                FROM (
                    SELECT part, column_name, x, t, sum(n * side) AS a, sum(n * (1 - side)) AS b
                    FROM (SELECT *, 1 AS side FROM {reference_sql} UNION ALL BY NAME SELECT *, 0 AS side FROM {current_sql})
                    GROUP BY ALL
                )
                WINDOW whole AS (PARTITION BY part, column_name), upward AS (PARTITION BY part, column_name ORDER BY x)
            )
            GROUP BY part, column_name
        )
    )"""


def _drift_decision_sql(stats_sql: str) -> str:
    return f"""(
        SELECT *, IF(continuous, 'wasserstein', 'jensen_shannon') AS stattest,
            IF(continuous, wasserstein, jensen_shannon) AS drift_score, drift_score >= 0.1 AS column_drifted,
            CAST(count(*) OVER (PARTITION BY part) AS INTEGER) AS columns_compared,
            CAST(sum(column_drifted::INTEGER) OVER (PARTITION BY part) AS INTEGER) AS number_drifted_columns,
            number_drifted_columns / columns_compared AS share_drifted_columns
        FROM {stats_sql} WHERE {_BOTH_NON_EMPTY}
    )"""


def _chi_square_p_value_sql(statistic: str, degrees_of_freedom: str) -> str:
    """Build SQL for the chi-square p-value: one minus the CDF, evaluated as a series of Poisson-like terms."""
    y = f"({statistic}) / 2"
    a = f"{degrees_of_freedom} / 2"
    term = f"exp(({a} + i) * ln({y}) - {y} - lgamma({a} + i + 1))"
    return f"""CASE WHEN {degrees_of_freedom} = 0 OR {y} = 0 THEN 1 WHEN {y} > 2 * {a} + 100 THEN 1e-12
        ELSE greatest(1e-12, 1 - list_sum([{term} FOR i IN range(2 * {degrees_of_freedom} + 1000)])) END"""


_KS_SCALED_STATISTIC = "ks_statistic * sqrt(reference_count * current_count / (reference_count + current_count))"
_KS_P_VALUE = f"""CASE WHEN {_KS_SCALED_STATISTIC} < 0.05 THEN 1 WHEN {_BOTH_NON_EMPTY} THEN
    greatest(1e-12, 2 * list_sum([pow(-1, i - 1) * exp(-2 * pow(i * {_KS_SCALED_STATISTIC}, 2)) FOR i IN range(1, 200)])) END"""
_CHI_SQUARE_P_VALUE = (
    f"IF(unseen_rows > 0, 1e-12, {_chi_square_p_value_sql('chi_square', 'freedom')})"
)
_Z_SQUARED = "pow(share_gap, 2) / (pooled * (1 - pooled) * (1 / reference_count + 1 / current_count))"
_SAMPLE_SIZES = "coalesce(reference_count, 0) AS reference_count, coalesce(current_count, 0) AS current_count"

_NUMERIC_STATS = _two_sample_stats_sql(
    _value_counts_sql(HISTORY, NUMERIC_FEATURES, ()),
    _value_counts_sql(FEED, NUMERIC_FEATURES, ()),
)
_CATEGORICAL_STATS = _two_sample_stats_sql(
    _value_counts_sql(HISTORY, (), TEXT_FEATURES),
    _value_counts_sql(FEED, (), TEXT_FEATURES),
)

DRIFT_WASSERSTEIN = f"""
SELECT column_name, {_SAMPLE_SIZES}, distance, wasserstein AS drift_score, wasserstein >= 0.1 AS drifted
FROM {column_names(NUMERIC_FEATURES)} LEFT JOIN {_NUMERIC_STATS} USING (column_name)
"""

DRIFT_KS = f"""
SELECT column_name, {_SAMPLE_SIZES}, ks_statistic, p_value, p_value < 0.05 AS drifted
FROM {column_names(NUMERIC_FEATURES)} LEFT JOIN (SELECT *, {_KS_P_VALUE} AS p_value FROM {_NUMERIC_STATS}) USING (column_name)
"""

DRIFT_JENSEN_SHANNON = f"""
SELECT column_name, coalesce(k, 0) AS category_count, coalesce(new_categories, 0) AS new_categories,
    IF({_BOTH_NON_EMPTY}, jensen_shannon, NULL) AS drift_score, drift_score >= 0.1 AS drifted
FROM {column_names(TEXT_FEATURES)} LEFT JOIN {_CATEGORICAL_STATS} USING (column_name)
"""

DRIFT_CHI_SQUARE = f"""
SELECT column_name, unseen_rows, chi_square, freedom AS degrees_of_freedom, p_value, p_value < 0.05 AS drifted
FROM {column_names(TEXT_FEATURES)}
LEFT JOIN (SELECT *, {_CHI_SQUARE_P_VALUE} AS p_value FROM {_CATEGORICAL_STATS} WHERE {_BOTH_NON_EMPTY}) USING (column_name)
"""


def _counts_by_product_sql(relation: str) -> str:
    text_cols = [name for name in TEXT_FEATURES if name != "product_cd"]
    return _value_counts_sql(
        f"(FROM {relation} WHERE product_cd IS NOT NULL)",
        NUMERIC_FEATURES,
        text_cols,
        "product_cd",
    )


COLUMN_DRIFT_TABLE = f"""
SELECT *, IF(reference_count > 1000, drift_score >= 0.1, drift_score < 0.05) AS drifted
FROM (
    SELECT part AS product_cd, column_name, reference_count, CASE
        WHEN reference_count > 1000 THEN IF(continuous, 'wasserstein', 'jensen_shannon')
        WHEN continuous THEN 'ks' WHEN k > 2 THEN 'chi_square' ELSE 'z'
    END AS stattest, CASE stattest
        WHEN 'wasserstein' THEN wasserstein WHEN 'jensen_shannon' THEN jensen_shannon WHEN 'ks' THEN {_KS_P_VALUE}
        WHEN 'chi_square' THEN {_CHI_SQUARE_P_VALUE} ELSE IF(k = 1, 1, {_chi_square_p_value_sql(_Z_SQUARED, "1")})
    END AS drift_score
    FROM {_two_sample_stats_sql(_counts_by_product_sql(HISTORY), _counts_by_product_sql(FEED))} WHERE {_BOTH_NON_EMPTY}
)
"""


def _preprocessed_counts_sql(relation: str) -> str:
    numeric_cols = [name for name in FEATURES if name not in TEXT_FEATURES]
    return _value_counts_sql(
        preprocess_sql(relation), numeric_cols, [*TEXT_FEATURES, "is_fraud"]
    )


MONITOR_DRIFT = f"""
SELECT column_name, stattest, drift_score, column_drifted, number_drifted_columns, share_drifted_columns,
    share_drifted_columns >= 0.5 AS dataset_drift, share_drifted_columns > 0.05 AS drift_detected
FROM {_drift_decision_sql(_two_sample_stats_sql(_preprocessed_counts_sql(HISTORY), _preprocessed_counts_sql(FEED)))}
"""

# Compare each group in the "windowed" table with the historical counts, which are replicated per group.
_WINDOW_DRIFT = _drift_decision_sql(
    _two_sample_stats_sql(
        f"""(
            SELECT unnest((SELECT list(DISTINCT part) FROM windowed)) AS part, * EXCLUDE (part)
            FROM {_value_counts_sql(HISTORY, NUMERIC_FEATURES, TEXT_FEATURES)}
        )""",
        _value_counts_sql("windowed", NUMERIC_FEATURES, TEXT_FEATURES, "part"),
    )
)
_SUMMARY_COLUMNS = (
    "columns_compared",
    "number_drifted_columns",
    "share_drifted_columns",
)

DAILY_WINDOW_DRIFT = f"""
WITH windowed AS MATERIALIZED (
    FROM (SELECT DISTINCT received_at::DATE AS part FROM live_transactions)
    JOIN {FEED} ON received_at::DATE BETWEEN part - 6 AND part
)
SELECT *, share_drifted_columns >= 0.5 AS dataset_drift, share_drifted_columns > 0.05 AS drift_detected,
    window_rows >= 1000 AS reliable
FROM (
    SELECT DISTINCT part AS report_date, window_rows, {expand_template("coalesce(@, 0) AS @", _SUMMARY_COLUMNS)}
    FROM (SELECT part, count(*) AS window_rows FROM windowed GROUP BY part) LEFT JOIN {_WINDOW_DRIFT} USING (part)
)
"""

DRIFT_ALERTS = f"""
WITH windowed AS MATERIALIZED (SELECT *, date_trunc('week', received_at)::DATE AS part FROM {FEED}),
judged AS MATERIALIZED {_WINDOW_DRIFT}
SELECT part AS week_start, column_name, weeks.share_drifted_columns, weeks.number_drifted_columns, stattest,
    drift_score, column_drifted
FROM (
    SELECT DISTINCT part, share_drifted_columns, number_drifted_columns, unnest([{expand_template("'@'", TRACKED_COLUMNS)}]) AS column_name
    FROM judged WHERE share_drifted_columns > 0.05
) AS weeks LEFT JOIN judged USING (part, column_name)
"""

_SCORE_COUNTS = "SELECT (version_id, week_start) AS part, 'p' AS column_name, p AS x, '' AS t, 1 AS n"
_FIRST_WEEK_SCORES = """(
    SELECT version_id, p FROM scores QUALIFY week_start = min(week_start) OVER (PARTITION BY version_id)
)"""

PREDICTION_DRIFT = f"""
WITH scores AS (SELECT *, date_trunc('week', scored_at)::DATE AS week_start FROM {VALIDATED_PREDICTIONS} WHERE p IS NOT NULL),
weeks AS (
    SELECT version_id, week_start, count(*) AS row_count, avg(p) AS mean_probability,
        avg((p >= 0.5)::INTEGER) AS flagged_share
    FROM scores GROUP BY ALL
), reference AS ({_SCORE_COUNTS} FROM {_FIRST_WEEK_SCORES} JOIN weeks USING (version_id))
SELECT weeks.*, wasserstein AS drift_score, wasserstein >= 0.1 AS drifted
FROM weeks JOIN {_two_sample_stats_sql("reference", f"({_SCORE_COUNTS} FROM scores)")} ON part = (version_id, week_start)
"""

_BINARY_COLUMNS = ("m1", "m2", "m3", "m5", "m6", "m7", "m8", "m9", "is_fraud")


def _proportions_sql(prefix: str, relation: str) -> str:
    indicator_sql = (
        "list_position(IF(column_name = 'is_fraud', ['0', '1'], ['F', 'T']), cell) - 1"
    )
    return f"""(
        SELECT column_name, count({indicator_sql}) AS {prefix}_count, avg({indicator_sql}) AS {prefix}_share
        FROM {column_names(_BINARY_COLUMNS)} LEFT JOIN {cells(relation, _BINARY_COLUMNS, "VARCHAR")} USING (column_name) GROUP BY column_name
    )"""


DRIFT_PROPORTION_Z = f"""
SELECT column_name, reference_count, current_count, reference_share, current_share, IF(
    p IN (0, 1), 0, (current_share - reference_share) / sqrt(p * (1 - p) * (1 / reference_count + 1 / current_count))
) AS z_score, abs(z_score) > 1.959964 AS drifted
FROM (
    SELECT *, (reference_share * reference_count + current_share * current_count)
        / (reference_count + current_count) AS p
    FROM {_proportions_sql("reference", HISTORY)} JOIN {_proportions_sql("current", FEED)} USING (column_name)
)
"""


def decile_edges_sql(columns: Sequence[str]) -> str:
    """Build SQL for the distinct decile edges of each column in the historical data."""
    return f"""(
        SELECT column_name, list_distinct([sorted[(len(sorted) * i + 9) // 10] FOR i IN range(1, 10)]) AS edges
        FROM (
            SELECT column_name, list(cell ORDER BY cell) AS sorted
            FROM {cells(HISTORY, columns, "DOUBLE")} WHERE cell IS NOT NULL GROUP BY column_name
        )
    )"""


def psi_sql(current_sql: str, columns: Sequence[str], group_expr: str = "0") -> str:
    """Build SQL for ``value_count`` and ``psi`` per group and column of ``current_sql`` against the historical data."""

    def bin_counts_sql(relation: str, bin_group_expr: str) -> str:
        return f"""(
            SELECT part, column_name, len(list_filter(edges, lambda e: e < x)) AS bin, sum(n) AS n
            FROM {_value_counts_sql(relation, columns, (), bin_group_expr)} JOIN cuts USING (column_name) GROUP BY ALL
        )"""

    return f"""(
        WITH cuts AS MATERIALIZED {decile_edges_sql(columns)}, earlier AS {bin_counts_sql(HISTORY, "0")},
        later AS {bin_counts_sql(current_sql, group_expr)}
        SELECT part, column_name, sum(n)::BIGINT AS value_count, sum((c - r) * ln(c / r)) AS psi
        FROM (
            SELECT grid.part, column_name, later.n,
                greatest(0.0001, earlier.n / sum(earlier.n) OVER whole) AS r,
                greatest(0.0001, later.n / sum(later.n) OVER whole) AS c
            FROM (SELECT DISTINCT part, column_name, unnest(range(10)) AS bin FROM later) AS grid
            LEFT JOIN later USING (part, column_name, bin) LEFT JOIN earlier USING (column_name, bin)
            WINDOW whole AS (PARTITION BY grid.part, column_name)
        )
        GROUP BY ALL
    )"""


DRIFT_PSI = f"""
SELECT column_name, CAST(len(edges) + 1 AS INTEGER) AS bin_count, psi, psi >= 0.2 AS drifted
FROM {column_names(NUMERIC_FEATURES)} LEFT JOIN {decile_edges_sql(NUMERIC_FEATURES)} USING (column_name)
LEFT JOIN {psi_sql(FEED, NUMERIC_FEATURES)} USING (column_name)
"""
