"""Shared SQL fragments for the DuckDB reference queries that the jobs are tested against.

The queries favour clarity over scalability and share no logic with the Spark code.
Every table fragment is a parenthesised subquery that can be used in a FROM clause.
"""

from collections.abc import Iterable

from riskloom.schema import COLUMN_TYPES, FEATURES, TEXT_FEATURES

NULL_TOKENS = "('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')"
HOUR = "CAST((floor(transaction_dt / 3600) % 24 + 24) % 24 AS INTEGER)"
DAY = "CAST((floor(transaction_dt / 86400) % 7 + 7) % 7 AS INTEGER)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def count_where_sql(condition: str) -> str:
    """Build an aggregate expression that counts the rows matching ``condition``."""
    return f"count(*) FILTER ({condition})"


def risk_level_sql(probability: str) -> str:
    """Build a CASE expression that maps a probability to its risk level."""
    return f"""CASE WHEN {probability} >= 0.8 THEN 'CRITICAL' WHEN {probability} >= 0.5 THEN 'HIGH'
        WHEN {probability} >= 0.2 THEN 'MEDIUM' WHEN {probability} >= 0 THEN 'LOW' END"""


def normalise_nulls_sql(source: str) -> str:
    """Build a subquery that replaces non-finite numbers and null tokens in transaction columns with NULL."""
    double_exprs = expand_template(
        "IF(isfinite(@), @, NULL) AS @",
        (c for c, data_type in COLUMN_TYPES.items() if data_type == "double"),
    )
    string_exprs = expand_template(
        f"IF(@ IN {NULL_TOKENS}, NULL, @) AS @",
        (c for c, data_type in COLUMN_TYPES.items() if data_type == "string"),
    )
    return f"(SELECT * REPLACE ({double_exprs}, {string_exprs}) FROM {source})"


def deduplicate_deliveries_sql(deliveries: str, direction: str = "DESC") -> str:
    """Build a subquery that keeps the latest delivery of each transaction, or the earliest with ``ASC``."""
    return f"""(
        FROM {deliveries} WHERE transaction_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY transaction_id ORDER BY received_at {direction}, delivery_id {direction}
        ) = 1
    )"""


HISTORY = normalise_nulls_sql("card_transactions")
FEED = normalise_nulls_sql("live_transactions")
LATEST_DELIVERIES = deduplicate_deliveries_sql(FEED)
HISTORY_WITH_SPLIT = f"""(
    SELECT *, IF(row_number() OVER (ORDER BY transaction_id) <= count(*) OVER () * 4 // 5, 'train', 'holdout')
        AS split_name
    FROM {HISTORY}
)"""
PREDICTIONS = "(SELECT DISTINCT * FROM prediction_log)"
PRODUCTION_VERSION = """(
    FROM model_versions WHERE model_name = 'card_risk' AND current_stage = 'Production'
    ORDER BY version_no DESC LIMIT 1
)"""
FEATURE_VECTOR_SQL = f"[{expand_template('@', FEATURES)}]::DOUBLE[]"

_CORE_COLUMNS = (
    "transaction_id",
    "transaction_dt",
    "transaction_amt",
    "product_cd",
    "card1",
    "is_fraud",
)


def packed_columns_sql() -> str:
    """Build a select list of the core transaction columns, with the rest packed into one list per data type."""
    columns_by_type = {
        data_type: expand_template(
            "@",
            (
                c
                for c, column_type in COLUMN_TYPES.items()
                if column_type == data_type and c not in _CORE_COLUMNS
            ),
        )
        for data_type in ("bigint", "double", "string")
    }
    return expand_template(
        "@",
        [
            *_CORE_COLUMNS,
            *(
                f"[{columns}] AS other_{data_type}s"
                for data_type, columns in columns_by_type.items()
            ),
        ],
    )


def derive_features_sql(source: str, fit_source: str) -> str:
    """Build a subquery that adds hour, day and per-card aggregates of ``fit_source`` to ``source``."""
    return f"""(
        SELECT *, {HOUR} AS transaction_hour, {DAY} AS transaction_day
        FROM {source} LEFT JOIN (
            SELECT card1, avg(transaction_amt) AS amt_per_card, count(transaction_amt) AS transaction_count_per_card
            FROM {fit_source} GROUP BY card1
        ) USING (card1)
    )"""


def preprocess_sql(source: str, fit_source: str = HISTORY) -> str:
    """Build a subquery that imputes and encodes features using ``fit_source`` and adds ``feature_vector``."""
    mode_template = "(SELECT @ FROM fit WHERE @ IS NOT NULL GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1)"
    categories_template = "(SELECT coalesce(list(DISTINCT @ ORDER BY @) FILTER (@ IS NOT NULL), ['unknown']) FROM fit)"
    categorical_exprs = expand_template(
        f"coalesce(list_position({categories_template}, coalesce(@, {mode_template}, 'unknown')), 0) - 1 AS @",
        TEXT_FEATURES,
    )
    numeric_exprs = expand_template(
        "coalesce(@::DOUBLE, (SELECT median(@::DOUBLE) FROM fit)) AS @",
        (c for c in FEATURES if c not in TEXT_FEATURES),
    )
    return f"""(
        WITH raw AS MATERIALIZED {fit_source}, fit AS MATERIALIZED {derive_features_sql("raw", "raw")}
        SELECT *, {FEATURE_VECTOR_SQL} AS feature_vector FROM (SELECT * REPLACE ({categorical_exprs}, {numeric_exprs}) FROM {derive_features_sql(source, "raw")})
    )"""


def leaves(source: str, trees: str) -> str:
    """Build a subquery of each row's ``leaf_value`` per tree. ``source`` needs ``row_no`` and ``feature_vector``."""
    return f"""(
        WITH RECURSIVE nodes AS MATERIALIZED (
            SELECT *, list_position([{expand_template("'@'", FEATURES)}], feature_name) AS slot FROM (
                SELECT tree_id, generate_subscripts(tree_nodes, 1) - 1 AS place, unnest(tree_nodes, recursive := true)
                FROM {trees}
            )
        ), walk AS (
            SELECT row_no, unnest((SELECT list(tree_id) FROM {trees})) AS tree_id, 0 AS place FROM {source}
            UNION ALL
            SELECT row_no, tree_id, IF(feature_vector[slot] < split_value, left_node, right_node)
            FROM walk JOIN nodes USING (tree_id, place) JOIN {source} USING (row_no) WHERE feature_name IS NOT NULL
        )
        SELECT row_no, tree_id, leaf_value FROM walk JOIN nodes USING (tree_id, place) WHERE feature_name IS NULL
    )"""


def score_sql(source: str) -> str:
    """Build a subquery that adds the Production model's version, margin and probability for each ``feature_vector``."""
    trees = f"(FROM model_trees SEMI JOIN {PRODUCTION_VERSION} USING (version_id))"
    return f"""(
        WITH subjects AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM {source})
        SELECT subjects.*, (SELECT version_no FROM {PRODUCTION_VERSION}) AS version_no, coalesce(total, 0) AS margin,
            1 / (1 + exp(-coalesce(total, 0))) AS fraud_probability
        FROM subjects LEFT JOIN (
            SELECT row_no, sum(leaf_value ORDER BY tree_id) AS total FROM {leaves("subjects", trees)} GROUP BY row_no
        ) USING (row_no)
        WHERE EXISTS {PRODUCTION_VERSION}
    )"""


def metrics(source: str, group_keys: str, score: str = "fraud_probability") -> str:
    """Build a subquery of counts and classification metrics per group. ROC-AUC uses the rank sum of the fraud rows."""
    return f"""(
        SELECT {group_keys}, count(*) AS row_count, {count_where_sql("is_fraud = 1")} AS fraud_count,
            {count_where_sql(f"{score} >= 0.5")} AS flagged_count,
            {count_where_sql(f"{score} >= 0.5 AND is_fraud = 1")} AS caught,
            fraud_count / row_count AS fraud_rate,
            IF(fraud_count < row_count, avg(precision_here) FILTER (is_fraud = 1), NULL) AS average_precision,
            (sum(middle_rank) FILTER (is_fraud = 1) - fraud_count * (fraud_count + 1) / 2)
                / nullif(fraud_count * (row_count - fraud_count), 0) AS roc_auc,
            coalesce(caught / nullif(flagged_count, 0), 0) AS precision_score,
            coalesce(caught / nullif(fraud_count, 0), 0) AS recall_score,
            coalesce(2 * caught / nullif(flagged_count + fraud_count, 0), 0) AS f1_score
        FROM (
            SELECT *, avg(is_fraud) OVER (PARTITION BY {group_keys} ORDER BY {score} DESC) AS precision_here,
                (rank() OVER upward + count(*) OVER upward) / 2 AS middle_rank
            FROM {source} WINDOW upward AS (PARTITION BY {group_keys} ORDER BY {score})
        )
        GROUP BY {group_keys}
    )"""


def cells(
    source: str, columns: Iterable[str], data_type: str, passthrough_columns: str = ""
) -> str:
    """Build a subquery that unpivots ``columns`` into ``column_name`` and ``cell``, keeping nulls."""
    columns = list(columns)
    return f"""(
        SELECT {passthrough_columns} unnest([{expand_template("'@'", columns)}]) AS column_name,
            unnest([{expand_template(f"@::{data_type}", columns)}]) AS cell
        FROM {source}
    )"""


def column_names(columns: Iterable[str]) -> str:
    """Build a subquery with one row per column name."""
    return f"""(SELECT unnest([{expand_template("'@'", columns)}]) AS column_name)"""
