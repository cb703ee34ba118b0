"""DuckDB reference queries for the registry jobs."""

from riskloom.plans.shared_sql import (
    LATEST_DELIVERIES,
    PRODUCTION_VERSION,
    expand_template,
    leaves,
    metrics,
    preprocess_sql,
)
from riskloom.schema import FEATURES

_JSON_NUMERIC_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _json_object_or_empty_sql(json_expr: str) -> str:
    return f"IF(json_valid({json_expr}), IF(json_type({json_expr}) = 'OBJECT', {json_expr}, '{{}}'), '{{}}')"


_RUNS = f"""(
    SELECT run_id, {_json_object_or_empty_sql("params_json")} AS params, {_json_object_or_empty_sql("metrics_json")} AS metrics FROM training_runs
)"""

LOG_TRAINING_RUNS = f"""
WITH sections AS (
    SELECT run_id, unnest(json_keys(params)) AS section, unnest(json_extract(params, '$.*')) AS body,
        generate_subscripts(json_keys(params), 1) AS section_no
    FROM {_RUNS}
), objects AS (
    SELECT run_id, 'param' AS entry_kind, section || '.' AS prefix, body, section_no FROM sections
    UNION ALL
    SELECT run_id, 'metric', '', metrics::JSON, 0 FROM {_RUNS}
), found AS (
    SELECT run_id, entry_kind, prefix || unnest(json_keys(body)) AS entry_name, section_no,
        unnest(json_extract(body, '$.*')) AS entry, generate_subscripts(json_keys(body), 1) AS entry_no
    FROM objects WHERE json_type(body) = 'OBJECT'
)
SELECT run_id, entry_kind, entry_name,
    IF(json_type(entry) IN {_JSON_NUMERIC_TYPES}, entry::DOUBLE, NULL) AS number_value,
    IF(json_type(entry) IN ('VARCHAR', 'BOOLEAN'), json_extract_string(entry, '$'), NULL) AS text_value
FROM found WHERE coalesce(json_type(entry), 'NULL') NOT IN ('OBJECT', 'ARRAY')
QUALIFY row_number() OVER (PARTITION BY run_id, entry_kind, entry_name ORDER BY section_no DESC, entry_no DESC) = 1
"""

PROMOTE_MODEL_VERSION = """
SELECT version_id, model_name, version_no, current_stage AS previous_stage, CASE
    WHEN version_id = chosen THEN 'Production'
    WHEN chosen IS NOT NULL AND current_stage = 'Production' THEN 'Archived'
    ELSE current_stage
END AS new_stage
FROM model_versions LEFT JOIN (
    SELECT model_name, arg_max(version_id, version_no) AS chosen
    FROM model_versions WHERE current_stage = 'None' GROUP BY model_name
) USING (model_name)
"""

LATEST_MODEL_PER_STAGE = """
SELECT model_name, current_stage, version_no, version_id, run_id, count(*) OVER stage AS versions_in_stage
FROM model_versions WINDOW stage AS (PARTITION BY model_name, current_stage)
QUALIFY version_no = max(version_no) OVER stage
"""

_METRIC = f"IF(json_type(metrics, '$.@') IN {_JSON_NUMERIC_TYPES}, json_extract(metrics, '$.@')::DOUBLE, NULL) AS @"

DEPLOYMENT_REPORT = f"""
SELECT model_name, version_no, run_id, created_at, {expand_template(_METRIC, ("average_precision", "roc_auc", "f1_score"))}
FROM model_versions LEFT JOIN {_RUNS} USING (run_id) WHERE current_stage = 'Production'
QUALIFY version_no = max(version_no) OVER (PARTITION BY model_name)
"""

MODEL_INFO = f"""
WITH RECURSIVE walk AS (
    SELECT tree_id, tree_nodes[1] AS node, 0 AS depth FROM model_trees
    UNION ALL
    SELECT tree_id, unnest([tree_nodes[node.left_node + 1], tree_nodes[node.right_node + 1]]), depth + 1
    FROM walk JOIN model_trees USING (tree_id) WHERE node.feature_name IS NOT NULL
), shapes AS (
    SELECT version_id, count(DISTINCT tree_id) AS tree_count, count(*) AS node_count,
        count(*) - count(node.feature_name) AS leaf_count, max(depth) AS max_depth, {len(FEATURES)} AS feature_count,
        [{expand_template("'@'", FEATURES)}] AS feature_names, list(node.feature_name) AS named
    FROM walk JOIN model_trees USING (tree_id) GROUP BY version_id
)
SELECT version_id, model_name, version_no, current_stage,
    version_id IN (SELECT version_id FROM {PRODUCTION_VERSION}) AS is_served, shapes.* EXCLUDE (version_id, named),
    [name FOR name IN feature_names IF list_contains(named, name)] AS used_features
FROM model_versions JOIN shapes USING (version_id)
"""

_UNSEEN_TRANSACTIONS = f"(FROM {LATEST_DELIVERIES} ANTI JOIN card_transactions USING (transaction_id) WHERE is_fraud IN (0, 1))"

CHALLENGE_PRODUCTION_MODEL = f"""
WITH models AS (
    FROM {PRODUCTION_VERSION}
    UNION ALL
    FROM model_versions SEMI JOIN model_trees USING (version_id)
    WHERE model_name = 'card_risk' AND current_stage IN ('Staging', 'None') AND EXISTS {PRODUCTION_VERSION}
), subjects AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, feature_vector, is_fraud FROM {preprocess_sql(_UNSEEN_TRANSACTIONS)}
), sums AS (
    SELECT version_id, row_no, sum(leaf_value ORDER BY tree_no, tree_id) AS total
    FROM {leaves("subjects", "(FROM model_trees SEMI JOIN models USING (version_id))")} JOIN model_trees USING (tree_id)
    GROUP BY ALL
), margins AS (
    SELECT version_id, is_fraud, coalesce(total, 0) AS margin
    FROM (SELECT row_no, is_fraud, unnest((SELECT list(version_id) FROM models)) AS version_id FROM subjects)
    LEFT JOIN sums USING (version_id, row_no)
)
SELECT version_id, version_no, current_stage AS previous_stage, coalesce(row_count, 0) AS row_count,
    coalesce(fraud_count, 0) AS fraud_count, average_precision, roc_auc, CASE
        WHEN row_number() OVER (
            ORDER BY round(average_precision, 12) DESC, current_stage = 'Production' DESC, version_no DESC
        ) = 1 THEN 'Production'
        WHEN current_stage = 'Production' THEN 'Archived'
        ELSE current_stage
    END AS new_stage
FROM models LEFT JOIN {metrics("margins", "version_id", "margin")} USING (version_id)
"""
