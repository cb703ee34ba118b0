"""Column names, feature lists and table schemas."""

ID = "transaction_id"
TIME = "transaction_dt"
AMOUNT = "transaction_amt"
CARD = "card1"
LABEL = "is_fraud"
PROBABILITY = "fraud_probability"

# transaction_dt is the number of seconds since this timestamp (UTC).
TIME_ORIGIN = "2025-01-06 00:00:00"

# Transaction columns in table order, as (column name, CSV header name, data type).
_TRANSACTION_FIELDS = (
    ("transaction_id", "TransactionID", "bigint"),
    ("transaction_dt", "TransactionDT", "bigint"),
    ("transaction_amt", "TransactionAmt", "double"),
    ("product_cd", "ProductCD", "string"),
    ("card1", "card1", "bigint"),
    ("card2", "card2", "bigint"),
    ("card3", "card3", "bigint"),
    ("card4", "card4", "string"),
    ("card5", "card5", "bigint"),
    ("card6", "card6", "string"),
    ("addr1", "addr1", "bigint"),
    ("addr2", "addr2", "bigint"),
    ("dist1", "dist1", "double"),
    ("dist2", "dist2", "double"),
    ("p_emaildomain", "P_emaildomain", "string"),
    ("r_emaildomain", "R_emaildomain", "string"),
    *((f"c{i}", f"C{i}", "bigint") for i in range(1, 15)),
    *((f"d{i}", f"D{i}", "double") for i in range(1, 16)),
    *((f"m{i}", f"M{i}", "string") for i in range(1, 10)),
    *((f"v{i}", f"V{i}", "double") for i in range(1, 20)),
    ("device_type", "DeviceType", "string"),
    ("device_info", "DeviceInfo", "string"),
    ("is_fraud", "isFraud", "int"),
)

COLUMN_TYPES = {name: data_type for name, _, data_type in _TRANSACTION_FIELDS}
HEADER_NAMES = {name: header for name, header, _ in _TRANSACTION_FIELDS}
TRANSACTION_COLUMNS = tuple(COLUMN_TYPES)
TEXT_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if COLUMN_TYPES[name] == "string"
)
MEASURE_COLUMNS = tuple(
    name for name in TRANSACTION_COLUMNS if name not in (ID, TIME, LABEL, *TEXT_COLUMNS)
)

STORED_FEATURES = TRANSACTION_COLUMNS[
    TRANSACTION_COLUMNS.index(AMOUNT) : TRANSACTION_COLUMNS.index("v6") + 1
]
TEXT_FEATURES = tuple(name for name in STORED_FEATURES if name in TEXT_COLUMNS)
NUMERIC_FEATURES = tuple(name for name in STORED_FEATURES if name not in TEXT_COLUMNS)
TIME_FEATURES = ("transaction_hour", "transaction_day")
CARD_FEATURES = ("amt_per_card", "transaction_count_per_card")

# Model input features. Their order determines the feature vector indices.
FEATURES = (*STORED_FEATURES, *TIME_FEATURES, *CARD_FEATURES)

TRANSACTION_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in COLUMN_TYPES.items()
)
TREE_SCHEMA = (
    "tree_no int, tree_nodes array<struct<feature_name: string, split_value: double, left_node: int, "
    "right_node: int, leaf_value: double, node_cover: double>>"
)

TABLE_SCHEMAS = {
    "card_transactions": TRANSACTION_SCHEMA,
    "live_transactions": f"delivery_id bigint, received_at timestamp_ntz, {TRANSACTION_SCHEMA}",
    "export_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "score_requests": "request_id bigint, received_at timestamp_ntz, endpoint_path string, request_body string",
    "prediction_log": (
        "prediction_id bigint, batch_id bigint, item_index int, scored_at timestamp_ntz, version_id bigint, "
        "transaction_id bigint, fraud_probability double, latency_ms double, is_fraud int"
    ),
    "model_versions": (
        "version_id bigint, model_name string, version_no int, current_stage string, run_id string, "
        "created_at timestamp_ntz"
    ),
    "model_trees": f"tree_id bigint, version_id bigint, {TREE_SCHEMA}",
    "training_runs": (
        "run_id string, started_at timestamp_ntz, run_status string, params_json string, metrics_json string"
    ),
}
