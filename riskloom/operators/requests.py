"""Parse scoring requests into records, validate them and apply defaults."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit, size, when

from riskloom.functions.clock import utc_now
from riskloom.functions.json_values import (
    elements,
    is_null_sql,
    members,
    string_sql,
    tagged_object,
    untagged,
)
from riskloom.functions.numbers import cast_text_sql
from riskloom.functions.risk import (
    MAX_AMOUNT,
    is_flagged,
    risk_level,
    rounded_probability,
)
from riskloom.operators.categories import CategoryEncoder
from riskloom.operators.evaluation_order import with_columns_once
from riskloom.operators.registry import ServedModel
from riskloom.schema import AMOUNT, FEATURES, LABEL, PROBABILITY

SINGLE_ENDPOINT = "/predict"
BATCH_ENDPOINT = "/predict/batch"
RECORD_KEY = ("request_id", "item_index")
REQUEST_LEVEL_INDEX = -1
RESPONSE_SCHEMA = (
    f"request_id bigint, item_index int, {AMOUNT} double, {PROBABILITY} double, {LABEL} boolean, risk_level string, "
    "model_name string, version_no int, scored_at timestamp_ntz"
)


class RequestField(NamedTuple):
    """A request field spec. The last three attributes are SQL expressions; ``if_absent=None`` marks it as required."""

    name: str
    feature: str
    data_type: str
    if_absent: str | None = "0"
    if_null: str = "0"
    valid_range: str = "true"


REQUEST_FIELDS = (
    RequestField(
        "TransactionAmt",
        AMOUNT,
        "double",
        None,
        valid_range=f"{AMOUNT} > 0 AND {AMOUNT} <= {MAX_AMOUNT}",
    ),
    RequestField("ProductCD", "product_cd", "string", "'W'", "NULL"),
    RequestField("card1", "card1", "double"),
    RequestField("card2", "card2", "double"),
    RequestField("card4", "card4", "string", "'visa'", "NULL"),
    RequestField("addr1", "addr1", "double"),
    RequestField("addr2", "addr2", "double", "87"),
    RequestField("C1", "c1", "double", "1"),
    RequestField("C2", "c2", "double", "1"),
    RequestField("D1", "d1", "double"),
    RequestField("V1", "v1", "double"),
    RequestField("V2", "v2", "double"),
    RequestField(
        "TransactionHour",
        "transaction_hour",
        "int",
        "12",
        valid_range="transaction_hour BETWEEN 0 AND 23",
    ),
    RequestField(
        "TransactionDay",
        "transaction_day",
        "int",
        "3",
        valid_range="transaction_day BETWEEN 0 AND 6",
    ),
    RequestField("amt_per_card", "amt_per_card", "double", AMOUNT, AMOUNT),
    RequestField(
        "transaction_count_per_card", "transaction_count_per_card", "bigint", "1"
    ),
)
REQUEST_FEATURES = tuple(field.feature for field in REQUEST_FIELDS)
REQUEST_TEXT_FEATURES = tuple(
    field.feature for field in REQUEST_FIELDS if field.data_type == "string"
)


def parse_records(requests_df: DataFrame) -> DataFrame:
    """Explode requests into one row per record, with typed fields, ``violations`` and, if invalid, the ``payload``.

    Field values are only meaningful when ``valid`` is true. A request with no records produces one invalid row with
    ``item_index`` -1.
    """
    endpoint = col("endpoint_path")
    body = col("body")
    batch = members(when(endpoint == BATCH_ENDPOINT, body), ["transactions"])[
        "transactions"
    ]
    records = when(
        (endpoint == SINGLE_ENDPOINT) & body.isNotNull(), array(body)
    ).otherwise(elements(col("batch")))
    records_df = (
        requests_df.withColumn("body", tagged_object("request_body"))
        .withColumn("batch", batch)
        .transform(with_columns_once, {"records": records})
        .selectExpr(
            "request_id",
            "endpoint_path",
            "IF(size(records) > 0, NULL, request_body) AS unread",
            "records",
        )
        .selectExpr(
            "request_id",
            "endpoint_path",
            "unread",
            "posexplode_outer(records) AS (item_index, record)",
        )
        .transform(
            with_columns_once,
            {"sent": members(col("record"), [field.name for field in REQUEST_FIELDS])},
        )
    )
    typed_df = records_df.selectExpr(
        "*",
        *(f"{_input_value_sql(field)} AS {field.feature}" for field in REQUEST_FIELDS),
    )
    violations_sql = f"""CASE
        WHEN item_index IS NULL THEN array({_violation_sql("", "'no_records'")})
        WHEN sent IS NULL THEN array({_violation_sql("", "'not_object'")})
        ELSE filter(
            array({", ".join(_violation_sql(field.name, _violated_rule_sql(field)) for field in REQUEST_FIELDS)}),
            violation -> violation.rule_name IS NOT NULL
        )
    END"""
    is_valid = size("violations") == 0
    return with_columns_once(typed_df, {"violations": expr(violations_sql)}).select(
        "request_id",
        coalesce("item_index", lit(REQUEST_LEVEL_INDEX)).alias("item_index"),
        "endpoint_path",
        is_valid.alias("valid"),
        "violations",
        when(~is_valid, coalesce("unread", untagged(col("record")))).alias("payload"),
        *(
            expr(f"{_value_or_default_sql(field)} AS {field.feature}")
            for field in REQUEST_FIELDS
        ),
    )


def select_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the key and feature columns of the valid parsed records."""
    return records_df.filter("valid").select(*RECORD_KEY, *REQUEST_FEATURES)


def select_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return the invalid parsed records in the quarantine schema."""
    return records_df.filter("NOT valid").select(
        *RECORD_KEY, "endpoint_path", "violations", "payload"
    )


def build_request_features(valid_df: DataFrame, encoder: CategoryEncoder) -> DataFrame:
    """Build all model features for valid records, using the training category codes and 0 for missing features."""
    return encoder.encode(valid_df, RECORD_KEY).selectExpr(
        *RECORD_KEY,
        *(
            f"coalesce({name if name in REQUEST_FEATURES else 'NULL'}, 0D) AS {name}"
            for name in FEATURES
        ),
    )


class RequestScorer(NamedTuple):
    """Scores requests using a served model and the category encoder it was trained with."""

    model: ServedModel
    categories: CategoryEncoder
    threshold: float

    def respond(self, valid_df: DataFrame) -> DataFrame:
        """Return a scored response per valid record. The fraud flag and risk level use the unrounded probability."""
        return self.model.trees.score(
            build_request_features(valid_df, self.categories)
        ).select(
            *RECORD_KEY,
            AMOUNT,
            rounded_probability().alias(PROBABILITY),
            is_flagged(self.threshold).alias(LABEL),
            risk_level().alias("risk_level"),
            lit(self.model.model_name).alias("model_name"),
            lit(self.model.version_no).alias("version_no"),
            utc_now().alias("scored_at"),
        )


def _input_value_sql(field: RequestField) -> str:
    """Return SQL for a field's input value: null if absent, null or of the wrong type. Numeric strings are accepted."""
    raw_sql = f"sent.{field.name}"
    if field.data_type == "string":
        return string_sql(raw_sql)
    return cast_text_sql(
        f"coalesce({string_sql(raw_sql)}, {raw_sql})",
        "double" if field.data_type == "double" else "bigint",
    )


def _violated_rule_sql(field: RequestField) -> str:
    raw_sql = f"sent.{field.name}"
    return f"""CASE
        WHEN {raw_sql} IS NULL OR {is_null_sql(raw_sql)} THEN {"NULL" if field.if_absent else "'required'"}
        WHEN {field.feature} IS NULL THEN 'type'
        WHEN NOT ({field.valid_range}) THEN 'range'
    END"""


def _violation_sql(field_name: str, rule_sql: str) -> str:
    return f"named_struct('field_name', '{field_name}', 'rule_name', {rule_sql})"


def _value_or_default_sql(field: RequestField) -> str:
    default_sql = (
        f"IF(sent.{field.name} IS NULL, {field.if_absent or 'NULL'}, {field.if_null})"
    )
    return f"try_cast(coalesce({field.feature}, {default_sql}) AS {field.data_type})"
