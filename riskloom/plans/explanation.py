"""Jobs that explain the Production model with exact Shapley values. They return no rows if there is no such model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.risk import is_flagged
from riskloom.operators.attribution import (
    IMPORTANCE_SCHEMA,
    attributions,
    base_value,
    feature_importance,
    with_top_reasons,
)
from riskloom.operators.deliveries import latest_deliveries
from riskloom.plans import inputs
from riskloom.schema import ID, PROBABILITY
from riskloom.session import resolve_output_dir
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.sizing import repartition_if_needed
from riskloom.sources.store import json_report
from riskloom.sources.tables import create_empty_df

_ATTRIBUTION_SCHEMA = (
    f"{ID} bigint, margin double, base_value double, attributions array<double>"
)
_REASON_SCHEMA = f"{ID} bigint, reason_rank int, feature_name string, feature_value double, attribution double, {PROBABILITY} double"


def row_attributions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each historical transaction's margin into a base value and per-feature attributions."""
    model, preprocessor = inputs.load_model_and_preprocessor(spark, data_dir, settings)
    if model is None:
        return create_empty_df(spark, _ATTRIBUTION_SCHEMA)
    return preprocessor.transform(
        repartition_if_needed(inputs.history(spark, data_dir), ID)
    ).select(
        ID,
        model.trees.margin().alias("margin"),
        lit(base_value(model.trees)).alias("base_value"),
        attributions(model.trees).alias("attributions"),
    )


def explain_production_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank features by mean absolute attribution over the full history and write a feature importance report."""
    model, preprocessor = inputs.load_model_and_preprocessor(spark, data_dir, settings)
    if model is None:
        return create_empty_df(spark, IMPORTANCE_SCHEMA)
    importance_df = feature_importance(
        preprocessor.transform(
            repartition_if_needed(inputs.history(spark, data_dir), ID)
        ),
        model.trees,
    )
    output_path = resolve_output_dir(spark, output_dir, "explain_production_model")
    return (
        json_report(spark, f"{output_path}/feature_importance")
        .replace(importance_df)
        .read()
    )


def top_risk_reasons(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the features that increase each flagged live transaction's score the most."""
    model, preprocessor = inputs.load_model_and_preprocessor(spark, data_dir, settings)
    empty_df = create_empty_df(spark, _REASON_SCHEMA)
    if model is None:
        return empty_df
    features_df = preprocessor.transform(
        latest_deliveries(inputs.feed(spark, data_dir))
    )
    flagged_df = model.trees.score(features_df).filter(
        is_flagged(settings.evaluation.threshold)
    )
    return with_top_reasons(
        flagged_df, model.trees, settings.evaluation.top_reasons
    ).select(*empty_df.columns)
