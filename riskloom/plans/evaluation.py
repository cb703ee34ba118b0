"""Jobs that evaluate saved models on the time-based holdout split of the transaction history."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.risk import is_labelled
from riskloom.operators.model_selection import until_stop
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.ranking import TEST_METRICS_SCHEMA, holdout_metrics
from riskloom.operators.replay import average_precision_by_round
from riskloom.operators.splits import is_before_holdout
from riskloom.operators.trees import TreeEnsemble
from riskloom.plans import inputs
from riskloom.schema import ID
from riskloom.session import run_concurrently, resolve_output_dir
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.sizing import repartition_if_needed
from riskloom.sources.store import json_report
from riskloom.sources.tables import create_empty_df, read_table, table_path
from riskloom.sources.transactions import read_transactions, with_ids

_CURVE_SCHEMA = (
    "version_id bigint, round_no int, average_precision double, is_best boolean"
)


def _select_labelled_holdout(df: DataFrame, settings: Settings) -> DataFrame:
    """Return the labelled rows in the holdout split."""
    return repartition_if_needed(
        df.filter(~is_before_holdout(df, settings.sampling) & is_labelled()), ID
    )


def evaluate(
    spark: SparkSession,
    input_path: str,
    registry_dir: str,
    metrics_path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Score a dataset's holdout split with the Production model and write the metrics as JSON.

    ``registry_dir`` contains the ``model_versions`` and ``model_trees`` tables.
    """
    transactions_df = with_ids(read_transactions(spark, input_path))
    (model, preprocessor), holdout_df = run_concurrently(
        spark,
        lambda: inputs.load_model_and_preprocessor(
            spark, registry_dir, settings, fitted_on=transactions_df
        ),
        lambda: _select_labelled_holdout(transactions_df, settings),
    )
    if model is None:
        return create_empty_df(spark, f"version_no int, {TEST_METRICS_SCHEMA}")
    metrics_df = holdout_metrics(
        model.trees.score(preprocessor.transform(holdout_df)),
        settings.evaluation.threshold,
    )
    report_df = metrics_df.select(lit(model.version_no).alias("version_no"), "*")
    return (
        json_report(spark, metrics_path)
        .replace(report_df)
        .read()
        .drop("confusion_matrix")
    )


def evaluate_production_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Evaluate the Production model on the most recent 20% of the transaction history."""
    output_path = resolve_output_dir(spark, output_dir, "evaluate_production_model")
    return evaluate(
        spark,
        table_path(data_dir, "card_transactions"),
        data_dir,
        f"{output_path}/evaluation_metrics",
        settings,
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each saved model on the holdout after every boosting round to find its early stopping point."""
    trees_df = read_table(spark, data_dir, "model_trees")
    version_ids = [
        row.version_id for row in trees_df.select("version_id").distinct().collect()
    ]
    if not version_ids:
        return create_empty_df(spark, _CURVE_SCHEMA)
    history_df = inputs.history(spark, data_dir)
    preprocessor, holdout_df, *models = run_concurrently(
        spark,
        lambda: Preprocessor.fit(history_df),
        lambda: _select_labelled_holdout(history_df, settings),
        *(
            partial(TreeEnsemble.load, trees_df.filter(col("version_id") == version_id))
            for version_id in version_ids
        ),
    )
    curves_df = average_precision_by_round(
        preprocessor.transform(holdout_df), dict(zip(version_ids, models, strict=True))
    )
    return until_stop(curves_df, ["version_id"], settings.evaluation.patience_rounds)
