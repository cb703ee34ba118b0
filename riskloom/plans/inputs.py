"""Input loaders shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.boosting import labelled_examples
from riskloom.operators.categories import CategoryEncoder
from riskloom.operators.exports import Exports
from riskloom.operators.fingerprints import digest, files_digest
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.registry import ServedModel, load_production_model
from riskloom.operators.requests import REQUEST_TEXT_FEATURES, RequestScorer
from riskloom.operators.runs import load_deployed_model
from riskloom.schema import ID
from riskloom.session import run_concurrently, materialize
from riskloom.settings import Settings
from riskloom.sources.sizing import repartition_if_needed
from riskloom.sources.tables import read_table


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled transaction history."""
    return read_table(spark, data_dir, "card_transactions")


def load_labelled_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labelled history as feature vectors, materialized for reuse across model fits."""
    history_df = history(spark, data_dir)
    return materialize(
        labelled_examples(
            Preprocessor.fit(history_df).transform(
                repartition_if_needed(history_df, ID)
            )
        )
    )


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all deliveries from the production feed."""
    return read_table(spark, data_dir, "live_transactions")


def prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the predictions logged by deployed models."""
    return read_table(spark, data_dir, "prediction_log")


def model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model registry."""
    return read_table(spark, data_dir, "model_versions")


def load_exports(spark: SparkSession, data_dir: str) -> Exports:
    """Load the CSV exports from the landing table of raw lines."""
    return Exports.from_lines(
        repartition_if_needed(read_table(spark, data_dir, "export_lines"), "line_id")
    )


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and deduplicate the scoring requests."""
    return (
        repartition_if_needed(
            read_table(spark, data_dir, "score_requests"), "request_id"
        )
        .drop("received_at")
        .distinct()
    )


def _load_registered_model(
    spark: SparkSession, data_dir: str, settings: Settings
) -> ServedModel | None:
    trees_df = read_table(spark, data_dir, "model_trees")
    return load_production_model(
        model_versions(spark, data_dir), trees_df, settings.registry.model_name
    )


def load_model_and_preprocessor(
    spark: SparkSession,
    data_dir: str,
    settings: Settings,
    fitted_on: DataFrame | None = None,
) -> tuple[ServedModel | None, Preprocessor]:
    """Load the Production model and its matching preprocessor, which is fitted on the history by default."""
    if settings.serving.model_dir:
        return load_deployed_model(
            spark, settings.serving.model_dir, settings.registry.model_name
        )
    training_df = history(spark, data_dir) if fitted_on is None else fitted_on
    model, preprocessor = run_concurrently(
        spark,
        lambda: _load_registered_model(spark, data_dir, settings),
        lambda: Preprocessor.fit(training_df),
    )
    return model, preprocessor


def load_model_and_cached_preprocessor(
    spark: SparkSession, data_dir: str, settings: Settings, state_dir: str | None = None
) -> tuple[ServedModel | None, Preprocessor, str]:
    """Like ``load_model_and_preprocessor``, but also return a digest that changes when either may have changed.

    The preprocessor is cached in ``state_dir`` and refitted only when the history files change.
    """
    history_digest = (
        None
        if settings.serving.model_dir or not state_dir
        else files_digest(history(spark, data_dir))
    )
    cache_path = history_digest and f"{state_dir}/preprocessors/{history_digest}"
    if cache_path and Preprocessor.is_saved(spark, cache_path):
        model = _load_registered_model(spark, data_dir, settings)
        preprocessor = Preprocessor.load(spark, cache_path)
    else:
        model, preprocessor = load_model_and_preprocessor(spark, data_dir, settings)
        if cache_path:
            preprocessor.save(cache_path)
    return model, preprocessor, digest(history_digest, model and model.trees.digest())


def fit_request_encoder(spark: SparkSession, data_dir: str) -> CategoryEncoder:
    """Fit an encoder for the categorical request fields on the transaction history."""
    return CategoryEncoder.fit(history(spark, data_dir), REQUEST_TEXT_FEATURES)


def load_request_scorer(
    spark: SparkSession, data_dir: str, settings: Settings
) -> RequestScorer | None:
    """Load the model and encoder into a reusable scorer, or return None if there is no Production model."""
    if settings.serving.model_dir:
        model, preprocessor = load_model_and_preprocessor(spark, data_dir, settings)
        encoder = preprocessor.categories
    else:
        model, encoder = run_concurrently(
            spark,
            lambda: _load_registered_model(spark, data_dir, settings),
            lambda: fit_request_encoder(spark, data_dir),
        )
    return model and RequestScorer(model, encoder, settings.evaluation.threshold)
