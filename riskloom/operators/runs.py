"""Storage layout for training run artifacts.

A model directory contains ``runs/<run id>`` with each run's model, preprocessor, predictions and metrics, plus a
``run_log`` and ``registry`` shared by all runs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.attribution import IMPORTANCE_SCHEMA
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.registry import Registry, ServedModel, get_production_version
from riskloom.operators.trees import TreeEnsemble
from riskloom.schema import ID, LABEL, PROBABILITY, TREE_SCHEMA
from riskloom.session import run_concurrently
from riskloom.sources.documents import read_document_text
from riskloom.sources.store import Table
from riskloom.sources.tables import create_literal_df

_PREDICTION_SCHEMA = (
    f"{ID} bigint, split_name string, {LABEL} int, {PROBABILITY} double"
)


@dataclass(frozen=True)
class Run:
    """The saved artifacts of a training run."""

    spark: SparkSession
    model_dir: str
    run_id: str

    @property
    def folder(self) -> str:
        """The directory containing this run's artifacts."""
        return f"{self.model_dir}/runs/{self.run_id}"

    @property
    def preprocessor_path(self) -> str:
        """The path to the fitted preprocessor used to train the model."""
        return f"{self.folder}/preprocessor"

    @property
    def trees(self) -> Table:
        """The saved model, one row per tree."""
        return Table(self.spark, f"{self.folder}/trees", TREE_SCHEMA)

    @property
    def predictions(self) -> Table:
        """The split assignment and the saved model's predicted probability for each labelled row."""
        return Table(self.spark, f"{self.folder}/predictions", _PREDICTION_SCHEMA)

    @property
    def feature_importance(self) -> Table:
        """Each feature's mean absolute attribution on the test split."""
        return Table(
            self.spark,
            f"{self.folder}/feature_importance",
            IMPORTANCE_SCHEMA,
            file_format="json",
        )

    def production_version_no(self, model_name: str) -> int:
        """Return this run's Production version number, or raise if it has none (runs are saved even if deployment fails)."""
        version = get_production_version(
            open_registry(self.spark, self.model_dir).read(), model_name
        )
        if version is None or version.run_id != self.run_id:
            raise RuntimeError(
                f"Run {self.run_id} is saved but not deployed; running again deploys it"
            )
        return version.version_no

    def model(self) -> TreeEnsemble:
        """Load the saved model for scoring."""
        return TreeEnsemble.load(self.trees.read())

    def record(self) -> DataFrame:
        """Return this run as a ``training_runs`` row with ``run_id``, ``params_json`` and ``metrics_json``."""
        json_docs = (
            read_document_text(self.spark, f"{self.folder}/{name}")
            for name in ("settings", "metrics")
        )
        schema = "run_id string, params_json string, metrics_json string"
        return create_literal_df(self.spark, [(self.run_id, *json_docs)], schema)


def open_registry(
    spark: SparkSession, model_dir: str, initial: DataFrame | None = None
) -> Registry:
    """Return the model registry under ``model_dir``."""
    return Registry(spark, f"{model_dir}/registry", initial)


def load_deployed_model(
    spark: SparkSession, model_dir: str, model_name: str
) -> tuple[ServedModel, Preprocessor]:
    """Load the Production model and its fitted preprocessor from ``model_dir``."""
    version = get_production_version(open_registry(spark, model_dir).read(), model_name)
    if version is None:
        raise LookupError(f"No version of {model_name} is in Production in {model_dir}")
    run = Run(spark, model_dir, version.run_id)
    trees, preprocessor = run_concurrently(
        spark, run.model, lambda: Preprocessor.load(spark, run.preprocessor_path)
    )
    return ServedModel(model_name, version.version_no, trees), preprocessor
