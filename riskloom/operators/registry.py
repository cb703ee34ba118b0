"""Model registry: versions, stage transitions and the training run log."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    desc,
    format_string,
    struct,
    when,
    zeroifnull,
)

from riskloom.functions.clock import utc_now
from riskloom.operators.deliveries import first_per_key
from riskloom.operators.trees import TreeEnsemble
from riskloom.schema import TABLE_SCHEMAS
from riskloom.sources.store import Table
from riskloom.sources.tables import create_literal_df

UNSTAGED = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
RUN_LOG_KEY = ("run_id", "entry_kind", "entry_name")
NOTIFICATION_METRICS = ("average_precision", "roc_auc", "f1_score")

_STEPS = ("planned", "done")


class ServedModel(NamedTuple):
    """A registered model version and its tree ensemble."""

    model_name: str
    version_no: int
    trees: TreeEnsemble


def get_production_version(versions_df: DataFrame, model_name: str) -> Row | None:
    """Return the registry row of the model's highest Production version, or None if there is none."""
    production_df = versions_df.filter(
        (col("model_name") == model_name) & (col("current_stage") == PRODUCTION)
    )
    return production_df.orderBy(desc("version_no")).first()


def load_production_model(
    versions_df: DataFrame, trees_df: DataFrame, model_name: str
) -> ServedModel | None:
    """Load the model's Production version for scoring, or return None if there is none."""
    version = get_production_version(versions_df, model_name)
    if version is None:
        return None
    version_trees_df = trees_df.filter(col("version_id") == version.version_id)
    return ServedModel(
        model_name, version.version_no, TreeEnsemble.load(version_trees_df)
    )


def latest_per_stage(versions_df: DataFrame) -> DataFrame:
    """Return the highest version for each model and stage, with a ``versions_in_stage`` count."""
    latest = F.max(struct("version_no", "version_id", "run_id", "created_at")).alias(
        "newest"
    )
    grouped_df = versions_df.groupBy("model_name", "current_stage").agg(
        latest, count("*").alias("versions_in_stage")
    )
    return grouped_df.select(
        "model_name", "current_stage", "newest.*", "versions_in_stage"
    )


def is_latest_unstaged() -> Column:
    """Return a predicate matching each model's highest unstaged version."""
    unstaged_version = when(
        col("current_stage") == UNSTAGED, struct("version_no", "version_id")
    )
    return unstaged_version == F.max(unstaged_version).over(
        Window.partitionBy("model_name")
    )


def promote(versions_df: DataFrame, condition: Column) -> DataFrame:
    """Promote versions matching ``condition`` to Production, archive those they replace and add ``previous_stage``."""
    stage = col("current_stage")
    is_superseded = bool_or("_chosen").over(Window.partitionBy("model_name")) & (
        stage == PRODUCTION
    )
    new_stage = (
        when(col("_chosen"), PRODUCTION).when(is_superseded, ARCHIVED).otherwise(stage)
    )
    flagged_df = versions_df.withColumn("_chosen", condition)
    return flagged_df.withColumns(
        {"previous_stage": stage, "current_stage": new_stage}
    ).drop("_chosen")


class Registry:
    """A persisted model registry. Each change is a single write, so readers never see a partially applied promotion."""

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        self.table = Table(spark, path, TABLE_SCHEMAS["model_versions"])
        self.initial = initial

    def read(self) -> DataFrame:
        """Read the stored versions, falling back to ``initial`` if the table does not exist yet."""
        return (
            self.table.read()
            if self.initial is None or self.table.exists()
            else self.initial
        )

    def store(self, versions_df: DataFrame, tag: str | None = None) -> None:
        """Overwrite the registry, unless the latest write has the same ``tag``."""
        self.table.replace(versions_df.drop("previous_stage").coalesce(1), tag)

    def promote_once(self, idempotency_key: str, condition: Column) -> DataFrame:
        """Apply ``promote`` and save the result. A retry with the same ``idempotency_key`` returns the original result."""
        plan, done_marker = (
            Table(
                self.table.spark, f"{self.table.path}_changes/{idempotency_key}/{name}"
            )
            for name in _STEPS
        )
        if not plan.exists():
            plan.replace(promote(self.read(), condition))
        if not done_marker.exists():
            self.store(plan.read(), idempotency_key)
            done_marker.replace(
                self.table.spark.range(1, numPartitions=1).select(
                    utc_now().alias("done_at")
                )
            )
        return plan.read()

    def deploy(self, model_name: str, run_id: str) -> int:
        """Promote a run's model to Production and return its version number. A run is never registered twice."""
        versions_df = self.read()
        matches_model = col("model_name") == model_name
        matches_run = matches_model & (col("run_id") == run_id)
        version_info = versions_df.agg(
            F.max(when(matches_run, col("version_no"))).alias("version_no"),
            (zeroifnull(F.max(when(matches_model, col("version_no")))) + 1).alias(
                "next_no"
            ),
            (zeroifnull(F.max("version_id")) + 1).alias("next_id"),
        ).first()
        if version_info.version_no is None:
            new_row = (
                version_info.next_id,
                model_name,
                version_info.next_no,
                UNSTAGED,
                run_id,
                None,
            )
            new_version_df = create_literal_df(
                self.table.spark, [new_row], TABLE_SCHEMAS["model_versions"]
            )
            versions_df = versions_df.unionByName(
                new_version_df.withColumn("created_at", utc_now())
            )
        self.store(promote(versions_df, matches_run))
        return (
            version_info.next_no
            if version_info.version_no is None
            else version_info.version_no
        )


def append_deployment_notifications(deployments_df: DataFrame, path: str) -> None:
    """Append a notification for each deployed model version that does not already have one."""
    formatted_metrics = (
        when(col(name).isNotNull(), format_string(f"{name} %.4f", name)).otherwise(
            f"{name} unknown"
        )
        for name in NOTIFICATION_METRICS
    )
    message = concat_ws(
        ", ",
        format_string("%s version %d is in production", "model_name", "version_no"),
        *formatted_metrics,
    )
    notifications_df = deployments_df.withColumns(
        {"noticed_at": utc_now(), "message": message}
    )
    Table(deployments_df.sparkSession, path).append_new(
        notifications_df, ["model_name", "version_no"]
    )
