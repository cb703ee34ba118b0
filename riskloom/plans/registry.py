"""Jobs for the model registry and the training run log."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    col,
    collect_set,
    count,
    expr,
    flatten,
    posexplode_outer,
    size,
)

from riskloom.functions.literals import text_array_sql
from riskloom.functions.risk import is_labelled
from riskloom.operators import registry
from riskloom.operators.deliveries import filter_new_transactions, latest_deliveries
from riskloom.operators.fingerprints import content_digest, digest
from riskloom.operators.preprocessing import Preprocessor
from riskloom.operators.ranking import ranking_metrics
from riskloom.operators.registry import ARCHIVED, PRODUCTION, STAGING, UNSTAGED
from riskloom.operators.runs import open_registry
from riskloom.operators.trees import TreeEnsemble, tree_depth
from riskloom.plans import inputs
from riskloom.schema import FEATURES, LABEL
from riskloom.session import run_concurrently, materialize, resolve_output_dir
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.store import Table, json_report
from riskloom.sources.tables import create_empty_df, create_literal_df, read_table

_CHALLENGE_SCHEMA = (
    "version_id bigint, version_no int, previous_stage string, row_count bigint, fraud_count bigint, "
    "average_precision double, roc_auc double, new_stage string"
)


def promote_model_version(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Promote each model's latest unstaged version and archive the one it replaces, in a persisted registry copy.

    Promotion is idempotent for a given input registry state, so a retry does not promote an older version.
    """
    output_path = resolve_output_dir(spark, output_dir, "promote_model_version")
    versions_df = inputs.model_versions(spark, data_dir)
    promoted_df = open_registry(spark, output_path, versions_df).promote_once(
        content_digest(versions_df), registry.is_latest_unstaged()
    )
    return promoted_df.selectExpr(
        "version_id",
        "model_name",
        "version_no",
        "previous_stage",
        "current_stage AS new_stage",
    )


def latest_model_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each model in each stage."""
    return registry.latest_per_stage(inputs.model_versions(spark, data_dir)).drop(
        "created_at"
    )


def model_info(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the stage, size, input features and split features of each registered version that has trees."""
    versions_df = inputs.model_versions(spark, data_dir)
    feature_names = expr(text_array_sql(FEATURES))
    production_version = registry.get_production_version(
        versions_df, settings.registry.model_name
    )
    split_features = array_compact("tree_nodes.feature_name")
    tree_stats_df = (
        read_table(spark, data_dir, "model_trees")
        .groupBy("version_id")
        .agg(
            count("*").alias("tree_count"),
            F.sum(size("tree_nodes")).alias("node_count"),
            F.sum(size("tree_nodes") - size(split_features)).alias("leaf_count"),
            F.max(tree_depth()).alias("max_depth"),
            size(feature_names).alias("feature_count"),
            feature_names.alias("feature_names"),
            array_intersect(
                feature_names, flatten(collect_set(array_distinct(split_features)))
            ).alias("used_features"),
        )
    )
    is_served = (
        col("version_id")
        .eqNullSafe(production_version and production_version.version_id)
        .alias("is_served")
    )
    metadata_df = versions_df.select(
        "version_id", "model_name", "version_no", "current_stage", is_served
    )
    return metadata_df.join(tree_stats_df, "version_id")


def challenge_production_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a champion/challenger evaluation on unseen labelled data and promote a challenger that beats Production.

    The evaluation uses the latest delivery of each transaction that is not in the history. Challengers are the Staging
    and unstaged versions. The one with the highest average precision (the newest on a tie) must be strictly better
    than the champion, and none is promoted unless both classes are present. Promotion is idempotent and is applied to
    a persisted copy of the registry. Returns no rows if there is no Production model.
    """
    versions_df = inputs.model_versions(spark, data_dir)
    model_name = settings.registry.model_name
    if (champion := registry.get_production_version(versions_df, model_name)) is None:
        return create_empty_df(spark, _CHALLENGE_SCHEMA)
    challengers_df = versions_df.filter(
        (col("model_name") == model_name) & col("current_stage").isin(STAGING, UNSTAGED)
    )
    models = [
        champion,
        *challengers_df.join(
            read_table(spark, data_dir, "model_trees"), "version_id", "left_semi"
        ).collect(),
    ]
    metrics_by_version = _evaluate_on_unseen_data(
        spark, data_dir, [model.version_id for model in models]
    )

    # Round so that models with the same ranking tie regardless of summation order. The champion wins ties.
    avg_precisions = {
        version_id: round(metrics[2] or 0, 12)
        for version_id, metrics in metrics_by_version.items()
    }
    best_model = max(
        models,
        key=lambda model: (
            avg_precisions[model.version_id],
            model is champion,
            model.version_no,
        ),
    )
    new_stages = {champion.version_id: ARCHIVED, best_model.version_id: PRODUCTION}
    report_rows = [
        (
            version_id,
            version_no,
            stage,
            *metrics_by_version[version_id],
            new_stages.get(version_id, stage),
        )
        for version_id, _, version_no, stage, *_ in models
    ]
    output_path = resolve_output_dir(spark, output_dir, "challenge_production_model")
    report = json_report(spark, f"{output_path}/challenge").replace(
        create_literal_df(spark, report_rows, _CHALLENGE_SCHEMA)
    )
    if best_model is not champion:
        idempotency_key = digest(content_digest(versions_df), best_model.version_id)
        open_registry(spark, output_path, versions_df).promote_once(
            idempotency_key, col("version_id") == best_model.version_id
        )
    return report.read()


def _evaluate_on_unseen_data(
    spark: SparkSession, data_dir: str, version_ids: Sequence[int]
) -> dict[int, tuple]:
    """Return each version's row count, fraud count, average precision and ROC-AUC, preprocessing the data only once."""
    history_df = inputs.history(spark, data_dir)
    trees_df = read_table(spark, data_dir, "model_trees")
    preprocessor, *models = run_concurrently(
        spark,
        lambda: Preprocessor.fit(history_df),
        *(
            partial(TreeEnsemble.load, trees_df.filter(col("version_id") == version_id))
            for version_id in version_ids
        ),
    )
    labelled_df = latest_deliveries(inputs.feed(spark, data_dir)).filter(is_labelled())
    unseen_df = preprocessor.transform(filter_new_transactions(history_df, labelled_df))
    margins_df = unseen_df.select(
        LABEL, array(*(model.margin() for model in models)).alias("margins")
    )
    scored_df = margins_df.select(
        LABEL, posexplode_outer("margins").alias("model", "margin")
    )
    metrics_df = ranking_metrics(scored_df, ["model"], score="margin")
    metric_rows = metrics_df.select(
        "model", "row_count", "fraud_count", "average_precision", "roc_auc"
    ).collect()
    return dict.fromkeys(version_ids, (0, 0, None, None)) | {
        version_ids[row.model]: row[1:] for row in metric_rows
    }
