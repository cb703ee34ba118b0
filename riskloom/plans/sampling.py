"""Jobs that split, sample and rebalance transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.functions.risk import is_labelled
from riskloom.functions.vectors import VECTOR
from riskloom.operators import splits
from riskloom.operators.boosting import labelled_examples
from riskloom.operators.model_selection import with_folds
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.operators.oversampling import class_sizes, shortfall, synthetic_frauds
from riskloom.operators.preprocessing import Preprocessor
from riskloom.plans import inputs
from riskloom.schema import CARD, ID, LABEL
from riskloom.session import run_concurrently, materialize, resolve_output_dir
from riskloom.settings import DEFAULTS, Settings
from riskloom.sources.sizing import repartition_if_needed
from riskloom.sources.store import Table, json_report


def _load_split_history(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    labelled_df = (
        inputs.history(spark, data_dir).filter(is_labelled()).select(ID, LABEL)
    )
    return labelled_df.withColumn(
        "split_name", splits.assign_stratified_split(labelled_df, settings.sampling)
    )


def _summarise_class_balance(split_df: DataFrame) -> DataFrame:
    return splits.class_balance(split_df, ["split_name"]).select(
        "split_name", "row_count", "fraud_count", "fraud_rate"
    )


def stratified_split(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Assign labelled transactions to stratified train, validation and test splits, and add class weights."""
    split_df = _load_split_history(spark, data_dir, settings)
    json_report(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'stratified_split')}/split_balance",
    ).replace(_summarise_class_balance(split_df))
    return split_df.withColumn(
        "row_weight", splits.class_weight(round(settings.boosting.scale_pos_weight))
    )


def split_class_balance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the row count, fraud count and fraud rate of the train, validation and test splits."""
    return _summarise_class_balance(_load_split_history(spark, data_dir, settings))


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign labelled transactions to shuffled, stratified cross-validation folds."""
    return with_folds(
        inputs.history(spark, data_dir).filter(is_labelled()).select(ID, LABEL),
        settings.sampling,
    )


def holdout_class_balance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split the history sequentially into train and holdout sets, write both and report their class balance."""
    history_df = inputs.history(spark, data_dir)
    split_name = splits.holdout_split_name(
        splits.is_before_holdout(history_df, settings.sampling)
    )
    output_path = resolve_output_dir(spark, output_dir, "holdout_class_balance")
    table = Table(spark, f"{output_path}/holdout_split", partition_by=["split_name"])
    return splits.class_balance(
        table.replace(
            repartition_if_needed(history_df, ID).withColumn("split_name", split_name)
        ).read(),
        ["split_name"],
    )


def sample_current_rows(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Draw a reproducible uniform sample of deliveries for a quick drift check."""
    deliveries_df = inputs.feed(spark, data_dir).select(
        "delivery_id", ID, "received_at", CARD
    )
    return splits.uniform_sample(
        deliveries_df, "delivery_id", settings.drift.sample_rows, settings.sampling.seed
    )


def _load_fraud_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    history_df = inputs.history(spark, data_dir)
    return materialize(
        labelled_examples(
            Preprocessor.fit(history_df).transform(
                repartition_if_needed(history_df.filter(col(LABEL) == 1), ID)
            )
        )
    )


def minority_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each fraud example's exact nearest neighbours in feature space among the other fraud examples."""
    return nearest_neighbours(
        _load_fraud_examples(spark, data_dir), settings.sampling.neighbours
    )


def approx_minority_neighbours(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find approximate nearest neighbours among fraud examples, with high recall at far less cost than exact search."""
    sampling = settings.sampling
    return nearest_neighbours(
        _load_fraud_examples(spark, data_dir),
        sampling.neighbours,
        sampling.approximate_reach,
    )


def smote_oversample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write a training table of the labelled rows plus SMOTE fraud samples, and return the synthetic rows."""
    history_df = inputs.history(spark, data_dir)
    preprocessor, class_counts = run_concurrently(
        spark, lambda: Preprocessor.fit(history_df), lambda: class_sizes(history_df)
    )
    labelled_df = labelled_examples(
        preprocessor.transform(repartition_if_needed(history_df, ID))
    )
    synthetic_df = synthetic_frauds(
        labelled_df, shortfall(*class_counts, settings.sampling), settings.sampling
    )
    table = Table(
        spark,
        f"{resolve_output_dir(spark, output_dir, 'smote_oversample')}/oversampled",
    )
    table.replace(labelled_df.unionByName(synthetic_df, allowMissingColumns=True))
    stored_synthetic_df = table.read().filter("sample_no IS NOT NULL")
    return stored_synthetic_df.select(
        "sample_no", "base_id", "neighbour_id", "mix_weight", VECTOR, LABEL
    )
