"""Transformations on the prediction log of deployed models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from riskloom.functions.clock import HOUR, seconds_between, seconds_since_origin
from riskloom.functions.risk import is_labelled, is_valid_probability
from riskloom.operators.deliveries import first_per_key
from riskloom.operators.lookup import Lookup
from riskloom.operators.ranking import ranking_metrics
from riskloom.schema import ID, LABEL, PROBABILITY

DELIVERIES_PER_SALT = 1_000

MATCH_SCHEMA = (
    f"delivery_id bigint, {ID} bigint, prediction_id bigint, version_id bigint, {PROBABILITY} double, "
    "wait_seconds double"
)


def deduplicate_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` once per prediction. Duplicates are exact copies, so only these columns need shuffling."""
    return predictions.select("prediction_id", *columns).distinct()


def get_labelled_predictions(predictions: DataFrame, *columns: str) -> DataFrame:
    """Return the version, probability, label and additional ``columns`` of each valid, labelled prediction."""
    return deduplicate_predictions(
        predictions.filter(is_valid_probability() & is_labelled()),
        "version_id",
        PROBABILITY,
        LABEL,
        *columns,
    )


def compare_versions(predictions: DataFrame, threshold: float) -> DataFrame:
    """Compute agreement and average precision for each pair of model versions on the transactions both scored.

    Only each version's latest prediction is used, so a transaction has at most one row per registered version, however
    often it was scored.
    """
    order_by = [desc("scored_at"), desc("prediction_id")]
    latest_df = first_per_key(
        predictions.filter(
            col(ID).isNotNull() & is_valid_probability() & is_labelled()
        ),
        ["version_id", ID],
        order_by,
    )
    scores = latest_df.groupBy(ID, LABEL).agg(
        collect_list(struct("version_id", PROBABILITY)).alias("answers")
    )
    score_pairs = (
        scores.select(LABEL, "answers", inline("answers"))
        .select("*", inline("answers").alias("other_version", "other_probability"))
        .filter("version_id != other_version")
        .withColumn(
            "both_flagged",
            (least(PROBABILITY, "other_probability") >= threshold).cast("int"),
        )
    )
    pair_cols = ["version_id", "other_version"]
    pair_metrics = ranking_metrics(
        score_pairs, pair_cols, threshold, sums=["both_flagged"]
    )
    side_conditions = {
        "a": "version_id < other_version",
        "b": "version_id > other_version",
    }
    metric_exprs = {
        "only_{}_flagged": "flagged_count - both_flagged",
        "average_precision_{}": "average_precision",
    }
    return pair_metrics.groupBy(
        least(*pair_cols).alias("version_a"), greatest(*pair_cols).alias("version_b")
    ).agg(
        F.max("row_count").alias("shared_count"),
        F.max("fraud_count").alias("fraud_count"),
        F.max("both_flagged").alias("both_flagged"),
        *(
            expr(f"max(IF({condition}, {metric_expr}, NULL))").alias(name.format(side))
            for name, metric_expr in metric_exprs.items()
            for side, condition in side_conditions.items()
        ),
    )


def match_deliveries(deliveries: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left-join deliveries to their transaction's predictions scored within an hour after arrival (bounds inclusive).

    The hour bucket is part of the join key, which spreads repeatedly delivered and scored transactions across
    partitions and avoids comparing rows far apart in time. Keys with many deliveries in one hour are also salted.
    """
    join_keys = [ID, "hour"]
    scoring_hour = floor(seconds_since_origin("scored_at") / HOUR)
    left = deliveries.withColumn(
        "hour", floor(seconds_since_origin("received_at") / HOUR)
    )
    candidate_hours = explode(array(scoring_hour - 1, scoring_hour)).alias("hour")
    right = predictions.select(
        ID, candidate_hours, "prediction_id", "version_id", "scored_at", PROBABILITY
    )
    salt_counts = left.groupBy(*join_keys).agg(
        ceil(count("*") / DELIVERIES_PER_SALT).alias("salts")
    )
    skewed_keys = Lookup.of(salt_counts.filter("salts > 1"), join_keys)
    num_salts = coalesce("salts", lit(1))
    left = skewed_keys.attach(left, ["delivery_id"]).withColumn(
        "salt", pmod(xxhash64("delivery_id"), num_salts)
    )
    right = skewed_keys.attach(right, ["prediction_id"]).withColumn(
        "salt", explode(sequence(lit(0), num_salts - 1))
    )
    right = right.withColumnsRenamed(
        {name: f"offered_{name}" for name in (*join_keys, "salt")}
    )
    latency = seconds_between(col("received_at"), col("scored_at"))
    join_conditions = [
        *(col(name) == col(f"offered_{name}") for name in (*join_keys, "salt")),
        latency.between(0, HOUR),
    ]
    return left.join(right, join_conditions, "left").select(
        "delivery_id",
        ID,
        "prediction_id",
        "version_id",
        PROBABILITY,
        latency.cast("double").alias("wait_seconds"),
    )
