"""Weekly versioning of the training data, supporting time travel and an audit trail of corrections.

Version 0 is the history. Each week with deliveries creates the next version by upserting that week's latest delivery
of each transaction. Only states that differ from the previous one are stored, and stored states are immutable.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    struct,
)

from riskloom.functions.clock import week_start
from riskloom.operators.deliveries import (
    DELIVERY_ORDER,
    first_per_key,
    with_nulls_for_missing,
)
from riskloom.plans import inputs
from riskloom.schema import (
    AMOUNT,
    CARD,
    ID,
    LABEL,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
)
from riskloom.session import resolve_output_dir
from riskloom.sources.sizing import repartition_if_needed
from riskloom.sources.store import Table, lookup_by_keys

_STATE_SCHEMA = f"from_version int, week_start date, changed_columns array<string>, {TRANSACTION_SCHEMA}"


def version_training_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a version for each new week and return every state of each transaction with its changed columns.

    A state is valid from ``from_version`` (inclusive) to ``to_version`` (exclusive). A versioned week is never
    reprocessed, so run this only once the week is complete.
    """
    states_table = _states(
        spark, resolve_output_dir(spark, output_dir, "version_training_data")
    )
    if not states_table.exists():
        history_df = with_nulls_for_missing(
            repartition_if_needed(inputs.history(spark, data_dir), ID)
        )
        initial_version_exprs = (
            "0 AS from_version",
            "date(NULL) AS week_start",
            "CAST(array() AS ARRAY<STRING>) AS changed_columns",
        )
        states_table.replace(
            history_df.selectExpr(*initial_version_exprs, "*"),
            _format_commit_tag(0, date.min),
        )
    last_version, last_week = _get_latest_version(states_table)
    feed_df = inputs.feed(spark, data_dir).withColumn(
        "week_start", week_start("received_at")
    )
    if last_version:
        feed_df = feed_df.filter(
            f"received_at >= TIMESTAMP_NTZ '{last_week + timedelta(weeks=1)}'"
        )
    if new_weeks := sorted(
        row.week_start for row in feed_df.select("week_start").distinct().collect()
    ):
        version = last_version + array_position(lit(new_weeks), col("week_start")).cast(
            "int"
        )
        changes_df = _compute_state_changes(
            states_table.read(),
            feed_df.withColumn("from_version", version),
            last_version,
        )
        states_table.append(
            changes_df, _format_commit_tag(last_version + len(new_weeks), new_weeks[-1])
        )
    to_version = (
        lead("from_version")
        .over(Window.partitionBy(ID).orderBy("from_version"))
        .alias("to_version")
    )
    return states_table.read().select(
        ID,
        "from_version",
        to_version,
        "week_start",
        "changed_columns",
        AMOUNT,
        CARD,
        LABEL,
    )


def read_training_version(
    spark: SparkSession, versions_dir: str, version: int
) -> DataFrame:
    """Return the transactions as of ``version``. Write them as Parquet to use them in validation and preprocessing."""
    states_table = _states(spark, versions_dir)
    if (
        not states_table.exists()
        or not 0 <= version <= _get_latest_version(states_table)[0]
    ):
        raise LookupError(f"There is no version {version} in {versions_dir}")
    states_df = states_table.read().filter(col("from_version") <= version)
    return first_per_key(states_df, [ID], [desc("from_version")]).select(
        *TRANSACTION_COLUMNS
    )


def _states(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/states", _STATE_SCHEMA, cluster_by=[ID])


def _format_commit_tag(version: int, week: date) -> str:
    """Build the tag recording a commit's latest version, so versions and their states are committed atomically."""
    return f"{week}.v{version}"


def _get_latest_version(states_table: Table) -> tuple[int, date]:
    week, version = states_table.tags()[-1].split(".v")
    return int(version), date.fromisoformat(week)


def _compute_state_changes(
    stored_df: DataFrame, feed_df: DataFrame, last_version: int
) -> DataFrame:
    """Return the new or changed states, deduplicated to at most one per transaction per week."""
    latest_first = [desc(name) for name in DELIVERY_ORDER]
    weekly_df = with_nulls_for_missing(
        first_per_key(feed_df.dropna(subset=ID), [ID, "from_version"], latest_first)
    )
    columns = "from_version", "week_start", *TRANSACTION_COLUMNS
    states_df = (
        lookup_by_keys(stored_df, feed_df, [ID])
        .select(*columns)
        .union(weekly_df.select(*columns))
    )
    previous_state = lag(struct(*TRANSACTION_COLUMNS)).over(
        Window.partitionBy(ID).orderBy("from_version")
    )
    changed_column_exprs = ", ".join(
        f"IF({name} <=> before.{name}, NULL, '{name}')" for name in TRANSACTION_COLUMNS
    )
    return (
        states_df.withColumn("before", previous_state)
        .withColumn(
            "changed_columns",
            expr(
                f"IF(before IS NULL, array(), array_compact(array({changed_column_exprs})))"
            ),
        )
        .filter(
            f"from_version > {last_version} AND (before IS NULL OR size(changed_columns) > 0)"
        )
        .drop("before")
    )
