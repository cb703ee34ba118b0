"""Exact, deterministic dataset splits.

A split is defined by a few cut points in an ordering of the transaction ids. Once these are computed, the split is a
column expression on the id, so it needs no shuffle and can be applied to any table with the same ids.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, get, lit, try_divide, when

from riskloom.functions.draws import random_sort_key, uniform
from riskloom.functions.risk import is_labelled
from riskloom.operators.quantiles import Ranks, values_at_ranks
from riskloom.schema import ID, LABEL
from riskloom.settings import SamplingSettings


def assign_stratified_split(
    labelled_df: DataFrame, settings: SamplingSettings
) -> Column:
    """Assign rows to ``test``, ``validation`` (a fraction of the non-test rows) or ``train``, stratified by class."""

    def get_boundary_ranks(size: int) -> list[int]:
        test_count = round(size * settings.test_size)
        return [
            test_count,
            test_count + round((size - test_count) * settings.validation_size),
        ]

    bucket = _assign_stratified_buckets(
        labelled_df, random_sort_key(ID, settings.seed, "split"), get_boundary_ranks
    )
    return get(lit(["test", "validation", "train"]), bucket)


def assign_stratified_folds(
    labelled_df: DataFrame, settings: SamplingSettings
) -> Column:
    """Assign each row a 0-based fold index. Within each class, fold sizes differ by at most one."""

    def get_boundary_ranks(size: int) -> list[int]:
        return [size * fold // settings.folds for fold in range(1, settings.folds)]

    return _assign_stratified_buckets(
        labelled_df, random_sort_key(ID, settings.seed, "folds"), get_boundary_ranks
    )


def _assign_stratified_buckets(
    labelled_df: DataFrame, sort_key: Column, ranks_fn: Ranks
) -> Column:
    """Assign bucket indexes by ordering each class by ``sort_key`` and splitting after the ranks from ``ranks_fn``."""
    keys_df = labelled_df.select(
        col(LABEL).cast("int").alias("series"),
        sort_key.alias("value"),
        lit(1).alias("n"),
    )
    bucket = lit(None).cast("int")
    for label, stats in values_at_ranks(lambda _: keys_df, [0, 1], ranks_fn).items():
        class_bucket = sum(
            (
                lit(1) if cut is None else (sort_key > cut.high).cast("int")
                for cut in stats.found
            ),
            lit(0),
        )
        bucket = when(col(LABEL) == label, class_bucket).otherwise(bucket)
    return bucket


def is_in_first_n(df: DataFrame, n: int) -> Column:
    """Return a predicate matching the ``n`` rows with the lowest ids. Supports predicate pushdown."""
    return _is_within_rank(df, lambda size: min(n, size))


def is_before_holdout(df: DataFrame, settings: SamplingSettings) -> Column:
    """Return a predicate matching rows before the holdout, which is the last ``test_size`` fraction of rows by id."""
    train_fraction = 1 - Fraction(str(settings.test_size))
    return _is_within_rank(df, lambda size: math.floor(size * train_fraction))


def _is_within_rank(df: DataFrame, rank_fn: Callable[[int], int]) -> Column:
    ids_df = df.selectExpr("0 AS series", f"bigint({ID}) AS value", "1 AS n").filter(
        "value IS NOT NULL"
    )
    stats = values_at_ranks(lambda _: ids_df, [0], lambda size: [rank_fn(size)])
    cutoff = stats[0].found[0] if stats else None
    return lit(False) if cutoff is None else col(ID) <= cutoff.high


def holdout_split_name(is_train: Column) -> Column:
    """Map the ``is_before_holdout`` predicate to ``train`` or ``holdout``."""
    return when(is_train, "train").otherwise("holdout")


def class_weight(fraud_weight: float) -> Column:
    """Return ``fraud_weight`` for fraudulent rows and 1 for legitimate rows."""
    return when(col(LABEL) == 1, fraud_weight).otherwise(1)


def class_balance(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the row count, id range, labelled count, fraud count and fraud rate per group."""
    labelled_count = count_if(is_labelled())
    fraud_count = count_if(col(LABEL) == 1)
    return df.groupBy(*group_cols).agg(
        count("*").alias("row_count"),
        F.min(ID).alias("first_id"),
        F.max(ID).alias("last_id"),
        labelled_count.alias("labelled_count"),
        fraud_count.alias("fraud_count"),
        try_divide(fraud_count, labelled_count).alias("fraud_rate"),
    )


def uniform_sample(
    df: DataFrame, key_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows without replacement. Rows with the same key must be exact duplicates.

    Takes the first rows in a seeded random order. Rows are pre-filtered during the scan to keep the shuffle small, and
    the sampling fraction is increased until enough rows pass the filter.
    """
    random_value = uniform(key_col, seed, "sample")
    fraction = 2 * sample_size / max(df.count(), 1)
    while (
        fraction < 1
        and df.filter(random_value < fraction).select(key_col).distinct().count()
        < sample_size
    ):
        fraction *= 4
    return (
        df.filter(random_value < fraction)
        .distinct()
        .orderBy(random_value, key_col)
        .limit(sample_size)
    )
