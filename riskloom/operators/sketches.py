"""Approximate statistics from mergeable sketches, using one scan and a shuffle whose size is independent of row count."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, expr, percentile_approx

from riskloom.operators.value_counts import (
    COLUMN,
    aggregate_values,
    group_columns_by_type,
)

# The relative rank error of a quantile sketch is at most 1 / accuracy.
MEDIAN_ACCURACY = 4_000
CURVE_ACCURACY = 2_000
CURVE_POINTS = 250

# A theta sketch with 2 ** 14 entries is exact up to its capacity and has a standard error of 0.8% beyond that.
THETA_LG_NOM_ENTRIES = 14


def approx_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``value_count`` and an ``approx_median`` for each non-empty numeric column."""
    median = percentile_approx("value", 0.5, MEDIAN_ACCURACY).alias("approx_median")
    return aggregate_values(df, columns, [count("*").alias("value_count"), median])


def approx_distinct(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the number of distinct non-missing values (``approx_distinct``) in each non-empty column."""
    estimate = expr(
        f"theta_sketch_estimate(theta_sketch_agg(value, {THETA_LG_NOM_ENTRIES})) AS approx_distinct"
    )
    column_groups = group_columns_by_type(df, columns).values()
    return reduce(
        DataFrame.unionByName,
        (aggregate_values(df, names, [estimate]) for names in column_groups),
    )


def approx_ks(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Estimate the Kolmogorov-Smirnov statistic of each ``current_df`` group against all of ``reference_df``, within 0.005.

    Each distribution is approximated by ``CURVE_POINTS`` equally weighted quantiles, which shifts its CDF by at most
    half a step plus the sketch error.
    """
    midpoints_sql = ", ".join(
        f"{(i + 0.5) / CURVE_POINTS}D" for i in range(CURVE_POINTS)
    )

    def sketch_quantiles(
        df: DataFrame, prefix: str, group_keys: Sequence[str]
    ) -> DataFrame:
        quantiles = expr(
            f"percentile_approx(value, array({midpoints_sql}), {CURVE_ACCURACY}) AS {prefix}_points"
        )
        return aggregate_values(
            df, columns, [count("*").alias(f"{prefix}_count"), quantiles], group_keys
        )

    keys = [*group_cols, COLUMN]
    cdf_steps_sql = """inline(
        transform(reference_points, x -> struct(x AS value, 1 AS step))
        || transform(current_points, x -> struct(x AS value, -1 AS step))
    )"""
    cdf_distance = (
        F.abs(F.sum("step").over(Window.partitionBy(*keys).orderBy("value")))
        / CURVE_POINTS
    )
    return (
        sketch_quantiles(current_df, "current", group_cols)
        .join(broadcast(sketch_quantiles(reference_df, "reference", ())), COLUMN)
        .selectExpr(*keys, "reference_count", "current_count", cdf_steps_sql)
        .withColumn("gap", cdf_distance)
        .groupBy(*keys, "reference_count", "current_count")
        .agg(F.max("gap").alias("approx_ks"))
    )
