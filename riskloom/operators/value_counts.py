"""Unpivot wide tables into the long format used to compute medians, dictionaries and drift tests."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from riskloom.functions.literals import text_array_sql
from riskloom.functions.missing import is_present_sql
from riskloom.sources.sizing import split_column_groups
from riskloom.sources.tables import create_literal_df

COLUMN = "column_name"


def aggregate_values(
    df: DataFrame,
    columns: Sequence[str],
    agg_exprs: Sequence[Column],
    by: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the non-missing values of ``columns``, which must be all text or all numeric, per ``column_name``.

    Values are unpivoted into ``value``, with numbers cast to double. ``by`` may include ``value`` and other columns of
    ``df``; ``agg_exprs`` may also reference ``passthrough_cols``. Takes one scan and one shuffle of partial aggregates.
    """
    long_df = melt_with_column_index(
        df, columns, [name for name in (*by, *passthrough_cols) if name != "value"]
    )
    return _restore_column_names(long_df.groupBy(COLUMN, *by).agg(*agg_exprs), columns)


def melt(
    df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` to one row per non-missing value, using the ``value_counts`` schema with ``n`` = 1."""
    return _restore_column_names(
        melt_with_column_index(df, columns, passthrough_cols), columns
    ).withColumn("n", lit(1))


def melt_with_column_index(
    df: DataFrame, columns: Sequence[str], passthrough_cols: Sequence[str]
) -> DataFrame:
    """Unpivot non-missing values, identifying each column by its index, which is cheaper to group by than its name."""
    data_type = "string" if dict(df.dtypes)[columns[0]] == "string" else "double"
    column_groups = split_column_groups(df, columns)
    array_dfs = []
    for group_index, group in enumerate(column_groups):
        values_sql = ", ".join(f"{data_type}(`{name}`)" for name in group)
        array_dfs.append(
            df.selectExpr(
                *passthrough_cols,
                f"{group_index} AS _first",
                f"array({values_sql}) AS _cells",
            )
        )
    # The arrays are never empty. posexplode_outer only stops Spark from building each one twice to check for that.
    long_df = reduce(DataFrame.union, array_dfs).selectExpr(
        *passthrough_cols, "_first", "posexplode_outer(_cells) AS (_place, value)"
    )
    column_index_sql = f"_first + _place * {len(column_groups)} AS {COLUMN}"
    return long_df.filter(is_present_sql("value", data_type)).selectExpr(
        *passthrough_cols, column_index_sql, "value"
    )


def _restore_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumn(COLUMN, expr(f"{text_array_sql(columns)}[{COLUMN}]"))


def value_counts(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n`` of each non-missing ``value`` per column. ``columns`` must be all text or all numeric."""
    return aggregate_values(df, columns, [count("*").alias("n")], [*by, "value"])


def mixed_value_counts(
    df: DataFrame,
    columns: Sequence[str],
    count_exprs: Sequence[Column],
    by: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``count_exprs`` per value for both text and numeric columns. Each value is in ``number`` or ``text``."""
    count_dfs = [
        aggregate_values(df, names, count_exprs, [*by, "value"], passthrough_cols)
        .withColumns(
            {
                "number": lit(None).cast("double"),
                "text": lit(None).cast("string"),
                value_type: col("value"),
            }
        )
        .drop("value")
        for value_type, names in group_columns_by_type(df, columns).items()
    ]
    return reduce(DataFrame.unionByName, count_dfs)


def group_columns_by_type(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, list[str]]:
    """Group ``columns`` under the keys ``number`` and ``text``, omitting empty groups."""
    dtypes, columns_by_type = dict(df.dtypes), {}
    for name in columns:
        columns_by_type.setdefault(
            "text" if dtypes[name] == "string" else "number", []
        ).append(name)
    return columns_by_type


def fill_missing_column_results(
    results_df: DataFrame, columns: Sequence[str], zero: Sequence[str] = ()
) -> DataFrame:
    """Add a row for each of ``columns`` missing from the results, with 0 in the ``zero`` columns and null elsewhere."""
    names_df = create_literal_df(
        results_df.sparkSession, [(name,) for name in columns], f"{COLUMN} string"
    )
    joined_df = names_df.join(results_df, COLUMN, "left")
    return joined_df.fillna(0, list(zero)) if zero else joined_df
