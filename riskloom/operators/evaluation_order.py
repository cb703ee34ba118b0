"""Prevent repeated evaluation of expensive expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_once(rows: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown. Use for parsed values that are filtered on later.

    Catalyst pushes a filter through a projection by inlining the projected expressions once per reference. It does not
    push a filter through a generator, so the columns are produced by a generator that yields exactly one row.
    """
    return rows.select(
        "*",
        inline(
            array(struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )
