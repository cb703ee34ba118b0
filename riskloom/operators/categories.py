"""Modes and ordinal encoding for categorical string columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct

from riskloom.functions.literals import text_sql
from riskloom.functions.missing import MISSING_TOKENS, is_present_sql
from riskloom.operators.lookup import Lookup
from riskloom.operators.ordering import running_totals
from riskloom.operators.value_counts import (
    COLUMN,
    fill_missing_column_results,
    value_counts,
)
from riskloom.session import materialize
from riskloom.sources.tables import create_empty_df, create_literal_df

UNKNOWN = "unknown"
UNSEEN_CODE = -1
COUNTS_SCHEMA = f"{COLUMN} string, value string, n bigint"

# Columns within both limits are encoded with a map literal in the query plan; all others use a join.
MAX_INLINE_VALUES = 256
MAX_INLINE_BYTES = 64 * 1024


def category_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the occurrences of each value in each string column."""
    return (
        value_counts(df, columns)
        if columns
        else create_empty_df(df.sparkSession, COUNTS_SCHEMA)
    )


def summarise_categories(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's mode (the smallest value on ties, ``unknown`` if empty) and value count."""
    mode = F.min(struct((-col("n")).alias("rarity"), "value"))
    summary = counts.groupBy(COLUMN).agg(
        mode["value"].alias("mode_value"),
        F.max("n").alias("mode_count"),
        F.sum("n").alias("value_count"),
    )
    return fill_missing_column_results(
        summary, columns, zero=["mode_count", "value_count"]
    ).fillna({"mode_value": UNKNOWN})


def build_dictionary(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign zero-based codes to each column's values in code point order. Empty columns get the entry ``unknown``."""
    # A zero-count placeholder sorts first in every column and is kept only if the column has no values.
    placeholders = create_literal_df(
        counts.sparkSession, [(name, None, 0) for name in columns], COUNTS_SCHEMA
    )
    entries = counts.unionByName(placeholders).withColumn(
        "entries", col("value").isNotNull().cast("int")
    )
    return (
        running_totals(entries, [COLUMN], ["value"], ["entries"])
        .filter("entries = 1 OR entries_total = 0")
        .select(
            COLUMN,
            coalesce("value", lit(UNKNOWN)).alias("category_value"),
            (col("entries_running") - col("entries"))
            .cast("int")
            .alias("category_code"),
            col("n").alias("value_count"),
        )
    )


def _build_code_map(values: Sequence[str]) -> dict[str, int]:
    """Map values to codes, preserving input order. Spark scans maps linearly, so pass frequent values first."""
    codes = {value: code for code, value in enumerate(sorted(values))}
    return {value: codes[value] for value in values}


@dataclass(frozen=True)
class CategoryEncoder:
    """An ordinal encoder holding the fitted modes and codes of string columns.

    Small vocabularies, the common case, are inlined as literals, so encoding is a projection. Large ones are joined
    and stay distributed.
    """

    counts: DataFrame
    modes: dict[str, str]
    short_lists: dict[str, dict[str, int]]
    long_lists: dict[str, Lookup]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Fit the encoder on the given ``columns`` of ``df``."""
        return cls.from_counts(materialize(category_counts(df, columns)), columns)

    @classmethod
    def from_counts(cls, counts: DataFrame, columns: Sequence[str]) -> CategoryEncoder:
        """Build the encoder from materialised value counts, collecting only enough to detect large vocabularies."""
        rank = row_number().over(Window.partitionBy(COLUMN).orderBy(desc("n"), "value"))
        top_values = counts.select(rank.alias("place"), COLUMN, "value").filter(
            f"place <= {MAX_INLINE_VALUES + 1}"
        )
        top_rows = sorted(top_values.collect())
        vocabularies = {
            name: [value for _, column, value in top_rows if column == name]
            or [UNKNOWN]
            for name in columns
        }
        inline_maps = {
            name: _build_code_map(values)
            for name, values in vocabularies.items()
            if len(values) <= MAX_INLINE_VALUES
            and len("".join(values).encode()) <= MAX_INLINE_BYTES
        }
        lookup_cols = [name for name in columns if name not in inline_maps]

        lookups = {}
        if lookup_cols:
            dictionary = materialize(
                build_dictionary(
                    counts.filter(col(COLUMN).isin(lookup_cols)), lookup_cols
                )
            )
            for name in lookup_cols:
                codes = dictionary.filter(col(COLUMN) == name).select(
                    "category_value", "category_code"
                )
                lookups[name] = Lookup(codes.toDF(name, f"_{name}_code"), [name])
        return cls(
            counts,
            {name: values[0] for name, values in vocabularies.items()},
            inline_maps,
            lookups,
        )

    def dictionary(self) -> DataFrame:
        """Return all category codes as a DataFrame."""
        return build_dictionary(self.counts, list(self.modes))

    def encode(
        self, df: DataFrame, id_cols: Sequence[str], fill_missing: bool = False
    ) -> DataFrame:
        """Replace the fitted columns present in ``df`` with their codes. Unseen values become -1.

        With ``fill_missing``, nulls and missing tokens are imputed with the mode's code; otherwise nulls are preserved.
        """
        columns, code_exprs = df.columns, {}
        for name in set(columns) & set(self.short_lists):
            code_map = self.short_lists[name]
            if fill_missing:
                mode_code = code_map[self.modes[name]]
                code_map = (
                    {"": mode_code}
                    | code_map
                    | dict.fromkeys(MISSING_TOKENS, mode_code)
                )
            entries = ", ".join(
                f"{text_sql(value)}, {code}" for value, code in code_map.items()
            )
            code_exprs[name] = (
                f"coalesce(map({entries})[coalesce({name}, '')], {UNSEEN_CODE})"
            )
        for name in sorted(set(columns) & set(self.long_lists)):
            if fill_missing:
                impute_expr = f"IF({is_present_sql(name, 'string')}, {name}, {text_sql(self.modes[name])})"
                df = df.withColumn(name, F.expr(impute_expr))
            df = self.long_lists[name].attach(df, id_cols)
            code_exprs[name] = f"coalesce(_{name}_code, {UNSEEN_CODE})"
        if not fill_missing:
            code_exprs = {
                name: f"IF({name} IS NULL, NULL, {expr})"
                for name, expr in code_exprs.items()
            }
        return df.selectExpr(
            *(
                f"{code_exprs[name]} AS {name}" if name in code_exprs else name
                for name in columns
            )
        )
