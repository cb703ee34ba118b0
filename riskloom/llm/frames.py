"""Shared Spark helpers for the corpus operators: input tables, column references and skew joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskloom.session import materialize
from riskloom.sources.tables import table_path

CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table, which is expected to have at least the columns listed for it in ``CORPUS_SCHEMAS``."""
    return spark.read.parquet(table_path(data_dir, table_name))


def utf8_bytes(col_name: str) -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return coalesce(col(col_name).cast("string"), lit("")).cast("binary")


def quoted_col(col_name: str) -> Column:
    """Reference a column by its literal name, even if the name contains dots or backticks."""
    return col("`" + col_name.replace("`", "``") + "`")


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, which is also the useful limit for splitting a hot key."""
    configured = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else df.sparkSession.sparkContext.defaultParallelism
    )


def checkpoint_without_stats(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and drop its partitioning metadata and size statistics.

    Size estimates compound across iterative joins, and an underestimate could cause a large table to be broadcast.
    Without statistics, Spark broadcasts the DataFrame only after measuring its size at runtime.
    """
    spark = df.sparkSession
    checkpointed_jdf = materialize(df)._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(
            checkpointed_jdf.rdd(), checkpointed_jdf.schema()
        ),
        spark,
    )


def skew_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``skewed_df``, which may have arbitrary key skew, to ``lookup_df``, which has one row per join key.

    Adaptive query execution splits skewed partitions across tasks only if both sides come directly from a shuffle.
    Aggregation output does not, so the lookup table is checkpointed first.
    """
    return skewed_df.join(checkpoint_without_stats(lookup_df), list(join_keys), how)
