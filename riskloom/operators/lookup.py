"""Left joins to a lookup table with unique keys, handling key skew on the left side."""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from riskloom.session import materialize

BROADCAST_BYTES = 64 * 1024 * 1024
ROWS_PER_SALT = 500_000
KEY_BUCKETS = 2**20


class Lookup:
    """A materialised lookup table with unique ``keys`` and fixed-width, string or numeric array columns."""

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = table
        self.keys = list(keys)
        self.size = _measure_table_bytes(table)

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a lookup from a derived table, materialising it once for both sizing and joining."""
        return cls(materialize(table), keys)

    def never_broadcast(self) -> Lookup:
        """Treat the table as too large to broadcast. Use for tables that grow with the left side of the join."""
        self.size = sys.maxsize
        return self

    def attach(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        """Left-join the table to ``df``. The added columns are null for null or unmatched keys.

        Small tables are broadcast. Larger ones use a salted shuffle join, which hashes ``id_cols`` to spread skewed
        keys across as many partitions as needed.
        """
        if self.size <= BROADCAST_BYTES:
            return df.join(broadcast(self.table), self.keys, "left")
        return self._salted_join(df, id_cols)

    def _salted_join(self, df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
        # Count rows per key hash bucket, including nulls, to limit the broadcast to KEY_BUCKETS rows.
        bucket = pmod(xxhash64(*self.keys), lit(KEY_BUCKETS))
        bucket_counts = materialize(df.groupBy(bucket.alias("_bucket")).count())
        avg_bucket_rows = (
            bucket_counts.agg(F.sum("count")).first()[0] or 0
        ) // KEY_BUCKETS
        num_salts = ceil(col("count") / max(ROWS_PER_SALT, 4 * avg_bucket_rows))
        skewed_buckets = broadcast(
            bucket_counts.select("_bucket", num_salts.alias("_salts")).filter(
                "_salts > 1"
            )
        )

        def with_salt_count(side_df: DataFrame) -> DataFrame:
            return (
                side_df.withColumn("_bucket", bucket)
                .join(skewed_buckets, "_bucket", "left")
                .fillna({"_salts": 1})
            )

        key_casts = {
            name: col(name).cast(df.schema[name].dataType) for name in self.keys
        }
        left = with_salt_count(df).withColumn(
            "_salt", pmod(xxhash64(*id_cols), "_salts")
        )
        right = with_salt_count(self.table.withColumns(key_casts)).withColumn(
            "_salt", explode(sequence(lit(0), col("_salts") - 1))
        )
        temp_cols = "_bucket", "_salts"
        return (
            left.drop(*temp_cols)
            .join(right.drop(*temp_cols), [*self.keys, "_salt"], "left")
            .drop("_salt")
        )


def _measure_table_bytes(table: DataFrame) -> int:
    """Estimate the uncompressed size of a table in bytes."""
    size_exprs = [f"{16 + 8 * len(table.columns)}L"]
    for name, data_type in table.dtypes:
        if data_type == "string":
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif data_type.startswith("array"):
            size_exprs.append(f"coalesce(8L * array_size(`{name}`), 0)")
    return table.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
