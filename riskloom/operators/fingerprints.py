"""Short digests for detecting changes to data or settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame


def digest(*parts: object) -> str:
    """Hash values that have a stable ``repr``, such as settings and other digests."""
    return hashlib.sha256(repr(parts).encode()).hexdigest()[:32]


def content_digest(df: DataFrame) -> str:
    """Hash a DataFrame's schema and rows in one scan, independently of row order and file layout."""
    # xxhash64 skips nulls, so hash a null indicator for each column as well.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    return digest(
        df.dtypes,
        *df.selectExpr(
            "count(*)", f"sum(CAST(xxhash64({hash_args}) AS DECIMAL(28)))"
        ).first(),
    )


def files_digest(df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a scan's input files without reading any data columns."""
    metadata = df.metadataColumn("_metadata")
    fields = ("file_path", "file_size", "file_modification_time")
    return content_digest(
        df.select(*(metadata[field].alias(field) for field in fields))
    )
