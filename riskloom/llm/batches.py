"""Moving rows into and out of Arrow batches inside a task, a few megabytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 1024 * 1024


def batch_by_size[T](
    items: Iterable[T], size: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Consecutive items in lists, each of which ends with the item that brings its size to ``limit``."""
    lot, filled = [], 0
    for item in items:
        lot.append(item)
        filled += size(item)
        if filled >= limit:
            yield lot
            lot, filled = [], 0
    if lot:
        yield lot


def slices[T: (pa.Array, pa.RecordBatch)](
    data: T, limit: int = BATCH_BYTES
) -> Iterator[T]:
    """Consecutive slices of about ``limit`` bytes on average."""
    rows = max(1, len(data) * limit // max(data.nbytes, limit))
    return (data.slice(start, rows) for start in range(0, len(data), rows))


def values(column: pa.Array) -> Iterator[Any]:
    """The values of a column as Python objects, of which only a slice exists at a time."""
    return (value for part in slices(column) for value in part.to_pylist())


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows, as tuples, through a generator whose tuples have ``schema``.

    For work on whole documents, where a row is large enough that Python's cost per row does not matter.
    """
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in slices(batch))
        inputs = (
            row
            for part in parts
            for row in zip(*(column.to_pylist() for column in part.columns))
        )
        for lot in batch_by_size(work(inputs), _estimate_row_bytes, BATCH_BYTES):
            yield pa.record_batch(
                list(map(pa.array, zip(*lot), arrow_schema.types)), schema=arrow_schema
            )

    return rows.mapInArrow(run, struct)


def _estimate_row_bytes(row: tuple) -> int:
    sizes = (
        len(value) * (32 if type(value) is list else 1)
        for value in row
        if type(value) in (bytes, str, list)
    )
    return 32 * len(row) + sum(sizes)
