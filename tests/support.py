"""Test helpers for building small tables, running DuckDB queries and comparing results."""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from pathlib import Path
from typing import Any

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.plans.features_sql import PREPROCESS_TRANSACTIONS
from riskloom.schema import ID, LABEL, TABLE_SCHEMAS


class Stopped(Exception):
    """Raised to simulate a job failing mid-run."""


def data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(table_name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Columns omitted from a row are null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    )


def write_tables(folder: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Write all input tables as Parquet and return their directory. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict[str, Any]]:
    """Read all rows of an input table as dictionaries."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def read_finite_values(folder: str, table_name: str, column: str) -> np.ndarray:
    """Read the finite values of a numeric column from an input table."""
    values = (
        pq.read_table(f"{folder}/{table_name}.parquet", columns=[column])[column]
        .to_numpy()
        .astype(float)
    )
    return values[np.isfinite(values)]


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the tables in ``folder`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(folder, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def load_preprocessed_history(folder: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Preprocess historical transactions in DuckDB and return the IDs, feature matrix and labels, sorted by ID."""
    table = run_sql(PREPROCESS_TRANSACTIONS, folder).sort_by(ID)
    return (
        table[ID].to_numpy(),
        np.array(table["feature_vector"].to_pylist(), float),
        table[LABEL].to_numpy(),
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding differences."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_fields = sorted(
        (f for f in actual.schema if not pa.types.is_nested(f.type)),
        key=lambda f: f.type == "double",
    )
    actual, expected = (
        table.sort_by([(f.name, "ascending") for f in sort_fields])
        for table in (actual, expected)
    )
    for name in actual.column_names:
        _assert_same_values(
            actual[name].combine_chunks(), expected[name].combine_chunks(), name
        )


def _assert_same_values(actual: pa.Array, expected: pa.Array, name: str) -> None:
    np.testing.assert_array_equal(
        actual.is_null(), expected.is_null(), f"nulls of {name}"
    )
    if pa.types.is_list(actual.type):
        _assert_same_values(
            pc.list_value_length(actual),
            pc.list_value_length(expected),
            f"lengths of {name}",
        )
        _assert_same_values(actual.flatten(), expected.flatten(), name)
    elif pa.types.is_floating(actual.type):
        np.testing.assert_allclose(
            actual.drop_null(),
            expected.drop_null(),
            rtol=1e-9,
            atol=1e-11,
            err_msg=name,
        )
    else:
        differences = [
            pair
            for pair in zip(actual.to_pylist(), expected.to_pylist())
            if pair[0] != pair[1]
        ]
        assert not differences, f"{name}: {differences[:5]}"
