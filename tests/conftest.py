"""Shared fixtures for the Spark session and test data directories."""

import pytest

from riskloom.operators import categories
from riskloom.schema import TABLE_SCHEMAS
from riskloom.session import build_session
from riskloom.sources.store import Table
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import Stopped, data_dir, read_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session. Its time zone has a half-hour offset and DST, which must not affect any result."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.sql.shuffle.partitions": "8",
    }
    session = build_session("local[*]", options)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write the smallest sample tables plus the edge cases in ``tests.odd_rows`` and return the directory."""
    tables = {
        name: [*read_rows(data_dir("sf0.001"), name), *EDGE_CASE_ROWS.get(name, ())]
        for name in TABLE_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)


@pytest.fixture
def stop_before_write(monkeypatch):
    """Return a function that takes a table path suffix and makes the job fail once, just before writing that table."""

    def inject_failure(path_suffix):
        original_write = Table._write
        pending_failures = [path_suffix]

        def write_or_fail(table, *args):
            if pending_failures and table.path.endswith(path_suffix):
                raise Stopped(pending_failures.pop())
            return original_write(table, *args)

        monkeypatch.setattr(Table, "_write", write_or_fail)

    return inject_failure
