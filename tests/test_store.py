"""Tests for output table idempotency, atomic writes and compaction."""

import pytest
from pyspark.errors import SparkRuntimeException

from riskloom.sources import store
from riskloom.sources.store import KeyedTable, Table, VersionedTable


def _make_key_value_df(spark, keys, value_expr):
    return spark.range(keys.start, keys.stop, numPartitions=1).selectExpr(
        "id", f"{value_expr} AS value"
    )


def test_reading_missing_table_requires_schema(spark, tmp_path):
    assert Table(spark, str(tmp_path), "id bigint").read().collect() == []
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_replace_and_idempotent_append(spark, tmp_path):
    table = (
        Table(spark, str(tmp_path))
        .append(_make_key_value_df(spark, range(5), 0))
        .replace(_make_key_value_df(spark, range(1), 1))
    )
    for value in (2, 3):
        table.append(_make_key_value_df(spark, range(1, 2), value), "once")
    table.append_new(_make_key_value_df(spark, range(3), 4), ["id"])
    assert sorted(Table(spark, str(tmp_path)).read().collect()) == [
        (0, 1),
        (1, 2),
        (2, 4),
    ]
    with pytest.raises(ValueError, match="tag"):
        table.append(_make_key_value_df(spark, range(1), 5), "../elsewhere")
    with pytest.raises(ValueError, match="differ in the columns value"):
        table.append(spark.range(1))


def test_upsert_keeps_latest_version(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), ["id"], ["value"], "id bigint, value int"
    )
    table.upsert(
        _make_key_value_df(spark, range(2), 5).union(
            _make_key_value_df(spark, range(2), 4)
        )
    )
    table.upsert(_make_key_value_df(spark, range(3), "IF(id = 0, 5, 1)"))
    assert sorted(table.read().collect()) == [(0, 5), (1, 5), (2, 1)]


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(_make_key_value_df(spark, range(1), 1))
    with pytest.raises(SparkRuntimeException):
        table.replace(
            _make_key_value_df(spark, range(9), "IF(id < 8, 2, raise_error('stop'))"),
            "load",
        )
    assert table.read().collect() == [(0, 1)]
    assert table.replace(
        _make_key_value_df(spark, range(1), 3), "load"
    ).read().collect() == [(0, 3)]


def test_read_ignores_files_without_success_marker(spark, tmp_path):
    table = Table(spark, str(tmp_path)).replace(_make_key_value_df(spark, range(1), 1))
    writer = _make_key_value_df(spark, range(1), 2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.parquet(f"{tmp_path}/commit=0000000002-replace")
    assert sorted(
        table.append(_make_key_value_df(spark, range(1), 3)).read().collect()
    ) == [(0, 1), (0, 3)]


def test_accumulated_commits_are_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MERGE_WIDTH", 3)
    plain_table = Table(spark, f"{tmp_path}/plain")
    keyed_table = KeyedTable(spark, f"{tmp_path}/keyed", ["id"])
    written_rows = []
    for batch_id in range(12):
        keys = range(batch_id % 7, batch_id % 7 + 2)
        for table in (plain_table, keyed_table):
            table.append(_make_key_value_df(spark, keys, batch_id), f"batch-{batch_id}")
        written_rows += [(key, batch_id) for key in keys]
    keyed_table.upsert(_make_key_value_df(spark, range(9), 99), "batch-2")

    assert sorted(plain_table.read().collect()) == sorted(written_rows)
    assert len(plain_table.read().inputFiles()) <= 5
    assert sorted(keyed_table.read().collect()) == sorted(dict(written_rows).items())
    assert sorted(
        keyed_table.read_matching(_make_key_value_df(spark, range(6, 20), 0)).collect()
    ) == [(6, 6), (7, 6)]
    assert sorted(keyed_table.compact().read().collect()) == sorted(
        dict(written_rows).items()
    )


def test_writer_deletes_only_own_commits_and_parquet_readers_see_no_duplicates(
    spark, tmp_path
):
    Table(spark, str(tmp_path)).replace(_make_key_value_df(spark, range(1), 1))
    Table(spark, str(tmp_path)).replace(_make_key_value_df(spark, range(1), 2)).replace(
        _make_key_value_df(spark, range(1), 3)
    )
    assert spark.read.parquet(str(tmp_path)).select("value").collect() == [(3,)]
    assert [path.name for path in (tmp_path / "_retired").iterdir()] == [
        "commit=0000000001-replace"
    ]


def test_long_stream_bounds_directory_count_and_key_lookup_prunes_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "MERGED_FILE_BYTES", 32 * 1024)
    table = KeyedTable(spark, str(tmp_path), ["id"])
    dir_counts = []
    for batch_id in range(52):
        table.upsert(
            _make_key_value_df(
                spark, range(1000 * batch_id, 1000 * batch_id + 1000), batch_id
            ),
            f"batch-{batch_id}",
        )
        dir_counts.append(len(list(tmp_path.iterdir())))
    assert max(dir_counts) <= 2 * store.MERGE_WIDTH

    matched_df = table.read_matching(
        spark.range(2).selectExpr("1500 + 50000 * id AS id")
    )
    assert sorted(matched_df.collect()) == [(1_500, 1), (51_500, 51)]
    scan_df = table._scan(table._current()).filter(
        store.build_key_range_filter(spark.range(1_500, 52_000, 50_000), "id")
    )
    scan_df.collect()
    rows_read = (
        scan_df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
    )
    assert rows_read.value() < 10_000
