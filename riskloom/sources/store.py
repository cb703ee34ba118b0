"""Output tables with atomic commits, which stay readable and writable if a job is interrupted.

A table is a directory with one subdirectory per commit. A commit becomes visible once Spark writes its ``_SUCCESS``
marker, so readers never see partial writes. A write may carry a tag, such as a micro-batch ID, that makes it
idempotent. Concurrent writers are not supported.

Small appends are compacted as they accumulate and superseded commits are cleaned up, so readers list and open only a
few dozen directories no matter how long a stream has run. A writer deletes only its own commits. Superseded commits
from earlier runs are archived in the ``_retired`` subdirectory, which Spark readers ignore.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    floor,
    lit,
    rank,
    regexp_extract,
    row_number,
)
from pyspark.sql.types import IntegralType, StructType

from riskloom.operators.lookup import Lookup
from riskloom.sources.files import glob, remove, rename
from riskloom.sources.sizing import estimate_input_bytes
from riskloom.sources.tables import create_empty_df

MERGE_WIDTH = 8
MERGED_FILE_BYTES = 32 * 1024 * 1024
KEY_RANGES = 64

_COMMIT = "commit"
_NUMBERED_TAG = re.compile(r"(.+)-(\d+)")
_FOLDER = re.compile(
    rf"(.*/{_COMMIT}=(\d+)-(append|replace|from\d+(?:to\d+)?)-?([^/]*))(?:/_SUCCESS)?"
)


class _Commit(NamedTuple):
    path: str
    number: str
    mode: str
    tag: str

    @property
    def covers(self) -> range:
        """The range of commit numbers that this commit contains or supersedes."""
        number = int(self.number)
        if self.mode in ("append", "replace"):
            return range(number if self.mode == "append" else 0, number + 1)
        first, _, last = self.mode.removeprefix("from").partition("to")
        return range(int(first), int(last or number) + 1)


class Table:
    """A table that supports appends and full overwrites. Given a ``schema``, it reads as empty until first written.

    Files are sorted by ``cluster_by``, so filters on those columns can skip most files using their statistics.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        *,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if schema else None
        self.file_format = file_format
        self.partition_by = partition_by
        self.cluster_by = cluster_by
        self._own_writes: set[str] = set()

    def exists(self) -> bool:
        """Return whether the table has a completed commit."""
        return bool(self._finished())

    def tags(self) -> list[str]:
        """Return the tags of completed commits that have not been cleaned up, oldest first."""
        return [commit.tag for commit in self._finished() if commit.tag]

    def read(self) -> DataFrame:
        """Read the current snapshot."""
        return self._scan(self._current()).drop(_COMMIT)

    def read_tagged(self, tag: str) -> DataFrame:
        """Read the commit with the given tag. The first and latest commits are never auto-compacted."""
        return self._scan(
            [commit for commit in self._finished() if commit.tag == tag]
        ).drop(_COMMIT)

    def replace(self, df: DataFrame, tag: str | None = None) -> Table:
        """Overwrite the table with ``df``."""
        return self._write(df, "replace", tag)

    def append(self, df: DataFrame, tag: str | None = None) -> Table:
        """Append ``df`` and compact recent commits if enough have accumulated."""
        self._write(df, "append", tag)
        # Recompact a commit only with at least as many writes as it covers, to keep write amplification logarithmic.
        recent = self._current()[1:-1][-MERGE_WIDTH:]
        if len(recent) == MERGE_WIDTH and len(recent[0].covers) <= sum(
            len(commit.covers) for commit in recent[1:]
        ):
            merged_df = self._combined(self._scan(recent))
            num_files = 1 + estimate_input_bytes(merged_df) // MERGED_FILE_BYTES
            merged_df = (
                merged_df.repartitionByRange(num_files, *self.cluster_by)
                if self.cluster_by
                else merged_df.coalesce(num_files)
            )
            self._write(
                merged_df, f"from{recent[0].covers[0]}to{recent[-1].covers[-1]}", None
            )
        return self

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> Table:
        """Append the rows of ``df`` whose ``keys`` are not already in the table."""
        if self.exists():
            df = df.join(
                self.read().select(*keys).distinct(), list(keys), "left_anti"
            ).select(*df.columns)
        return self.append(df)

    def compact(self) -> Table:
        """Compact all commits into one."""
        return self.replace(self.read())

    def _list(self, suffix: str) -> list[_Commit]:
        paths = glob(self.spark, f"{self.path}/{_COMMIT}=*{suffix}")
        return [
            _Commit(*match.groups()) for match in map(_FOLDER.fullmatch, paths) if match
        ]

    def _finished(self) -> list[_Commit]:
        return self._list("/_SUCCESS")

    def _current(self) -> list[_Commit]:
        current = []
        for commit in self._finished():
            current = [
                *(
                    earlier
                    for earlier in current
                    if earlier.covers[-1] not in commit.covers
                ),
                commit,
            ]
        return sorted(current, key=lambda commit: commit.covers[-1])

    def _combined(self, df: DataFrame) -> DataFrame:
        """Merge rows scanned from multiple commits. Subclasses override this to drop superseded rows."""
        return df.drop(_COMMIT)

    def _scan(self, commits: Sequence[_Commit]) -> DataFrame:
        if not commits:
            if self.schema is None:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            return create_empty_df(self.spark, self.schema).withColumn(_COMMIT, lit(""))
        paths = [commit.path for commit in commits]
        return self.spark.read.load(
            paths, self.file_format, self.schema, basePath=self.path
        )

    def _write(self, df: DataFrame, mode: str, tag: str | None) -> Table:
        if tag is not None and not re.fullmatch(r"[\w.-]+", tag, re.ASCII):
            raise ValueError(
                f"A tag consists of letters, digits, dots, dashes and underscores, unlike {tag!r}"
            )
        self.schema = self.schema or df.schema
        if mismatched := set(df.columns) ^ set(self.schema.names):
            raise ValueError(
                f"The rows and {self.path} differ in the columns {', '.join(sorted(mismatched))}"
            )
        if tag is None or not self._has_written(tag):
            # Incomplete commits keep their numbers, so a retry never collides with their partial output.
            number = (
                max((int(commit.number) for commit in self._list("")), default=0) + 1
            )
            commit_name = "-".join(filter(None, (f"{number:010d}", mode, tag)))
            options = {
                "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
                "ignoreNullFields": "false",
            }
            df = df.sortWithinPartitions(*self.cluster_by) if self.cluster_by else df
            writer = (
                df.write.format(self.file_format)
                .options(**options)
                .partitionBy(*self.partition_by)
            )
            writer.save(f"{self.path}/{_COMMIT}={commit_name}")
            self._own_writes.add(f"{_COMMIT}={commit_name}")
            if mode != "append":
                self._retire()
        return self

    def _has_written(self, tag: str) -> bool:
        """Return whether ``tag`` has already been committed.

        Numbered tags such as ``batch-7`` increase monotonically, so a later tag implies that earlier ones were
        committed, even if compaction has since removed them.
        """
        tags = self.tags()
        target = _NUMBERED_TAG.fullmatch(tag)
        same_prefix = (
            match
            for match in map(_NUMBERED_TAG.fullmatch, tags)
            if target and match and match[1] == target[1]
        )
        return tag in tags or any(
            int(match[2]) > int(target[2]) for match in same_prefix
        )

    def _retire(self) -> None:
        for commit in set(self._finished()) - set(self._current()):
            dir_name = commit.path.rpartition("/")[2]
            if dir_name in self._own_writes:
                remove(self.spark, commit.path)
                self._own_writes.remove(dir_name)
            else:
                rename(self.spark, commit.path, f"{self.path}/_retired/{dir_name}")


class KeyedTable(Table):
    """A table where appends are upserts: the latest rows written for a key supersede its earlier rows."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        **layout,
    ):
        super().__init__(spark, path, schema, cluster_by=keys, **layout)
        self.keys = list(keys)

    def upsert(self, df: DataFrame, tag: str | None = None) -> Table:
        """Upsert ``df``, replacing the rows for existing keys and inserting rows for new keys."""
        return self.append(df, tag)

    def read(self) -> DataFrame:
        """Read the current snapshot. The first commit is usually by far the largest, so it is filtered, not ranked."""
        commits = self._current()
        base_df = self._scan(commits[:1]).drop(_COMMIT)
        if len(commits) <= 1:
            return base_df
        changes_df = self._scan(commits[1:])
        unchanged_df = base_df.join(
            changes_df.select(*self.keys).distinct(), self.keys, "left_anti"
        )
        return self._combined(changes_df).unionByName(unchanged_df)

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``keys_df``."""
        return self._combined(
            lookup_by_keys(self._scan(self._current()), keys_df, self.keys)
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        commit_rank = rank().over(
            Window.partitionBy(*self.keys).orderBy(_commit_number().desc())
        )
        return (
            df.withColumn("_age", commit_rank).filter("_age = 1").drop("_age", _COMMIT)
        )


class VersionedTable(Table):
    """A table that keeps the row with the highest ``version`` columns for each key, regardless of write order.

    Appends are upserts that do not need to read existing rows, so their cost does not grow with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str],
        schema: str,
    ):
        super().__init__(spark, path, schema, cluster_by=keys)
        self.keys = list(keys)
        self.version = list(version)

    def upsert(self, df: DataFrame, tag: str | None = None) -> Table:
        """Upsert ``df``, which may contain multiple versions of a key."""
        return self.append(self._combined(df), tag)

    def read(self) -> DataFrame:
        """Read the current snapshot, using only keys and versions to identify the outdated rows to filter out."""
        commits = self._current()
        df = self._scan(commits)
        if len(commits) <= 1:
            return df.drop(_COMMIT)
        ranked_df = df.select(*self.keys, _COMMIT, self._age(_COMMIT).alias("_age"))
        outdated_lookup = Lookup.of(ranked_df.filter("_age > 1"), [*self.keys, _COMMIT])
        return (
            outdated_lookup.attach(df, self.keys)
            .filter("_age IS NULL")
            .select(*self.schema.names)
        )

    def _age(self, *tiebreakers: str) -> Column:
        return row_number().over(
            Window.partitionBy(*self.keys).orderBy(
                *map(desc, [*self.version, *tiebreakers])
            )
        )

    def _combined(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_age", self._age()).filter("_age = 1").drop("_age", _COMMIT)
        )


def lookup_by_keys(df: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` whose keys are in ``keys_df``, pruning the scan by ranges of the first key."""
    return df.filter(build_key_range_filter(keys_df, keys[0])).join(
        keys_df.select(*keys).distinct(), list(keys), "left_semi"
    )


def build_key_range_filter(keys_df: DataFrame, column: str) -> Column:
    """Build a filter of at most ``KEY_RANGES`` ranges covering all non-null values of ``column``.

    Scans skip the gaps between ranges, so one correction to an old key in a batch of new keys reads one extra page.
    """
    key = col(column)
    non_null_df = keys_df.select(column).dropna()
    ranges = non_null_df.agg(F.min(key), F.max(key)).collect()
    min_key, max_key = ranges[0]
    if isinstance(non_null_df.schema[0].dataType, IntegralType) and min_key != max_key:
        bucket = floor(
            (key.cast("double") - float(min_key))
            * ((KEY_RANGES - 1) / (max_key - min_key))
        )
        ranges = non_null_df.groupBy(bucket).agg(F.min(key), F.max(key)).collect()
    return reduce(or_, (key.between(*bounds[-2:]) for bounds in ranges))


def _commit_number() -> Column:
    """Return a scanned row's commit number. For a compacted commit, use the last commit number it covers."""
    last_covered, number = (
        regexp_extract(_COMMIT, pattern, 1)
        for pattern in (r"^\d+-from\d+to(\d+)", r"^(\d+)")
    )
    return coalesce(last_covered.try_cast("bigint"), number.try_cast("bigint"))


def json_report(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> Table:
    """Return a table that stores each row as a JSON document."""
    return Table(spark, path, file_format="json", partition_by=partition_by)
