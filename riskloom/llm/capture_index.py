"""Index of archived captures, sorted by URL key and timestamp so that each URL's history is contiguous.

Entries are CDXJ lines: the key, a 14-digit timestamp and a JSON object. Every character in a key sorts after the space
delimiter, so sorting the lines is equivalent to sorting by key and timestamp.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    from_json,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    rtrim,
    sort_array,
    split,
    struct,
    to_json,
    trim,
    when,
)

from riskloom.llm.external_merge import merge_runs
from riskloom.llm.frames import skew_join

_DETAILS_SCHEMA = (
    "page_id bigint, url string, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint,"
    " file string, offset bigint, length bigint"
)
_URL_PATTERN = r"(?s)^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?(\[[^\]]*\]|[^/?#:]*)(:\d*)?([^?#]*)(?:\?([^#]*))?"


def url_key(url: Column) -> Column:
    """A URL in sort-friendly form: ``http://www.Example.org:80/a?y=2&x=1#top`` gives ``org,example)/a?x=1&y=2``.

    Text without a host is only lower-cased, and null or empty text gives ``-``.
    """
    clean_url = regexp_replace(lower(trim(url)), r"[\x00-\x20]", "%20")
    host, port, path, query = (
        regexp_extract(clean_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    key = concat(
        array_join(reverse(split(rtrim(host, lit(".")), r"\.")), ","),
        regexp_replace(port, "^:(?:80|443)?$", ""),
        lit(")"),
        regexp_replace(path, "^$", "/"),
        regexp_replace(array_join(sort_array(split(query, "&")), "&"), "^(?=.)", "?"),
    )
    return when(host != "", key).when(clean_url != "", clean_url).otherwise("-")


def index_captures(
    records: DataFrame, shards: int | None = None, fan_in: int = 512
) -> DataFrame:
    """Index the response and revisit ``records`` from ``warc.read_archives``.

    Each task sorts the captures from the files it reads, and ``external_merge`` merges the sorted runs. Returns one row
    per capture: its global ``position``, ``shard``, ``url_key``, ``timestamp``, record metadata and file location, and
    the CDXJ ``line``. Ties on key and timestamp are broken by the JSON text. A URL with many captures can span several
    shards.
    """
    timestamp = rpad(regexp_replace(coalesce("date", lit("")), r"\D", ""), 14, "0")
    details = struct(*(field.split()[0] for field in _DETAILS_SCHEMA.split(",")))
    line = concat_ws(" ", url_key(col("url")), timestamp, to_json(details))
    lines = records.filter(col("record_type").isin("response", "revisit")).select(
        line.alias("line")
    )
    return _entries(merge_runs(lines, shards, fan_in))


def write_index(index: DataFrame, output_dir: str) -> None:
    """Write an index to a new directory, one text file per shard. Reading them in path order gives the sorted index."""
    lines = index.select(format_string("%06d", "shard").alias("shard"), "line")
    sorted_lines = lines.repartition("shard").sortWithinPartitions("shard", "line")
    sorted_lines.write.partitionBy("shard").option("maxRecordsPerFile", 0).text(
        output_dir
    )


def merge_indexes(
    spark: SparkSession,
    index_dirs: Sequence[str],
    shards: int | None = None,
    fan_in: int = 512,
) -> DataFrame:
    """Merge crawl indexes written by ``write_index`` into one index in the ``index_captures`` format.

    The archives are not read. Captures that appear in several indexes are not deduplicated.
    """
    lines = spark.read.text(
        list(index_dirs), lineSep="\n", recursiveFileLookup=True
    ).toDF("line")
    return _entries(merge_runs(lines, shards, fan_in))


def with_capture_history(index: DataFrame) -> DataFrame:
    """Add a 1-based ``capture_no`` per URL and a ``changed`` flag for payloads that differ from the previous capture.

    The first capture counts as changed. Both columns are derived from global index positions, which avoids shuffling
    all captures of a URL to one task.
    """
    start_positions = index.groupBy("url_key").agg(F.min("position").alias("start"))
    previous = index.selectExpr(
        "position + 1 AS position", "payload_digest AS previous_digest"
    )
    return (
        skew_join(index, start_positions, ["url_key"])
        .join(previous, "position", "left")
        .withColumn("capture_no", expr("position - start + 1"))
        .withColumn(
            "changed", expr("capture_no = 1 OR NOT payload_digest <=> previous_digest")
        )
        .select(*index.columns, "capture_no", "changed")
    )


def _entries(merged: DataFrame) -> DataFrame:
    key, timestamp, details = (split("line", " ", 3)[i] for i in range(3))
    parsed = merged.withColumn("details", from_json(details, _DETAILS_SCHEMA))
    return parsed.select(
        "position",
        "shard",
        key.alias("url_key"),
        timestamp.alias("timestamp"),
        "details.*",
        "line",
    )
