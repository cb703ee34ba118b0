"""Tests for WARC round trips and global ordering of the capture index. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import groupby
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import col, timestamp_seconds

from riskloom.llm import external_merge
from riskloom.llm.capture_index import (
    with_capture_history,
    index_captures,
    merge_indexes,
    url_key,
    write_index,
)
from riskloom.llm.external_merge import loser_tree_merge, merge_runs
from riskloom.llm.warc import read_archives, write_archives
from riskloom.sources.tables import create_literal_df

FILE_BYTES = 3_000
PAGES = [
    *(
        (page_id, "https://www.example.org/hot", f"<p>state {page_id % 5}</p>")
        for page_id in range(40)
    ),
    *(
        (page_id, f"http://h{page_id % 7}.example.com/{page_id}", f"<p>é {page_id}</p>")
        for page_id in range(40, 80)
    ),
    (80, None, None),
    (81, "http://example.org/a b\r\nWARC-Type: revisit", ""),
    (82, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀"),
    (83, "http://example.org/large", "x" * 2**24),
    (None, "http://example.org/nameless", "<p>state 1</p>"),
    *[(84, "http://example.org/twice", "twice")] * 2,
]


def _make_pages_df(spark, rows):
    return create_literal_df(
        spark, rows, "page_id bigint, url string, html string"
    ).selectExpr("*", "1 AS digest")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write ``PAGES`` to WARC files and return their directory. Lower page IDs have later capture times."""
    path = str(tmp_path_factory.mktemp("archives") / "crawl")
    captured_at = timestamp_seconds(1_700_000_000 - col("page_id"))
    write_archives(
        _make_pages_df(spark, PAGES), path, captured_at, file_bytes=FILE_BYTES
    )
    return path


def test_round_trip_deduplicates_payloads(spark, folder):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        original_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if other_id is not None and (other_html or "") == (html or "")
        )
        record_fields = (
            ("response", None, payload)
            if page_id == original_id
            else ("revisit", original_id, None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                *record_fields,
            )
        )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    assert Counter(read_archives(spark, folder).select(*columns).collect()) == Counter(
        expected
    )


def test_index_is_sorted_and_locates_each_record(spark, folder):
    entries = sorted(
        index_captures(
            read_archives(spark, folder, with_payloads=False), shards=6
        ).collect()
    )
    keys = [(entry.url_key, entry.timestamp) for entry in entries]
    assert [entry.position for entry in entries] == list(
        range(len(PAGES))
    ) and keys == sorted(keys)
    history = [entry for entry in entries if entry.url_key == "org,example)/hot"]
    assert [entry.page_id for entry in history] == list(range(39, -1, -1)) and history[
        0
    ].shard < history[-1].shard
    assert history[-1].timestamp == "20231114221320"

    headers = {}
    for entry in entries:
        record = gzip.decompress(
            Path(folder, entry.file).read_bytes()[entry.offset :][: entry.length]
        )
        version, *lines = record.partition(b"\r\n\r\n")[0].decode().split("\r\n")
        headers[entry.page_id] = dict(line.split(": ", 1) for line in lines)
        assert (version, headers[entry.page_id]["WARC-Type"]) == (
            "WARC/1.1",
            entry.record_type,
        )
    assert headers[0]["WARC-Refers-To"] == headers[35]["WARC-Record-ID"]


def test_files_roll_over_after_reaching_size_limit(spark, folder):
    records = read_archives(spark, folder, with_payloads=False).collect()
    assert max(record.offset for record in records) < FILE_BYTES
    assert max(Counter(record.file for record in records).values()) > 1
    assert all(
        gzip.decompress(path.read_bytes()).endswith(b"\r\n\r\n")
        for path in Path(folder).glob("*.warc.gz")
    )


def test_merged_indexes_track_capture_history_across_crawls(spark, folder, tmp_path):
    recrawled_pages = [
        (100, "http://example.org/hot", "<p>state 0</p>"),
        (101, "http://example.org/hot", "<p>new</p>"),
    ]
    write_archives(
        _make_pages_df(spark, recrawled_pages),
        f"{tmp_path}/again",
        timestamp_seconds(1_800_000_000 + col("page_id")),
    )
    all_lines = []
    for name, crawl_dir in (("first", folder), ("second", f"{tmp_path}/again")):
        write_index(
            index_captures(
                read_archives(spark, crawl_dir, with_payloads=False), shards=12
            ),
            f"{tmp_path}/{name}",
        )
        lines = [
            line
            for path in sorted(tmp_path.glob(f"{name}/*/part-*"))
            for line in path.read_text().splitlines()
        ]
        assert lines == sorted(lines)
        all_lines += lines

    entries = sorted(
        with_capture_history(
            merge_indexes(spark, [f"{tmp_path}/second", f"{tmp_path}/first"])
        ).collect()
    )
    assert [entry.line for entry in entries] == sorted(all_lines) and len(
        all_lines
    ) == len(PAGES) + len(recrawled_pages)
    history = [
        (entry.page_id, entry.changed)
        for entry in entries
        if entry.url_key == "org,example)/hot"
    ]
    assert history == [
        *((page_id, True) for page_id in range(39, -1, -1)),
        (100, False),
        (101, True),
    ]
    for _, captures in groupby(entries, lambda entry: entry.url_key):
        assert all(
            entry.capture_no == capture_no
            for capture_no, entry in enumerate(captures, 1)
        )


def test_empty_crawl_produces_empty_index(spark, tmp_path):
    write_archives(_make_pages_df(spark, []), f"{tmp_path}/crawl")
    write_index(
        index_captures(read_archives(spark, f"{tmp_path}/crawl")), f"{tmp_path}/index"
    )
    assert with_capture_history(merge_indexes(spark, [f"{tmp_path}/index"])).isEmpty()


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    write_archives(
        _make_pages_df(spark, [(n, "u", "ab"[: 1 + n % 2]) for n in range(4)]),
        f"{tmp_path}/a",
        min_revisit_bytes=2,
    )
    actual = (
        read_archives(spark, f"{tmp_path}/a").select("page_id", "refers_to").collect()
    )
    assert dict(actual) == {0: None, 1: 3, 2: None, 3: None}


def test_reads_third_party_files_and_rejects_truncated_files(spark, tmp_path):
    record = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n file:a\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    (tmp_path / "plain.warc").write_bytes(record * 2)
    actual = (
        read_archives(spark, str(tmp_path)).select("offset", "url", "payload").collect()
    )
    assert actual == [(0, "file:a", b"hi"), (len(record), "file:a", b"hi")]
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record)[:-9])
    with pytest.raises(PythonException, match="cut.warc.gz is no complete WARC file"):
        read_archives(spark, str(tmp_path)).collect()


def test_url_key_canonicalizes_urls(spark):
    cases = {
        "http://www.Example.org:80/A?y=2&x=1#top": "org,example)/a?x=1&y=2",
        "https://name@blog.example.com.:8443": "com,example,blog:8443)/",
        "http://example.org/a b?": "org,example)/a%20b",
        "about:Blank": "about:blank",
        "": "-",
        None: "-",
    }
    assert (
        dict(
            create_literal_df(spark, zip(cases), "url string")
            .select("url", url_key(col("url")))
            .collect()
        )
        == cases
    )


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(st.integers(-9, 9)).map(sorted), max_size=11))
def test_loser_tree_merges_any_number_of_runs(runs):
    assert list(loser_tree_merge([iter(run) for run in runs])) == sorted(
        value for run in runs for value in run
    )


def test_multi_pass_merge_with_small_page_size(spark, monkeypatch):
    monkeypatch.setattr(external_merge, "PAGE_BYTES", 12)
    rng = random.Random(4)
    lines = ["".join(rng.choices("ab é😀", k=rng.randrange(6))) for _ in range(900)]
    merged = sorted(
        merge_runs(
            create_literal_df(spark, zip(lines), "line string").repartition(7),
            6,
            fan_in=3,
        ).collect()
    )
    assert [(row.position, row.line) for row in merged] == list(
        enumerate(sorted(lines))
    )
    assert max(Counter(row.shard for row in merged).values()) < 450
