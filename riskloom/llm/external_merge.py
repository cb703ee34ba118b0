"""External k-way merge of locally sorted runs of lines into a global order, using loser trees.

Sampled boundaries range-partition every run, and each task merges one range of at most ``fan_in`` runs. More runs
require multiple passes, with finer ranges in each. Runs are shuffled as pages, sorted in the order the loser tree
consumes them, so a task buffers only one page per run.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from riskloom.llm.batches import batch_by_size, map_rows
from riskloom.llm.frames import get_shuffle_partitions
from riskloom.session import materialize
from riskloom.sources.tables import create_literal_df

PAGE_BYTES = 64 * 1024
SAMPLES_PER_SHARD = 32


def merge_runs(
    lines: DataFrame, shards: int | None = None, fan_in: int = 512
) -> DataFrame:
    """Sort the string column ``line`` within each partition, then merge the sorted runs in code point order.

    Returns each ``line`` with its 0-based global ``position`` and the ``shard`` that merged it. ``shards`` caps the
    shard count and defaults to the session's shuffle partitions. Lines must not be null or contain line feeds.
    """
    if fan_in < 2:
        raise ValueError("A merge needs at least two inputs")
    runs = materialize(
        lines.select(col("line").cast("binary").alias("line")).sortWithinPartitions(
            "line"
        )
    )
    runs = runs.select(spark_partition_id().alias("run"), "line")
    total, max_run_id = runs.agg(count("*"), F.max("run")).first()
    range_bounds = _sample_range_bounds(
        runs, total, shards or get_shuffle_partitions(lines)
    )
    num_passes = 1
    while fan_in**num_passes <= (max_run_id or 0):
        num_passes += 1
    for remaining_passes in reversed(range(num_passes)):
        stride = fan_in**remaining_passes
        merged = _merge_pass(runs, range_bounds[stride - 1 :: stride], fan_in)
        runs = merged.select("run", "line")
    merged = materialize(merged)
    shard_sizes = dict(sorted(merged.groupBy("shard").count().collect()))
    offsets = zip(shard_sizes, accumulate(shard_sizes.values(), initial=0))
    with_offsets = merged.join(
        broadcast(
            create_literal_df(lines.sparkSession, offsets, "shard int, start bigint")
        ),
        "shard",
    )
    return with_offsets.selectExpr(
        "start + position AS position", "shard", "string(line) AS line"
    )


def loser_tree_merge[T](runs: Sequence[Iterator[T]]) -> Iterator[T]:
    """Merge sorted runs with a loser (tournament) tree, using one comparison per tree level for each item."""
    heads = [next(run, None) for run in runs]
    num_leaves = len(runs)

    def precedes(a: int, b: int) -> bool:
        return heads[b] is None or heads[a] is not None and heads[a] < heads[b]

    losers = [0] * num_leaves
    winners = [0] * num_leaves + list(range(num_leaves))
    for node in range(num_leaves - 1, 0, -1):
        a, b = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (a, b) if precedes(a, b) else (b, a)
    winner = winners[1] if runs else 0
    while runs and heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_leaves + winner) // 2
        while node:
            if precedes(losers[node], winner):
                winner, losers[node] = losers[node], winner
            node //= 2


def _sample_range_bounds(runs: DataFrame, total: int, shards: int) -> list[bytes]:
    """Sample whole lines as range bounds, so even a hot key can be split. The sample grows only with ``shards``."""
    sample_interval = max(1, total // (shards * SAMPLES_PER_SHARD))
    sample_df = (
        runs.filter(pmod(xxhash64("line"), lit(sample_interval)) == 0)
        .select("line")
        .distinct()
    )
    sample = sorted(bytes(row.line) for row in sample_df.collect())
    return sorted(
        {
            sample[len(sample) * shard // shards]
            for shard in range(1, shards if sample else 0)
        }
    )


def _merge_pass(
    runs: DataFrame, range_bounds: Sequence[bytes], fan_in: int
) -> DataFrame:
    """Merge each group of ``fan_in`` runs into one. Each range of a run must be sorted and in a single partition."""

    def paginate(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (run, shard), segment in groupby(
            rows, lambda row: (row[0], bisect_right(range_bounds, row[1]))
        ):
            pages = batch_by_size(
                map(itemgetter(1), segment), lambda line: len(line) + 1, PAGE_BYTES
            )
            page = next(pages)
            page_number = 0
            prev_last_line = None
            while page:
                next_page = next(pages, None)
                yield run // fan_in, shard, prev_last_line, run, page_number, next_page is None, b"\n".join(
                    page
                )
                page, page_number, prev_last_line = next_page, page_number + 1, page[-1]

    def merge_pages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (target_run, shard), pages in groupby(rows, itemgetter(0, 1)):
            for position, line in enumerate(
                loser_tree_merge(_open_run_cursors(page[3:] for page in pages))
            ):
                yield target_run, shard, position, line

    schema = "target int, shard int, needed_after binary, run int, number bigint, is_last boolean, page binary"
    pages = map_rows(runs, paginate, schema).repartition("target", "shard")
    sorted_pages = pages.sortWithinPartitions(
        "target", "shard", "needed_after", "run", "number"
    )
    return map_rows(
        sorted_pages, merge_pages, "run int, shard int, position bigint, line binary"
    )


def _open_run_cursors(
    pages: Iterable[tuple[int, int, bool, bytes]],
) -> list[Iterator[bytes]]:
    """Return one line iterator per run. The page stream must begin with the first page of every run."""
    pages, buffers = iter(pages), {}
    for run, page_number, is_last, page in pages:
        buffers.setdefault(run, deque()).append((is_last, page))
        if page_number:
            break

    def iter_lines(buffer: deque) -> Iterator[bytes]:
        is_last = False
        while not is_last:
            while not buffer:
                run, _, *entry = next(pages)
                buffers[run].append(entry)
            is_last, page = buffer.popleft()
            yield from page.split(b"\n")

    return [iter_lines(buffer) for buffer in buffers.values()]
