"""Compute one period of an earliest-deadline-first Pfair schedule in independent, parallel segments.

Sources with equal shares have the same release times and deadlines, so they are scheduled round-robin as one *cohort*.
A period of ``n`` slots has fewer than ``sqrt(2 n)`` distinct shares, regardless of the number of sources.

The *backlog*, the number of blocks released but not yet scheduled, depends only on the shares. At the start of a
segment, only the latest block of each source can be pending. Of the blocks released up to a given slot, the number
still pending is bounded by the minimum backlog since that slot, and those with the earliest deadlines were scheduled
first. This determines which blocks are pending, so the combined segments exactly match a single sequential pass.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from riskloom.llm.batches import map_rows
from riskloom.llm.frames import get_shuffle_partitions

STRETCH_SLOTS = 32_768
TURN_SCHEMA = "cohort int, turn bigint, slot_in_period bigint"


class Cohort(NamedTuple):
    """``members`` sources with ``share`` slots each. Block ``j`` of member ``i`` maps to turn ``j * members + i``."""

    share: int
    members: int = 1


class Schedule:
    """Assigns cohort turns to slots within one ``period``. Deadline ties are broken by the lowest cohort index."""

    def __init__(self, cohorts: Sequence[Cohort]) -> None:
        self.cohorts = cohorts
        self.period = sum(share * members for share, members in cohorts)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``TURN_SCHEMA`` row per slot in the period."""
        length = max(STRETCH_SLOTS, len(self.cohorts))
        num_partitions = max(
            1, min(-(-self.period // length), get_shuffle_partitions(spark.range(0)))
        )

        def compute_backlogs(starts: Iterator[tuple]) -> Iterator[tuple]:
            for (start,) in starts:
                yield from (
                    (start, *row)
                    for row in self.least_backlogs(range(max(start - length, 0), start))
                )

        def schedule_segments(segments: Iterator[tuple]) -> Iterator[tuple]:
            for start, min_backlogs in segments:
                yield from self.turns(
                    range(start, min(start + length, self.period)), min_backlogs
                )

        starts = spark.range(0, self.period, length, num_partitions)
        release_window = Window.partitionBy("cohort", "released").orderBy("start")
        segments = (
            map_rows(
                starts,
                compute_backlogs,
                "start bigint, cohort int, released bigint, least bigint",
            )
            .withColumn("least", F.min("least").over(release_window))
            .groupBy("start")
            .agg(
                sort_array(collect_list(struct("cohort", "least")))["least"].alias(
                    "least"
                )
            )
        )
        return map_rows(
            segments.repartition(num_partitions), schedule_segments, TURN_SCHEMA
        )

    def turns(
        self, slots: range, min_backlogs: Sequence[int] = ()
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(cohort, turn, slot)`` for each slot in ``slots``.

        Unless ``slots`` starts at 0, ``min_backlogs`` must hold the minimum backlog since each cohort's latest release
        before the range.
        """
        scheduled = (
            self._placed_before(slots.start, min_backlogs)
            if slots.start
            else [0] * len(self.cohorts)
        )
        active = (cohort for cohort, (share, _) in enumerate(self.cohorts) if share)
        release_queue = sorted(
            (self._release(cohort, scheduled[cohort]), cohort) for cohort in active
        )
        ready_queue = []
        for slot in slots:
            while release_queue and release_queue[0][0] <= slot:
                _, cohort = heapq.heappop(release_queue)
                heapq.heappush(
                    ready_queue, (self._deadline(cohort, scheduled[cohort]), cohort)
                )
            _, cohort = heapq.heappop(ready_queue)
            yield cohort, scheduled[cohort], slot
            scheduled[cohort] += 1
            heapq.heappush(
                release_queue, (self._release(cohort, scheduled[cohort]), cohort)
            )

    def least_backlogs(self, slots: range) -> Iterator[tuple[int, int, int]]:
        """Yield ``(cohort, release count, minimum backlog)`` for each cohort.

        Releases are counted up to the end of ``slots``. The minimum is taken within ``slots``, since the cohort's
        latest release.
        """
        deltas = np.full(len(slots) + 1, -1, np.int64)
        deltas[0] = -slots.start
        for share, members in self.cohorts:
            first = self._releases_before(share, slots.start)
            stop = self._releases_before(share, slots.stop)
            offset = first * self.period - slots.start * share
            deltas[0] += first * members
            deltas[
                1 + (offset + np.arange(stop - first) * self.period) // share
            ] += members
        suffix_min = np.minimum.accumulate(deltas.cumsum()[::-1])[::-1]
        for cohort, (share, members) in enumerate(self.cohorts):
            num_releases = self._releases_before(share, slots.stop)
            latest_release = self._release(cohort, num_releases * members - 1)
            yield cohort, num_releases, int(
                suffix_min[max(latest_release + 1 - slots.start, 0)]
            )

    def _placed_before(self, slot: int, min_backlogs: Sequence[int]) -> list[int]:
        """Return the number of turns scheduled for each cohort before ``slot``."""
        scheduled = [
            (self._releases_before(share, slot) - 1) * members
            for share, members in self.cohorts
        ]
        ready_queue, backlog = [], 0
        for _, cohort in sorted(
            (self._release(cohort, turn), cohort)
            for cohort, turn in enumerate(scheduled)
        ):
            heapq.heappush(
                ready_queue, (self._deadline(cohort, scheduled[cohort]), cohort)
            )
            backlog += self.cohorts[cohort].members
            while backlog > min_backlogs[cohort]:
                _, next_cohort = ready_queue[0]
                members = self.cohorts[next_cohort].members
                num_turns = min(
                    members - scheduled[next_cohort] % members,
                    backlog - min_backlogs[cohort],
                )
                scheduled[next_cohort] += num_turns
                backlog -= num_turns
                if scheduled[next_cohort] % members == 0:
                    heapq.heappop(ready_queue)
        return scheduled

    def _releases_before(self, share: int, slot: int) -> int:
        return -(-slot * share // self.period)

    def _release(self, cohort: int, turn: int) -> int:
        share, members = self.cohorts[cohort]
        return turn // members * self.period // share

    def _deadline(self, cohort: int, turn: int) -> int:
        share, members = self.cohorts[cohort]
        return -(-(turn // members + 1) * self.period // share)
