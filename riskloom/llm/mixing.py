"""Interleave sources according to target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. With weight ``w``, block ``j`` (0-based) is released at slot
``floor(j / w)`` and must be scheduled before slot ``ceil((j + 1) / w)``. Each slot is assigned the released block with
the earliest deadline. This keeps every source less than one block from its exact share after any number of slots.

Weights are integer slot counts per period, so the schedule is periodic. A single period is computed from the weights
alone, and each document's slot is derived arithmetically from its offset within its source.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction
from math import gcd, lcm

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    least,
    lit,
    nullif,
    raise_error,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)

from riskloom.llm.frames import (
    quoted_col,
    get_shuffle_partitions,
    checkpoint_without_stats,
)
from riskloom.llm.pfair import TURN_SCHEMA, Cohort, Schedule
from riskloom.sources.tables import create_literal_df

MAX_PERIOD = 65_536
RANGES_PER_PARTITION = 8

_ADDED_COLUMNS = (
    "target_weight",
    "epoch",
    "block",
    "release",
    "deadline",
    "slot",
    "block_offset",
    "in_mix",
)


def mix_sources(
    docs_df: DataFrame,
    weights: Mapping[str | None, float] | DataFrame,
    block_size: int = 1,
    size_col: Column | None = None,
    epochs: int = 1,
    seed: int = 42,
) -> DataFrame:
    """Schedule all documents. To read the mixture, filter on ``in_mix`` and sort by ``slot`` and ``block_offset``.

    ``weights`` is a DataFrame or a mapping. A DataFrame assigns an exact integer ``weight`` to any number of sources,
    including the null source. Weights are summed per ``source``, and the cost grows with the total weight. A mapping
    holds relative weights, and its None key covers all unlisted sources as one group, including null. Mapping weights
    that would need a period longer than ``MAX_PERIOD`` are rounded to that period.

    A block holds ``block_size`` documents, or ``block_size`` units of ``size_col`` (e.g. a token count; null or
    negative values count as 0). A document belongs to the block in which it starts. Each source is repeated ``epochs``
    times, so the output has one row per document and ``epoch``.

    The mixture ends at the first slot whose source is exhausted; later rows keep their slot but have ``in_mix`` false.
    Rows from sources with no weight are also excluded from the mixture, and have null ``release``, ``deadline`` and
    ``slot``. The weight of empty sources is redistributed, and ``target_weight`` is the resulting share. Documents
    within a source are ordered by a hash of ``doc_id`` and ``text``, either of which may be null or duplicated.
    """
    if block_size < 1 or epochs < 1:
        raise ValueError("The block size and the epochs must be positive")
    df = docs_df.select(
        struct(
            *(
                quoted_col(name)
                for name in docs_df.columns
                if name.lower() not in _ADDED_COLUMNS
            )
        ).alias("row"),
        col("source").cast("string").alias("source"),
        greatest(lit(1) if size_col is None else size_col, lit(0))
        .cast("bigint")
        .alias("size"),
        xxhash64(lit(seed), "doc_id", "text").alias("draw"),
    )
    if isinstance(weights, DataFrame):
        df = df.withColumn("stream", _null_safe_source_key())
        build_plan = _plan_from_table
    else:
        df = _with_stream_ids(df, weights)
        build_plan = _plan_from_mapping
    ranges_df = _compute_range_offsets(df, "stream")
    num_blocks = expr(
        f"greatest(1, (sum(size) + {block_size - 1}) div {block_size}) AS blocks"
    )
    plan_df, turns_df, period = build_plan(
        ranges_df.groupBy("stream").agg(num_blocks), weights
    )

    def with_slots(blocks_df: DataFrame) -> DataFrame:
        block_turns_df = blocks_df.withColumn(
            "turn", expr("block % share * members + member")
        )
        slot = expr(f"block div share * {period} + slot_in_period")
        return block_turns_df.join(turns_df, ["cohort", "turn"], "left").withColumn(
            "slot", slot
        )

    plan_df = plan_df.withColumn("target_weight", col("share") / max(period, 1))
    plan_df = plan_df.withColumn("share", nullif("share", lit(0)))
    end_slot = (
        with_slots(plan_df.withColumn("block", epochs * col("blocks")))
        .agg(F.min("slot"))
        .first()[0]
        or 0
    )
    return (
        _with_offsets(df, ranges_df.join(plan_df, "stream"), "stream", "row.doc_id")
        .withColumn("block", expr(f"least(offset div {block_size}, blocks - 1)"))
        .withColumn("block_offset", expr(f"offset - block * {block_size}"))
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("block", expr("epoch * blocks + block"))
        .transform(with_slots)
        .withColumn("release", expr(f"CAST(block AS decimal(19)) * {period} div share"))
        .withColumn(
            "deadline",
            expr(f"(CAST(block + 1 AS decimal(19)) * {period} + share - 1) div share"),
        )
        .withColumn("in_mix", coalesce(col("slot") < end_slot, lit(False)))
        .select("row.*", *_ADDED_COLUMNS)
    )


def balanced_weights(docs_df: DataFrame, max_ratio: float = 1.0) -> DataFrame:
    """Return the document count per ``source`` (including null) as ``weight``, capped at ``max_ratio`` times the mean.

    This balances the large sources without letting a small source end the mixture early.
    """
    counts_df = checkpoint_without_stats(
        docs_df.groupBy(col("source").cast("string").alias("source")).count()
    )
    max_weight = max(
        1, round(max_ratio * (counts_df.agg(avg("count")).first()[0] or 0))
    )
    return counts_df.select("source", least("count", lit(max_weight)).alias("weight"))


def to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to the smallest integers in the same ratio, approximating if their sum exceeds ``MAX_PERIOD``."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    scale = lcm(*(weight.denominator for weight in exact_weights))
    shares = _reduce_by_gcd([int(weight * scale) for weight in exact_weights])
    if (total := sum(shares)) <= MAX_PERIOD:
        return shares
    return _reduce_by_gcd(
        [
            max(min(share, 1), round(Fraction(share * MAX_PERIOD, total)))
            for share in shares
        ]
    )


def schedule_pfair_period(shares: Sequence[int]) -> list[list[int]]:
    """Return each source's slots within one period of length ``sum(shares)``.

    Slots are assigned earliest deadline first, with ties broken by source order.
    """
    slots = [[] for _ in shares]
    for source, _, slot in Schedule([Cohort(share) for share in shares]).turns(
        range(sum(shares))
    ):
        slots[source].append(slot)
    return slots


def _reduce_by_gcd(shares: list[int]) -> list[int]:
    divisor = gcd(*shares) or 1
    return [share // divisor for share in shares]


def _null_safe_source_key() -> Column:
    """Build a non-null join key from ``source`` so that rows with a null source still match in joins."""
    return coalesce(concat(lit("="), col("source").cast("string")), lit(""))


def _list_sources(weights: Mapping[str | None, float]) -> list[str | None]:
    return [None, *sorted(source for source in weights if source is not None)]


def _with_stream_ids(df: DataFrame, weights: Mapping[str | None, float]) -> DataFrame:
    if not all(0 <= weight < float("inf") for weight in weights.values()):
        raise ValueError("Weights must be finite and not negative")
    if len(weights) > MAX_PERIOD:
        raise ValueError(
            f"A mapping holds at most {MAX_PERIOD} weights; give more as a table"
        )
    stream_rows = list(enumerate(_list_sources(weights)))[1:]
    stream_ids_df = create_literal_df(
        df.sparkSession, stream_rows, "stream int, source string"
    )
    return df.join(broadcast(stream_ids_df), "source", "left").fillna({"stream": 0})


def _plan_from_mapping(
    streams: DataFrame, weights: Mapping[str | None, float]
) -> tuple[DataFrame, DataFrame, int]:
    """Return the per-stream plan (share and cohort position), the slot for each cohort turn, and the period length."""
    spark = streams.sparkSession
    sources = _list_sources(weights)
    block_counts = dict(sorted(streams.collect()))
    shares = to_integer_shares(
        [weights.get(sources[stream], 0) for stream in block_counts]
    )
    plan_df = create_literal_df(
        spark,
        [
            (stream, block_counts[stream], shares[cohort], cohort, 1, 0)
            for cohort, stream in enumerate(block_counts)
        ],
        "stream int, blocks bigint, share bigint, cohort int, members bigint, member bigint",
    )
    turns = [
        (cohort, *turn)
        for cohort, slots in enumerate(schedule_pfair_period(shares))
        for turn in enumerate(slots)
    ]
    return plan_df, broadcast(create_literal_df(spark, turns, TURN_SCHEMA)), sum(shares)


def _plan_from_table(
    streams: DataFrame, weights: DataFrame
) -> tuple[DataFrame, DataFrame, int]:
    """Build a plan like ``_plan_from_mapping``, but collect only one row per distinct weight to the driver."""
    weight = col("weight")
    weight_error = raise_error("The weights of a table must be whole and not negative")
    share = F.sum(
        when((weight >= 0) & (weight % 1 == 0), weight.cast("bigint")).otherwise(
            weight_error
        )
    )
    shares_df = weights.groupBy(_null_safe_source_key().alias("stream")).agg(
        share.alias("share")
    )
    streams = checkpoint_without_stats(
        streams.join(shares_df, "stream", "left").fillna({"share": 0})
    )
    streams = streams.withColumns({"size": lit(1), "draw": xxhash64("stream")})
    ranges_df = _compute_range_offsets(streams, "share")
    cohort_sizes = ranges_df.filter("share > 0").groupBy("share").sum("size").collect()
    spark = streams.sparkSession
    schedule = Schedule(sorted(map(Cohort._make, cohort_sizes), reverse=True))
    cohort_rows = [
        (cohort_id, *cohort) for cohort_id, cohort in enumerate(schedule.cohorts)
    ]
    plan_df = (
        _with_offsets(streams, ranges_df, "share", "stream")
        .join(
            broadcast(
                create_literal_df(
                    spark, cohort_rows, "cohort int, share bigint, members bigint"
                )
            ),
            "share",
            "left",
        )
        .select(
            "stream",
            "blocks",
            "share",
            "cohort",
            "members",
            col("offset").alias("member"),
        )
    )
    return (
        checkpoint_without_stats(plan_df),
        checkpoint_without_stats(schedule.table(spark)),
        schedule.period,
    )


def _with_range(df: DataFrame) -> DataFrame:
    num_bits = (RANGES_PER_PARTITION * get_shuffle_partitions(df)).bit_length()
    return df.withColumn("range", shiftright("draw", 64 - num_bits))


def _preceding_size(window: WindowSpec) -> Column:
    return F.sum("size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - col("size")


def _compute_range_offsets(df: DataFrame, key: str) -> DataFrame:
    """Bucket each key's rows into equal-width ranges by the top bits of ``draw``; return their ``size`` and ``start``.

    Only the per-range totals of a key are summed in a single partition, regardless of how many rows it has.
    """
    sizes_df = _with_range(df).groupBy(key, "range").agg(F.sum("size").alias("size"))
    return checkpoint_without_stats(
        sizes_df.withColumn(
            "start", _preceding_size(Window.partitionBy(key).orderBy("range"))
        )
    )


def _with_offsets(
    df: DataFrame, ranges_df: DataFrame, key: str, tiebreak_col: str
) -> DataFrame:
    """Join ``ranges_df`` and add ``offset``, the cumulative ``size`` of preceding rows per key in ``draw`` order."""
    offset = col("start") + _preceding_size(
        Window.partitionBy(key, "range").orderBy("draw", tiebreak_col)
    )
    return (
        _with_range(df)
        .join(ranges_df.drop("size"), [key, "range"])
        .withColumn("offset", offset)
    )
