"""Small synthetic corpus tables and reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.frames import CORPUS_SCHEMAS
from riskloom.sources.tables import create_literal_df

# Names that collide with the operators' own columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "variant",
    "spans",
    "row",
    "key",
    "place",
    "offset",
    "slot",
    "n_words",
    "toxicity",
    "given",
    "a.b`c",
)


def generate_text(num_words: int, seed: int) -> str:
    """Generate random sentences from a small synthetic vocabulary."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("ba ke lu mi no ra te vo".split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    (None, None),
    (None, generate_text(70, 1)),
    (-3, None),
    (-2, ""),
    (-1, " \t\r\n\x0b\x0c"),
    (900, "Ünï cöde  ΟΔΟΣ İ 😀\x00\x1c <|endoftext|> it's"),
    (901, generate_text(70, 1)),
    (901, generate_text(70, 1)),
    (901, generate_text(80, 2)),
    (902, "same " * 30_000),
    (903, "same " * 20_000 + generate_text(60, 3)),
    (2**62, generate_text(20_000, 4) + "\n" + generate_text(80, 2)),
]


def documents(
    spark: SparkSession, texts: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a three-partition DataFrame of ``doc_id``, ``text`` and ``CONFLICTING_COLUMN_NAMES`` (each set to its name)."""
    df = create_literal_df(spark, texts, "doc_id bigint, text string").coalesce(3)
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES))


def write_corpus(output_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Unspecified tables are written empty."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, ddl in CORPUS_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the final executed plan if ``df`` has been collected."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def brute_force_substring_dedup(
    texts: Sequence[tuple[int | None, str | None]], window: int
) -> list[tuple[int | None, tuple[str, ...]]]:
    """Return each document's words after removing every window that also occurs in a document with a smaller id."""
    tokenized_docs = [(doc_id, tuple(split_words(text))) for doc_id, text in texts]
    min_id_by_window: dict[tuple[str, ...], int] = {}
    for doc_id, words in sorted(row for row in tokenized_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            min_id_by_window.setdefault(words[start : start + window], doc_id)
    result = []
    for doc_id, words in tokenized_docs:
        retained_words, removed_until = [], 0
        for start, word in enumerate(words):
            if (
                doc_id is not None
                and min_id_by_window.get(words[start : start + window], doc_id) < doc_id
            ):
                removed_until = start + window
            retained_words += [word] * (start >= removed_until)
        result.append((doc_id, tuple(retained_words)))
    return result


def fingerprint(text: str | None) -> int:
    """Compute the unsigned SimHash of the text's four-word shingles."""
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components |= dict.fromkeys(components[b], components[a])
    return {node: min(component) for node, component in components.items()}


def brute_force_hamming_pairs(
    fingerprints: Iterable[int], radius: int
) -> list[tuple[int, int]]:
    """Return all pairs of 64-bit values, signed or unsigned, with a Hamming distance of at most ``radius``."""
    fingerprints = list(fingerprints)
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]
