"""Tests that covering masks have no false negatives and near-duplicate groups match an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm.components import connected_components
from riskloom.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
    find_spanning_edges,
)
from riskloom.sources.tables import create_literal_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    brute_force_hamming_pairs,
    brute_force_components,
    documents,
    fingerprint,
    generate_text,
)

TEXTS = [
    *(
        (
            doc_id,
            f"{generate_text(300, doc_id % 4)} {generate_text(doc_id // 4, doc_id)}",
        )
        for doc_id in range(32)
    ),
    (40, "Two WORDS"),
    (41, "two\twords "),
    (42, "ÄB"),
    (43, "äb"),
    (None, "only without an id"),
    (None, "ONLY without an id"),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def expected():
    """Return each row's id, its fingerprint and the smallest fingerprint in its group."""
    fingerprints = [fingerprint(text) for _, text in TEXTS]
    roots = brute_force_components(
        fingerprints, brute_force_hamming_pairs(fingerprints, 4)
    )
    return [
        (doc_id, simhash, roots[simhash])
        for (doc_id, _), simhash in zip(TEXTS, fingerprints)
    ]


@pytest.mark.parametrize("radius", range(5))
def test_masks_cover_all_bit_differences_within_radius(radius):
    differences = np.fromiter(
        map(sum, combinations([1 << bit for bit in range(64)], radius)), np.uint64
    )
    for seed in range(3):
        masks = np.array(covering_masks(radius, seed)).view(np.uint64)
        assert (
            len(masks) == 2 ** (radius + 1) - 1 and np.bitwise_count(masks).min() >= 32
        )
        assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


def test_near_duplicate_groups_match_brute_force(spark, expected):
    def get_min_doc_id(root):
        return min(
            (
                doc_id
                for doc_id, _, doc_root in expected
                if doc_root == root and doc_id is not None
            ),
            default=None,
        )

    actual = find_near_duplicate_groups(documents(spark, TEXTS)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == Counter(
        (doc_id, simhash, get_min_doc_id(root)) for doc_id, simhash, root in expected
    )
    assert any(simhash != root for _, simhash, root in expected)


def test_deduplication_keeps_one_row_per_group(spark, expected):
    deduped_rows = drop_near_duplicates(documents(spark, TEXTS)).collect()
    roots = [expected[TEXTS.index(row[:2])][2] for row in deduped_rows]
    assert sorted(roots) == sorted({root for _, _, root in expected})
    assert {0, 1, 2, 3, 40, -3} <= {row.doc_id for row in deduped_rows} and all(
        row[2:] == CONFLICTING_COLUMN_NAMES for row in deduped_rows
    )


def test_splitting_oversized_buckets_preserves_connectivity(spark):
    rng = random.Random(1)
    fingerprints = {
        sum(1 << bit for bit in rng.sample(range(63), rng.randint(3, 4)))
        for _ in range(300)
    }
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    fingerprints_df = create_literal_df(
        session, zip(fingerprints), "fingerprint bigint"
    )
    edges = find_spanning_edges(fingerprints_df, 3, bucket_limit=16).collect()
    expected_pairs = brute_force_hamming_pairs(fingerprints, 3)
    assert brute_force_components(fingerprints, edges) == brute_force_components(
        fingerprints, expected_pairs
    )
    assert (
        1
        < len(set(brute_force_components(fingerprints, expected_pairs).values()))
        < len(fingerprints)
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(-50, 50), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    actual = connected_components(
        create_literal_df(spark, [*edges, (None, 1)], "x bigint, y bigint")
    ).collect()
    roots = brute_force_components({node for edge in edges for node in edge}, edges)
    assert sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )
