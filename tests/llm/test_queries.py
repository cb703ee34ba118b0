"""Tests for the corpus queries and pipeline on sample tables with edge-case rows, and on empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from riskloom.llm import queries, queries_sql
from riskloom.llm.frames import CORPUS_SCHEMAS
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    brute_force_hamming_pairs,
    fingerprint,
    brute_force_substring_dedup,
    generate_text,
    split_words,
    write_corpus,
)
from tests.support import assert_same_rows, data_dir, read_rows

QUERIES = (
    queries.substring_dedup,
    queries.toxicity_scores,
    queries.quality_scores,
    queries.packed_sequences,
    queries.approx_nearest_vectors,
    queries.source_mixture,
    queries.license_scan,
    queries.top_inner_products,
    queries.simhash_groups,
    queries.archived_captures,
)


def _read_sample_rows(table_name):
    return [tuple(row.values()) for row in read_rows(data_dir("sf0.01"), table_name)]


def _run_jobs_concurrently(spark, jobs, folder):
    """Return a future for each job. Query planning dominates jobs this small, so they run concurrently."""
    with ThreadPoolExecutor(4) as pool:
        return {
            job: pool.submit(lambda job: job(spark, folder).toArrow(), job)
            for job in jobs
        }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the sample tables plus synthetic edge-case rows and return the directory."""
    edge_case_vectors = [
        (1000, None),
        (1100, [0.0] * 64),
        (1200, [float("nan")] * 64),
        (None, [1.0] * 64),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            *_read_sample_rows("documents"),
            *((doc_id and doc_id + 10_000, text) for doc_id, text in EDGE_CASE_TEXTS),
        ],
        labels=[*_read_sample_rows("labels"), (None, 1, 1), (9_997, None, None)],
        embeddings=[*_read_sample_rows("embeddings"), *edge_case_vectors],
        pages=[*_read_sample_rows("pages"), (1000, None, None), (1001, "x", "")],
    )


@pytest.fixture(scope="module")
def result(spark, folder):
    """Return a function that looks up a query's result as an Arrow table."""
    futures = _run_jobs_concurrently(spark, QUERIES, folder)
    return lambda query: futures[query].result()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.top_inner_products, queries_sql.TOP_INNER_PRODUCTS),
    ],
    ids=["substring_dedup", "top_inner_products"],
)
def test_matches_reference_sql(folder, result, query, sql):
    with duckdb.connect() as connection:
        for name in CORPUS_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        assert_same_rows(result(query), connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.3), (queries.quality_scores, "quality", 0.7)],
)
def test_held_out_accuracy(folder, result, query, label, threshold):
    rows = result(query).to_pylist()
    labels = {row["doc_id"]: row[label] for row in read_rows(folder, "labels")}
    assert len(rows) == len(read_rows(folder, "documents"))
    for row in rows:
        assert row["held_out"] == (
            row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 4 == 2
        )
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    for true_label in (0, 1):
        predictions = [
            row["predicted"]
            for row in rows
            if row["held_out"] and labels.get(row["doc_id"]) == true_label
        ]
        assert np.mean(np.equal(predictions, true_label)) >= 0.85


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    held_out_ids = [
        doc_id for doc_id in range(200) if zlib.crc32(b"%d" % doc_id) % 4 == 2
    ]
    docs = [
        (doc_id, generate_text(30, doc_id) + " giveaway" * (doc_id in held_out_ids))
        for doc_id in range(200)
    ]
    labels = [(doc_id, 1, int(doc_id in held_out_ids)) for doc_id in range(200)]
    assert (
        queries.train_toxicity_model(
            spark, write_corpus(tmp_path, documents=docs, labels=labels)
        ).terms
        == ()
    )


def test_approx_nearest_vectors_recall(result):
    points = np.array([row[1] for row in sorted(_read_sample_rows("embeddings"))])
    exact_neighbours = {
        q: np.argsort(np.linalg.norm(points - points[q], axis=1))[1:11]
        for q in range(0, len(points), 100)
    }
    rows = result(queries.approx_nearest_vectors).to_pylist()
    assert len(rows) == 10 * len(exact_neighbours)
    assert (
        np.mean([row["vec_id"] in exact_neighbours[row["query_id"]] for row in rows])
        >= 0.9
    )


def test_outputs_cover_all_input_rows(folder, result):
    docs = read_rows(folder, "documents")
    id_counts = Counter(row["doc_id"] for row in docs)
    for query in (queries.source_mixture, queries.license_scan, queries.simhash_groups):
        assert Counter(result(query)["doc_id"].to_pylist()) == id_counts
    fingerprints = {
        tuple(row.values())[:2] for row in result(queries.simhash_groups).to_pylist()
    }
    assert {
        (row["doc_id"], f"{fingerprint(row['text']):016x}") for row in docs[970:-3]
    } <= fingerprints

    segments = result(queries.packed_sequences).to_pylist()
    assert (
        Counter(segment["doc_id"] for segment in segments if segment["start"] == 0)
        == id_counts
    )
    assert sum(segment["length"] for segment in segments) >= 0.99 * 2048 * len(
        {segment["sequence_id"] for segment in segments}
    )
    captures = {
        row["page_id"]: row["refers_to"]
        for row in result(queries.archived_captures).to_pylist()
    }
    assert captures == dict.fromkeys(
        row["page_id"] for row in read_rows(folder, "pages")
    ) | {1000: 1001}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The insult is synthetic test data.
    texts = [
        (doc_id, generate_text(150, doc_id + 50) + " nitwit" * (doc_id % 5 == 0))
        for doc_id in range(120)
    ]
    texts += [
        (200, texts[1][1].upper()),
        (201, f"{generate_text(300, 9)} {texts[2][1]}"),
        (202, generate_text(150, 50)),
        *EDGE_CASE_TEXTS,
    ]
    docs = [
        (*row, None, [None, "hot", "hot", "hot", "b", "c"][index % 6], 7)
        for index, row in enumerate(texts)
    ]
    input_dir = write_corpus(
        tmp_path,
        documents=docs,
        labels=[(n, None, int(n % 5 == 0)) for n in range(100)],
    )
    table = pq.read_table(f"{input_dir}/documents.parquet")
    for name in (*CONFLICTING_COLUMN_NAMES, "_metadata"):
        table = table.append_column(name, [[name] * len(table)])
    pq.write_table(table, f"{input_dir}/documents.parquet")

    segments = corpus_pipeline.run(spark, input_dir, f"{tmp_path}/out").collect()
    stage_outputs = [
        pq.read_table(f"{tmp_path}/out/{name}").to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        list(rows[0]) == table.column_names and rows[0]["slot"] == "slot"
        for rows in stage_outputs
    )
    non_toxic, near_deduped, span_deduped, mixed = (
        [(row["doc_id"], row["text"]) for row in rows] for rows in stage_outputs
    )
    assert Counter(non_toxic) == Counter(
        row for row in texts if "nitwit" not in (row[1] or "")
    )
    assert len(
        brute_force_hamming_pairs((fingerprint(text) for _, text in near_deduped), 4)
    ) == len(near_deduped)
    assert (
        set(non_toxic[:96]) <= set(near_deduped)
        and 200 not in dict(near_deduped)
        and 202 in dict(near_deduped)
    )
    assert Counter(
        (doc_id, tuple(split_words(text))) for doc_id, text in span_deduped
    ) == Counter(brute_force_substring_dedup(near_deduped, 50))
    assert [row["n_chars"] for row in stage_outputs[2] if row["doc_id"] == 201] == [
        len(generate_text(300, 9))
    ]

    counts_before, counts_after = (
        Counter(row["source"] for row in rows) for rows in stage_outputs[2:]
    )
    # The highest-weight source takes the first slot of the next period before another source is found to be exhausted.
    assert counts_after == {
        **counts_before,
        "hot": round(len(span_deduped) / 4) + 1,
    } and set(mixed) <= set(span_deduped)
    assert len({row["source"] for row in stage_outputs[3][:5]}) == 4
    assert Counter(
        segment.doc_id for segment in segments if segment.start == 0
    ) == Counter(doc_id for doc_id, _ in mixed)
    assert all(
        segment.ids_crc32 == zlib.crc32(segment.token_ids) for segment in segments
    )


def test_pipeline_resumes_after_failure_and_restarts_on_new_input(
    spark, tmp_path, monkeypatch
):
    calls = []

    def make_stage(name):
        def drop_first(spark, docs_df, sf_dir):
            calls.append(name)
            should_fail = calls == ["a", "b"]
            return (
                docs_df.filter("assert_true(doc_id < 0) IS NULL")
                if should_fail
                else docs_df.orderBy("doc_id").offset(1)
            )

        return name, drop_first

    def run_and_collect_ids():
        return sorted(
            row.doc_id
            for row in corpus_pipeline.run(
                spark, str(tmp_path), f"{tmp_path}/out"
            ).collect()
        )

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_stage, "abc")))
    write_corpus(tmp_path, documents=[(doc_id, "text") for doc_id in range(5)])
    with pytest.raises(Exception, match="is not true"):
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [3, 4] and calls == list(
        "abbc"
    )
    write_corpus(tmp_path, documents=[(doc_id, "text") for doc_id in range(6)])
    assert run_and_collect_ids() == [3, 4, 5] and calls == list("abbcabc")


def test_empty_tables(spark, tmp_path):
    futures = _run_jobs_concurrently(
        spark, (corpus_pipeline.run, *QUERIES), write_corpus(tmp_path)
    )
    assert [len(future.result()) for future in futures.values()] == [0] * len(futures)
