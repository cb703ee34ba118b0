"""Queries that run the corpus operators with production parameters on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    exists,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
    xxhash64,
)

from riskloom.llm.capture_index import index_captures
from riskloom.llm.exact_search import exact_top_k, quantize
from riskloom.llm.forest_search import build_index, search_index
from riskloom.llm.frames import read_corpus
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.mixing import balanced_weights, mix_sources
from riskloom.llm.packing import pack_documents
from riskloom.llm.quality import fit_quality, score_quality
from riskloom.llm.simhash import find_near_duplicate_groups
from riskloom.llm.substring_dedup import remove_duplicate_spans
from riskloom.llm.tokenizing import read_tokenizer
from riskloom.llm.top_lists import INTEGER_INNER_PRODUCT
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from riskloom.llm.warc import read_archives, write_archives
from riskloom.session import resolve_output_dir

REPEAT_WORDS = 50
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.7
SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word spans duplicated from earlier documents, and hash the remaining text."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    normalized_text = trim(
        regexp_replace(
            coalesce("text", lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    digest = sha2(normalized_text, 256).alias("kept_sha256")
    num_spans = size("removed_spans").alias("n_repeats")
    return remove_duplicate_spans(docs, REPEAT_WORDS).select(
        "doc_id", "n_words", "n_removed", digest, num_spans
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting hits. Held-out labels are excluded from training."""
    scored = score_toxicity(
        read_corpus(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        *_prediction_columns("toxicity", TOXICITY_THRESHOLD), "toxic_hits"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each document is high quality. Held-out labels are excluded from training."""
    docs = read_corpus(spark, data_dir, "documents")
    model = fit_quality(docs, _read_training_labels(spark, data_dir, "quality"))
    return score_quality(docs, model).select(
        *_prediction_columns("quality", QUALITY_THRESHOLD)
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in a 2,048-token training sequence and a checksum of its token ids."""
    return pack_training_sequences(read_corpus(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def approx_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 10 approximate nearest neighbours for every 100th vector, excluding self-matches and zero vectors."""
    vectors = read_corpus(spark, data_dir, "embeddings").filter(
        exists("embedding", lambda x: x != 0)
    )
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in a mixture that weights sources by size, capped at the mean source size."""
    # The text is only a tie-breaker here, so shuffle its hash instead.
    docs = read_corpus(spark, data_dir, "documents").select(
        "doc_id", "source", xxhash64("text").alias("text")
    )
    return mix_sources(docs, balanced_weights(docs)).drop("text")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences, their most restrictive category, and the matching sentences."""
    scanned = scan_licenses(read_corpus(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, find the top 5 other vectors by inner product, after quantising to steps of 1/256."""
    vectors = read_corpus(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize(col("embedding"), 256)
    )
    return exact_top_k(
        vectors.filter(col("vec_id") % 50 == 0), vectors, 5, INTEGER_INNER_PRODUCT
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the minimum ``doc_id`` in its connected component.

    Fingerprints share an edge if their Hamming distance is at most 4.
    """
    groups = find_near_duplicate_groups(
        read_corpus(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def archived_captures(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, read them back, and return each capture with its position in the merged index."""
    archive_dir = resolve_output_dir(spark, output_dir, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    index = index_captures(read_archives(spark, archive_dir, with_payloads=False))
    metadata_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return index.select(*metadata_columns, "url_key", "position")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the documents and training labels in ``data_dir``."""
    return fit_toxicity(
        read_corpus(spark, data_dir, "documents"),
        _read_training_labels(spark, data_dir, "toxic"),
    )


def pack_training_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into training sequences and return each piece with its ``token_ids`` and their checksum."""
    pieces = pack_documents(
        docs, read_tokenizer(TOKENIZER_FILE), SEQUENCE_TOKENS, END_ID
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from training, selected by a hash of ``doc_id``."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def _read_training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return (
        read_corpus(spark, data_dir, "labels")
        .filter(~_is_held_out())
        .select("doc_id", col(name).alias("label"))
    )


def _prediction_columns(name: str, threshold: float) -> list[Column]:
    predicted = (col(name) >= threshold).cast("int")
    return [
        col("doc_id"),
        _is_held_out().alias("held_out"),
        col(name).alias("score"),
        predicted.alias("predicted"),
    ]
