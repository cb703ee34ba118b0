"""From raw documents to training sequences: filter, deduplicate twice, mix and pack.

Each stage takes the session, the previous stage's output, and the data directory. All stages except the last preserve
the input columns. Nulls in any column and duplicate rows are allowed, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from riskloom.llm import queries
from riskloom.llm.frames import read_corpus
from riskloom.llm.mixing import balanced_weights, mix_sources
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.substring_dedup import remove_duplicate_spans
from riskloom.llm.toxicity import score_toxicity
from riskloom.operators.fingerprints import digest, files_digest
from riskloom.session import build_session, resolve_output_dir
from riskloom.sources.files import glob

_MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Null text is scored as empty text."""
    scored = score_toxicity(
        _wrap_input_row(docs, "text"), queries.train_toxicity_model(spark, sf_dir)
    )
    return _unwrap_input_row(
        scored.filter(col("toxicity") < queries.TOXICITY_THRESHOLD)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per SimHash cluster. Texts without words form one cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans found in an earlier document and update ``n_chars``. Drop documents that lose all their words."""
    deduped = remove_duplicate_spans(
        _wrap_input_row(docs, "doc_id", "text"), queries.REPEAT_WORDS
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("given.n_chars"))
    deduped = deduped.withColumn("given", col("given").withField("n_chars", n_chars))
    return _unwrap_input_row(deduped.filter("n_removed = 0 OR n_removed < n_words"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, weighted by size capped at the mean, until one is exhausted. Null counts as a source."""
    scheduled = mix_sources(
        _wrap_input_row(docs, "doc_id", "text", "source"), balanced_weights(docs)
    )
    return _unwrap_input_row(scheduled.filter("in_mix").orderBy("slot", "block_offset"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack adjacent documents in the mixture into training sequences. Returns one row per chunk with its token ids."""
    return queries.pack_training_sequences(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` via ``write_stages`` and return the final stage's output."""
    return spark.read.parquet(
        write_stages(spark, sf_dir, resolve_output_dir(spark, output_dir, "corpus"))
    )


def write_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> str:
    """Write each stage's output as Parquet for the next stage to read, and return the final output path.

    A rerun skips stages that already completed for the same document and label files. Each stage attempt writes to a
    new subdirectory, so nothing is overwritten and partial output is never read. Changes to the stage code or the
    tokenizer are not detected and require a new ``output_dir``.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    input_digest = digest(
        files_digest(docs), files_digest(read_corpus(spark, sf_dir, "labels"))
    )
    for name, stage in STAGES:
        prefix = f"{output_dir}/{name}/{input_digest}-"
        if success_markers := glob(spark, f"{prefix}*/_SUCCESS"):
            path = success_markers[0].removesuffix("/_SUCCESS")
        else:
            path = prefix + uuid.uuid4().hex
            stage(spark, docs, sf_dir).write.option(_MARK_SUCCESS, True).parquet(path)
        docs = spark.read.parquet(path)
    return path


def main() -> None:
    """Run the pipeline from the command line and print the output path of the training sequences."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with the tables documents and labels",
    )
    parser.add_argument(
        "--output-dir",
        required=True,
        help="where the stages write; name it again to resume",
    )
    args = parser.parse_args()
    print(write_stages(build_session(), args.data_dir, args.output_dir))


def _wrap_input_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select ``required_cols`` and nest the row, minus its text, in ``given`` so operators cannot overwrite it."""
    return docs.select(
        *required_cols,
        struct("*").withField("text", lit(None).cast("string")).alias("given"),
    )


def _unwrap_input_row(df: DataFrame) -> DataFrame:
    return df.select(col("given").withField("text", col("text")).alias("given")).select(
        "given.*"
    )


if __name__ == "__main__":
    main()
