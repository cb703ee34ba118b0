"""Training utilities shared by both classifiers: bounded stratified sampling and an Adam optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, xxhash64

from riskloom.llm.frames import checkpoint_without_stats, utf8_bytes


def sample_per_label(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Sample up to ``max_per_class`` whole documents per class as binary ``text``, ``label``, ``weight`` and ``draw``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1 and labels without a matching document are
    ignored. Conflicting labels resolve to 1, and duplicate ids keep the greatest text. Documents with the smallest
    ``draw`` (a hash of the id) are selected, and ``weight`` is the inverse of the class's sampling rate.
    """
    valid = (
        labels.filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").cast("int").alias("label"))
    )
    matched = checkpoint_without_stats(
        valid.join(docs.select("doc_id").distinct(), "doc_id").withColumn(
            "draw", xxhash64("doc_id")
        )
    )
    class_counts = matched.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()
    negatives, positives = (
        matched.filter(col("label") == label)
        .orderBy("draw", "doc_id")
        .limit(max_per_class)
        .withColumn("weight", lit(max(1.0, class_counts[label] / max_per_class)))
        for label in (0, 1)
    )
    sampled = docs.select("doc_id", utf8_bytes("text").alias("text")).join(
        broadcast(negatives.union(positives)), "doc_id"
    )
    return checkpoint_without_stats(
        sampled.groupBy("doc_id", "label", "weight", "draw")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using ``tanh`` to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    params: Sequence[np.ndarray],
    grad_fn: Callable[[], Sequence[np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Update ``params`` in place using Adam, with a learning rate that decays linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, grad, m, v in zip(
            params, grad_fn(), first_moments, second_moments, strict=True
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param -= step_size * m / (np.sqrt(v) + 1e-8)
