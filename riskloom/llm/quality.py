"""Score document quality with a byte-level convolutional network.

Learned filters slide over every byte of a document. Their activations are max-pooled within overlapping chunks, and a
logistic layer combines each filter's maximum and mean across chunks. The maximum detects a single bad passage, while
the mean captures document-wide properties such as variety. The filters are too narrow to detect repetition, so bytes
that continue a repeated sequence are replaced with a dedicated symbol before the convolution.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length

from riskloom.llm.batches import values
from riskloom.llm.fitting import sample_per_label, minimize, sigmoid
from riskloom.llm.frames import utf8_bytes

# A chunk spans two cells, so chunks overlap by half and each byte is convolved only once.
CELL_BYTES = 64
CELLS_AT_ONCE = 64

# Special symbols for padding and repetition. A byte counts as repeated if the 16-byte sequence ending at it also
# occurs at most REPEAT_DISTANCE bytes earlier.
OUTSIDE_TEXT, REPEATED = 256, 257
REPEAT_DISTANCE = 32

DOCUMENTS_PER_STEP = 16
LEARNING_RATE = 0.03
WEIGHT_DECAY = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """Network weights. ``filters`` is indexed by (offset, byte, filter); ``head`` weights max and mean activations."""

    filters: np.ndarray
    head: np.ndarray
    bias: np.ndarray

    def probability(self, text: bytes) -> float:
        """Return the probability that ``text`` is high quality."""
        cells = self._cells(text)
        batches = (
            cells[:, start : start + CELLS_AT_ONCE]
            for start in range(0, cells.shape[1], CELLS_AT_ONCE)
        )
        maxima = np.concatenate(
            [self._responses(batch).max(axis=0) for batch in batches]
        )
        return self._combine(_global_pool(_max_pool_chunks(maxima)))

    def add_gradient(self, text: bytes, label: int, total: QualityModel) -> None:
        """Add the gradient of one document's log loss to the arrays of ``total``."""
        cells, (width, _, depth) = self._cells(text), self.filters.shape
        maxima = np.empty((cells.shape[1], depth), np.float32)
        argmax = np.empty((cells.shape[1], depth), np.intp)
        for start in range(0, cells.shape[1], CELLS_AT_ONCE):
            batch = slice(start, start + CELLS_AT_ONCE)
            activations = self._responses(cells[:, batch])
            maxima[batch], argmax[batch] = activations.max(axis=0), activations.argmax(
                axis=0
            )
        chunks = _max_pool_chunks(maxima)
        filter_ids = np.arange(depth)
        pooled = _global_pool(chunks)
        error = self._combine(pooled) - label
        total.head[...] += error * pooled
        total.bias[...] += error
        chunk_grads = np.tile(error * self.head[1] / len(chunks), (len(chunks), 1))
        chunk_grads[chunks.argmax(axis=0), filter_ids] += error * self.head[0]
        chunk_grads *= chunks > 0
        cell = np.arange(len(chunks))[:, None] + (maxima[1:] > maxima[:-1])
        offsets = np.arange(width)[:, None, None]
        np.add.at(
            total.filters,
            (offsets, cells[argmax[cell, filter_ids] + offsets, cell], filter_ids),
            chunk_grads,
        )

    def _cells(self, text: bytes) -> np.ndarray:
        """Return one column of symbols per cell, including left context for the filters. Pads to at least one chunk."""
        left_pad = len(self.filters) - 1
        num_cells = max(2, -(-len(text) // CELL_BYTES))
        symbols = np.full(left_pad + num_cells * CELL_BYTES, OUTSIDE_TEXT, np.uint16)
        symbols[left_pad : left_pad + len(text)] = np.frombuffer(text, np.uint8)
        symbols[left_pad + _find_repeat_positions(text)] = REPEATED
        return sliding_window_view(symbols, left_pad + CELL_BYTES)[::CELL_BYTES].T

    def _responses(self, cells: np.ndarray) -> np.ndarray:
        """Apply the convolution. Inputs are one-hot, so it reduces to a sum of table lookups."""
        cells = np.ascontiguousarray(cells, np.intp)
        activations = self.filters[0].take(cells[:CELL_BYTES], axis=0)
        for offset in range(1, len(self.filters)):
            activations += self.filters[offset].take(
                cells[offset : offset + CELL_BYTES], axis=0
            )
        return activations

    def _combine(self, pooled: np.ndarray) -> float:
        return float(sigmoid(np.float64(np.vdot(pooled, self.head) + self.bias[0])))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_class: int = 2000,
    sample_bytes: int = 32 * 1024 * 1024,
    num_filters: int = 32,
    kernel_size: int = 4,
    steps: int = 200,
    seed: int = 42,
) -> QualityModel:
    """Train a quality model on the documents in ``labels`` (``doc_id``, ``label``; 1 means high quality).

    The network is trained on the driver, on a sample of whole documents: at most ``sample_per_class`` per class and
    ``sample_bytes`` in total. Mini-batches are class-balanced, and the bias is then corrected for the true class prior.
    If either class has no examples, the model predicts the smoothed positive rate for every text.
    """
    texts, class_counts = _collect_examples(
        sample_per_label(docs, labels, sample_per_class), sample_bytes
    )
    rng = np.random.default_rng(seed)
    params = [
        rng.normal(0, 0.25, (kernel_size, REPEATED + 1, num_filters)).astype(
            np.float32
        ),
        np.zeros((2, num_filters), np.float32),
        np.zeros(1, np.float32),
    ]
    model = QualityModel(*params)
    model.filters[:, OUTSIDE_TEXT] = 0

    def compute_gradients() -> list[np.ndarray]:
        grads = [np.zeros_like(param) for param in params]
        for label, examples in enumerate(texts):
            for index in rng.integers(len(examples), size=DOCUMENTS_PER_STEP // 2):
                model.add_gradient(examples[index], label, QualityModel(*grads))
        return [
            grad / DOCUMENTS_PER_STEP + WEIGHT_DECAY * param
            for grad, param in zip(grads, params)
        ]

    if all(texts):
        minimize(params, compute_gradients, steps, LEARNING_RATE)
    model.bias[...] += np.log((class_counts[1] + 1) / (class_counts[0] + 1))
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``quality`` column with the probability that the full ``text`` is high quality. No shuffle is required.

    The score depends only on the text; null text is treated as empty.
    """

    @arrow_udf("double")
    def predict_quality(texts: pa.Array) -> pa.Array:
        return pa.array(map(model.probability, values(texts)), pa.float64())

    return docs.withColumn("quality", predict_quality(utf8_bytes("text")))


def _collect_examples(
    sample: DataFrame, sample_bytes: int
) -> tuple[list[list[bytes]], list[float]]:
    """Return, per class, the sampled texts that fit in half of ``sample_bytes`` and the labelled document count."""
    class_counts = [0.0, 0.0]
    remaining_bytes = [sample_bytes // 2] * 2
    skipped_draws = []
    for draw, label, weight, size in sorted(
        sample.select("draw", "label", "weight", length("text")).collect()
    ):
        class_counts[label] += weight
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
        else:
            skipped_draws.append(draw)
    rows = sorted(
        sample.filter(~col("draw").isin(skipped_draws))
        .select("draw", "label", "text")
        .collect()
    )
    return [
        [bytes(row.text) for row in rows if row.label == label] for label in (0, 1)
    ], class_counts


def _find_repeat_positions(text: bytes) -> np.ndarray:
    if len(text) <= 16:
        return np.empty(0, np.intp)
    half_hashes = np.ndarray(len(text) - 7, "<u8", text, strides=1) * np.uint64(
        0x9E3779B97F4A7C15
    )
    hashes = np.zeros(REPEAT_DISTANCE + len(text) - 15, np.uint32)
    hashes[REPEAT_DISTANCE:] = (
        half_hashes[:-8] * np.uint64(0xC2B2AE3D27D4EB4F) + half_hashes[8:]
    ) >> np.uint64(32)
    shifted = sliding_window_view(hashes, len(text) - 15)
    return 15 + np.flatnonzero((shifted[:-1] == shifted[-1]).any(axis=0))


def _max_pool_chunks(maxima: np.ndarray) -> np.ndarray:
    """Max-pool each filter over every pair of adjacent cells and apply ReLU."""
    return np.maximum(np.maximum(maxima[:-1], maxima[1:]), 0)


def _global_pool(chunks: np.ndarray) -> np.ndarray:
    return np.array([chunks.max(axis=0), chunks.sum(axis=0) / len(chunks)])
