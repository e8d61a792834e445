"""Text quality classifier based on random-indexing word vectors.

Every word has a fixed, sparse random index vector. Its context vector is the sum of its
neighbours' index vectors over the whole corpus (Sahlgren, "An Introduction to Random
Indexing", 2005), which needs no labels and can be summed across tasks. A document's word
vectors are pooled and scored by a two-layer network, calibrated by temperature scaling on
out-of-fold predictions (Guo et al., "On Calibration of Modern Neural Networks", ICML 2017).

Words are hashed into a fixed-size embedding table, so the model does not grow with the corpus.
Only words of the same shape can collide, and half of an index vector depends on the shape
alone, so rare noisy tokens such as ``WORD!!`` get vectors similar to others of that shape.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import floor, spark_partition_id

from coldaisle.llm.arrays import (
    SpanHasher,
    find_words,
    to_list_array,
    mix_hash,
    sizes_to_offsets,
)
from coldaisle.llm.frames import map_texts, iter_text_slices, utf8_bytes
from coldaisle.llm.training import Weights, sample_labelled_docs, minimize, sigmoid
from coldaisle.session import register_pickle_by_value

EMBEDDING_SIZE = 64
ROWS_PER_SHAPE = 2048
HIDDEN_UNITS = 32
CALIBRATION_FOLDS = 3
WEIGHT_DECAY = 1e-3
BATCH_SIZE = 256
WORDS_PER_BATCH = 4096
TABLE_SHARDS = 50
TASKS_PER_PARTIAL_SUM = 256

# A word's shape is the class of its first and last bytes. Unlisted bytes count as symbols.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".,:;'\"()",
)
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        [byte in byte_class for byte_class in _BYTE_CLASSES] + [True]
        for byte in range(256)
    ]
).argmax(axis=1)
_IS_WORD_BYTE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_NUM_EMBEDDING_ROWS = _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES * ROWS_PER_SHAPE
_INDEX_SIGNS = np.array([1, -1, 1, -1], np.int32)
_SHARD_SCHEMA = "strip int, sums binary"


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and a calibrated network that scores their pooled features."""

    vectors: np.ndarray
    weights: Weights
    temperature: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is high quality.

        Null, empty and blank texts are scored as having no words. Texts are never truncated.
        Identical texts get identical scores. Every row is scored, regardless of its id.
        Columns other than ``doc_id`` and ``text`` are ignored.
        """
        return docs.select("doc_id", map_texts(self._scores, "double").alias("score"))

    def _scores(self, texts: list[bytes]) -> pa.Array:
        logits = _forward(self.weights, pool_word_vectors(texts, self.vectors))[1]
        return pa.array(sigmoid(logits / self.temperature).round(9))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    steps: int = 800,
    seed: int = 0,
) -> QualityModel:
    """Build word vectors from all of ``docs`` and train the network on a labelled sample.

    ``labels`` has ``doc_id`` and ``label`` (1 for good, 0 for bad). At most ``max_examples``
    labels are used. With no labels, every text scores 0.5.
    """
    vectors = build_word_vectors(docs)

    def extract_features(texts: list[bytes]) -> pa.Array:
        features = pool_word_vectors(texts, vectors)
        return to_list_array(features.ravel(), [features.shape[1]] * len(texts))

    sample = (
        sample_labelled_docs(docs, labels, max_examples, seed)
        .select(
            "doc_id",
            "label",
            map_texts(extract_features, "array<double>").alias("features"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, EMBEDDING_SIZE + 3)
    )
    targets = sample["label"].to_numpy().astype(np.float64)
    fit = partial(_fit, steps=steps, random=np.random.default_rng(seed))
    out_of_fold_logits = np.zeros(len(targets))
    folds = np.arange(len(targets)) % CALIBRATION_FOLDS
    for holdout_mask in (folds == fold for fold in range(CALIBRATION_FOLDS)):
        weights = fit(features[~holdout_mask], targets[~holdout_mask])
        out_of_fold_logits[holdout_mask] = _forward(weights, features[holdout_mask])[1]
    return QualityModel(
        vectors, fit(features, targets), fit_temperature(out_of_fold_logits, targets)
    )


def build_word_vectors(docs: DataFrame) -> np.ndarray:
    """Build unit-length embeddings that weight each row's index and context vectors equally."""
    index_vectors = np.zeros((_NUM_EMBEDDING_ROWS, EMBEDDING_SIZE), np.float32)
    np.add.at(
        index_vectors,
        (np.arange(_NUM_EMBEDDING_ROWS)[:, None], _index_dimensions()),
        _INDEX_SIGNS,
    )
    return _l2_normalize(
        _l2_normalize(index_vectors)
        + _l2_normalize(build_context_vectors(docs).astype(np.float32))
    )


def build_context_vectors(docs: DataFrame) -> np.ndarray:
    """Sum the index vectors of adjacent words for each embedding row.

    Each task accumulates a local table. These are merged per shard in a two-level tree
    aggregation, so no task merges more than a few thousand, even with a million partitions.
    """
    register_pickle_by_value()
    shards = (
        docs.select(utf8_bytes("text").alias("text"))
        .mapInArrow(_sum_contexts, _SHARD_SCHEMA)
        .groupBy("strip", floor(spark_partition_id() / TASKS_PER_PARTIAL_SUM))
        .applyInArrow(_sum_shards, _SHARD_SCHEMA)
        .groupBy("strip")
        .applyInArrow(_sum_shards, _SHARD_SCHEMA)
    )
    sums = np.zeros(
        (TABLE_SHARDS, _NUM_EMBEDDING_ROWS * EMBEDDING_SIZE // TABLE_SHARDS), np.int64
    )
    for shard_id, values in shards.collect():
        sums[shard_id] = np.frombuffer(values, np.int64)
    return sums.reshape(_NUM_EMBEDDING_ROWS, EMBEDDING_SIZE)


def pool_word_vectors(texts: list[bytes], vectors: np.ndarray) -> np.ndarray:
    """Return each text's features: the mean word vector, its squared norm, the mean cosine
    similarity of adjacent words, and the log word count."""
    rows, word_counts = _hash_words_to_rows(texts)
    pooled = np.zeros((len(texts), EMBEDDING_SIZE + 1))
    offsets = sizes_to_offsets(word_counts).tolist()
    for sums, text_start, text_end in zip(pooled, offsets, offsets[1:]):
        for start in range(text_start, text_end, WORDS_PER_BATCH):
            word_vectors = vectors.take(
                rows[start : min(start + WORDS_PER_BATCH + 1, text_end)], axis=0
            )
            sums[:-1] += word_vectors[:WORDS_PER_BATCH].sum(axis=0)
            sums[-1] += np.vdot(word_vectors[1:], word_vectors[:-1])
    # Smooth the means with a pseudocount so that very short texts do not look repetitive.
    pooled /= word_counts[:, None] + 4
    return np.column_stack(
        [pooled, np.square(pooled[:, :-1]).sum(axis=1), np.log1p(word_counts) / 20]
    )


def fit_temperature(logits: np.ndarray, targets: np.ndarray) -> float:
    """Return the temperature that minimises the cross-entropy of the scaled logits.

    Targets are smoothed with one pseudo-example of each class (Platt, 1999), so a small,
    perfectly classified sample does not make the model overconfident.
    """
    positives = targets.sum()
    negatives = (1 - targets).sum()
    soft_targets = np.where(
        targets > 0, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    return min(
        np.geomspace(0.05, 20, 241).tolist(),
        key=lambda temperature: (
            np.logaddexp(0, logits / temperature) - soft_targets * logits / temperature
        ).sum(),
    )


def _hash_words_to_rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row of each word and the word count of each text."""
    data, starts, sizes, word_counts = find_words(texts, _IS_WORD_BYTE)
    shapes = (
        _BYTE_TO_CLASS[data[starts]] * _NUM_BYTE_CLASSES
        + _BYTE_TO_CLASS[data[starts + sizes - 1]]
    )
    buckets = SpanHasher(data).of(starts, sizes) % ROWS_PER_SHAPE
    return shapes * ROWS_PER_SHAPE + buckets.astype(np.int64), word_counts


def _index_dimensions() -> np.ndarray:
    """Return each index vector's non-zero dimensions: two from its shape and two from a hash."""
    rows = np.arange(_NUM_EMBEDDING_ROWS)
    half = EMBEDDING_SIZE // 2
    shapes = rows // ROWS_PER_SHAPE
    hashed_dims = [
        half + (mix_hash(2 * rows + salt) % half).astype(np.int64) for salt in (0, 1)
    ]
    return np.column_stack(
        [
            shapes,
            _NUM_BYTE_CLASSES * _NUM_BYTE_CLASSES + shapes % _NUM_BYTE_CLASSES,
            *hashed_dims,
        ]
    )


def _sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros(_NUM_EMBEDDING_ROWS * EMBEDDING_SIZE, np.int32)
    dimensions = _index_dimensions().T.copy()
    for texts in (
        text_slice
        for batch in batches
        for text_slice in iter_text_slices(batch["text"])
    ):
        rows, word_counts = _hash_words_to_rows(texts)
        text_indices = np.repeat(np.arange(len(texts)), word_counts)
        same_text = text_indices[1:] == text_indices[:-1]
        left = rows[:-1][same_text]
        right = rows[1:][same_text]
        for words, neighbours in ((left, right), (right, left)):
            for dim_by_row, sign in zip(dimensions, _INDEX_SIGNS):
                np.add.at(
                    sums, words * EMBEDDING_SIZE + dim_by_row.take(neighbours), sign
                )
    for shard_id, values in enumerate(sums.reshape(TABLE_SHARDS, -1)):
        if values.any():
            yield _shard_to_record_batch(shard_id, values)


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        shard_id = batch["strip"][0].as_py()
        total += sum(
            np.frombuffer(sums.as_buffer(), np.int64) for sums in batch["sums"]
        )
    yield _shard_to_record_batch(shard_id, total)


def _shard_to_record_batch(shard_id: int, sums: np.ndarray) -> pa.RecordBatch:
    packed = sums.astype(np.int64).tobytes()
    return pa.record_batch(
        {"strip": pa.array([shard_id], pa.int32()), "sums": [packed]}
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _forward(weights: Weights, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(features @ weights["hidden"] + weights["hidden_bias"], 0)
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _gradient(weights: Weights, features: np.ndarray, targets: np.ndarray) -> Weights:
    hidden, logits = _forward(weights, features)
    error = (sigmoid(logits) - targets) / len(targets)
    hidden_error = np.outer(error, weights["output"]) * (hidden > 0)
    return {
        "hidden": features.T @ hidden_error + WEIGHT_DECAY * weights["hidden"],
        "hidden_bias": hidden_error.sum(axis=0),
        "output": hidden.T @ error + WEIGHT_DECAY * weights["output"],
        "output_bias": error.sum(),
    }


def _fit(
    features: np.ndarray, targets: np.ndarray, steps: int, random: np.random.Generator
) -> Weights:
    initial_weights = {
        "hidden": random.normal(0, 0.1, (features.shape[1], HIDDEN_UNITS)),
        "hidden_bias": np.zeros(HIDDEN_UNITS),
        "output": np.zeros(HIDDEN_UNITS),
        "output_bias": np.zeros(1),
    }
    if not len(targets):
        return initial_weights
    mean = features.mean(axis=0)
    scale = max(features.var(axis=0).mean() ** 0.5, 1e-3)
    scaled_features = (features - mean) / scale

    def batch_gradient(weights: Weights) -> Weights:
        indices = random.integers(len(targets), size=BATCH_SIZE)
        return _gradient(weights, scaled_features[indices], targets[indices])

    weights = minimize(initial_weights, batch_gradient, steps, rate=0.01)
    hidden_weights = weights["hidden"] / scale
    return weights | {
        "hidden": hidden_weights,
        "hidden_bias": weights["hidden_bias"] - mean @ hidden_weights,
    }
