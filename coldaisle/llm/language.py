"""Language identification with a byte-level convolutional neural network.

Bytes are embedded and convolved with filters of several widths. The activations are max-pooled
over each window and fed to a softmax over the languages (Kim, "Convolutional Neural Networks for
Sentence Classification", EMNLP 2014). Each text is split into fixed-length windows, whose
predictions are averaged, weighted by the number of non-padding bytes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length

from coldaisle.llm.arrays import sizes_to_offsets
from coldaisle.llm.frames import map_texts
from coldaisle.llm.training import Weights, sample_labelled_docs, minimize, softmax

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 4, 5)
FILTERS_PER_WIDTH = 16
EMBEDDING_SIZE = 8
WINDOWS_PER_EXAMPLE = 8
BATCH_WINDOWS = 32

# This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_WIDEST = max(FILTER_WIDTHS)
# All filters share one matrix; the mask keeps the unused rows of narrower filters at zero.
_FILTER_MASK = np.arange(_WIDEST * EMBEDDING_SIZE)[
    :, None
] < EMBEDDING_SIZE * np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier: its language labels and network weights."""

    languages: tuple[str, ...]
    weights: Weights

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, the predicted language ``lang_pred`` and its mean probability ``score``.

        Texts that are null, empty or contain no letters get ``und`` with score 0, as do all
        texts if the model had no training examples. Texts are never truncated. Ties are broken
        alphabetically. Every input row produces an output row, even if its id is null or
        duplicated. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        return docs.select("doc_id", self.prediction().alias("found")).select(
            "doc_id", "found.*"
        )

    def prediction(self) -> Column:
        """Return a struct column of ``lang_pred`` and ``score`` computed from ``text``."""
        return map_texts(self._predict, "lang_pred string, score double")

    def _predict(self, texts: list[bytes]) -> pa.Array:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        valid_rows = [row for row, text in enumerate(texts) if _has_letter(text)]
        if valid_rows and self.languages:
            probs = self._shares([texts[row] for row in valid_rows])
            labels[valid_rows] = np.array(self.languages, object)[probs.argmax(axis=1)]
            scores[valid_rows] = probs.max(axis=1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _shares(self, texts: list[bytes]) -> np.ndarray:
        padded = list(map(_pad_to_window, texts))
        windows = _as_windows(b"".join(padded))
        window_scores = np.empty((len(windows), len(self.languages)))
        for start in range(0, len(windows), BATCH_WINDOWS):
            batch = slice(start, start + BATCH_WINDOWS)
            activations = _convolve(self.weights, _extract_patches(windows[batch]))
            window_scores[batch] = _classify(self.weights, activations.max(axis=0))[1]
        window_scores *= np.maximum(
            (windows != ord(_PADDING)).sum(axis=1, keepdims=True), 1
        )
        window_offsets = sizes_to_offsets(
            [len(text) // WINDOW_BYTES for text in padded]
        )[:-1]
        totals = np.add.reduceat(window_scores, window_offsets)
        return totals / totals.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame, max_examples: int = 10_000, steps: int = 2500, seed: int = 0
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` of at most ``max_examples`` documents.

    Each example contributes up to ``WINDOWS_PER_EXAMPLE`` evenly spaced windows. Rows with a
    null ``doc_id`` or ``lang``, or whose text contains no letters, are skipped.
    """
    labels = docs.select("doc_id", col("lang").alias("label"))
    sample = (
        sample_labelled_docs(docs, labels, max_examples, seed)
        .select(
            "doc_id",
            "label",
            map_texts(_extract_training_windows, "binary").alias("windows"),
        )
        .filter(length("windows") > 0)
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    if not sample["label"]:
        return LanguageModel((), {})
    languages, class_ids = np.unique(sample["label"], return_inverse=True)
    windows = _as_windows(b"".join(sample["windows"]))
    targets = np.repeat(
        class_ids, [len(data) // WINDOW_BYTES for data in sample["windows"]]
    )
    weights = _fit(windows, targets, len(languages), steps, np.random.default_rng(seed))
    return LanguageModel(tuple(languages.tolist()), weights)


def _has_letter(text: bytes) -> bool:
    return any(map(str.isalpha, text.decode(errors="replace")))


def _pad_to_window(text: bytes) -> bytes:
    text = b" " + text.lower()
    return text + _PADDING * (-len(text) % WINDOW_BYTES)


def _as_windows(padded: bytes) -> np.ndarray:
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW_BYTES)


def _extract_training_windows(texts: list[bytes]) -> pa.Array:
    def sample_windows(text: bytes) -> bytes:
        windows = _as_windows(_pad_to_window(text))
        stride = -(-len(windows) // WINDOWS_PER_EXAMPLE)
        return windows[stride // 2 :: stride].tobytes()

    return pa.array(
        [sample_windows(text) if _has_letter(text) else b"" for text in texts],
        pa.binary(),
    )


def _extract_patches(windows: np.ndarray) -> np.ndarray:
    """Return byte patches for the widest filter, with shape (position, window, filter width)."""
    padded = np.pad(
        windows.T, ((0, _WIDEST - 1), (0, 0)), constant_values=ord(_PADDING)
    )
    return sliding_window_view(padded.astype(np.intp), _WIDEST, axis=0)


def _convolve(weights: Weights, patches: np.ndarray) -> np.ndarray:
    """Return the filter activations, with shape (position, window, filter)."""
    embedded = (
        weights["embedding"].take(patches, axis=0).reshape(-1, len(weights["filters"]))
    )
    return (embedded @ weights["filters"]).reshape(*patches.shape[:2], -1)


def _classify(weights: Weights, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features = np.maximum(pooled + weights["filter_bias"], 0)
    return features, softmax(features @ weights["output"] + weights["output_bias"])


def _gradient(weights: Weights, windows: np.ndarray, targets: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss.

    Because of max pooling, it flows only through the patch with each filter's highest activation.
    """
    rows = np.arange(len(windows))
    patches = _extract_patches(windows)
    activations = _convolve(weights, patches)
    features, logit_grad = _classify(weights, activations.max(axis=0))
    logit_grad[rows, targets] -= 1
    logit_grad /= len(windows)
    pooled_grad = (logit_grad @ weights["output"].T) * (features > 0)
    max_patches = patches[activations.argmax(axis=0), rows[:, None]]
    embedded = (
        weights["embedding"].take(max_patches, axis=0).reshape(*pooled_grad.shape, -1)
    )
    byte_grad = (pooled_grad[:, :, None] * weights["filters"].T).reshape(
        -1, EMBEDDING_SIZE
    )
    return {
        "embedding": np.column_stack(
            [np.bincount(max_patches.ravel(), g, 256) for g in byte_grad.T]
        ),
        "filters": np.einsum("wfe,wf->ef", embedded, pooled_grad) * _FILTER_MASK,
        "filter_bias": pooled_grad.sum(axis=0),
        "output": features.T @ logit_grad,
        "output_bias": logit_grad.sum(axis=0),
    }


def _fit(
    windows: np.ndarray,
    targets: np.ndarray,
    num_classes: int,
    steps: int,
    random: np.random.Generator,
) -> Weights:
    num_filters = _FILTER_MASK.shape[1]
    initial_weights = {
        "embedding": random.normal(0, 0.5, (256, EMBEDDING_SIZE)),
        "filters": random.normal(0, 0.2, _FILTER_MASK.shape) * _FILTER_MASK,
        "filter_bias": np.zeros(num_filters),
        "output": random.normal(0, 0.1, (num_filters, num_classes)),
        "output_bias": np.zeros(num_classes),
    }

    def compute_batch_gradient(weights: Weights) -> Weights:
        rows = random.integers(len(windows), size=BATCH_WINDOWS)
        # Randomly truncate most windows so the model also learns to classify one- or two-word texts.
        lengths = np.exp(
            random.uniform(np.log(6), np.log(4 * WINDOW_BYTES), (len(rows), 1))
        )
        batch = np.where(
            np.arange(WINDOW_BYTES) < lengths, windows[rows], ord(_PADDING)
        )
        return _gradient(weights, batch, targets[rows])

    return minimize(initial_weights, compute_batch_gradient, steps, rate=0.01)
