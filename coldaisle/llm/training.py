"""Size-limited training samples and the optimizer shared by the NumPy models."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from coldaisle.llm.frames import materialize, utf8_bytes

Weights = dict[str, np.ndarray]


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels are ignored. Rows are deduplicated
    by id, keeping the maximum label and one of the texts. Ids are sampled by hash, so the
    result does not depend on partitioning, and only the sampled texts are shuffled.
    """
    sampled_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id", lit(seed)), "doc_id")
        .limit(max_examples)
    )
    return (
        docs.select("doc_id", utf8_bytes("text").cast("string").alias("text"))
        .join(broadcast(materialize(sampled_labels)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def minimize(
    initial_weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    steps: int,
    rate: float,
) -> Weights:
    """Run Adam (Kingma and Ba, ICLR 2015) with a learning rate that decays linearly to zero."""
    weights = {
        name: np.array(value, np.float32) for name, value in initial_weights.items()
    }
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - (step - 1) / steps) * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.001 * (grad * grad - second_moments[name])
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
