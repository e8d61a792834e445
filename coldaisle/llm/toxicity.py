"""A toxicity classifier: a factorization machine over hashed terms.

Each term has a linear weight and a small vector of latent factors. Every pair of terms in a text
adds the dot product of their vectors to the logit (Rendle, "Factorization Machines", ICDM 2010),
so the model can learn that two terms are toxic together even if each is harmless alone. Terms are
words and their prefix stems, which let the model generalize to unseen inflections.

Only a few of the millions of terms are predictive, so features are selected by grafting (Perkins,
Lacker and Theiler, JMLR 2003). Spark ranks all terms in the sample by estimated loss reduction,
the top candidates are added to the model, and an L1 penalty prunes the uninformative ones. This
favors terms that explain many texts over the rare words of one heavily duplicated text.
Grafting stops once every term with enough estimated gain has been tried, with no cap on their
number. The most frequent terms are always included as candidates, because a term may matter only
through its interactions.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, desc, explode, inline

from coldaisle.llm.arrays import SpanHasher, find_words, to_list_array
from coldaisle.llm.frames import map_texts, materialize
from coldaisle.llm.training import Weights, sample_labelled_docs, minimize, sigmoid

TERM_BITS = 40
STEM_BYTES = (3, 4, 5, 6, 7)
FACTORS = 4
# The candidate limit can double each grafting round, so a large vocabulary needs few passes.
INITIAL_GRAFT_TERMS = 256
# Gain is twice the estimated log-likelihood improvement in nats. AIC requires at least one nat.
MIN_GAIN = 2.0
NUM_COMMON_TERMS = 32
BATCH_SIZE = 1024
# Penalties in nats of total sample log-likelihood, scaled per term by ``_regularization_penalties``.
WEIGHT_L1_PENALTY = 0.3
WEIGHT_L2_PENALTY = 0.1
FACTOR_L2_PENALTY = 0.25

_TERM_LIST_SCHEMA = "array<struct<term long, value float>>"
_IS_WORD_BYTE = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])
_NON_ASCII_PUNCTUATION = r"[^\x00-\x7F\pL\pM\pN]+"


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization machine: its vocabulary of sorted term hashes and its weights."""

    terms: np.ndarray
    weights: Weights

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability that the text is toxic.

        Null and empty texts score the same as any text with no in-vocabulary terms. Texts are
        never truncated, and identical texts get identical scores. Every row is scored, regardless
        of its id. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        return docs.select("doc_id", map_texts(self._scores, "double").alias("score"))

    def probabilities(self, term_lists: pa.Array) -> pa.Array:
        features = _filter_to_vocabulary(term_lists, self.terms)
        logits = np.empty(len(term_lists))
        for start in range(0, len(features), BATCH_SIZE):
            batch = slice(start, start + BATCH_SIZE)
            values = _to_dense_matrix(features[batch], len(self.terms))
            logits[batch] = _forward(self.weights, values.astype(np.float64))[2]
        return pa.array(sigmoid(logits).round(9))

    def _scores(self, texts: list[bytes]) -> pa.Array:
        return self.probabilities(hashed_terms(texts, among=self.terms))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 30_000,
    factors: int = FACTORS,
    steps: int = 250,
    seed: int = 0,
) -> ToxicityModel:
    """Train the classifier on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and a ``label`` of 1 for toxic and 0 for clean. With no labels,
    every text scores 0. With ``factors=0`` the model is a plain logistic regression.

    Only the candidate terms' feature values are collected to the driver, never the texts.
    """
    sample = materialize(
        sample_labelled_docs(docs, labels, max_examples, seed).select(
            "doc_id",
            col("label").cast("double"),
            map_texts(hashed_terms, _TERM_LIST_SCHEMA).alias("terms"),
        )
    )
    random = np.random.default_rng(seed)
    no_terms = np.zeros(0, np.int64)
    model = _fit(sample, no_terms, factors, steps, random)
    common_terms = _find_common_terms(sample)
    tried_terms = common_terms
    limit = INITIAL_GRAFT_TERMS
    candidates = np.union1d(
        common_terms, _select_candidate_terms(sample, model, tried_terms, limit)
    )
    while len(candidates):
        terms = np.unique(np.concatenate([model.terms, common_terms, candidates]))
        model = _fit(sample, terms, factors, steps, random)
        tried_terms = np.union1d(tried_terms, candidates)
        limit = max(limit, 2 * len(candidates))
        candidates = _select_candidate_terms(sample, model, tried_terms, limit)
    return model


def hashed_terms(texts: list[bytes], among: np.ndarray | None = None) -> pa.Array:
    """Return each text's distinct hashed terms: its lowercased words and their stems.

    If ``among`` is given, only terms in that vocabulary are returned. A term's ``value`` is
    ``log2(1 + count)``, which is 1 for a single occurrence.
    """
    decoded = pa.array([text.decode(errors="replace") for text in texts], pa.string())
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(decoded), _NON_ASCII_PUNCTUATION, " "
    )
    data, starts, sizes, counts = find_words(
        normalized.cast(pa.binary()).to_pylist(), _IS_WORD_BYTE
    )
    hasher = SpanHasher(data)
    text_indices = np.repeat(np.arange(len(texts)), counts)

    def pack_keys(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        terms = (hashes >> (64 - TERM_BITS)).astype(np.int64)
        keys = rows << TERM_BITS | terms
        return (
            keys
            if among is None
            else keys[np.asarray(pc.is_in(terms, pa.array(among)))]
        )

    key_arrays = [pack_keys(text_indices, hasher.of(starts, sizes))]
    for stem_size in STEM_BYTES:
        has_stem = sizes > stem_size
        key_arrays.append(
            pack_keys(text_indices[has_stem], ~hasher.of(starts[has_stem], stem_size))
        )
    keys, frequencies = np.unique(np.concatenate(key_arrays), return_counts=True)
    fields = [keys % (1 << TERM_BITS), np.log2(1 + frequencies).astype(np.float32)]
    terms_per_text = np.bincount(keys >> TERM_BITS, minlength=len(texts))
    return to_list_array(
        pa.StructArray.from_arrays(fields, ["term", "value"]), terms_per_text
    )


def _filter_to_vocabulary(term_lists: pa.Array, vocabulary: np.ndarray) -> pa.Array:
    """Keep each list's in-vocabulary terms, as a vocabulary index (``place``) and a ``value``."""
    terms, values = term_lists.flatten().flatten()
    indices = pc.index_in(terms, pa.array(vocabulary))
    entries = pa.StructArray.from_arrays([indices, values], ["place", "value"])
    rows = pc.list_parent_indices(term_lists).filter(indices.is_valid()).to_numpy()
    return to_list_array(
        entries.filter(indices.is_valid()), np.bincount(rows, minlength=len(term_lists))
    )


def _find_common_terms(sample: DataFrame) -> np.ndarray:
    counts = sample.select(explode("terms.term").alias("term")).groupBy("term").count()
    return _top_terms(counts, "count", NUM_COMMON_TERMS)


def _select_candidate_terms(
    sample: DataFrame, model: ToxicityModel, tried_terms: np.ndarray, limit: int
) -> np.ndarray:
    """Return the top ``limit`` untried terms whose score-test gain is at least ``MIN_GAIN``."""

    @arrow_udf("double")
    def predict_proba(term_lists: pa.Array) -> pa.Array:
        return model.probabilities(term_lists)

    probability = col("chance")
    value = col("value")
    gradient = F.sum((col("label") - probability) * value)
    gain = (
        gradient
        * gradient
        / (F.sum(probability * (1 - probability) * value * value) + 1)
    )
    gains = (
        sample.withColumn("chance", predict_proba.asNondeterministic()("terms"))
        .select("label", "chance", inline("terms"))
        .groupBy("term")
        .agg(F.round(gain, 6).alias("gain"), count("*").alias("texts"))
        .filter((col("texts") > 1) & (col("gain") >= MIN_GAIN))
        .join(
            sample.sparkSession.createDataFrame(pa.table({"term": tried_terms})),
            "term",
            "left_anti",
        )
    )
    return _top_terms(gains, "gain", limit)


def _top_terms(term_stats: DataFrame, metric_col: str, limit: int) -> np.ndarray:
    top_terms = term_stats.orderBy(desc(metric_col), "term").limit(limit)
    return np.array([row.term for row in top_terms.collect()], np.int64)


def _to_dense_matrix(features: pa.Array, num_terms: int) -> np.ndarray:
    """Convert sparse feature lists to a dense document-term matrix."""
    matrix = np.zeros((len(features), num_terms), np.float32)
    indices, values = (field.to_numpy() for field in features.flatten().flatten())
    matrix[pc.list_parent_indices(features).to_numpy(), indices] = values
    return matrix


def _forward(
    weights: Weights, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's term presence indicators, summed factor vector and logit.

    Linear weights are scaled by the term's value, while each pair of terms counts once. The
    pairwise interactions total (square of the sum - sum of the squares) / 2.
    """
    presence = np.minimum(values, 1)
    factor_sums = presence @ weights["factors"]
    interactions = np.square(factor_sums).sum(axis=1) - presence @ np.square(
        weights["factors"]
    ).sum(axis=1)
    return (
        presence,
        factor_sums,
        weights["bias"] + values @ weights["linear"] + interactions / 2,
    )


def _gradient(weights: Weights, values: np.ndarray, targets: np.ndarray) -> Weights:
    """Compute the gradient of the mean cross-entropy loss, excluding regularization."""
    presence, factor_sums, logits = _forward(weights, values)
    error = ((sigmoid(logits) - targets) / len(targets)).astype(values.dtype)
    factor_grad = (
        presence.T @ (error[:, None] * factor_sums)
        - (error @ presence)[:, None] * weights["factors"]
    )
    return {"bias": error.sum(), "linear": error @ values, "factors": factor_grad}


def _regularization_penalties(
    features: pa.Array, num_terms: int, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-term regularization multipliers for the linear weights and the factors.

    Spurious evidence for a weight grows with the square root of the term's usage in clean
    examples, and for its factors with the square root of the number of pairs it forms. A weight
    is penalized less the more toxic examples contain its term.
    """
    indices, values = (field.to_numpy() for field in features.flatten().flatten())
    rows = pc.list_parent_indices(features).to_numpy()
    clean_usage = np.bincount(indices, (1 - targets)[rows] * values * values, num_terms)
    toxic_counts = np.bincount(indices, targets[rows], num_terms)
    pair_counts = np.bincount(
        indices, pc.list_value_length(features).to_numpy()[rows], num_terms
    )
    return np.sqrt((clean_usage + 1) / np.maximum(toxic_counts, 1)), np.sqrt(
        pair_counts + 1
    )


def _fit(
    sample: DataFrame,
    terms: np.ndarray,
    factors: int,
    steps: int,
    random: np.random.Generator,
) -> ToxicityModel:
    """Fit a model on the given terms and prune those with negligible weights.

    The linear weights are fitted first, then jointly with the factors. Pairs far outnumber
    terms, so from a cold start the interactions would overfit what single terms can explain.
    """

    @arrow_udf("array<struct<place int, value float>>")
    def index_terms(term_lists: pa.Array) -> pa.Array:
        return _filter_to_vocabulary(term_lists, terms)

    examples = sample.select(
        "doc_id", "label", index_terms("terms").alias("places")
    ).toArrow()
    examples = examples.sort_by("doc_id")
    targets = examples["label"].to_numpy()
    initial_weights = {
        "bias": np.log([(targets.sum() + 1) / ((1 - targets).sum() + 1)]),
        "linear": np.zeros(len(terms)),
        "factors": np.zeros((len(terms), 0)),
    }
    if not len(targets):
        return ToxicityModel(terms, initial_weights | {"bias": np.array([-np.inf])})
    if not len(terms):
        return ToxicityModel(terms, initial_weights)
    features = examples["places"].combine_chunks()
    weight_penalties, factor_penalties = _regularization_penalties(
        features, len(terms), targets
    )

    def compute_batch_gradient(weights: Weights) -> Weights:
        batch = random.choice(
            len(targets), min(BATCH_SIZE, len(targets)), replace=False
        )
        grads = _gradient(
            weights, _to_dense_matrix(features.take(batch), len(terms)), targets[batch]
        )
        smooth_signs = weights["linear"] / (np.abs(weights["linear"]) + 0.01)
        l2_grad = WEIGHT_L2_PENALTY * weight_penalties * weights["linear"]
        linear_reg_grad = weight_penalties * (
            WEIGHT_L1_PENALTY * smooth_signs + l2_grad
        )
        factor_reg_grad = (
            FACTOR_L2_PENALTY * factor_penalties[:, None] * weights["factors"]
        )
        return grads | {
            "linear": grads["linear"] + linear_reg_grad / len(targets),
            "factors": grads["factors"] + factor_reg_grad / len(targets),
        }

    linear_weights = minimize(initial_weights, compute_batch_gradient, steps, rate=0.2)
    initial_factors = {"factors": random.normal(0, 0.01, (len(terms), factors))}
    weights = minimize(
        linear_weights | initial_factors, compute_batch_gradient, steps, rate=0.02
    )
    is_active = (
        np.abs(weights["linear"]) + np.linalg.norm(weights["factors"], axis=1) > 0.1
    )
    active_weights = {
        "linear": weights["linear"][is_active],
        "factors": weights["factors"][is_active],
    }
    return ToxicityModel(terms[is_active], weights | active_weights)
