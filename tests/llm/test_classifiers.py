"""Holdout tests for the language, quality and toxicity NumPy classifiers. Insults are synthetic."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from coldaisle.llm import language, quality, queries, toxicity, training
from coldaisle.llm.arrays import SpanHasher
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    index_by_id,
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    prose,
    table,
)

SYLLABLES = {
    "aa": ("ka", "lo", "mi"),
    "bb": ("sch", "ü", "ter"),
    "cc": ("да", "но", "ви"),
}


def compute_holdout_accuracy(predictions_df, labels_df, predicted, actual):
    holdout_df = predictions_df.join(labels_df, "doc_id").filter(
        col("held_out") & col(actual).isNotNull()
    )
    return holdout_df.agg(avg((col(predicted) == col(actual)).cast("double"))).first()[
        0
    ]


def assert_gradient_matches_loss(weights, gradients, loss_fn):
    """Check each weight array's gradient against a central finite difference along it."""
    for name, grad in gradients.items():
        loss_plus, loss_minus = (
            loss_fn(weights | {name: weights[name] + eps * grad})
            for eps in (1e-6, -1e-6)
        )
        assert (loss_plus - loss_minus) / 2e-6 == pytest.approx(
            np.sum(grad * grad), rel=1e-3
        )


def assert_scores_all_edge_cases(spark, model):
    texts, ids = make_edge_case_rows(prose(0))
    scores = to_tuples(model.score(make_documents_df(spark, texts, ids)))
    assert [doc_id for doc_id, _ in scores] == ids and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len({(text or "", score) for text, (_, score) in zip(texts, scores)}) == len(
        EDGE_CASE_TEXTS
    )
    assert model.score(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 0.3, 0.97),
        (queries.toxicity_scores, "toxic", 0.5, 0.93),
    ],
)
def test_score_queries_meet_holdout_accuracy(
    spark, sample_dir, query, label, threshold, accuracy
):
    scored_df = spark.createDataFrame(query(spark, sample_dir).toArrow())
    assert (
        scored_df.count() == queries.read_table(spark, sample_dir, "documents").count()
    )
    for doc_id, held_out, score, predicted in to_tuples(scored_df):
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert predicted == (score >= threshold)
    labels_df = queries.read_table(spark, sample_dir, "labels")
    assert (
        compute_holdout_accuracy(scored_df, labels_df, "predicted", label) >= accuracy
    )


def test_language_query_meets_holdout_accuracy(spark, sample_dir):
    predictions_df = spark.createDataFrame(
        queries.document_languages(spark, sample_dir).toArrow()
    )
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 4 == 2)
        for row in to_tuples(predictions_df)
    )
    labels_df = queries.read_table(spark, sample_dir, "documents")
    assert (
        compute_holdout_accuracy(predictions_df, labels_df, "lang_pred", "lang") >= 0.97
    )


def test_language_detection_uses_full_text_and_requires_a_letter(spark):
    rows = [
        (n, prose(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate(20 * [*SYLLABLES])
    ]
    rows += [
        (None, prose(1), "aa"),
        (90, None, "dd"),
        (91, "123", "dd"),
        (92, prose(2), None),
    ]
    schema = {"doc_id": "int64", "text": "string", "lang": "string"}
    model = language.train_language_model(table(spark, schema, 2 * rows), steps=200)
    assert model.languages == tuple(SYLLABLES)
    mixed_language_text = (
        f"{prose(1, 3000, SYLLABLES['aa'])} {prose(2, 30_000, SYLLABLES['cc'])}"
    )
    texts, ids = make_edge_case_rows("Schüter", mixed_language_text)
    predictions = to_tuples(model.identify(make_documents_df(spark, texts, ids)))
    assert [row[0] for row in predictions] == ids and [
        row[1] for row in predictions[:2]
    ] == ["bb", "cc"]
    assert [row[1:] for row in predictions[2:6]] == 4 * [("und", 0.0)]
    assert all(
        lang in SYLLABLES and 1 / 3 <= score <= 1 for _, lang, score in predictions[6:]
    )
    assert model.identify(make_documents_df(spark, [])).isEmpty()
    untrained_model = language.train_language_model(table(spark, schema, []))
    assert to_tuples(untrained_model.identify(make_documents_df(spark, ["word"]))) == [
        (0, "und", 0.0)
    ]


def test_byte_cnn_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    windows = rng.integers(256, size=(6, 128), dtype=np.uint8)
    targets = np.arange(6) % 3
    fitted_weights = language._fit(windows, targets, 3, 2, rng)
    weights = {name: value.astype(float) for name, value in fitted_weights.items()}

    def compute_loss(weights):
        pooled = language._convolve(weights, language._extract_patches(windows)).max(
            axis=0
        )
        return -np.log(
            language._classify(weights, pooled)[1][np.arange(6), targets]
        ).mean()

    assert_gradient_matches_loss(
        weights, language._gradient(weights, windows, targets), compute_loss
    )


def test_context_vectors_count_all_bigrams_within_each_document(spark, many_partitions):
    vectors = quality.build_context_vectors(
        make_documents_df(spark, ["one two", "two Three!", "alone", None])
    )
    tripled_vectors = quality.build_context_vectors(
        make_documents_df(spark, 3 * ["one two Three!"]).repartition(3)
    )
    assert vectors.any() and np.array_equal(tripled_vectors, 3 * vectors)


def test_quality_model_separates_prose_from_noisy_and_repetitive_text(spark):
    def make_variants(seed):
        text = prose(seed)
        return [
            text,
            prose(-seed),
            text.upper().replace(" ", "!! "),
            f"{text.split()[0]} " * 60,
        ]

    texts = [text for seed in range(1, 61) for text in make_variants(seed)]
    train_labels = [(n, int(n % 4 < 2)) for n in range(160)] + [
        (0, 1),
        (None, 0),
        (200, None),
        (999, 0),
    ]
    docs_df = make_documents_df(spark, texts)
    model = quality.train_quality_model(
        docs_df, make_labels_df(spark, train_labels), steps=300
    )
    scores = index_by_id(model.score(docs_df))
    assert all((scores[n][0] > 0.5) == (n % 4 < 2) for n in range(160, 240))
    text_with_noisy_suffix = f"{prose(1, 500)} {texts[2] * 300}"
    assert (
        model.score(make_documents_df(spark, [text_with_noisy_suffix])).first().score
        < 0.5
    )
    assert_scores_all_edge_cases(spark, model)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    targets = (rng.random(20_000) < training.sigmoid(logits)).astype(float)
    assert quality.fit_temperature(3 * logits, targets) == pytest.approx(3, rel=0.1)


def test_latent_factors_learn_interactions_that_linear_model_cannot(spark):
    rng = random.Random(1)
    pairs = [
        (rng.choice(["Rats", "vipers"]), rng.choice(["elves", "orcs"]))
        for _ in range(900)
    ]
    labels = [int(pair in [("Rats", "elves"), ("vipers", "orcs")]) for pair in pairs]
    docs_df = make_documents_df(
        spark, [f"“{a}”, {prose(n, 6)} {b}!" for n, (a, b) in enumerate(pairs)]
    )
    labels_df = make_labels_df(
        spark, [*enumerate(labels[:700]), (None, 1), (800, None)]
    )

    def compute_accuracy(model):
        scores = index_by_id(model.score(docs_df))
        return np.mean([(scores[n][0] >= 0.5) == labels[n] for n in range(700, 900)])

    model = toxicity.train_toxicity_model(docs_df, labels_df, steps=150)
    assert compute_accuracy(model) > 0.97
    assert (
        compute_accuracy(
            toxicity.train_toxicity_model(docs_df, labels_df, factors=0, steps=150)
        )
        < 0.8
    )
    assert (
        model.score(make_documents_df(spark, ["rats " + "0 " * 400_000 + "ELVES"]))
        .first()
        .score
        > 0.5
    )
    assert_scores_all_edge_cases(spark, model)


def test_toxicity_requires_insult_and_group_and_generalizes_to_unseen_inflections(
    spark,
):
    def make_text(seed, has_insult, has_group):
        return f"{prose(seed, 20)} {has_insult * f'vermin{seed}'} {prose(-seed, 20)} {has_group * 'orcs'}"

    cases = [(n % 2, n // 2 % 2) for n in range(400)]
    docs_df = make_documents_df(
        spark, [make_text(n + 1, *case) for n, case in enumerate(cases)]
    )
    labels_df = make_labels_df(
        spark,
        [
            (n, has_insult * has_group)
            for n, (has_insult, has_group) in enumerate(cases[:300])
        ],
    )
    scores = index_by_id(
        toxicity.train_toxicity_model(docs_df, labels_df, steps=150).score(docs_df)
    )
    assert all((scores[n][0] >= 0.5) == all(cases[n]) for n in range(300, 400))


def test_toxicity_model_learns_every_insult_in_large_vocabulary(spark):
    insults = [f"{n:03d}" for n in range(1000)]
    texts = 8 * [f"you {insult}" for insult in insults] + 16_000 * ["you"]
    labels_df = make_labels_df(
        spark, [(n, int(text != "you")) for n, text in enumerate(texts)]
    )
    model = toxicity.train_toxicity_model(make_documents_df(spark, texts), labels_df)
    scores = index_by_id(model.score(make_documents_df(spark, texts).coalesce(1)))
    assert all((scores[n][0] >= 0.5) == (text != "you") for n, text in enumerate(texts))


def test_hashed_terms_are_weighted_by_frequency_and_filtered_by_vocabulary():
    [[single_term], repeated_terms, empty_terms] = toxicity.hashed_terms(
        [b"rat", b"Rat, ox RAT rat", b""]
    ).to_pylist()
    assert single_term["value"] == 1 and len(repeated_terms) == 2 and empty_terms == []
    filtered_terms = toxicity.hashed_terms(
        [b"rat ox rat rat", b"ox"], among=np.array([single_term["term"]])
    )
    assert filtered_terms.to_pylist() == [[single_term | {"value": 2}], []]


def test_factorization_machine_gradient_matches_finite_difference():
    rng = np.random.default_rng(0)
    features = np.log2(1 + rng.poisson(1, (8, 6)))
    targets = np.arange(8) % 2
    shapes = {"bias": 1, "linear": 6, "factors": (6, 3)}
    weights = {name: rng.normal(size=shape) for name, shape in shapes.items()}

    def compute_loss(weights):
        logits = toxicity._forward(weights, features)[2]
        return (np.logaddexp(0, logits) - targets * logits).mean()

    assert_gradient_matches_loss(
        weights, toxicity._gradient(weights, features, targets), compute_loss
    )


def test_empty_training_set_gives_neutral_scores(spark):
    empty_inputs = (make_documents_df(spark, []), make_labels_df(spark, []))
    docs_df = make_documents_df(spark, ["a word", None])
    assert to_tuples(quality.train_quality_model(*empty_inputs).score(docs_df)) == [
        (0, 0.5),
        (1, 0.5),
    ]
    assert to_tuples(toxicity.train_toxicity_model(*empty_inputs).score(docs_df)) == [
        (0, 0.0),
        (1, 0.0),
    ]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = make_documents_df(
        spark, [str(n % 50) for n in range(200)], [n % 50 for n in range(200)]
    )
    labels_df = make_labels_df(spark, [(n % 80, n % 2) for n in range(160)])
    sample_df = training.sample_labelled_docs(docs_df, labels_df, 20)
    assert sample_df.count() == 20
    assert_same_rows(
        sample_df,
        training.sample_labelled_docs(
            docs_df.repartition(3), labels_df.coalesce(1), 20
        ),
    )


def test_span_hash_is_independent_of_offset():
    def hash_spans(data, starts):
        return (
            SpanHasher(np.frombuffer(data, np.uint8)).of(np.array(starts), 4).tolist()
        )

    first_hash, other_hash, repeated_hash = hash_spans(b"word drow word", [0, 5, 10])
    assert first_hash == repeated_hash != other_hash and hash_spans(b"a word", [2]) == [
        first_hash
    ]
