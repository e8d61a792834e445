"""Paragraph-level licence detection using only built-in Spark functions.

A multinomial logistic regression over word unigrams and bigrams assigns each paragraph a
licence family, or ``unknown``. It is trained on augmented copies of the standard notices, with
corpus paragraphs as negatives, and is calibrated on a holdout set. A prediction is confirmed
if the paragraph contains most of the terms in one of that family's notices.

The fitted model is embedded as literals, so inference is a projection with no shuffle or UDF.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    array_remove,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exists,
    exp,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from coldaisle.llm.frames import DOCUMENT_KEY, nested_literal, materialize, text_hash
from coldaisle.llm.license_notices import NOTICE_PREFIXES, HARD_NEGATIVES, NOTICES
from coldaisle.operators.frames import join_null_safe

UNKNOWN = "unknown"
# Split on newlines after a sentence or before a blank line, so wrapped lines stay together.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"
AUGMENTATIONS_PER_SENTENCE = 24
WORD_DROPOUT_RATE = 0.1
CALIBRATION_FRACTION = 0.25
TEMPERATURES = (0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0)
UNKNOWN_BIAS_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


@dataclass(frozen=True)
class LicenseModel:
    """Licence classifier with weights by term and family, and notice templates as term sets.

    The first family is ``unknown``. Terms are sorted by descending corpus frequency.
    """

    families: list[str]
    terms: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: list[list[list[str]]]

    def classify(self, docs: DataFrame, min_similarity: float = 0.7) -> DataFrame:
        """Predict the licence family of each non-blank paragraph.

        Returns ``doc_id``, the zero-based ``paragraph`` index, its ``text``, the predicted
        ``family`` and its ``probability``, ``similarity`` (the highest fraction of terms matched
        in any of that family's notices) and ``confirmed`` (``similarity >= min_similarity``).

        Null and empty texts produce no rows. Texts and paragraphs are never truncated. Ties
        resolve to the earlier family, so ``unknown`` takes precedence. Duplicate rows and null
        ids are preserved. Columns other than ``doc_id`` and ``text`` are ignored.
        """
        max_logit = array_max("logits")
        sum_exp = aggregate(
            "logits", lit(0.0), lambda acc, logit: acc + exp(logit - max_logit)
        )
        notices = get(
            nested_literal(self.templates, "array<array<array<string>>>"), "best"
        )
        similarities = transform(
            notices,
            lambda notice: size(array_intersect(notice, "terms")) / size(notice),
        )
        return (
            self.with_logits(split_paragraphs(docs))
            .withColumn("best", (array_position("logits", max_logit) - 1).cast("int"))
            .select(
                "doc_id",
                "paragraph",
                "text",
                get(nested_literal(self.families, "array<string>"), "best").alias(
                    "family"
                ),
                (1 / sum_exp).alias("probability"),
                coalesce(array_max(similarities), lit(0.0)).alias("similarity"),
            )
            .withColumn("confirmed", col("similarity") >= min_similarity)
        )

    def with_logits(self, df: DataFrame) -> DataFrame:
        """Add the vocabulary ``terms`` found in ``text`` and the per-family ``logits``."""
        weights = nested_literal(
            dict(zip(self.terms, self.weights)), "map<string, array<double>>"
        )
        logits = aggregate(
            "terms",
            nested_literal(self.intercepts, "array<double>"),
            lambda acc, term: zip_with(
                acc, weights[term], lambda logit, weight: logit + weight
            ),
        )
        return _with_column_once(_with_terms(df, self.terms), "logits", logits)


def scan_licenses(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the confirmed licence ``families`` and their ``statements`` for each input row.

    Both arrays are sorted, and are empty if the text is null, empty or has no known licence.
    Each row is classified by its own text, even if its id is null or duplicated. Empty input
    produces empty output.
    """
    keyed = docs.select(struct("doc_id", text_hash()).alias("doc_id"), "text")
    statement = struct("paragraph", "family", "probability", "similarity")
    matches = (
        model.classify(keyed)
        .filter("confirmed")
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("family")).alias("families"),
            sort_array(collect_set(statement)).alias("statements"),
        )
        .select("doc_id.*", "families", "statements")
    )
    array_cols = (
        coalesce(name, array()).alias(name) for name in ("families", "statements")
    )
    joined = join_null_safe(keyed.select("doc_id.*"), matches, DOCUMENT_KEY, "left")
    return joined.select("doc_id", *array_cols)


def train_license_model(
    docs: DataFrame,
    notices: Mapping[str, Sequence[str]] = NOTICES,
    max_examples: int = 2000,
) -> LicenseModel:
    """Train on augmented ``notices``, using one paragraph from each of up to ``max_examples``
    documents as negatives. Paragraphs matching at least half of a notice's terms are excluded.
    """
    spark = docs.sparkSession
    families = [UNKNOWN, *notices]
    sentences = _create_labelled_sentences(spark, [HARD_NEGATIVES, *notices.values()])
    notice_rows = _with_terms(sentences).filter(col("label") > 0).collect()
    templates = [
        [r.terms for r in notice_rows if r.label == label]
        for label in range(len(families))
    ]
    vocabulary = sorted({term for row in notice_rows for term in row.terms})

    sampled_negatives = _sample_negative_paragraphs(
        docs, [row.terms for row in notice_rows], max_examples
    )
    examples = materialize(
        _augment_sentences(sentences)
        .unionByName(sampled_negatives)
        .withColumn(
            "held_out", _deterministic_rand("text", "copy") < CALIBRATION_FRACTION
        )
        .repartition(1)
        .sortWithinPartitions("label", "text", "copy")
    )
    negatives = _with_terms(examples.filter(col("label") == 0), vocabulary)
    term_counts = dict(
        negatives.select(explode("terms").alias("term"))
        .groupBy("term")
        .count()
        .collect()
    )
    terms = sorted(vocabulary, key=lambda term: -term_counts.get(term, 0))

    vectorizer = CountVectorizerModel.from_vocabulary(terms, "terms", "features")
    train_df = vectorizer.transform(
        _with_terms(examples.filter(~col("held_out")), terms)
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, tol=1e-4
    ).fit(train_df)
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    model = LicenseModel(
        families, terms, weights, lr_model.interceptVector.tolist(), templates
    )
    return _calibrate(model, examples.filter("held_out"))


def split_paragraphs(docs: DataFrame) -> DataFrame:
    paragraphs = posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "text")
    return docs.select("doc_id", paragraphs).filter(col("text").rlike(r"\S"))


def _with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that Spark does not re-evaluate it in downstream filters."""
    return df.withColumn(name, explode(array(expr)))


def _deterministic_rand(*seeds: Column | str) -> Column:
    """Return a deterministic pseudo-random value in [0, 1) by hashing ``seeds``."""
    return pmod(xxhash64(*seeds), 10_000) / 10_000


def _with_terms(df: DataFrame, vocabulary: Sequence[str] | None = None) -> DataFrame:
    """Add the distinct unigrams and bigrams of ``text``, restricted to ``vocabulary`` if given.

    A word is a run of the letters a to z, excluding a version suffix such as the one in ``GPLv3``.
    """
    normalised = F.replace(lower("text"), lit("licenc"), lit("licens"))
    words = array_remove(split(normalised, r"[^a-z]+|v(?=[0-9])"), "")
    bigrams = transform(
        "words", lambda word, i: concat(get("words", i - 1), lit(" "), word)
    )
    terms = F.filter(
        concat("words", bigrams),
        lambda term: term.isNotNull() if vocabulary is None else term.isin(vocabulary),
    )
    return _with_column_once(
        _with_column_once(df, "words", words), "terms", array_distinct(terms)
    ).drop("words")


def _create_labelled_sentences(
    spark: SparkSession, sentences_by_label: Sequence[Sequence[str]]
) -> DataFrame:
    groups = posexplode(
        nested_literal(sentences_by_label, "array<array<string>>")
    ).alias("label", "texts")
    single_row_df = spark.range(0, 1, numPartitions=1)
    return single_row_df.select(groups).select("label", explode("texts").alias("text"))


def _augment_sentences(sentences: DataFrame) -> DataFrame:
    """Generate copies of each sentence with varying prefixes and word dropout."""
    copies = sentences.withColumn(
        "copy", explode(lit(list(range(AUGMENTATIONS_PER_SENTENCE))))
    )
    prefix = get(lit(list(NOTICE_PREFIXES)), col("copy") % len(NOTICE_PREFIXES))
    retained_words = F.filter(
        split("text", "[ -]"),
        lambda _, i: _deterministic_rand("text", "copy", i) >= WORD_DROPOUT_RATE,
    )
    return copies.withColumn("text", concat_ws(" ", prefix, retained_words))


def _sample_negative_paragraphs(
    docs: DataFrame, notice_terms: list[list[str]], limit: int
) -> DataFrame:
    sampled_ids = (
        docs.select("doc_id").distinct().orderBy(xxhash64("doc_id")).limit(limit)
    )
    sampled_text = F.min(struct(xxhash64("doc_id", "paragraph"), "text"))["text"]
    sample = (
        split_paragraphs(
            docs.select("doc_id", "text").join(
                broadcast(materialize(sampled_ids)), "doc_id"
            )
        )
        .groupBy("doc_id")
        .agg(sampled_text.alias("text"))
    )
    matches_notice = exists(
        nested_literal(notice_terms, "array<array<string>>"),
        lambda notice: 2 * size(array_intersect(notice, "terms")) >= size(notice),
    )
    return (
        _with_terms(sample)
        .filter(~matches_notice)
        .select(lit(0).alias("label"), "text", lit(0).alias("copy"))
    )


def _calibrate(model: LicenseModel, examples: DataFrame) -> LicenseModel:
    """Grid-search and apply the temperature and ``unknown`` bias offset with the lowest log loss."""

    def adjust_logit(logit: Column, family_index: Column) -> Column:
        return logit / col("temperature") + when(
            family_index == 0, col("shift")
        ).otherwise(0)

    label_logit = get("adjusted", "label")
    loss = log(
        aggregate(
            "adjusted", lit(0.0), lambda acc, logit: acc + exp(logit - label_logit)
        )
    )
    temperature, bias_offset, _ = (
        model.with_logits(examples)
        .withColumn("temperature", explode(lit(list(TEMPERATURES))))
        .withColumn("shift", explode(lit(list(UNKNOWN_BIAS_OFFSETS))))
        .withColumn("adjusted", transform("logits", adjust_logit))
        .groupBy("temperature", "shift")
        .agg(avg(loss).alias("loss"))
        .orderBy("loss", "temperature", "shift")
        .first()
    )
    intercepts = [value / temperature for value in model.intercepts]
    return replace(
        model,
        weights=[[value / temperature for value in row] for row in model.weights],
        intercepts=[intercepts[0] + bias_offset, *intercepts[1:]],
    )
