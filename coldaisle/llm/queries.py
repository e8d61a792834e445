"""Job entry points that run the corpus operators on a directory of ``<table>.parquet`` inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from coldaisle.llm import bpe, contamination, licenses, recipes, simhash, warc
from coldaisle.llm.language import LanguageModel, train_language_model
from coldaisle.llm.quality import train_quality_model
from coldaisle.llm.toxicity import train_toxicity_model
from coldaisle.session import new_run_folder
from coldaisle.sources.inputs import repartition_for_parallelism

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

# DuckDB SQL equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = min(doc_id) OVER same_text AS kept,
       sha256(plain) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS plain
      FROM documents)
WINDOW same_text AS (PARTITION BY plain)
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and index each page's payload."""
    archive_dir = new_run_folder(spark)
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.resolve_revisits(warc.read_archives(spark, archive_dir)).drop(
        "archive", "offset"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=3, radius=3
    )


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence families detected in each document and the matching paragraphs."""
    docs = read_table(spark, data_dir, "documents")
    return licenses.scan_licenses(docs, licenses.train_license_model(docs))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the id to keep."""
    return recipes.find_exact_duplicates(_read_documents(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps with the benchmark."""
    benchmark = read_table(spark, data_dir, "benchmark")
    matches = contamination.find_benchmark_matches(
        _read_documents(spark, data_dir), benchmark
    )
    return contamination.build_contamination_report(
        read_table(spark, data_dir, "documents"), matches
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    return _with_prediction(model.score(docs), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels from training."""
    docs = _read_documents(spark, data_dir)
    model = train_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(model.score(docs), TOXICITY_THRESHOLD)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents from training."""
    docs = _read_documents(spark, data_dir)
    predictions = language_model(docs).identify(docs)
    return predictions.select("doc_id", _is_language_holdout(), "lang_pred", "score")


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.encode(_read_documents(spark, data_dir), vocabulary)
    return with_token_digests(encoded, vocabulary).drop("ids")


def language_model(docs: DataFrame) -> LanguageModel:
    """Train a language identifier on the ``lang`` column, excluding the 25% holdout set."""
    return train_language_model(docs.filter(~_is_language_holdout()))


def with_token_digests(encoded: DataFrame, vocabulary: bpe.Vocabulary) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` (over the ids as little-endian 32-bit integers) and
    ``decoded_sha256``, so that a copy of the tokens can be verified against its source text.
    """
    packed_ids = {
        rank: rank.to_bytes(4, "little") for rank in vocabulary.ranks.values()
    }
    return encoded.withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(bpe.decode_token_ids("ids", packed_ids), 256),
            "decoded_sha256": sha2(bpe.decode("ids", vocabulary), 256),
        }
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(read_table(spark, data_dir, "documents"))


def _in_fold(num_folds: int, fold: int) -> Column:
    assigned_fold = crc32(col("doc_id").cast("string")) % num_folds
    return assigned_fold.eqNullSafe(fold).alias("held_out")


def _is_label_holdout() -> Column:
    return _in_fold(5, 0)


def _is_language_holdout() -> Column:
    return _in_fold(4, 2)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~_is_label_holdout())
    return labels.select("doc_id", col(label_col).alias("label"))


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", _is_label_holdout(), "score", predicted.alias("predicted")
    )
