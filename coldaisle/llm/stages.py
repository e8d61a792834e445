"""Pipeline stages that apply the corpus operators as document filters.

Retained rows are returned unchanged with all of their columns, regardless of column names.
Rows are keyed by id and text hash, so different texts with a null or duplicate id are filtered
separately. Null texts are treated as empty, texts are never truncated, and empty input produces
empty output.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from coldaisle.llm.contamination import MatchRule, find_benchmark_matches
from coldaisle.llm.frames import materialize, text_hash
from coldaisle.llm.language import UNDETERMINED, LanguageModel
from coldaisle.llm.recipes import find_exact_duplicates
from coldaisle.llm.simhash import find_near_duplicates


def keep_identified_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Drop texts that contain no letters or whose top language score is below ``min_score``.

    The default threshold keeps texts that are split evenly between two languages.
    """
    prediction_col = _temp_column_name()
    language = col(prediction_col)["lang_pred"]
    score = col(prediction_col)["score"]
    scored = docs.withColumn(prediction_col, model.prediction())
    return scored.filter((language != UNDETERMINED) & (score >= min_score)).drop(
        prediction_col
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by whitespace-normalised text, keeping the row with the lowest id."""
    return _deduplicate_by_key(
        docs, find_exact_duplicates(_with_row_key(docs)).filter("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep only the row with the lowest id in each SimHash near-duplicate group."""
    groups = find_near_duplicates(_with_row_key(docs), shingle_words, radius)
    return _deduplicate_by_key(
        docs, groups.filter(col("doc_id") == col("component_id"))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop rows that contain a benchmark passage. Uncontaminated duplicates are preserved."""
    key_col = _temp_column_name()
    matches = find_benchmark_matches(_with_row_key(docs), benchmark, rule)
    contaminated_keys = materialize(
        matches.select(col("doc_id").alias(key_col)).distinct()
    )
    return docs.join(contaminated_keys, _row_key() == col(key_col), "left_anti")


def _row_key() -> Column:
    """Return a composite key that sorts by id (nulls last) and distinguishes texts sharing an id."""
    doc_id = col("doc_id")
    return struct(doc_id.isNull().alias("unnamed"), doc_id.alias("id"), text_hash())


def _with_row_key(docs: DataFrame) -> DataFrame:
    return docs.select(_row_key().alias("doc_id"), "text")


def _deduplicate_by_key(docs: DataFrame, retained: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in ``retained``.

    The key is cast to a string so that the deduplication and the semi join share one shuffle
    of the texts. With a struct key, Spark would add a cast for the join and shuffle again.
    """
    key_col = _temp_column_name()
    retained_keys = materialize(
        retained.select(col("doc_id").cast("string").alias(key_col)).distinct()
    )
    deduplicated = docs.withColumn(key_col, _row_key().cast("string")).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(retained_keys, key_col, "left_semi").drop(key_col)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
