"""Filter, deduplicate and tokenize raw documents into training tokens.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT_FOLDER OUTPUT

Each stage consumes the previous stage's output. Results are materialized as Parquet, so losing
an executor recomputes at most part of one stage.

Every stage treats null text as empty, processes long text without truncation, and returns no
rows for empty input. Filters return rows unchanged and preserve all columns, regardless of name.
Deduplication keeps exactly one row per group: the one with the lowest ID, with null IDs sorted
last. The other stages treat identical rows identically.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from coldaisle.llm import bpe, queries, stages
from coldaisle.llm.frames import materialize
from coldaisle.session import build_session
from coldaisle.sources.inputs import repartition_for_parallelism


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is identified by a model trained on their ``lang`` labels."""
    docs = repartition_for_parallelism(docs)
    return stages.keep_identified_languages(docs, queries.language_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the lowest ID."""
    return stages.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents with similar SimHash fingerprints, keeping the lowest ID."""
    return stages.drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the benchmark in ``sf_dir``."""
    return stages.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of IDs and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    return queries.with_token_digests(bpe.encode(docs, vocabulary), vocabulary)


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and tokenize documents."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the tokens")
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs).write.parquet(arguments.output)
