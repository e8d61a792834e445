"""Tests for exact deduplication with chunk recipes, checked against full-text comparison."""

import hashlib
import re

import duckdb
import pyarrow as pa
import pytest

from coldaisle.llm import queries, recipes
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

LONG_TEXT = prose(1, 20_000)
TEXTS = [
    LONG_TEXT,
    LONG_TEXT.replace(" ", " \n\t"),
    LONG_TEXT + " ",
    LONG_TEXT.upper(),
    "a b",
    "a\xa0b",
    "a\r\nb",
]


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


def brute_force_dedup(texts, ids):
    normalized_texts = list(map(plain, texts))
    for doc_id, text in zip(ids, normalized_texts):
        group_ids = [
            other_id
            for other_id, other_text in zip(ids, normalized_texts)
            if other_text == text
        ]
        canonical_id = min(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        yield doc_id, canonical_id, len(
            group_ids
        ), doc_id == canonical_id, hashlib.sha256(text).hexdigest()


def test_duplicate_groups_match_brute_force(spark, many_partitions):
    texts, ids = make_edge_case_rows(*TEXTS)
    texts = [*texts, "only without an id"]
    ids = [*ids, None]
    groups_df = recipes.find_exact_duplicates(make_documents_df(spark, texts, ids))
    assert_same_rows(groups_df, list(brute_force_dedup(texts, ids)))


def test_colliding_chunk_ids_are_widened_to_avoid_false_duplicates(spark):
    texts = [f"text {number}" for number in range(300)]
    docs_df = make_documents_df(spark, texts)
    assert (
        recipes.build_chunk_recipes(docs_df, id_bytes=1)
        .select("recipe")
        .distinct()
        .count()
        < 300
    )
    groups_df = recipes.find_exact_duplicates(docs_df, id_bytes=1)
    assert_same_rows(groups_df, list(brute_force_dedup(texts, range(300))))


def test_recipes_reconstruct_texts_from_deduplicated_chunk_store(spark):
    texts = [LONG_TEXT, "A new start. " + LONG_TEXT, LONG_TEXT[5000:]]
    docs_df = make_documents_df(spark, texts)
    chunk_store = dict(to_tuples(recipes.build_chunk_store(docs_df)))
    for doc_id, recipe, _ in to_tuples(recipes.build_chunk_recipes(docs_df)):
        assert b"".join(map(chunk_store.get, recipe)) == plain(texts[doc_id])
    assert sum(map(len, chunk_store.values())) < 1.1 * len(LONG_TEXT)


@pytest.mark.parametrize(
    "text", [LONG_TEXT.encode(), b"a" * 50_000, b"short", b""], ids=len
)
def test_chunks_are_bounded_and_independent_of_adjacent_texts(text):
    [chunks] = recipes.split_chunks([text])
    assert recipes.split_chunks([b"before", text, b"after"])[1] == chunks
    assert b"".join(chunks) == text
    valid_sizes = range(recipes.MIN_CHUNK_BYTES, recipes.MAX_CHUNK_BYTES + 1)
    assert all(len(chunk) in valid_sizes for chunk in chunks[:-1])


def test_empty_input_returns_no_rows(spark):
    assert recipes.find_exact_duplicates(make_documents_df(spark, [])).isEmpty()


def test_exact_duplicate_groups_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(queries.EXACT_DUPLICATE_GROUPS_SQL))
    assert_same_rows(queries.exact_duplicate_groups(spark, sample_dir), expected)
