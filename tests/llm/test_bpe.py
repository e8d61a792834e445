"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import struct

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from coldaisle.llm import bpe, queries
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose

TEXTS = [
    "It's 2025, we'll see:  two\n\n lines  ",
    "<|endoftext|>",
    "Ⅷ ½ ٣ a\u200db \x1f x",
]


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.mark.parametrize("block_bytes", [600, 1 << 24])
def test_encode_matches_tiktoken_and_round_trips(
    spark, many_partitions, vocabulary, expected_ids, block_bytes
):
    texts, ids = make_edge_case_rows(*TEXTS, " " * 99, *map(prose, range(20)))
    encoded_df = bpe.encode(
        make_documents_df(spark, texts, ids), vocabulary, block_bytes
    )
    assert_same_rows(
        encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)),
        [
            (doc_id, expected_ids(text), (text or "").encode())
            for doc_id, text in zip(ids, texts)
        ],
    )


@settings(deadline=None, database=None)
@given(word=st.text("aabeeinsté漢", min_size=1, max_size=80))
def test_encode_word_matches_tiktoken(vocabulary, expected_ids, word):
    assert bpe.encode_word(word.encode(), vocabulary.ranks) == expected_ids(word)


def test_encode_shuffles_only_words_and_leaves_no_catalog_tables(
    spark, vocabulary, capsys
):
    bpe.encode(make_documents_df(spark, TEXTS), vocabulary).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "Bucketed: true" in plan
    assert not spark.catalog.listTables(pattern="coldaisle_blocks*")


def test_null_and_unknown_ids_decode_to_null(spark, vocabulary):
    token_ids_df = spark.sql(
        "VALUES (array(64, 65)), (array()), (NULL), (array(64, -1)), (array(NULL))"
    )
    decoded = [
        row[0] for row in to_tuples(token_ids_df.select(bpe.decode("col1", vocabulary)))
    ]
    assert decoded == [b"ab", b"", None, None, None]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_corpus_without_words_has_no_tokens(spark, vocabulary, texts):
    encoded_df = bpe.encode(make_documents_df(spark, texts), vocabulary)
    encoded_df = queries.with_token_digests(encoded_df, vocabulary)
    empty_digest = hashlib.sha256().hexdigest()
    assert_same_rows(
        encoded_df,
        [(doc_id, [], 0, empty_digest, empty_digest) for doc_id in range(len(texts))],
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})


def test_token_digests_query_hashes_ids_and_decoded_text(
    spark, sample_dir, expected_ids
):
    def build_expected_row(doc_id, text):
        token_ids = expected_ids(text)
        payloads = struct.pack(f"<{len(token_ids)}I", *token_ids), (text or "").encode()
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    docs = to_tuples(
        queries.read_table(spark, sample_dir, "documents").select("doc_id", "text")
    )
    assert_same_rows(
        queries.token_digests(spark, sample_dir),
        [build_expected_row(*row) for row in docs],
    )
