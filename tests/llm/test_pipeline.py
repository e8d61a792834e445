"""Tests that each corpus pipeline stage removes only the documents it targets."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coldaisle.llm import stages
from coldaisle.llm.frames import materialize
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, prose, table

COLUMNS = {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
ITEM = prose("item", 30)
LONG = prose("long", 50_000)
CLEAN_DOCS = {number: prose(number) for number in range(10, 30)} | {
    1: LONG,
    None: prose("no id"),
}
# Documents that each filtering stage should remove, in stage order.
REMOVED_DOCS_BY_STAGE = [
    {40: None, 41: "", 42: "12 34"},
    {50: CLEAN_DOCS[10].replace(" ", "\n "), 51: LONG},
    {60: f"{LONG} and more", 61: CLEAN_DOCS[11].upper()},
    {70: f"{prose(70)} {ITEM[:50]}x{ITEM[50:]}"},
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), path / "benchmark.parquet"
    )
    return str(path)


def test_each_stage_removes_expected_rows_and_leaves_others_unchanged(spark, folder):
    rows = [
        (*row, "aa", None)
        for texts in (CLEAN_DOCS, *REMOVED_DOCS_BY_STAGE)
        for row in texts.items()
    ]
    docs_df = table(spark, COLUMNS, [*rows, rows[0]])
    columns, expected_rows = docs_df.columns, to_tuples(docs_df)
    for (name, stage), removed_docs in zip(
        corpus_pipeline.STAGES, REMOVED_DOCS_BY_STAGE
    ):
        docs_df = materialize(stage(spark, docs_df, folder))
        expected_rows = [row for row in expected_rows if row[0] not in removed_docs]
        expected_rows = (
            list(set(expected_rows)) if name == "exact_dedup" else expected_rows
        )
        assert docs_df.columns == columns
        assert_same_rows(docs_df, expected_rows)
    tokens_df = corpus_pipeline.tokenize(spark, docs_df, folder).filter("n_tokens > 0")
    assert_same_rows(tokens_df.select("doc_id"), [(doc_id,) for doc_id in CLEAN_DOCS])


@pytest.mark.parametrize(
    "drop", [stages.drop_exact_duplicates, stages.drop_near_duplicates]
)
def test_dedup_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, drop):
    first, second, third = map(prose, range(3))
    rows = [(None, first), (5, first), (5, first), (5, second), (7, second), (7, third)]
    rows += [(None, "no id"), (None, "no  id"), (8, None), (9, "")]
    ids, texts = zip(*rows)
    deduped_df = drop(make_documents_df(spark, texts, ids)).selectExpr(
        "doc_id", "replace(text, '  ', ' ')"
    )
    assert_same_rows(
        deduped_df, [(5, first), (5, second), (7, third), (None, "no id"), (8, None)]
    )


def test_exact_dedup_shuffles_retained_texts_once(spark, many_partitions, capsys):
    stages.drop_exact_duplicates(
        materialize(make_documents_df(spark, ["a", "a", "b"]))
    ).explain()
    texts_plan, keys_plan = capsys.readouterr().out.split("FileScan")[:2]
    assert texts_plan.count("Exchange") == keys_plan.count("Exchange") == 1


def test_decontaminate_keeps_clean_documents_with_same_id(spark, folder):
    docs_df = make_documents_df(
        spark, [ITEM, "clean", "clean", ITEM, None], [1, 1, 1, None, None]
    )
    clean_df = corpus_pipeline.decontaminate(spark, docs_df, folder)
    assert_same_rows(
        clean_df.select("doc_id", "text"), [(1, "clean"), (1, "clean"), (None, None)]
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    table(spark, COLUMNS, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).isEmpty()
