"""Tests for the q-gram filter and banded alignment, checked against brute-force edit distance."""

import random

import pytest

from coldaisle.llm import contamination
from coldaisle.llm.contamination import MatchRule, PassageIndex
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpus import make_documents_df, make_edge_case_rows, prose, table

BENCHMARK_ITEM = prose("item", 40)


def make_benchmark_df(spark, rows):
    return table(spark, {"item_id": "int64", "text": "string"}, rows)


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    row = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_row, row = row, [row[0] + 1]
        for pos, text_char in enumerate(text):
            substitution_cost = prev_row[pos] + (passage_char != text_char)
            row.append(min(substitution_cost, prev_row[pos + 1] + 1, row[-1] + 1))
    return min(row)


def apply_random_edits(text, num_edits, rng):
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        inserted, num_deleted = rng.choice([("x", 0), ("", 1), ("y", 1)])
        text = text[:pos] + inserted + text[pos + num_deleted :]
    return text


def search(passages, texts, rule=MatchRule()):
    index = PassageIndex(list(enumerate(passages)), rule)
    return index.search([text.encode() for text in texts]).to_pylist()


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
@pytest.mark.parametrize("characters_at_once", [150, 1 << 17])
def test_finds_exactly_the_matches_within_max_edit_distance(
    monkeypatch, error_rate, characters_at_once
):
    monkeypatch.setattr(contamination, "CHARACTERS_AT_ONCE", characters_at_once)
    rng = random.Random(2)

    def make_random_text(size):
        return "".join(rng.choices("abcd", k=size))

    passages = [make_random_text(30), make_random_text(47), make_random_text(80)]
    copies = (
        apply_random_edits(rng.choice(passages), rng.randrange(14), rng)
        for _ in range(90)
    )
    texts = [
        make_random_text(rng.randrange(20)) + copy + make_random_text(rng.randrange(3))
        for copy in copies
    ]
    texts += [
        passages[2][8:],
        passages[2][:-8],
        passages[2][:40] + "x" * 8 + passages[2][40:],
    ]
    for text, matches in zip(
        texts, search(passages, texts, MatchRule(error_rate=error_rate))
    ):
        distances = enumerate(
            min_substring_edit_distance(passage, text) for passage in passages
        )
        expected = [
            (n, edits)
            for n, edits in distances
            if edits <= len(passages[n]) * error_rate
        ]
        assert (
            sorted((match["item_id"], match["edits"]) for match in matches) == expected
        )
        assert all(0 <= match["start"] < match["end"] <= len(text) for match in matches)


@pytest.mark.parametrize("block_passages", [5, 1000])
def test_finds_excerpt_at_every_offset(spark, block_passages):
    texts = [
        f"{'0' * 20}{BENCHMARK_ITEM[start : start + 80]}{'0' * 20}"
        for start in range(len(BENCHMARK_ITEM) - 79)
    ]
    matches_df = contamination.find_benchmark_matches(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        block_passages=block_passages,
    )
    covering_matches_df = matches_df.filter("start <= 20 AND end >= 100").select(
        "doc_id", "edits"
    )
    assert_same_rows(covering_matches_df, [(doc_id, 0) for doc_id in range(len(texts))])


@pytest.mark.parametrize("error_rate", [0, 0.1, 0.25])
def test_edited_excerpts_report_distance_to_closest_passage_at_any_offset(
    monkeypatch, error_rate
):
    monkeypatch.setattr(contamination, "CHARACTERS_AT_ONCE", 150)
    rng = random.Random(3)
    items = ["".join(rng.choices("abcd", k=size)) for size in (31, 70)]
    item_offsets = ((item, start) for item in items for start in range(len(item) - 27))
    texts = [
        apply_random_edits(item[start : start + 32], rng.randrange(8), rng)
        for item, start in item_offsets
    ]
    rule = MatchRule(passage_chars=30, error_rate=error_rate)
    for text, matches in zip(texts, search(items, texts, rule)):
        distances = enumerate(
            min(
                min_substring_edit_distance(item[start : start + 30], text)
                for start in range(len(item) - 29)
            )
            for item in items
        )
        expected = [(n, edits) for n, edits in distances if edits <= 30 * error_rate]
        assert (
            sorted((match["item_id"], match["edits"]) for match in matches) == expected
        )


def test_finds_match_with_minimum_shared_qgrams_across_band_boundaries():
    item = "".join(random.Random(4).choices("abcdefghijklm", k=150))
    edited_excerpt = "x".join(
        item[start : min(start + 9, 103)] for start in range(23, 103, 9)
    )
    for offset in range(40):
        [[match]] = search([item], ["0" * offset + edited_excerpt])
        assert match["edits"] == 8


def test_short_items_require_exact_whole_word_match(spark, caplog):
    items = [(1, "Who won?"), (2, "7"), (3, "?!"), (4, None), (5, BENCHMARK_ITEM)]
    texts = [
        "who won",
        "So: WHO, won? Who won!",
        "7 7",
        "who wont",
        "who win",
        "77",
        "who",
        "won",
    ]
    matches_df = contamination.find_benchmark_matches(
        make_documents_df(spark, texts), make_benchmark_df(spark, items)
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "start", "end"),
        [(0, 1, 0, 7), (1, 1, 4, 12), (1, 1, 14, 21), (2, 2, 0, 1), (2, 2, 2, 3)],
    )
    assert "2 benchmark items hold no letter or digit" in caplog.text


def test_item_of_any_length_matches_itself():
    items = [
        "".join(random.Random(size).choices("abcdefgh", k=size))
        for size in range(1, 90)
    ]
    expected = [
        [{"item_id": n, "start": 0, "end": len(item), "edits": 0}]
        for n, item in enumerate(items)
    ]
    assert search(items, items) == expected


def test_matches_do_not_cross_document_boundaries():
    assert search(
        [BENCHMARK_ITEM[:80]], [BENCHMARK_ITEM[:40], BENCHMARK_ITEM[40:80]]
    ) == [[], []]


def test_highly_repetitive_qgrams_are_processed_in_batches():
    [[match]] = search(["a" * 80], ["a" * 40_000])
    assert (match["start"], match["edits"]) == (0, 0) and match["end"] > 39_900


@pytest.mark.parametrize("block_passages", [5, 1000])
def test_locates_matches_ignoring_case_and_punctuation(spark, block_passages):
    reformatted_item = BENCHMARK_ITEM.upper().replace(" ", ",\n ")
    filler = prose(3, 100_000)
    texts, ids = make_edge_case_rows(
        f"É🙂 — {reformatted_item}!",
        f"{filler} {BENCHMARK_ITEM}",
        prose(4),
        "too short to count",
    )
    items = [
        (7, BENCHMARK_ITEM),
        (7, BENCHMARK_ITEM),
        (8, None),
        (9, ""),
        (10, "too short to count"),
        (11, prose(5)),
    ]
    docs_df = make_documents_df(spark, texts, ids)
    matches_df = contamination.find_benchmark_matches(
        docs_df, make_benchmark_df(spark, items), block_passages=block_passages
    )
    assert_same_rows(
        matches_df.select("doc_id", "item_id", "edits", "start", "end"),
        [
            *((doc_id, 7, 0, 5, 5 + len(reformatted_item)) for doc_id in (0, None)),
            (1, 7, 0, len(filler) + 1, len(texts[1])),
            (3, 10, 0, 0, len(texts[3])),
        ],
    )
    report_df = contamination.build_contamination_report(docs_df, matches_df)
    assert_same_rows(
        report_df.drop("matches"),
        [(doc_id, doc_id in (0, 1, 3, None)) for doc_id in ids],
    )


@pytest.mark.parametrize("block_passages", [2, 1000])
def test_two_occurrences_give_two_spans_for_any_block_size(spark, block_passages):
    text = f"{BENCHMARK_ITEM} {prose(6)} {BENCHMARK_ITEM}"
    matches_df = contamination.find_benchmark_matches(
        make_documents_df(spark, [text]),
        make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]),
        block_passages=block_passages,
    )
    expected = [(0, len(BENCHMARK_ITEM)), (len(text) - len(BENCHMARK_ITEM), len(text))]
    assert_same_rows(matches_df.select("start", "end"), expected)


def test_clean_document_sharing_id_with_contaminated_one_is_not_flagged(spark):
    docs_df = make_documents_df(
        spark, [BENCHMARK_ITEM, prose(7), BENCHMARK_ITEM, prose(8)], [1, 1, None, None]
    )
    matches_df = contamination.find_benchmark_matches(
        docs_df, make_benchmark_df(spark, [(1, BENCHMARK_ITEM)])
    )
    report_df = contamination.build_contamination_report(docs_df, matches_df).drop(
        "matches"
    )
    assert_same_rows(report_df, [(1, True), (1, False), (None, True), (None, False)])


def test_matches_benchmark_item_with_null_id(spark):
    matches_df = contamination.find_benchmark_matches(
        make_documents_df(spark, [BENCHMARK_ITEM]),
        make_benchmark_df(spark, [(None, BENCHMARK_ITEM)]),
    )
    assert to_tuples(matches_df.drop("text_hash")) == [
        (0, None, 0, len(BENCHMARK_ITEM), 0)
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], [(1, BENCHMARK_ITEM)]), ([BENCHMARK_ITEM, None], [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, texts, items):
    docs_df = make_documents_df(spark, texts)
    assert contamination.find_benchmark_matches(
        docs_df, make_benchmark_df(spark, items)
    ).isEmpty()
