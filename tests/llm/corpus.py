"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow as pa

from tests.compare import to_tuples

# Null, empty, whitespace-only, non-alphabetic, multi-byte and very long texts.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "42 !?",
    "One",
    "two  Words",
    "\x00 nul \x1c\x85\xa0\u2003 spaces",
    "İstanbul Straße ÉTÉ 漢字 🙂 e\u0301",
    "a" * 30_000,
    "one long line of the same words " * 20_000,
]
# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMN_NAMES = (
    "fingerprint recipe chunk score label found key block words terms item_id kept count "
    "content host path rule verdict payload first_id family paragraph ids"
).split()


def prose(
    seed,
    words=60,
    syllables=("ka", "lo", "mi", "ter", "on", "su", "ra", "bel", "ni", "do"),
):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words)
    )


def table(spark, schema, rows):
    """Build a multi-partition DataFrame, adding a dummy column for each conflicting name."""
    column_values = list(zip(*rows)) or [[]] * len(schema)
    data_columns = {
        name: pa.array(values, dtype)
        for (name, dtype), values in zip(schema.items(), column_values)
    }
    dummy_columns = {
        name: pa.array(["junk"] * len(rows), "string")
        for name in CONFLICTING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(data_columns | dummy_columns | data_columns))


def make_documents_df(spark, texts, ids=None):
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return table(spark, {"doc_id": "int64", "text": "string"}, rows)


def make_labels_df(spark, rows):
    return table(spark, {"doc_id": "int64", "label": "int32"}, rows)


def make_edge_case_rows(*texts):
    """Return (texts, ids) for the given texts plus edge cases, a duplicate row and a null ID."""
    texts = [*texts, *EDGE_CASE_TEXTS]
    return [*texts, texts[0], texts[0]], [*range(len(texts)), 0, None]


def index_by_id(rows):
    return {row[0]: row[1:] for row in to_tuples(rows)}
