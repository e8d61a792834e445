"""Parse payload batches (JSON arrays) and flatten them into one raw row per reading."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    posexplode,
    sha2,
    size,
    struct,
    unhex,
    when,
)

from coldaisle.functions.json_text import split_json
from coldaisle.functions.measures import value_when
from coldaisle.operators.frames import join_skewed
from coldaisle.schemas import FEEDS, Feed
from coldaisle.session import register_pickle_by_value

LOADED = "loaded"

_PARSED_ARRAY_TYPE = pa.struct(
    {"json_type": pa.string(), "elements": pa.list_(pa.binary())}
)


def parse_batches(batches_df: DataFrame) -> DataFrame:
    """Parse each batch, adding its verbatim JSON ``elements`` and its ``outcome``.

    The outcome is the first match among ``unknown_feed``, ``not_json``, ``not_array``, ``empty``
    and ``loaded``. Valid JSON is never rejected because of its size, nesting depth or length.
    """
    register_pickle_by_value()
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in downstream filters.
    split_udf = arrow_udf(
        _split_json_arrays, "json_type string, elements array<binary>"
    ).asNondeterministic()
    outcome = (
        when(col("split.json_type").isNull(), "not_json")
        .when(col("split.json_type") != "array", "not_array")
        .when(size("split.elements") == 0, "empty")
        .otherwise(LOADED)
    )
    is_known_feed = col("feed").isin([feed.name for feed in FEEDS])
    return batches_df.withColumn(
        "split", split_udf(col("payloads").cast("binary"))
    ).select(
        *batches_df.columns,
        col("split.elements").cast("array<string>").alias("elements"),
        when(is_known_feed, outcome).otherwise("unknown_feed").alias("outcome"),
    )


def explode_elements(parsed_df: DataFrame) -> DataFrame:
    """Explode parsed batches to one row per element, with ``element_index`` and ``raw_payload``."""
    elements = posexplode("elements").alias("element_index", "raw_payload")
    return parsed_df.select("*", elements).drop("payloads", "elements", "outcome")


def flatten_payloads(batches_df: DataFrame) -> DataFrame:
    """Return one row per element of ``payloads``, regardless of feed.

    Elements are neither validated nor deduplicated. A value that is not a valid JSON array
    in its entirety produces no rows; :func:`parse_batches` reports the reason.
    """
    return explode_elements(parse_batches(batches_df))


def payloads_by_feed(batches_df: DataFrame) -> dict[Feed, DataFrame]:
    """Return the flattened payloads for each known feed, dropping batches for unknown feeds."""
    return {
        feed: flatten_payloads(batches_df.filter(col("feed") == feed.name))
        for feed in FEEDS
    }


def deliveries(parsed_df: DataFrame) -> DataFrame:
    """Summarize what each parsed batch adds to bronze, with a content hash for loaded batches."""
    is_loaded = col("outcome") == LOADED
    elements = when(is_loaded, col("elements")).otherwise(array())
    non_objects = F.filter(elements, lambda element: ~element.startswith("{"))
    return parsed_df.select(
        "batch_id",
        "feed",
        "loaded_at",
        "outcome",
        size(elements).cast("bigint").alias("elements"),
        size(non_objects).cast("bigint").alias("non_objects"),
        value_when(is_loaded, unhex(sha2("payloads", 256))).alias("digest"),
    )


def with_redeliveries(deliveries_df: DataFrame) -> DataFrame:
    """Flag duplicate batches by replacing ``digest`` with ``redelivery_of``.

    This is the ID of the earliest batch with the same feed and digest, or null for the original.
    """
    join_keys = ["feed", "digest"]
    first_batch_id = F.min(struct("loaded_at", "batch_id"))["batch_id"].alias(
        "first_id"
    )
    redelivery_of = value_when(col("first_id") != col("batch_id"), "first_id")
    return (
        join_skewed(
            deliveries_df,
            deliveries_df.groupBy(*join_keys).agg(first_batch_id),
            join_keys,
            "left",
        )
        .withColumn("redelivery_of", redelivery_of)
        .drop("digest", "first_id")
    )


def _split_json_arrays(texts: pa.Array) -> pa.Array:
    parsed = (split_json(text.as_py()) for text in texts)
    rows = [
        (json_type, [value for _, value in members if json_type == "array"])
        for json_type, members in parsed
    ]
    return pa.array(rows, _PARSED_ARRAY_TYPE)
