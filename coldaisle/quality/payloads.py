"""Raw payload checks: validation, deduplication, schema profiling and arrival latency."""

import json
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    isnull,
    posexplode_outer,
    when,
)

from coldaisle.functions.json_text import json_type, split_json
from coldaisle.functions.measures import null_to_zero, all_not_null, value_when
from coldaisle.functions.payload import (
    pushdown_barrier,
    is_valid_json,
    mask_payload_values,
    with_payload_values,
)
from coldaisle.functions.time import (
    SECOND,
    epoch_ms_to_timestamp,
    micros_between,
    utc_date,
)
from coldaisle.operators.frames import union_with_label
from coldaisle.operators.ranking import (
    count_occurrences_where,
    percentile_rank,
    value_counts,
    values_at_ranks,
)
from coldaisle.operators.silver import reading_timestamp, parse_readings
from coldaisle.schemas import EPOCH_TIME_KEY, FRESHNESS_TARGET_SECONDS, Feed
from coldaisle.session import checkpoint, register_pickle_by_value
from coldaisle.sources.tables import save

RawFeeds = Mapping[Feed, DataFrame]


def validate_payloads(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Return every raw row with its first rejection ``reason``, which is null for valid rows.

    ``bad_key`` is the alphabetically first numeric key whose value cannot be parsed.
    """
    parsed_values = {key: col(key) for key in feed.number_keys}
    parsed_values[EPOCH_TIME_KEY] = epoch_ms_to_timestamp(col(EPOCH_TIME_KEY))
    unparseable_keys = [
        when(all_not_null(f"{key}_text") & parsed_values[key].isNull(), key)
        for key in sorted(parsed_values)
    ]
    non_object_reason = when(is_valid_json("raw_payload"), "not_object").otherwise(
        "not_json"
    )
    reason = (
        when(~col("is_object"), non_object_reason)
        .when(all_not_null("bad_key"), "bad_number")
        .when(isnull(feed.id_key), "no_id")
        .when(reading_timestamp(feed).isNull(), "no_time")
    )
    text_keys = [key for key in (feed.id_key, feed.iso_time_key) if key]
    return (
        with_payload_values(raw_df, text_keys, list(parsed_values), feed.key_order)
        .withColumn("bad_key", coalesce(*unparseable_keys))
        .select(
            pushdown_barrier(
                "raw_payload", "loaded_at", reason.alias("reason"), "bad_key"
            )
        )
    )


def quarantine_payloads(raw_feeds: RawFeeds, output_dir: str) -> DataFrame:
    """Validate and write all payloads to a new directory in one pass, and return the rejected ones.

    Rejected payloads go to the ``verdict=quarantined`` partition, and valid ones to
    ``verdict=accepted/feed=<feed>``.
    """
    validated_df = union_with_label(
        "feed",
        {feed.name: validate_payloads(raw_feeds[feed], feed) for feed in raw_feeds},
    )
    verdict = when(all_not_null("reason"), "quarantined").otherwise("accepted")
    stored_df = save(
        validated_df.withColumn("verdict", verdict), output_dir, "verdict", "feed"
    )
    return stored_df.filter(col("verdict") == "quarantined").select(
        *validated_df.columns
    )


def deduplicate_payloads(raw_feeds: RawFeeds, output_dir: str) -> DataFrame:
    """Write each feed to a new directory, deduplicated by payload text, and return the duplicates.

    Each row in the ``feed=<feed>`` partition has the payload's earliest ``loaded_at``, its
    number of ``copies`` and its ``last_loaded_at``.
    """
    deduplicated_df = (
        _union_feeds(raw_feeds)
        .filter(all_not_null("raw_payload"))
        .groupBy("feed", "raw_payload")
        .agg(
            F.min("loaded_at").alias("loaded_at"),
            count("*").alias("copies"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
    )
    first_loaded_at = col("loaded_at").alias("first_loaded_at")
    duplicates_df = save(deduplicated_df, output_dir, "feed").filter(col("copies") > 1)
    return duplicates_df.select(
        "feed", "raw_payload", "copies", first_loaded_at, "last_loaded_at"
    )


def payload_key_profile(raw_feeds: RawFeeds) -> DataFrame:
    """Profile each feed's top-level keys and JSON types, with frequency and first/last load time.

    Payloads are grouped by structure first, so each distinct structure is parsed only once.
    """
    register_pickle_by_value()
    key_types_udf = arrow_udf(
        _extract_key_types, "map<string, string>"
    ).asNondeterministic()
    keys_df = (
        _union_feeds(raw_feeds)
        .groupBy(
            "feed", mask_payload_values("raw_payload").cast("binary").alias("shape")
        )
        .agg(
            count("*").alias("payloads"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .withColumn("entries", key_types_udf("shape"))
        .filter(all_not_null("entries"))
        .select(
            "*", posexplode_outer("entries").alias("place", "payload_key", "json_type")
        )
    )
    # Count each object once for the feed total: at its first key, or its null-key row if empty.
    key_stats_df = checkpoint(
        keys_df.groupBy("feed", "payload_key", "json_type").agg(
            F.sum("payloads").alias("payload_count"),
            F.sum(value_when(null_to_zero("place") == 0, "payloads")).alias("objects"),
            F.min("first_loaded_at").alias("first_loaded_at"),
            F.max("last_loaded_at").alias("last_loaded_at"),
        )
    )
    # One row per feed, so it is safe to broadcast.
    feed_totals_df = key_stats_df.groupBy("feed").agg(
        F.sum("objects").alias("feed_objects")
    )
    return (
        key_stats_df.filter(all_not_null("payload_key"))
        .join(broadcast(feed_totals_df), "feed")
        .select(
            "feed",
            "payload_key",
            "json_type",
            "payload_count",
            (col("payload_count") / col("feed_objects")).alias("share"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def feed_arrival_delays(
    raw_feeds: RawFeeds, target_seconds: int = FRESHNESS_TARGET_SECONDS
) -> DataFrame:
    """Compute on-time and late counts and exact delay percentiles per feed and load date."""
    timestamp_dfs = {
        feed.name: parse_readings(raw_feeds[feed], feed, "timestamp", "loaded_at")
        for feed in raw_feeds
    }
    delays_df = union_with_label("feed", timestamp_dfs).select(
        "feed",
        utc_date("loaded_at").alias("load_date"),
        (micros_between("timestamp", "loaded_at") / SECOND).alias("delay"),
    )
    group_cols = ["feed", "load_date"]
    delay = col("delay")
    delay_counts_df = checkpoint(value_counts(delays_df, group_cols, "delay"))
    summary_df = delay_counts_df.groupBy(*group_cols).agg(
        F.sum("occurrences").alias("row_count"),
        count_occurrences_where(delay.isNull()).alias("untimed"),
        count_occurrences_where(delay < 0).alias("ahead"),
        count_occurrences_where(delay.between(0, target_seconds)).alias("on_time"),
        count_occurrences_where(delay > target_seconds).alias("late"),
    )
    ranks = {
        "median_delay_s": percentile_rank(50),
        "p95_delay_s": percentile_rank(95),
        "max_delay_s": percentile_rank(100),
    }
    percentiles_df = values_at_ranks(
        delay_counts_df.filter(delay >= 0), group_cols, "delay", ranks
    )
    return summary_df.join(percentiles_df.drop("group_size"), group_cols, "left")


def _union_feeds(raw_feeds: RawFeeds) -> DataFrame:
    return union_with_label("feed", {feed.name: df for feed, df in raw_feeds.items()})


def _extract_key_types(payloads: pa.Array) -> pa.Array:
    """Return a map of key to JSON type for each payload, or null if it is not a JSON object."""

    def build_type_map(
        root_type: str | None, members: list[tuple[bytes, bytes]]
    ) -> dict | None:
        if root_type != "object":
            return None
        names = (json.loads(key.decode(errors="replace")) for key, _ in members)
        types = (json_type(value) for _, value in members)
        return {
            name.encode(errors="replace"): value_type
            for name, value_type in zip(names, types)
        }

    type_maps = [build_type_map(*split_json(text)) for text in payloads.to_pylist()]
    return pa.array(type_maps, pa.map_(pa.string(), pa.string()))
