"""Approximate aggregations using mergeable sketches whose size is bounded regardless of input size."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
    xxhash64,
)

from coldaisle.functions.measures import all_not_null
from coldaisle.functions.time import utc_date
from coldaisle.operators.frames import union_with_label
from coldaisle.operators.hierarchy import datacenter_racks, facility_racks
from coldaisle.schemas import HUMIDITY, TEMPERATURE

PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# A KLL sketch is exact up to this many values, with a rank error of about 0.2% beyond that.
QUANTILE_SKETCH_SIZE = 2000
# 2**14 HyperLogLog buckets give a standard error of about 0.8% in 16 kB.
DISTINCT_COUNT_BITS = 14
# With this many counters, the error in a rack's message count is under 0.04% of the feed total.
MAX_TRACKED_RACKS = 10_000
# Partial sketches are first merged into this many buckets so that no single task merges them all.
MERGE_BUCKETS = 64


def estimate_climate_percentiles(readings: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 temperature and humidity per facility and UTC date.

    Readings are pre-aggregated into sketches per rack and day, so only sketches are shuffled
    and joined.
    """
    rack_day_sketches = (
        readings.filter(
            col("type").isin(TEMPERATURE, HUMIDITY) & all_not_null("timestamp", "value")
        )
        .groupBy("rack_id", utc_date("timestamp").alias("reading_date"), "type")
        .agg(
            count("*").alias("readings"),
            kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    group_keys = ["facility_id", "reading_date", "type"]
    merged_sketch = kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE)
    estimates = kll_sketch_get_quantile_double(
        merged_sketch, lit(list(PERCENTILES.values()))
    )
    percentile_cols = [
        get("estimates", index).alias(name) for index, name in enumerate(PERCENTILES)
    ]
    return (
        rack_day_sketches.join(facility_racks(dim_rack), "rack_id")
        .groupBy(*group_keys)
        .agg(F.sum("readings").alias("readings"), estimates.alias("estimates"))
        .select(*group_keys, "readings", *percentile_cols)
    )


def build_daily_sensor_sketches(
    readings: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame
) -> DataFrame:
    """Count readings and build a HyperLogLog sketch of sensor IDs per datacenter and UTC date."""
    return (
        readings.filter(all_not_null("sensor_id", "timestamp"))
        .groupBy("rack_id", "sensor_id", utc_date("timestamp").alias("reading_date"))
        .agg(count("*").alias("readings"))
        .join(datacenter_racks(dim_rack, dim_facility), "rack_id")
        .groupBy("datacenter_id", "reading_date")
        .agg(
            F.sum("readings").alias("readings"),
            hll_sketch_agg(xxhash64("sensor_id"), DISTINCT_COUNT_BITS).alias("sketch"),
        )
    )


def estimate_distinct_sensors(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensors per datacenter and date, plus an all-dates row with a null date."""
    overall_sketches = daily_sketches.groupBy("datacenter_id").agg(
        F.sum("readings").alias("readings"), hll_union_agg("sketch").alias("sketch")
    )
    return daily_sketches.unionByName(
        overall_sketches, allowMissingColumns=True
    ).select(
        "datacenter_id",
        "reading_date",
        "readings",
        hll_sketch_estimate("sketch").alias("approx_sensors"),
    )


def find_heavy_hitter_racks(
    readings_by_feed: Mapping[str, DataFrame], min_share: float = 0.005
) -> DataFrame:
    """Find racks that send at least ``min_share`` of a feed's readings, using frequent-item sketches.

    Estimates never fall below the true count, so there are no false negatives.
    """
    top_k = ceil(2 / min_share)
    partial_sketches = (
        union_with_label("feed", readings_by_feed)
        .filter(all_not_null("rack_id"))
        .withColumn("lane", spark_partition_id() % MERGE_BUCKETS)
        .groupBy("feed", "lane")
        .agg(
            count("*").alias("readings"),
            expr(f"approx_top_k_accumulate(rack_id, {MAX_TRACKED_RACKS})").alias(
                "sketch"
            ),
        )
    )
    feed_sketches = partial_sketches.groupBy("feed").agg(
        F.sum("readings").alias("feed_readings"),
        expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_RACKS})").alias("sketch"),
    )
    top_racks = inline(expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return feed_sketches.select(
        "feed", top_racks.alias("rack_id", "approx_readings"), "feed_readings"
    ).filter(col("approx_readings") / col("feed_readings") >= min_share)
