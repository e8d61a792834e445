"""Silver transformations that parse raw JSON payloads into typed rows, for batch and streaming.

Malformed payloads never fail a job: unparseable values become null. Rows are not deduplicated.
Each function returns its table's columns unless others are specified. Parsing dominates the
cost of a job, so callers should request only the columns they need.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from coldaisle.functions.payload import pushdown_barrier, with_payload_values
from coldaisle.functions.time import epoch_ms_to_timestamp, parse_iso_timestamp
from coldaisle.schemas import (
    EPOCH_TIME_KEY,
    FACILITY,
    NORMAL,
    POWER,
    SENSOR,
    Feed,
    Profile,
    column_names,
    silver_schema,
)


def parse_readings(raw: DataFrame, feed: Feed, *columns: str) -> DataFrame:
    """Parse each raw row into the given columns: payload keys, ``timestamp`` or raw columns."""
    text_keys = [key for key in feed.text_keys if key in columns]
    number_keys = [key for key in feed.number_keys if key in columns]
    if "timestamp" in columns:
        number_keys.append(EPOCH_TIME_KEY)
        text_keys.extend([feed.iso_time_key] if feed.iso_time_key else [])
    parsed_df = with_payload_values(raw, text_keys, number_keys, feed.key_order)
    timestamp = reading_timestamp(feed).alias("timestamp")
    return parsed_df.select(
        pushdown_barrier(
            *(timestamp if name == "timestamp" else name for name in columns)
        )
    )


def reading_timestamp(feed: Feed) -> Column:
    """Return a reading's event time from epoch milliseconds, falling back to its ISO string."""
    epoch_timestamp = epoch_ms_to_timestamp(col(EPOCH_TIME_KEY))
    if feed.iso_time_key is None:
        return epoch_timestamp
    return coalesce(epoch_timestamp, parse_iso_timestamp(col(feed.iso_time_key)))


def sensor_readings_normal(raw: DataFrame, *columns: str) -> DataFrame:
    """Parse temperature and humidity readings, keeping only those with a normal status."""
    columns = columns or column_names(silver_schema(SENSOR, Profile.INITIAL))
    readings = parse_readings(raw, SENSOR, *dict.fromkeys([*columns, "status"]))
    return readings.filter(col("status") == NORMAL).select(*columns)


def sensor_readings_all(raw: DataFrame, *columns: str) -> DataFrame:
    """Parse sensor readings of any status, including the zeros reported by faulty sensors."""
    columns = columns or column_names(silver_schema(SENSOR, Profile.REFRESH))
    return parse_readings(raw, SENSOR, *columns)


def power_data(raw: DataFrame, *columns: str, iso_fallback: bool = True) -> DataFrame:
    """Parse rack power readings.

    Most meters send ISO strings rather than epoch milliseconds. Without ``iso_fallback``
    their readings have a null timestamp.
    """
    feed = POWER if iso_fallback else replace(POWER, iso_time_key=None)
    return parse_readings(raw, feed, *(columns or column_names(silver_schema(POWER))))


def facility_readings(raw: DataFrame, *columns: str) -> DataFrame:
    """Parse outdoor weather and mains supply readings."""
    return parse_readings(
        raw, FACILITY, *(columns or column_names(silver_schema(FACILITY)))
    )


def build_silver_rows(
    raw: DataFrame, feed: Feed, profile: Profile, *columns: str
) -> DataFrame:
    """Build the rows of a feed's silver table for the given profile."""
    sensor_parser = (
        sensor_readings_normal if profile is Profile.INITIAL else sensor_readings_all
    )
    parsers = {SENSOR: sensor_parser, POWER: power_data, FACILITY: facility_readings}
    return parsers[feed](raw, *columns)
