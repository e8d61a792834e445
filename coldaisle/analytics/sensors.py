"""Detect sensor issues that hourly means hide: reporting gaps, stuck values and stale calibrations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, datediff, lag

from coldaisle.functions.measures import fault_counts, all_not_null
from coldaisle.functions.time import (
    DAY,
    HOUR,
    SECOND,
    micros_between,
    time_bucket,
    utc_date,
)
from coldaisle.operators.sequences import equal_value_runs


def sensor_reporting_gaps(
    readings: DataFrame, max_gap: int = 2 * HOUR, max_delay: int = 30 * DAY
) -> DataFrame:
    """Find gaps longer than ``max_gap`` between a sensor's consecutive readings.

    Readings timestamped after their ``loaded_at``, or more than ``max_delay`` before it, are
    treated as clock errors and ignored. A qualifying gap cannot fit inside a time bucket of
    size ``max_gap``, so only each bucket's first and last timestamps are shuffled.
    """
    previous_end = lag("last").over(Window.partitionBy("sensor_id").orderBy("first"))
    gap_micros = micros_between("gap_start", "gap_end")
    return (
        readings.filter(all_not_null("sensor_id"))
        .filter(micros_between("timestamp", "loaded_at").between(0, max_delay))
        .groupBy("sensor_id", time_bucket("timestamp", max_gap))
        .agg(F.min("timestamp").alias("first"), F.max("timestamp").alias("last"))
        .select(
            "sensor_id", previous_end.alias("gap_start"), col("first").alias("gap_end")
        )
        .filter(gap_micros > max_gap)
        .withColumn("gap_seconds", gap_micros / SECOND)
    )


def stuck_sensor_runs(
    readings: DataFrame, min_points: int = 6, expected_rows: int | None = None
) -> DataFrame:
    """Find runs of consecutive identical values from a sensor.

    Readings with the same timestamp are deduplicated to one point, keeping the maximum value.
    Pass an approximate row count as ``expected_rows`` to avoid counting the input.
    """
    series_keys = ["sensor_id", "type"]
    valid_df = readings.filter(all_not_null(*series_keys, "timestamp", "value"))
    return equal_value_runs(valid_df, series_keys, "value", min_points, expected_rows)


def aggregate_sensor_daily_stats(
    readings: DataFrame, dim_sensor: DataFrame
) -> DataFrame:
    """Compute the reading count, fault counts by type and ``age_days`` per sensor and UTC date.

    ``age_days`` is the number of days since the latest calibration on or before that date, or
    null if there is none.
    """
    daily_stats = (
        readings.filter(all_not_null("sensor_id", "timestamp"))
        .groupBy("sensor_id", utc_date("timestamp").alias("reading_date"))
        .agg(count("*").alias("readings"), *fault_counts())
    )
    calibrations = (
        dim_sensor.filter(all_not_null("sensor_id", "calibration_date"))
        .select(
            "sensor_id",
            "calibration_date",
            col("calibration_date").alias("reading_date"),
        )
        .distinct()
    )
    cumulative_window = Window.partitionBy("sensor_id").orderBy("reading_date")
    age_days = datediff(
        "reading_date", F.max("calibration_date").over(cumulative_window)
    )
    return (
        daily_stats.unionByName(calibrations, allowMissingColumns=True)
        .select(*daily_stats.columns, age_days.alias("age_days"))
        .filter(all_not_null("readings"))
    )


def total_fault_count() -> Column:
    """Return the sum of the ``warnings``, ``faults`` and ``offline`` count columns."""
    return col("warnings") + col("faults") + col("offline")


def sensor_faults_by_calibration_age(
    readings: DataFrame, dim_sensor: DataFrame, bucket_days: int = 90
) -> DataFrame:
    """Compute fault counts and rates, bucketed by days since calibration."""
    age_days = col("age_days")
    return (
        aggregate_sensor_daily_stats(readings, dim_sensor)
        .groupBy((age_days - age_days % bucket_days).alias("age_from_days"))
        .agg(
            F.sum("readings").alias("readings"),
            count_distinct("sensor_id").alias("sensors"),
            *(F.sum(name).alias(name) for name in ("warnings", "faults", "offline")),
        )
        .withColumn("fault_rate", total_fault_count() / col("readings"))
    )
