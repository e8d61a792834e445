"""Rack-hour totals: the pre-aggregated sums and counts from which all gold metrics are derived.

The gold tables are defined over the many-to-many join of sensor and power readings on rack
and hour. That join explodes for a busy rack, so it is never materialized. Each feed is
reduced to sums and counts before the shuffle, and one side's row count then serves as the
other side's weight (Yan and Larson, "Eager Aggregation and Lazy Aggregation", VLDB 1995).
Totals are additive, which also allows incremental refreshes.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, try_divide

from coldaisle.functions.measures import net_sum, all_not_null, value_when
from coldaisle.functions.time import HOUR, time_bucket
from coldaisle.operators.frames import join_skewed
from coldaisle.schemas import HUMIDITY, RACK_HOUR_TOTALS, TEMPERATURE, column_names

RACK_HOUR_KEY = ("rack_id", "time_window")

# The silver columns required to compute the totals.
SENSOR_COLUMNS = ("rack_id", "type", "value", "timestamp")
POWER_COLUMNS = ("rack_id", "power_kw", "cooling_kw", "timestamp")

_ROW_COUNT_COLUMNS = ("sensor_rows", "power_rows")
_MEASURES = ("temp", "humidity", "power", "cooling")


def rack_hour_totals(
    sensor: DataFrame | None = None,
    power: DataFrame | None = None,
    split_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate silver readings by rack, UTC hour and ``split_by``, in one shuffle for both feeds.

    Power readings with a null timestamp are grouped under a null hour. Sensor readings with a
    null timestamp cannot match any power reading and are dropped.
    """
    projected_dfs = []
    if sensor is not None:
        sensor_type = col("type")
        input_exprs = {
            "sensor_rows": lit(1.0),
            "temp": value_when(sensor_type == TEMPERATURE, "value"),
            "humidity": value_when(sensor_type == HUMIDITY, "value"),
        }
        projected_dfs.append(
            _project_aggregate_inputs(
                sensor.filter(all_not_null("timestamp")), input_exprs, split_by
            )
        )
    if power is not None:
        input_exprs = {
            "power_rows": lit(1.0),
            "power": col("power_kw"),
            "cooling": col("cooling_kw"),
        }
        projected_dfs.append(_project_aggregate_inputs(power, input_exprs, split_by))
    if not projected_dfs:
        raise ValueError("Give sensor readings, power readings or both")
    return (
        reduce(DataFrame.unionByName, projected_dfs)
        .groupBy(*RACK_HOUR_KEY, *split_by)
        .agg(
            *(count(name).alias(name) for name in _ROW_COUNT_COLUMNS),
            *(_sum_measure(f"{name}_sum", name) for name in _MEASURES),
            *(count(name).alias(f"{name}_count") for name in _MEASURES),
        )
    )


def add_totals(*parts: DataFrame) -> DataFrame:
    """Sum partial totals into one row per rack-hour."""
    total_columns = [
        name for name in column_names(RACK_HOUR_TOTALS) if name not in RACK_HOUR_KEY
    ]
    sums = [_sum_measure(name, name) for name in total_columns]
    return reduce(DataFrame.unionByName, parts).groupBy(*RACK_HOUR_KEY).agg(*sums)


def hourly_mean(measure: str) -> Column:
    """Return a rack-hour's mean ``temp``, ``humidity``, ``power`` or ``cooling``; null if empty."""
    return try_divide(f"{measure}_sum", f"{measure}_count")


def inner_pair_count() -> Column:
    """Return the row count of a rack-hour's inner join of sensor and power readings."""
    return col("sensor_rows") * col("power_rows")


def pairs_per_power_reading() -> Column:
    """Return a power reading's left-join weight: the sensor row count, or 1 if there are none."""
    return greatest("sensor_rows", lit(1))


def filter_paired_hours(totals: DataFrame) -> DataFrame:
    """Keep the rack-hours that have both sensor and power readings."""
    return totals.filter((col("sensor_rows") > 0) & (col("power_rows") > 0))


def filter_hours_with_power(totals: DataFrame) -> DataFrame:
    """Keep the rack-hours that have power readings, with or without sensor readings."""
    return totals.filter(col("power_rows") > 0)


def join_same_hour(
    power: DataFrame, sensor: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each power reading to the mean temperature and humidity of its rack and hour.

    Matching sensor readings are aggregated into one row, and ``pairs`` holds their count.
    With ``how="left"``, unmatched power readings are kept with ``pairs`` set to 1.
    """
    sensor_totals = rack_hour_totals(sensor=sensor)
    readings = power.withColumn("time_window", time_bucket("timestamp", HOUR))
    return join_skewed(readings, sensor_totals, RACK_HOUR_KEY, how).select(
        *readings.columns,
        pairs_per_power_reading().alias("pairs"),
        hourly_mean("temp").alias("avg_temp_c"),
        hourly_mean("humidity").alias("avg_humidity"),
    )


def _sum_measure(output_col: str, input_col: str) -> Column:
    """Sum a measure. Only power is used as a divisor, so it must be exactly 0 if it cancels out."""
    return (net_sum if output_col == "power_sum" else F.sum)(input_col).alias(
        output_col
    )


def _project_aggregate_inputs(
    readings: DataFrame, input_exprs: Mapping[str, Column], split_by: Sequence[str]
) -> DataFrame:
    """Project readings to grouping keys and aggregate inputs, with null for missing inputs."""
    null_double = lit(None).cast("double")
    return readings.filter(all_not_null("rack_id")).select(
        "rack_id",
        time_bucket("timestamp", HOUR).alias("time_window"),
        *split_by,
        *(
            input_exprs.get(name, null_double).alias(name)
            for name in (*_ROW_COUNT_COLUMNS, *_MEASURES)
        ),
    )
