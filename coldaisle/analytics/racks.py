"""Incident detection, trends and comparisons over hourly rack time series.

Each rack has at most one row per hour regardless of its reading volume, so the size of a
per-rack window partition is bounded by the time range.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    explode,
    lead,
    least,
    lit,
    posexplode,
    regr_slope,
    sequence,
    stddev_pop,
    try_divide,
    when,
)

from coldaisle.functions.measures import (
    TOLERANCE,
    clamp,
    all_not_null,
    round_for_comparison,
    snap_to_zero,
    value_when,
)
from coldaisle.functions.time import (
    HOUR,
    epoch_hour,
    micros_between,
    offset_time,
    time_bucket,
)
from coldaisle.operators.alerts import DEFAULT_THRESHOLDS, AlertThresholds
from coldaisle.operators.gold import RACK_KEY
from coldaisle.operators.ranking import exact_medians
from coldaisle.operators.sequences import merge_intervals
from coldaisle.schemas import TEMPERATURE
from coldaisle.session import checkpoint


def next_hour_value(col_name: str) -> Column:
    """Return the column's value for the same rack one hour later, or null if that hour is missing."""
    rack_window = Window.partitionBy(*RACK_KEY).orderBy("time_window")
    micros_to_next = micros_between(
        "time_window", lead("time_window").over(rack_window)
    )
    return value_when(micros_to_next == HOUR, lead(col_name).over(rack_window))


def rack_anomaly_episodes(
    rack_hours: DataFrame,
    *extra_aggs: Column,
    limits: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Merge each rack's consecutive alerting hours into episodes with duration and worst values.

    ``extra_aggs`` are additional aggregate expressions evaluated over each episode's hours.
    """
    alerts_df = rack_hours.filter(limits.exceeded()).withColumns(
        {"started_at": col("time_window"), "ended_at": offset_time("time_window", HOUR)}
    )
    agg_exprs = [
        count("*").alias("alert_hours"),
        count_if(limits.overheated()).alias("hot_hours"),
        count_if(limits.inefficient()).alias("inefficient_hours"),
        F.max("avg_temp_c").alias("max_temp_c"),
        F.min("efficiency").alias("min_efficiency"),
    ]
    return merge_intervals(alerts_df, RACK_KEY, 0, *agg_exprs, *extra_aggs)


def consistently_hot_racks(
    rack_hours: DataFrame,
    hot_excess_c: float = 5.0,
    min_racks: int = 3,
    min_hours: int = 12,
) -> DataFrame:
    """Find racks more than ``hot_excess_c`` above their facility's median at least half the time."""
    facility_hour_keys = ["facility_id", "time_window"]
    temperatures = checkpoint(
        rack_hours.filter(all_not_null("facility_id", "avg_temp_c")).select(
            *facility_hour_keys, "rack_id", "avg_temp_c"
        )
    )
    medians = exact_medians(temperatures, facility_hour_keys, "avg_temp_c")
    excess_c = col("avg_temp_c") - col("median")
    compared_hours = col("compared_hours")
    return (
        temperatures.join(
            medians.filter(col("group_size") >= min_racks), facility_hour_keys
        )
        .groupBy(*RACK_KEY)
        .agg(
            count("*").alias("compared_hours"),
            count_if(round_for_comparison(excess_c) > hot_excess_c).alias("hot_hours"),
            avg(excess_c).alias("mean_excess_c"),
        )
        .filter(
            (compared_hours >= min_hours) & (2 * col("hot_hours") >= compared_hours)
        )
    )


def rack_efficiency_slope(
    rack_hours: DataFrame, min_hours: int = 24, decline_per_day: float = 0.005
) -> DataFrame:
    """Fit a least-squares efficiency trend per rack and flag sustained declines as ``declining``."""
    slope_per_hour = regr_slope("efficiency", epoch_hour("time_window"))
    is_declining = coalesce(col("slope_per_day") < -decline_per_day, lit(False))
    return (
        rack_hours.filter(all_not_null("efficiency"))
        .groupBy(*RACK_KEY)
        .agg(
            count("*").alias("hours_observed"),
            avg("efficiency").alias("avg_efficiency"),
            snap_to_zero(24 * slope_per_hour).alias("slope_per_day"),
        )
        .withColumn("declining", (col("hours_observed") >= min_hours) & is_declining)
    )


def rack_efficiency_drops(
    rack_hours: DataFrame,
    min_drop: float = 0.1,
    lookback_hours: int = 24,
    min_hours: int = 6,
) -> DataFrame:
    """Find rack-hours whose efficiency is more than ``min_drop`` below the rack's trailing mean."""
    rack_window = Window.partitionBy(*RACK_KEY).orderBy("hour_number")
    baseline_window = rack_window.rangeBetween(-lookback_hours, -1)
    return (
        rack_hours.filter(all_not_null("efficiency"))
        .withColumn("hour_number", epoch_hour("time_window"))
        .select(
            *RACK_KEY,
            "time_window",
            "efficiency",
            count("*").over(baseline_window).alias("baseline_hours"),
            avg("efficiency").over(baseline_window).alias("baseline_efficiency"),
        )
        .withColumn("efficiency_drop", col("baseline_efficiency") - col("efficiency"))
        .filter(
            (col("baseline_hours") >= min_hours)
            & (round_for_comparison("efficiency_drop") > min_drop)
        )
    )


def power_temperature_correlation(
    rack_hours: DataFrame, min_pairs: int = 3
) -> DataFrame:
    """Compute each rack's Pearson correlation of power and temperature at lags of 0 and 1 hour."""
    power_col, temp_col = "avg_power_kw", "temp_c"
    temps_by_lag = array("avg_temp_c", next_hour_value("avg_temp_c"))
    has_variance = (
        least(F.max(power_col) - F.min(power_col), F.max(temp_col) - F.min(temp_col))
        >= TOLERANCE
    )
    pearson = try_divide(
        covar_pop(power_col, temp_col), stddev_pop(power_col) * stddev_pop(temp_col)
    )
    return (
        rack_hours.withColumn("by_lag", temps_by_lag)
        .select(*RACK_KEY, power_col, posexplode("by_lag").alias("lag_hours", temp_col))
        .filter(all_not_null(power_col, temp_col))
        .groupBy(*RACK_KEY, "lag_hours")
        .agg(
            count("*").alias("pairs"),
            value_when(has_variance, snap_to_zero(clamp(pearson, -1.0, 1.0))).alias(
                "correlation"
            ),
        )
        .filter(col("pairs") >= min_pairs)
    )


def rack_temperature_gap_fill(
    readings: DataFrame, max_missing_hours: int = 6
) -> DataFrame:
    """Compute each rack's hourly mean temperature, filling short gaps by linear interpolation."""
    rack_window = Window.partitionBy("rack_id").orderBy("hour")
    hours_to_next = (
        micros_between("hour", lead("hour").over(rack_window)) / HOUR
    ).cast("bigint")
    observed_df = (
        readings.filter(
            (col("type") == TEMPERATURE) & all_not_null("rack_id", "timestamp", "value")
        )
        .groupBy("rack_id", time_bucket("timestamp", HOUR).alias("hour"))
        .agg(avg("value").alias("mean"))
        .withColumns(
            {"distance": hours_to_next, "next_mean": lead("mean").over(rack_window)}
        )
    )
    distance = col("distance")
    step = col("step")
    mean = col("mean")
    hours_to_fill = when(distance - 1 <= max_missing_hours, distance - 1).otherwise(0)
    interpolated_temp = mean + (col("next_mean") - mean) * step / distance
    return observed_df.withColumn(
        "step", explode(sequence(lit(0), hours_to_fill))
    ).select(
        "rack_id",
        offset_time("hour", step * HOUR).alias("time_window"),
        when(step > 0, interpolated_temp).otherwise(mean).alias("temp_c"),
        (step > 0).alias("filled"),
    )
