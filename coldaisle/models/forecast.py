"""Forecast each rack's day-ahead hourly power from its typical daily load curve."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_entries,
    median,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
)

from coldaisle.functions.measures import (
    finite_or_null,
    null_to_zero,
    all_not_null,
    total,
)
from coldaisle.functions.time import (
    HOUR,
    hour_of_day,
    offset_time,
    time_bucket,
    utc_midnight,
)
from coldaisle.models.evaluation import ModelRun, absolute_errors, publish_run
from coldaisle.operators.totals import RACK_HOUR_KEY
from coldaisle.session import checkpoint

MIN_HISTORY_HOURS = 48

# Smoothing weights for the previous, current and next hour.
_SMOOTHING_WEIGHTS = {-1: 1, 0: 2, 1: 1}


def rack_power_forecast(power: DataFrame, day: date, output_dir: str) -> ModelRun:
    """Forecast a UTC day from the preceding hours and save the forecast with the actuals.

    The baseline is the rack's historical mean.
    """
    hourly_power = checkpoint(
        power.filter(all_not_null("rack_id", "timestamp", "power_kw"))
        .groupBy("rack_id", time_bucket("timestamp", HOUR).alias("time_window"))
        .agg(avg("power_kw").alias("actual_power_kw"))
    )
    history = hourly_power.filter(col("time_window") < utc_midnight(day))
    scores = (
        _forecast_day(_build_daily_curves(history), day)
        .join(hourly_power, list(RACK_HOUR_KEY), "left")
        .select(
            *RACK_HOUR_KEY, "actual_power_kw", "baseline_power_kw", "forecast_power_kw"
        )
    )
    evaluator = partial(
        absolute_errors,
        actual="actual_power_kw",
        predicted="forecast_power_kw",
        baseline="baseline_power_kw",
    )
    return publish_run(scores, evaluator, output_dir)


def _build_daily_curves(history: DataFrame) -> DataFrame:
    """Compute overall mean power and hour-of-day medians for each rack with enough history."""
    return (
        history.groupBy("rack_id", hour_of_day("time_window").alias("hour"))
        .agg(
            median(finite_or_null("actual_power_kw")).alias("median_kw"),
            F.sum("actual_power_kw").alias("summed_kw"),
            count("*").alias("days"),
        )
        .groupBy("rack_id")
        .agg(
            F.sum("days").alias("history_hours"),
            (F.sum("summed_kw") / F.sum("days")).alias("baseline_power_kw"),
            map_from_entries(collect_list(struct("hour", "median_kw"))).alias("curve"),
        )
        .filter(col("history_hours") >= MIN_HISTORY_HOURS)
    )


def _forecast_day(curves: DataFrame, day: date) -> DataFrame:
    """Forecast each hour from the smoothed curve, falling back to the rack's mean for gaps."""
    hour = col("hour")
    weighted_neighbors = [
        (try_element_at("curve", pmod(hour + offset, 24)), weight)
        for offset, weight in _SMOOTHING_WEIGHTS.items()
    ]
    smoothed = try_divide(
        total(null_to_zero(kw) * weight for kw, weight in weighted_neighbors),
        total(kw.isNotNull().cast("int") * weight for kw, weight in weighted_neighbors),
    )
    return curves.withColumn("hour", explode(sequence(lit(0), lit(23)))).select(
        "rack_id",
        offset_time(utc_midnight(day), hour * HOUR).alias("time_window"),
        "baseline_power_kw",
        null_to_zero(finite_or_null(coalesce(smoothed, "baseline_power_kw"))).alias(
            "forecast_power_kw"
        ),
    )
