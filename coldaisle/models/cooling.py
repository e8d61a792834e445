"""Model each rack's expected cooling load so that excess cooling can be detected.

The cooling-to-power ratio is modelled as a per-rack intercept, plus a per-rack time trend,
plus a fleet-wide outdoor temperature effect. This is a regression with rack fixed effects,
so it is fitted in closed form from one aggregate row per rack.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, covar_pop, lit, var_pop

from coldaisle.analytics.weather import with_hourly_weather
from coldaisle.functions.measures import (
    clamp,
    finite_or_null,
    null_to_zero,
    all_not_null,
    safe_ratio,
    snap_to_zero,
)
from coldaisle.functions.time import DAY, micros_between, utc_midnight
from coldaisle.models.evaluation import ModelRun, absolute_errors, publish_run
from coldaisle.operators.frames import join_null_safe
from coldaisle.operators.gold import RACK_KEY
from coldaisle.session import checkpoint
from coldaisle.sources.tables import save

# Fallback cooling-to-power ratio when there is no training data.
DEFAULT_COOLING_RATIO = 0.3

# Clip hourly ratios to this distance from the rack's median to limit the effect of meter errors.
_MAX_DEVIATION = 0.1
_OUTDOOR_RANGE_C = (-60.0, 60.0)
# Drift is modelled over this day range relative to the cutoff, and damped for short histories.
_DRIFT_DAYS = (-28.0, 7.0)
_DRIFT_DAMPING = 0.5


def cooling_load_model(
    rack_hours: DataFrame, weather: DataFrame, cutoff: date, output_dir: str
) -> ModelRun:
    """Train on rack-hours before the cutoff, save the model, and predict the remaining hours.

    The baseline is hourly power multiplied by the rack's historical cooling-to-power ratio.
    """
    valid_hours = rack_hours.filter(
        (col("avg_power_kw") > 0) & all_not_null("avg_cooling_kw")
    )
    days_from_cutoff = micros_between(utc_midnight(cutoff), "time_window") / DAY
    hourly_features = checkpoint(
        with_hourly_weather(valid_hours, weather).select(
            *RACK_KEY,
            "time_window",
            "avg_power_kw",
            "avg_cooling_kw",
            clamp(col("external_temp_c"), *_OUTDOOR_RANGE_C).alias("outdoor"),
            clamp(days_from_cutoff, *_DRIFT_DAYS).alias("day"),
        )
    )
    is_training = col("time_window") < utc_midnight(cutoff)
    rack_model = save(
        _fit_racks(hourly_features.filter(is_training)), f"{output_dir}/model/racks"
    )
    fleet_model = save(_fit_fleet(rack_model), f"{output_dir}/model/fleet")
    evaluator = partial(
        absolute_errors,
        actual="avg_cooling_kw",
        predicted="predicted_cooling_kw",
        baseline="baseline_cooling_kw",
    )
    return publish_run(
        _predict(hourly_features.filter(~is_training), rack_model, fleet_model),
        evaluator,
        output_dir,
    )


def _fit_racks(hourly_features: DataFrame) -> DataFrame:
    """Compute per-rack means and covariances of cooling ratio, outdoor temperature and time."""
    rack_window = Window.partitionBy(*RACK_KEY)
    ratio = finite_or_null(col("avg_cooling_kw") / col("avg_power_kw"))
    median = col("median_ratio")
    centered_temp = null_to_zero(col("outdoor") - avg("outdoor").over(rack_window))
    return (
        hourly_features.withColumns(
            {"median_ratio": F.median(ratio).over(rack_window), "warmer": centered_temp}
        )
        .withColumn(
            "ratio", median + clamp(ratio - median, -_MAX_DEVIATION, _MAX_DEVIATION)
        )
        .groupBy(*RACK_KEY)
        .agg(
            count("*").alias("hours"),
            (F.sum("avg_cooling_kw") / F.sum("avg_power_kw")).alias("overall_ratio"),
            avg("ratio").alias("level"),
            avg("outdoor").alias("usual_outdoor"),
            avg("day").alias("middle_day"),
            var_pop("warmer").alias("weather_variance"),
            var_pop("day").alias("day_variance"),
            covar_pop("ratio", "warmer").alias("ratio_with_weather"),
            covar_pop("ratio", "day").alias("ratio_with_day"),
            covar_pop("warmer", "day").alias("weather_with_day"),
        )
    )


def _fit_fleet(rack_model: DataFrame) -> DataFrame:
    """Return one row with the outdoor temperature coefficient and defaults for unseen racks."""
    covariance, variance = (
        F.sum(col("hours") * col(name))
        for name in ("ratio_with_weather", "weather_variance")
    )
    return rack_model.agg(
        null_to_zero(safe_ratio(covariance, snap_to_zero(variance))).alias(
            "per_degree"
        ),
        coalesce(avg("level"), lit(DEFAULT_COOLING_RATIO)).alias("level"),
        avg("usual_outdoor").alias("usual_outdoor"),
    )


def _predict(
    hourly_features: DataFrame, rack_model: DataFrame, fleet_model: DataFrame
) -> DataFrame:
    fleet_params = fleet_model.first()
    centered_temp = col("outdoor") - coalesce(
        "usual_outdoor", lit(fleet_params.usual_outdoor)
    )
    residual_covariance = col("ratio_with_day") - fleet_params.per_degree * col(
        "weather_with_day"
    )
    drift = residual_covariance / (col("day_variance") + _DRIFT_DAMPING)
    ratio = (
        coalesce("level", lit(fleet_params.level))
        + null_to_zero(fleet_params.per_degree * centered_temp)
        + null_to_zero(drift * (col("day") - col("middle_day")))
    )
    power = col("avg_power_kw")
    return join_null_safe(hourly_features, rack_model, RACK_KEY, "left").select(
        *RACK_KEY,
        "time_window",
        "avg_power_kw",
        "avg_cooling_kw",
        (power * col("overall_ratio")).alias("baseline_cooling_kw"),
        null_to_zero(finite_or_null(power * ratio)).alias("predicted_cooling_kw"),
    )
