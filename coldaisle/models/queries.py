"""Entry points that run each model end to end on an input directory.

Each run saves its model, scores and quality metrics in a new subdirectory of the shared directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldaisle.models import clusters, cooling, forecast, outliers, risks, weather_fit
from coldaisle.plans.views import WarehouseViews
from coldaisle.session import new_run_folder

# Default dates for model runs.
TRAINING_CUTOFF = date(2025, 4, 6)
FORECAST_DAY = date(2025, 4, 7)

_POWER_COLUMNS = ("rack_id", "power_kw", "timestamp")
_WEATHER_COLUMNS = ("facility_id", "external_temp_c", "timestamp")


def rack_load_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group racks into four clusters by the shape of their daily power curve."""
    power = WarehouseViews(spark, data_dir).power_data(*_POWER_COLUMNS)
    return clusters.rack_load_clusters(power, new_run_folder(spark))


def robust_pue_weather_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust linear regression of PUE on outdoor temperature for each facility."""
    views = WarehouseViews(spark, data_dir)
    weather = views.facility_readings(*_WEATHER_COLUMNS)
    return weather_fit.robust_pue_weather_fit(views.facility_summary(), weather)


def cooling_load_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the expected cooling load for each rack-hour from the cutoff onward."""
    views = WarehouseViews(spark, data_dir)
    rack_hours = views.rack_performance()
    weather = views.facility_readings(*_WEATHER_COLUMNS)
    return cooling.cooling_load_model(
        rack_hours, weather, cutoff, new_run_folder(spark)
    ).scores


def rack_power_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast each rack's hourly power on ``day`` from the preceding days."""
    power = WarehouseViews(spark, data_dir).power_data(*_POWER_COLUMNS)
    return forecast.rack_power_forecast(power, day, new_run_folder(spark)).scores


def overheat_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict next-hour overheating probability for each rack-hour from the cutoff onward."""
    views = WarehouseViews(spark, data_dir)
    rack_hours = views.rack_performance()
    weather = views.facility_readings()
    return risks.overheat_prediction(
        rack_hours, weather, cutoff, new_run_folder(spark)
    ).scores


def sensor_fault_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the probability that each sensor-day from the cutoff onward is faulty."""
    views = WarehouseViews(spark, data_dir)
    output_dir = new_run_folder(spark)
    readings = views.sensor_readings("sensor_id", "status", "timestamp")
    return risks.sensor_fault_prediction(
        readings, views.table("dim_sensor"), cutoff, output_dir
    ).scores


def rack_outlier_scores(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Score each rack-hour from the cutoff onward for outliers against its rack's history."""
    rack_hours = WarehouseViews(spark, data_dir).rack_performance()
    return outliers.rack_outlier_scores(rack_hours, cutoff, new_run_folder(spark))
