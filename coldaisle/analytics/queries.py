"""Entry points that run each analysis against an input directory."""

from pyspark.sql import DataFrame, SparkSession

from coldaisle.analytics import (
    diagnosis,
    power,
    racks,
    sensors,
    sketches,
    weather,
    zones,
)
from coldaisle.operators.totals import POWER_COLUMNS, SENSOR_COLUMNS
from coldaisle.plans.views import WarehouseViews
from coldaisle.schemas import FACILITY, POWER, SENSOR
from coldaisle.session import new_run_folder
from coldaisle.sources.tables import save


def rack_anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each rack's consecutive alerting hours into incidents."""
    return racks.rack_anomaly_episodes(
        WarehouseViews(spark, data_dir).rack_performance()
    )


def anomaly_cause_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rack incident with its likely cause and supporting evidence."""
    views = WarehouseViews(spark, data_dir)
    return diagnosis.anomaly_cause_diagnosis(
        views.sensor_readings(*SENSOR.text_keys, "value", "timestamp"),
        views.power_data(*POWER_COLUMNS),
        views.facility_readings(),
        views.table("dim_rack"),
        views.table("dim_sensor"),
    )


def diagnosis_ticket_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often diagnosed incident causes match those recorded on technician tickets."""
    tickets = WarehouseViews(spark, data_dir).table("incident_tickets")
    return diagnosis.compare_diagnoses_to_tickets(
        anomaly_cause_diagnosis(spark, data_dir), tickets
    )


def consistently_hot_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find racks that consistently run hotter than the rest of their facility."""
    return racks.consistently_hot_racks(
        WarehouseViews(spark, data_dir).rack_performance()
    )


def rack_efficiency_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rack's efficiency trend and flag sustained declines."""
    return racks.rack_efficiency_slope(
        WarehouseViews(spark, data_dir).rack_performance()
    )


def rack_efficiency_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sudden drops in rack efficiency relative to the trailing 24-hour mean."""
    return racks.rack_efficiency_drops(
        WarehouseViews(spark, data_dir).rack_performance()
    )


def power_temperature_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between power and temperature for each rack."""
    return racks.power_temperature_correlation(
        WarehouseViews(spark, data_dir).rack_performance()
    )


def rack_temperature_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rack's hourly temperature with short gaps interpolated."""
    return racks.rack_temperature_gap_fill(
        WarehouseViews(spark, data_dir).healthy_readings(*SENSOR_COLUMNS)
    )


def thermal_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each facility's racks into zones with correlated temperatures."""
    return zones.thermal_zones(WarehouseViews(spark, data_dir).rack_performance())


def sensor_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a sensor reported no readings."""
    readings = WarehouseViews(spark, data_dir).sensor_readings(
        "sensor_id", "timestamp", "loaded_at"
    )
    return sensors.sensor_reporting_gaps(readings)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors that report a healthy status but keep sending the same value."""
    views = WarehouseViews(spark, data_dir)
    readings = views.healthy_readings("sensor_id", "type", "value", "timestamp")
    return sensors.stuck_sensor_runs(
        readings, expected_rows=views.table(SENSOR.raw_table).count()
    )


def sensor_faults_by_calibration_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sensor fault rates by time since calibration."""
    views = WarehouseViews(spark, data_dir)
    readings = views.sensor_readings("sensor_id", "status", "timestamp")
    return sensors.sensor_faults_by_calibration_age(readings, views.table("dim_sensor"))


def rack_capacity_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare power draw with rated capacity for every rack in the rack dimension."""
    views = WarehouseViews(spark, data_dir)
    return power.rack_capacity_use(
        views.power_data("rack_id", "power_kw"), views.table("dim_rack")
    )


def power_cooling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum and mean of power and cooling for every rack ID in the power feed."""
    readings = WarehouseViews(spark, data_dir).power_data(
        "rack_id", "power_kw", "cooling_kw"
    )
    return power.power_cooling_stats(readings, ["rack_id"])


def rack_daily_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily energy consumption in kWh per rack."""
    readings = WarehouseViews(spark, data_dir).power_data(
        "rack_id", "power_kw", "timestamp"
    )
    return power.rack_daily_energy(readings)


def hierarchy_power_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up power, cooling and PUE at every level from rack to fleet."""
    views = WarehouseViews(spark, data_dir)
    readings = views.power_data("rack_id", "power_kw", "cooling_kw")
    return power.hierarchy_power_rollup(
        readings, *views.hierarchy(), views.table("dim_datacenter")
    )


def facility_peak_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each facility's daily peak demand and load factor."""
    views = WarehouseViews(spark, data_dir)
    readings = views.power_data("rack_id", "power_kw", "timestamp")
    return power.facility_peak_demand(readings, views.table("dim_rack"))


def top_cooling_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three racks by cooling load per facility and day."""
    views = WarehouseViews(spark, data_dir)
    readings = views.power_data("rack_id", "cooling_kw", "timestamp")
    return power.top_cooling_racks(readings, views.table("dim_rack"))


def power_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each power reading with its facility's latest outdoor weather."""
    views = WarehouseViews(spark, data_dir)
    return weather.power_with_latest_weather(
        views.power_data(*POWER_COLUMNS),
        views.facility_readings("facility_id", *FACILITY.number_keys, "timestamp"),
        views.table("dim_rack"),
    )


def weather_impact_on_pue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each facility's PUE across normal weather, heat alerts and outages."""
    views = WarehouseViews(spark, data_dir)
    return weather.weather_impact_on_pue(
        views.facility_summary(), views.facility_readings()
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each facility's outages with the rack power draw during each one."""
    views = WarehouseViews(spark, data_dir)
    return weather.outage_episodes(
        views.facility_readings("facility_id", "power_status", "timestamp"),
        views.power_data("rack_id", "power_kw", "voltage_v", "timestamp"),
        views.table("dim_rack"),
        weather_rows=views.table(FACILITY.raw_table).count(),
    )


def approx_climate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 temperature and humidity per facility and day."""
    views = WarehouseViews(spark, data_dir)
    readings = views.healthy_readings(*SENSOR_COLUMNS)
    return sketches.estimate_climate_percentiles(readings, views.table("dim_rack"))


def approx_reporting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall distinct healthy sensors per datacenter from saved sketches."""
    views = WarehouseViews(spark, data_dir)
    readings = views.healthy_readings("sensor_id", "rack_id", "timestamp")
    daily_sketches = sketches.build_daily_sensor_sketches(readings, *views.hierarchy())
    return sketches.estimate_distinct_sensors(
        save(daily_sketches, new_run_folder(spark))
    )


def approx_chatty_racks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter racks by message volume in the sensor and power feeds."""
    views = WarehouseViews(spark, data_dir)
    return sketches.find_heavy_hitter_racks(
        {
            SENSOR.name: views.sensor_readings("rack_id"),
            POWER.name: views.power_data("rack_id"),
        }
    )
