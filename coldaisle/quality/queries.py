"""Entry points that run each data quality check on an input directory."""

from pyspark.sql import DataFrame, SparkSession

from coldaisle.plans.views import WarehouseViews
from coldaisle.quality import metering, payloads, registry
from coldaisle.schemas import POWER, SENSOR
from coldaisle.session import new_run_folder


def payload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine payloads that are malformed or lack an ID or timestamp, each with its reason."""
    return payloads.quarantine_payloads(
        WarehouseViews(spark, data_dir).raw_feeds(), new_run_folder(spark)
    )


def repeated_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of each feed, and return the payloads that had duplicates."""
    raw_feeds = WarehouseViews(spark, data_dir).raw_feeds()
    return payloads.deduplicate_payloads(raw_feeds, new_run_folder(spark))


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types observed in each feed to detect schema drift."""
    return payloads.payload_key_profile(WarehouseViews(spark, data_dir).raw_feeds())


def feed_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the arrival delay of readings per feed and load date."""
    return payloads.feed_arrival_delays(WarehouseViews(spark, data_dir).raw_feeds())


def dimension_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null keys, duplicate keys and orphaned foreign keys in the dimensions."""
    return registry.find_key_violations(WarehouseViews(spark, data_dir).dimensions())


def unplaced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings dropped from gold because their rack or facility has no dimension row."""
    views = WarehouseViews(spark, data_dir)
    readings_by_feed = {
        SENSOR.name: views.healthy_readings("rack_id", "timestamp"),
        POWER.name: views.power_data("rack_id", "timestamp"),
    }
    return registry.find_unmatched_readings(readings_by_feed, *views.hierarchy())


def sensor_registry_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose readings do not match ``dim_sensor``, and registered ones with no readings."""
    views = WarehouseViews(spark, data_dir)
    readings_df = views.sensor_readings("sensor_id", "rack_id", "type", "timestamp")
    return registry.sensor_registry_mismatches(readings_df, views.table("dim_sensor"))


def power_meter_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each rack's reported power against its voltage times current."""
    power_df = WarehouseViews(spark, data_dir).power_data(*metering.METER_COLUMNS)
    return metering.power_meter_consistency(power_df)


def rack_hour_pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join cardinality of sensor and power readings for each rack-hour."""
    return metering.rack_hour_pairing_audit(WarehouseViews(spark, data_dir).totals())


def facility_power_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare both profiles' hourly facility power with a baseline unaffected by join fan-out."""
    views = WarehouseViews(spark, data_dir)
    return metering.facility_power_reconciliation(
        views.totals_by_profile(), *views.hierarchy()
    )
