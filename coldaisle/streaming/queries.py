"""Entry points for the streaming jobs: each replays an input folder and returns the result."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coldaisle.operators.frames import join_null_safe
from coldaisle.plans import stock
from coldaisle.plans.deployment import compact_warehouse, create_scratch_warehouse
from coldaisle.plans.warehouse import GOLD_DEFINITIONS, GOLD_TABLES, Warehouse
from coldaisle.schemas import FACILITY, FEEDS, POWER, SENSOR, Feed, Profile
from coldaisle.session import new_run_folder
from coldaisle.sources.inbox import replay_to_inbox
from coldaisle.sources.inputs import Inputs, arrival_period_filters
from coldaisle.streaming.freshness import compute_refresh_lag
from coldaisle.streaming.monitors import (
    FAULT_SESSIONS,
    SENSOR_STATE,
    SLIDING_POWER,
    Monitor,
)
from coldaisle.streaming.warehouse import replay_feeds, stream_batches

REPORT_DAYS = (date(2025, 4, 3), date(2025, 4, 6))
COMPACTION_DAYS = (date(2025, 4, 5),)


def stream_bronze_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the payload batches through all layers and return the facility summary."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(
        inputs, "dim_rack", "dim_facility", profile=Profile.REFRESH
    )
    inbox = replay_to_inbox(inputs.table("payload_batches"))
    stream_batches(warehouse, inbox, continuous=False).awaitTermination()
    return warehouse.gold("facility_summary").read()


def stream_silver_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the sensor feed into the silver table of healthy sensor readings."""
    return _replay_and_read_silver(Inputs(spark, data_dir), SENSOR)


def stream_silver_power_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the power feed into the silver table of power readings."""
    return _replay_and_read_silver(Inputs(spark, data_dir), POWER)


def stream_silver_facility_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the facility feed into the silver table of weather and mains supply readings."""
    return _replay_and_read_silver(Inputs(spark, data_dir), FACILITY)


def stream_rack_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update hourly rack performance from the sensor and power feeds."""
    return _replay_and_read_gold(
        Inputs(spark, data_dir), "rack_performance", SENSOR, POWER
    )


def stream_facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the hourly facility summary from the sensor and power feeds."""
    return _replay_and_read_gold(
        Inputs(spark, data_dir), "facility_summary", SENSOR, POWER
    )


def stream_datacenter_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily datacenter efficiency from the power feed."""
    return _replay_and_read_gold(
        Inputs(spark, data_dir), "datacenter_efficiency", POWER
    )


def stream_rack_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update rack alerts, retracting those that later readings invalidate."""
    return _replay_and_read_gold(Inputs(spark, data_dir), "rack_alerts", SENSOR, POWER)


def stream_refresh_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all feeds into silver and gold, and report each table's refresh lag."""
    return compute_refresh_lag(
        _replay_into_warehouse(Inputs(spark, data_dir), FEEDS, GOLD_TABLES)
    )


def report_during_refresh(
    spark: SparkSession, data_dir: str, report_days: Sequence[date] = REPORT_DAYS
) -> DataFrame:
    """Snapshot gold on each report day and at the end, evaluating the reads after streaming."""
    inputs, snapshots = Inputs(spark, data_dir), []
    warehouse = create_scratch_warehouse(inputs, "dim_rack", "dim_facility")
    for read_number, arrival_filter in enumerate(
        arrival_period_filters(*report_days), start=1
    ):
        replay_feeds(warehouse, inputs, (SENSOR, POWER), arrival_filter, increments=2)
        snapshots.append(
            stock.summarize_gold_days(warehouse).select(
                lit(read_number).alias("read_number"), "*"
            )
        )
    return reduce(DataFrame.unionByName, snapshots)


def silver_compaction(
    spark: SparkSession,
    data_dir: str,
    compaction_days: Sequence[date] = COMPACTION_DAYS,
) -> DataFrame:
    """Stream into silver, compact on the given days and at the end, and count files per day."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, gold_tables=())
    for arrival_filter in arrival_period_filters(*compaction_days):
        replay_feeds(warehouse, inputs, FEEDS, arrival_filter, increments=2)
        before_df = stock.summarize_silver_files(warehouse).withColumnRenamed(
            "files", "files_before"
        )
        compact_warehouse(warehouse)
    after_df = stock.summarize_silver_files(warehouse)
    after_df = after_df.withColumnsRenamed(
        {"files": "files_after", "bytes": "bytes_after"}
    )
    daily_df = join_null_safe(
        stock.summarize_silver_days(warehouse),
        before_df.drop("bytes"),
        stock.TABLE_DAY_KEY,
    )
    return join_null_safe(daily_df, after_df, stock.TABLE_DAY_KEY)


def stream_sensor_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest state for each sensor and type."""
    return _replay_and_read_monitor(Inputs(spark, data_dir), SENSOR, SENSOR_STATE)


def stream_sensor_fault_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally group each sensor's faulty readings into fault sessions."""
    return _replay_and_read_monitor(Inputs(spark, data_dir), SENSOR, FAULT_SESSIONS)


def stream_rack_sliding_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rack power over sliding one-hour windows, deduplicating redelivered payloads."""
    return _replay_and_read_monitor(Inputs(spark, data_dir), POWER, SLIDING_POWER)


def _replay_into_warehouse(
    inputs: Inputs, feeds: Sequence[Feed], gold_tables: tuple[str, ...]
) -> Warehouse:
    dimensions = {
        name for table in gold_tables for name in GOLD_DEFINITIONS[table].dimensions
    }
    warehouse = create_scratch_warehouse(inputs, *dimensions, gold_tables=gold_tables)
    replay_feeds(warehouse, inputs, feeds)
    return warehouse


def _replay_and_read_silver(inputs: Inputs, feed: Feed) -> DataFrame:
    return _replay_into_warehouse(inputs, [feed], gold_tables=()).silver(feed).read()


def _replay_and_read_gold(inputs: Inputs, name: str, *feeds: Feed) -> DataFrame:
    return _replay_into_warehouse(inputs, feeds, (name,)).gold(name).read()


def _replay_and_read_monitor(inputs: Inputs, feed: Feed, monitor: Monitor) -> DataFrame:
    spark = inputs.spark
    folder = new_run_folder(inputs.spark)
    inbox = replay_to_inbox(inputs.table(feed.raw_table))
    monitor.start(spark, inbox, folder, continuous=False).awaitTermination()
    return monitor.table(spark, folder).read()
