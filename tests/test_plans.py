"""Test the physical plan properties required to run at scale."""

import re
from datetime import date

import pytest
from pyspark.sql.functions import now, spark_partition_id

from coldaisle.catalog import QUERIES
from coldaisle.plans.deployment import create_scratch_warehouse
from coldaisle.plans.views import WarehouseViews
from coldaisle.reports import pages
from coldaisle.reports.selection import DateRange
from coldaisle.sources.inputs import repartition_for_parallelism


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_both_feeds_are_parsed_once_and_aggregated_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(WarehouseViews(spark, odd_dir).totals())
    assert plan.count("from_json(") == 2 and plan.count("ENSURE_REQUIREMENTS") == 1
    assert "partial_sum" in plan and "Join" not in plan


def test_dimensions_are_broadcast_only_below_threshold(
    spark, odd_dir, plan_of, settings
):
    assert "BroadcastHashJoin" in plan_of(
        WarehouseViews(spark, odd_dir).rack_performance()
    )
    settings({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert "Broadcast" not in plan_of(WarehouseViews(spark, odd_dir).facility_summary())


def test_only_required_payload_keys_are_parsed(spark, odd_dir, plan_of):
    plan = plan_of(WarehouseViews(spark, odd_dir).datacenter_efficiency())
    parsed_fields = {
        *re.findall(r"StructField\((\w+)", plan),
        *re.findall(r"(\w+)#", plan),
    }
    assert (
        "cooling_kw" in parsed_fields
        and "voltage_v" not in parsed_fields
        and "sensor_raw" not in plan
    )


def test_input_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(100, numPartitions=spark.sparkContext.defaultParallelism)
    assert repartition_for_parallelism(df) is df


def test_batch_with_single_load_timestamp_uses_all_cores(spark):
    batch_df = spark.range(0, 1000, numPartitions=1).withColumn("loaded_at", now())
    partition_ids_df = (
        repartition_for_parallelism(batch_df).select(spark_partition_id()).distinct()
    )
    assert partition_ids_df.count() == spark.sparkContext.defaultParallelism


def test_reports_and_merges_prune_date_partitions(spark, odd_dir):
    views = WarehouseViews(spark, odd_dir)
    warehouse = create_scratch_warehouse(views)
    table = warehouse.gold("rack_performance")
    table.replace(views.rack_performance())
    report = pages.rack_health_report(
        warehouse, DateRange(date(2025, 4, 2), date(2025, 4, 3))
    )
    partitions = {path.split("/")[-2] for path in report["broken_sensors"].inputFiles()}
    assert partitions and partitions <= {
        "event_date=2025-04-02",
        "event_date=2025-04-03",
    }
    input_files = table.read_days({"2025-04-02", None}).inputFiles()
    assert input_files and all(
        "/event_date=2025-04-02/" in path for path in input_files
    )


@pytest.mark.parametrize(
    ("name", "step"),
    [
        ("facility_latest_rows", r"TakeOrderedAndProject\(limit=50"),
        ("top_cooling_racks", r"WindowGroupLimit .* Partial"),
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, odd_dir, plan_of, name, step):
    assert re.search(step, plan_of(QUERIES[name](spark, odd_dir)))


@pytest.mark.parametrize(
    ("name", "feeds"),
    [
        ("stuck_sensor_runs", 1),
        ("sensor_reporting_gaps", 1),
        ("sensor_faults_by_calibration_age", 1),
        ("rack_daily_energy", 1),
        ("rack_anomaly_episodes", 2),
        ("power_temperature_correlation", 2),
        ("weather_impact_on_pue", 3),
    ],
)
def test_analyses_parse_once_and_stay_distributed(spark, odd_dir, plan_of, name, feeds):
    plan = plan_of(QUERIES[name](spark, odd_dir))
    assert plan.count("from_json(") == feeds
    assert not re.search("SinglePartition|CartesianProduct|NestedLoopJoin|Python", plan)
