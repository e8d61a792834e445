"""End-to-end CLI tests, from raw inputs to reports."""

import pytest

from coldaisle.cli import main
from coldaisle.plans.warehouse import Warehouse
from coldaisle.schemas import POWER, RAW, Profile
from tests.demo_fleet import DEMO_DIMENSIONS
from tests.telemetry import (
    make_timestamp,
    make_batch,
    power,
    sensor,
    write_parquet,
    write_inputs,
)
from tests.warehouses import assert_warehouse_matches_definitions


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main(list(map(str, args)), spark)
        return capsys.readouterr().out

    return run_cli


def test_deploy_and_report_end_to_end(spark, run, tmp_path):
    samples = [
        (rack, make_timestamp(hour))
        for rack, *_ in DEMO_DIMENSIONS["dim_rack"]
        for hour in range(47)
    ]
    input_dir = write_inputs(
        tmp_path / "inputs",
        sensor_raw=[sensor(*sample, 20) for sample in samples],
        power_raw=[power(*sample, 10, 3) for sample in samples],
        payload_batches=[
            make_batch(1, "sensor", [sensor(*sample, 21) for sample in 3 * samples])
        ],
        **DEMO_DIMENSIONS,
    )
    warehouse_dir = tmp_path / "warehouse"
    assert "rack_performance" in run("deploy", input_dir, warehouse_dir)
    assert_warehouse_matches_definitions(
        Warehouse.open(spark, str(warehouse_dir)), input_dir
    )
    assert " 235|" in run("inventory", warehouse_dir)
    assert "avg_pue" in run(
        "datacenter-report", warehouse_dir, tmp_path / "a", "--datacenters", "DC01"
    )
    filtered_report = run(
        "facility-report",
        warehouse_dir,
        tmp_path / "b",
        "--datacenter",
        "DC02",
        "--whole-end-day",
    )
    assert "F03" in filtered_report and "F01" not in filtered_report
    assert "anomalies" in run(
        "rack-report", warehouse_dir, tmp_path / "c", "--start", "2020-01-01"
    )
    assert "Melbourne" in run(
        "sql", warehouse_dir, "SELECT location FROM gold.dim_datacenter"
    )
    assert "R002" in run(
        "query", input_dir, "rack_capacity_use", "--out", tmp_path / "d"
    )
    assert " 705|" in run("reset", input_dir, warehouse_dir, "--from-batches")


def test_ingestion_and_maintenance_commands_on_deployed_warehouse(spark, run, tmp_path):
    reading = power("R1", make_timestamp(1), 10, 3)
    warehouse_dir = tmp_path / "warehouse"
    landing_dir = tmp_path / "inbox"
    input_dir = write_inputs(
        tmp_path / "inputs",
        power_raw=[reading],
        payload_batches=[make_batch(1, "power", 2 * [reading])],
        dim_facility=[("F1", "D1", None, None)],
        rack_updates=[(1, "R1", "F1", None, None, make_timestamp(0))],
    )
    write_parquet(landing_dir / "first.parquet", RAW, 4 * [reading])
    run("deploy", input_dir, warehouse_dir)
    run("merge", input_dir, warehouse_dir, "--from-batches", "--load-id", "second")
    run("stream", warehouse_dir, "--power", landing_dir, "--once")
    run("load-dimensions", input_dir, warehouse_dir)
    run("update-racks", input_dir, warehouse_dir)
    run("compact", warehouse_dir)
    assert "silver/power_data" in run("unused", warehouse_dir)
    assert "loaded" in run("deliveries", warehouse_dir)
    assert "R1" not in run("audit", warehouse_dir, tmp_path / "findings")
    assert "70.0" in run(
        "sql", warehouse_dir, "SELECT total_power_kw FROM gold.datacenter_efficiency"
    )
    assert "power_data" in run("lag", warehouse_dir)
    assert "R1" in run(
        "monitor", landing_dir, tmp_path / "rolling", "sliding-power", "--once"
    )
    run("reset", input_dir, warehouse_dir, "--from-batches")
    warehouse = Warehouse.open(spark, str(warehouse_dir))
    assert (
        warehouse.profile is Profile.REFRESH
        and warehouse.silver(POWER).read().count() == 2
    )


def test_stream_requires_exactly_one_source_type(run, tmp_path):
    with pytest.raises(SystemExit, match="either"):
        run("stream", tmp_path)


def test_missing_warehouse_exits_with_error(run, tmp_path):
    with pytest.raises(SystemExit, match="No warehouse at"):
        run("inventory", tmp_path)
