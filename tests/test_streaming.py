"""Tests that streaming results match the batch definitions despite late data, restarts and crashes."""

import os
import random
import time
from datetime import UTC, date, datetime
from itertools import count

import pyarrow.parquet as pq
import pytest

from coldaisle.definitions import build_definition_sql
from coldaisle.plans import deployment
from coldaisle.plans.revision import merge_load
from coldaisle.plans.warehouse import GOLD_TABLES
from coldaisle.schemas import FEEDS, PAYLOAD_BATCHES, POWER, RACK_UPDATES, RAW, SENSOR
from coldaisle.sources.inbox import Inbox
from coldaisle.sources.inputs import Inputs
from coldaisle.streaming import queries
from coldaisle.streaming.freshness import compute_refresh_lag
from coldaisle.streaming.monitors import FAULT_SESSIONS, SENSOR_STATE, SLIDING_POWER
from coldaisle.streaming.warehouse import (
    replay_feeds,
    stream_batches,
    stream_feeds,
    stream_rack_updates,
)
from tests import odd_fleet
from tests.compare import assert_same_rows, run_sql, to_tuples
from tests.demo_fleet import DEMO_DIMENSIONS
from tests.telemetry import (
    START,
    make_timestamp,
    make_batch,
    power,
    sensor,
    write_parquet,
    write_inputs,
)
from tests.warehouses import assert_warehouse_matches_definitions, crash_in, files_of


class InboxWriter:
    """Test helper that atomically writes Parquet files to a streaming inbox."""

    def __init__(self, directory, schema=RAW):
        directory.mkdir(parents=True)
        self.inbox = Inbox(str(directory), files_per_increment=1)
        self._paths = (directory / f"{index}.parquet" for index in count())
        self._schema = schema

    def add(self, rows, days_old=0):
        path = next(self._paths)
        staging_path = path.with_name(f".{path.name}")
        write_parquet(staging_path, self._schema, rows)
        mtime = time.time() - days_old * 86_400
        os.utime(staging_path, (mtime, mtime))
        staging_path.rename(path)


@pytest.fixture
def demo_inputs(spark, tmp_path):
    return Inputs(spark, write_inputs(tmp_path / "demo", **DEMO_DIMENSIONS))


@pytest.fixture
def monitored(spark, tmp_path):
    """Provide a function that writes rows, runs a monitor until caught up, and returns its table."""
    writer = InboxWriter(tmp_path / "inbox")
    monitor_dir = str(tmp_path / "monitor")

    def run_monitor(monitor, *rows):
        if rows:
            writer.add(rows)
        monitor.start(
            spark, writer.inbox, monitor_dir, continuous=False
        ).awaitTermination()
        return monitor.table(spark, monitor_dir)

    return run_monitor


def make_fault_reading(minutes, status="FAULT"):
    return sensor(
        "R1", make_timestamp(minutes=minutes), 0, status=status, sensor_id="S1"
    )


def test_out_of_order_feeds_match_batch_after_restart_and_crash(
    spark, odd_dir, tmp_path
):
    warehouse = deployment.create_scratch_warehouse(
        Inputs(spark, odd_dir), "dim_rack", "dim_facility"
    )
    writers = {feed: InboxWriter(tmp_path / feed.name) for feed in FEEDS}
    inboxes = {feed: writer.inbox for feed, writer in writers.items()}
    rows = {
        feed: odd_fleet.generate_edge_case_tables()[feed.raw_table] for feed in FEEDS
    }
    for feed in FEEDS:
        random.Random(3).shuffle(rows[feed])

    def process_available_files():
        stream_feeds(warehouse, inboxes, continuous=False).awaitTermination()

    writers[POWER].add(rows[POWER][::2])
    process_available_files()
    assert warehouse.gold("rack_performance").read().isEmpty()
    assert not warehouse.gold("facility_summary").read().isEmpty()
    for feed in FEEDS:
        writers[feed].add(rows[feed][1::2] if feed is POWER else rows[feed])
    with crash_in("rack_performance", committed=False):
        process_available_files()
    process_available_files()
    assert_warehouse_matches_definitions(warehouse, odd_dir)
    assert all(
        warehouse.bronze(feed).read().count() == len(rows[feed]) for feed in FEEDS
    )


def test_micro_batch_payloads_are_not_cached(
    demo_inputs, tmp_path, monkeypatch, capsys
):
    def explain_and_merge(warehouse, load, *args, **kwargs):
        load[POWER].explain()
        merge_load(warehouse, load, *args, **kwargs)

    monkeypatch.setattr("coldaisle.streaming.warehouse.merge_load", explain_and_merge)
    warehouse = deployment.create_scratch_warehouse(demo_inputs, gold_tables=())
    writer = InboxWriter(tmp_path / "inbox")
    writer.add([power("R001", make_timestamp(hour), 10, 3) for hour in range(9)])
    inboxes = {POWER: writer.inbox}
    stream_feeds(
        warehouse, inboxes, continuous=False, keep_raw=False
    ).awaitTermination()
    plan = capsys.readouterr().out
    assert "Physical Plan" in plan and "InMemoryRelation" not in plan
    assert warehouse.silver(POWER).read().count() == 9


def test_advisory_partition_size_is_scoped_to_stream_session(
    spark, demo_inputs, tmp_path, monkeypatch
):
    conf_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    observed_sizes = []

    def record_partition_size(warehouse, load, *args, **kwargs):
        observed_sizes.append(load[POWER].sparkSession.conf.get(conf_key))

    monkeypatch.setattr(
        "coldaisle.streaming.warehouse.merge_load", record_partition_size
    )
    warehouse = deployment.create_scratch_warehouse(demo_inputs, gold_tables=())
    writer = InboxWriter(tmp_path / "inbox")
    writer.add([power("R001", make_timestamp(1), 10, 3)])
    stream_feeds(warehouse, {POWER: writer.inbox}, continuous=False).awaitTermination()
    assert observed_sizes == ["16m"] and spark.conf.get(conf_key, None) is None


def test_continuous_stream_loads_existing_files_and_meets_lag_target(
    demo_inputs, tmp_path
):
    warehouse = deployment.create_scratch_warehouse(
        demo_inputs, "dim_rack", "dim_facility"
    )
    writer = InboxWriter(tmp_path / "inbox", PAYLOAD_BATCHES)
    writer.add([make_batch(1, "power", [power("R001", make_timestamp(1), 10, 3)])])
    query = stream_batches(warehouse, writer.inbox)

    def wait_for_total_power(num_batches):
        deadline = time.monotonic() + 120
        while (
            sum(progress.numInputRows > 0 for progress in query.recentProgress)
            < num_batches
        ):
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)
        return warehouse.gold("datacenter_efficiency").read().first().total_power_kw

    try:
        assert wait_for_total_power(1) == 10
        writer.add([make_batch(2, "power", [power("R001", make_timestamp(2), 5, 1)])])
        assert wait_for_total_power(2) == 15
    finally:
        query.stop()
    lag_df = compute_refresh_lag(warehouse).select(
        "table_name", "refreshes", "within_target"
    )
    idle_tables = [("sensor_readings", 0, True), ("facility_readings", 0, True)]
    assert_same_rows(
        lag_df, idle_tables + [(name, 2, True) for name in ("power_data", *GOLD_TABLES)]
    )
    assert compute_refresh_lag(warehouse, target_seconds=0).filter(
        "within_target"
    ).count() == len(idle_tables)


def test_pending_file_for_stopped_stream_exceeds_lag_target(demo_inputs, tmp_path):
    warehouse = deployment.create_scratch_warehouse(
        demo_inputs, "dim_rack", "dim_facility"
    )
    assert (
        compute_refresh_lag(warehouse).filter("within_target AND refreshes = 0").count()
        == 6
    )
    writer = InboxWriter(tmp_path / "inbox")
    writer.add([sensor("R001", make_timestamp(1), 20)])
    stream_feeds(warehouse, {SENSOR: writer.inbox}, continuous=False).awaitTermination()
    writer.add(2 * [sensor("R001", make_timestamp(2), 20)], days_old=1 / 24)
    lagging_df = compute_refresh_lag(warehouse).filter("NOT within_target")
    assert_same_rows(
        lagging_df.selectExpr(
            "table_name", "pending_files", "pending_rows", "current_lag_s >= 3600"
        ),
        [(name, 1, 2, True) for name in ("sensor_readings", *GOLD_TABLES[:2])],
    )


def test_late_rack_update_does_not_overwrite_newer_update(demo_inputs, tmp_path):
    warehouse = deployment.create_scratch_warehouse(
        demo_inputs, "dim_rack", "dim_facility"
    )
    power_writer = InboxWriter(tmp_path / "power")
    update_writer = InboxWriter(tmp_path / "edits", RACK_UPDATES)
    for hour, facility_id in [(30, "F03"), (5, "F02")]:
        power_writer.add([power("R001", make_timestamp(hour), 10, 3)])
        update_writer.add(
            [(hour, "R001", facility_id, None, None, make_timestamp(hour))]
        )
    streams = [
        stream_feeds(warehouse, {POWER: power_writer.inbox}, continuous=False),
        stream_rack_updates(warehouse, update_writer.inbox, continuous=False),
    ]
    for stream in streams:
        stream.awaitTermination()
    summary_df = (
        warehouse.gold("facility_summary").read().select("facility_id", "time_window")
    )
    assert_same_rows(
        summary_df, [("F03", make_timestamp(5)), ("F03", make_timestamp(30))]
    )


def test_streams_compact_tables_periodically(
    demo_inputs, tmp_path, monkeypatch, monitored
):
    monkeypatch.setattr("coldaisle.streaming.sinks.INCREMENTS_PER_COMPACTION", 2)
    warehouse = deployment.create_scratch_warehouse(demo_inputs, gold_tables=())
    writer = InboxWriter(tmp_path / "power")
    for kw in (10, 20):
        writer.add([power("R001", make_timestamp(1), kw)])
        window_table = monitored(SLIDING_POWER, power("R001", make_timestamp(1), kw))
    stream_feeds(warehouse, {POWER: writer.inbox}, continuous=False).awaitTermination()
    for table in (warehouse.bronze(POWER), warehouse.silver(POWER), window_table):
        assert len(files_of(table)) == 1 and table.read().count() == 2


def test_reads_started_between_loads_see_only_earlier_loads(spark, odd_dir, tmp_path):
    tables = odd_fleet.generate_edge_case_tables()
    for name in ("sensor_raw", "power_raw"):
        tables[name] = [row for row in tables[name] if row[1] < make_timestamp(24)]
    report_df = queries.report_during_refresh(spark, odd_dir, [date(2025, 4, 2)])
    expected = [
        row
        for read_number, input_dir in enumerate(
            [write_inputs(tmp_path, **tables), odd_dir], start=1
        )
        for name in GOLD_TABLES
        for row in to_tuples(
            run_sql(
                f"SELECT {read_number}, '{name}', time_window::DATE, count(*), sum(COLUMNS('power_kw')),"
                f" avg(pue) FROM ({build_definition_sql(f'gold_{name}')}) GROUP BY 3",
                input_dir,
            )
        )
    ]
    assert {row[0] for row in expected} == {1, 2}
    assert_same_rows(report_df, expected)


def test_silver_rows_are_preserved_across_two_compactions(spark, odd_dir):
    partition_stats = to_tuples(
        queries.silver_compaction(spark, odd_dir, [date(2025, 4, 2)])
    )
    assert all(
        files_after == 1 and size > 0 for *_, files_after, size in partition_stats
    )
    assert any(files_before > 1 for *_, files_before, _, _ in partition_stats)
    for feed in FEEDS:
        expected = run_sql(
            "SELECT timestamp::DATE, count(*), min(timestamp), max(timestamp),"
            f" sum({feed.number_keys[0]}) FROM ({build_definition_sql(f'silver_{feed.silver_table}')})"
            " GROUP BY 1",
            odd_dir,
        )
        assert_same_rows(
            [row[1:6] for row in partition_stats if row[0] == feed.silver_table],
            expected,
        )


def test_stream_reprocesses_inbox_after_reset(spark, demo_inputs, tmp_path):
    warehouse = deployment.create_scratch_warehouse(
        demo_inputs, "dim_rack", "dim_facility"
    )
    writer = InboxWriter(tmp_path / "inbox")
    writer.add([power("R001", make_timestamp(1), 10, 3)])
    stream_feeds(warehouse, {POWER: writer.inbox}, continuous=False).awaitTermination()
    warehouse = deployment.reset_and_reload(spark, warehouse.root, {})
    assert warehouse.gold("datacenter_efficiency").read().isEmpty()
    stream_feeds(warehouse, {POWER: writer.inbox}, continuous=False).awaitTermination()
    assert warehouse.gold("datacenter_efficiency").read().first().total_power_kw == 10


def test_file_with_old_modification_time_is_still_ingested(demo_inputs, tmp_path):
    warehouse = deployment.create_scratch_warehouse(demo_inputs, gold_tables=())
    writer = InboxWriter(tmp_path / "inbox")
    for days_old in (0, 30):
        writer.add([power("R001", make_timestamp(1), 10, 3)], days_old)
        stream_feeds(
            warehouse, {POWER: writer.inbox}, continuous=False
        ).awaitTermination()
    assert warehouse.silver(POWER).read().count() == 2


def test_duplicate_json_key_does_not_drop_streamed_payloads(
    spark, demo_inputs, tmp_path
):
    new_session_inputs = Inputs(spark.newSession(), demo_inputs.folder)
    warehouse = deployment.create_scratch_warehouse(new_session_inputs, gold_tables=())
    writer = InboxWriter(tmp_path / "inbox", PAYLOAD_BATCHES)
    writer.add(
        [(1, "power", '[{"a": 1, "a": 2, "rack_id": "R1"}, {"rack_id": "R2"}]', START)]
    )
    stream_batches(warehouse, writer.inbox, continuous=False).awaitTermination()
    assert_same_rows(
        warehouse.silver(POWER).read().select("rack_id"), [("R1",), ("R2",)]
    )


def test_restreaming_feed_with_different_feed_set_raises(demo_inputs, tmp_path):
    warehouse = deployment.create_scratch_warehouse(demo_inputs)
    inboxes = {
        feed: InboxWriter(tmp_path / feed.name).inbox for feed in (SENSOR, POWER)
    }
    stream_feeds(
        warehouse, {POWER: inboxes[POWER]}, continuous=False
    ).awaitTermination()
    with pytest.raises(ValueError, match="would reload"):
        stream_feeds(warehouse, inboxes)


def test_monitor_rejects_table_owned_by_another_monitor(monitored):
    monitored(FAULT_SESSIONS, make_fault_reading(0))
    with pytest.raises(FileExistsError):
        monitored(SENSOR_STATE)


def test_later_reading_retracts_only_alert_in_partition(demo_inputs, tmp_path):
    warehouse = deployment.create_scratch_warehouse(
        demo_inputs, "dim_rack", gold_tables=("rack_alerts",)
    )
    writers = {feed: InboxWriter(tmp_path / feed.name) for feed in (SENSOR, POWER)}
    inboxes = {feed: writer.inbox for feed, writer in writers.items()}
    writers[POWER].add([power("R001", make_timestamp(1), 10, 1)])
    for temp_c, expected in [(50, [(50, True)]), (20, [])]:
        writers[SENSOR].add([sensor("R001", make_timestamp(1), temp_c)])
        stream_feeds(warehouse, inboxes, continuous=False).awaitTermination()
        alerts_df = warehouse.gold("rack_alerts").read()
        assert_same_rows(alerts_df.select("avg_temp_c", "overheated"), expected)


def test_lag_report_covers_every_streamed_table(spark, odd_dir):
    report = {
        row.table_name: row
        for row in queries.stream_refresh_lag(spark, odd_dir).collect()
    }
    tables = odd_fleet.generate_edge_case_tables()
    assert set(report) == {*(feed.silver_table for feed in FEEDS), *GOLD_TABLES}
    assert report["datacenter_efficiency"].input_rows == len(tables["power_raw"])
    assert report["sensor_readings"].input_rows == len(tables["sensor_raw"])
    assert all(
        row.refreshes > 1 and 0 < row.avg_lag_s <= row.max_lag_s
        for row in report.values()
    )


@pytest.mark.parametrize("file_count", [1, 6])
def test_replay_result_is_independent_of_file_count(spark, tmp_path, file_count):
    rows = [power("R1", make_timestamp(hour), hour) for hour in range(6)]
    writer = InboxWriter(tmp_path / "power_raw.parquet")
    for offset in range(file_count):
        writer.add(rows[offset::file_count], days_old=1)
    inputs = Inputs(spark, str(tmp_path))
    warehouse = deployment.create_scratch_warehouse(inputs, gold_tables=())
    replay_feeds(warehouse, inputs, [POWER])
    assert_same_rows(
        warehouse.silver(POWER).read().select("power_kw"), [(n,) for n in range(6)]
    )
    lag = compute_refresh_lag(warehouse).filter("table_name = 'power_data'").first()
    assert lag.refreshes > 1 and lag.input_rows == 6 and lag.max_lag_s < 3600


def test_monitor_writes_only_changed_rows(monitored):
    files_before = files_of(
        monitored(
            SENSOR_STATE, *(sensor(f"R{n}", make_timestamp(1), 20) for n in range(9))
        )
    )
    table = monitored(SENSOR_STATE, sensor("R1", make_timestamp(2), 21))
    assert (
        sum(pq.read_metadata(path).num_rows for path in files_of(table) - files_before)
        == 1
    )
    assert table.read().count() == 9


def test_late_and_future_readings_do_not_overwrite_sensor_state(monitored):
    monitored(SENSOR_STATE, sensor("R1", make_timestamp(5), 0, status="FAULT"))
    table = monitored(
        SENSOR_STATE,
        sensor("R1", make_timestamp(2), 21, loaded_at=make_timestamp(6)),
        sensor("R1", make_timestamp(99), 22, loaded_at=make_timestamp(6)),
    )
    expected = (
        "R1-temperature",
        "temperature",
        make_timestamp(5),
        "R1",
        "FAULT",
        0,
        make_timestamp(2),
        2,
    )
    assert to_tuples(table.read()) == [expected]


def test_late_fault_merges_sessions_across_midnight_exactly_once(monitored):
    table = monitored(
        FAULT_SESSIONS,
        make_fault_reading(-60, "WARNING"),
        make_fault_reading(60),
        make_fault_reading(121, "Offline"),
    )
    assert table.read().count() == 3
    with crash_in("table", committed=False):
        monitored(
            FAULT_SESSIONS, make_fault_reading(0), make_fault_reading(90, "Normal")
        )
    with crash_in("table", committed=True):
        monitored(FAULT_SESSIONS)
    assert_same_rows(
        monitored(FAULT_SESSIONS).read(),
        [
            ("S1", make_timestamp(-1), make_timestamp(1), 1, 2, 0),
            ("S1", make_timestamp(minutes=121), make_timestamp(minutes=121), 0, 0, 1),
        ],
    )


def test_fault_inside_long_session_updates_only_that_session(monitored):
    hourly_faults = [
        make_fault_reading(minutes) for minutes in range(0, 5 * 24 * 60, 60)
    ]
    table = monitored(FAULT_SESSIONS, *hourly_faults, make_fault_reading(20 * 24 * 60))
    files_before = files_of(table)
    monitored(FAULT_SESSIONS, make_fault_reading(30))
    assert sorted(to_tuples(table.read().select("faults"))) == [
        (1,),
        (len(hourly_faults) + 1,),
    ]
    assert [path.parent.name for path in files_of(table) ^ files_before] == [
        "event_date=2025-04-05"
    ]


def test_redelivered_payloads_are_deduplicated_across_restarts_and_crashes(monitored):
    first = power("R1", make_timestamp(minutes=40), 10)
    second = power("R1", make_timestamp(1), 20)
    monitored(SLIDING_POWER, first, first)
    with crash_in("table", committed=False):
        monitored(SLIDING_POWER, second)
    table = monitored(SLIDING_POWER, (first[0], make_timestamp(500)), second)
    assert_same_rows(
        table.read(),
        [
            ("R1", make_timestamp(0), 1, 10, 10),
            ("R1", make_timestamp(0.5), 2, 15, 20),
            ("R1", make_timestamp(1), 1, 20, 20),
        ],
    )


@pytest.mark.parametrize(("monitor", "rows"), [(SLIDING_POWER, 4), (FAULT_SESSIONS, 2)])
def test_monitors_handle_min_and_max_timestamps(monitored, monitor, rows):
    boundary_timestamps = [
        datetime(1, 1, 1, tzinfo=UTC),
        datetime(9999, 12, 31, 23, 59, tzinfo=UTC),
    ]
    readings = [
        sensor("R1", ts, 0, status="FAULT", power_kw=1, loaded_at=START)
        for ts in boundary_timestamps
    ]
    assert monitored(monitor, *readings).read().count() == rows
