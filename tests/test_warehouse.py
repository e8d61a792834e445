"""Tests for deploying, resetting and incrementally updating a persisted warehouse."""

import shutil
from datetime import date
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from coldaisle.plans import deployment, queries, revision
from coldaisle.plans.stock import summarize_tables
from coldaisle.plans.warehouse import GOLD_TABLES, Warehouse
from coldaisle.quality.audit import audit_gold
from coldaisle.schemas import PAYLOAD_BATCHES, POWER, RACK_UPDATES, RAW, SENSOR
from coldaisle.session import checkpoint, shared_folder
from coldaisle.sources.batches import with_redeliveries
from coldaisle.sources.compaction import compact
from coldaisle.sources.tables import Table
from tests import odd_fleet
from tests.compare import assert_same_rows, run_reference_sql, to_tuples
from tests.demo_fleet import DEMO_DIMENSIONS
from tests.telemetry import make_timestamp, make_df, power, sensor, write_inputs
from tests.warehouses import (
    assert_warehouse_matches_definitions,
    crash_in,
    get_executed_plans,
    files_of,
)

INITIAL_LOAD = {
    "sensor_raw": [sensor("R001", make_timestamp(hour), 20) for hour in (1, 25, 49)],
    "power_raw": [power("R001", make_timestamp(hour), 10, 3) for hour in (1, 25, 50)],
}
LATE_LOAD = {
    "sensor_raw": [
        sensor("R001", make_timestamp(1), 30),
        sensor("R001", make_timestamp(50), 22),
    ],
    "power_raw": [power("R001", make_timestamp(1), 14, 2), power("R004", None, 4, 1)],
}


@pytest.fixture(scope="module")
def first_deployment(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("deployment")
    input_dir = write_inputs(base_dir / "first", **INITIAL_LOAD, **DEMO_DIMENSIONS)
    return deployment.deploy(
        spark, input_dir, str(base_dir / "warehouse"), load_id="first"
    )


@pytest.fixture
def deployed(spark, first_deployment, tmp_path):
    """Return a per-test copy of the warehouse containing the initial load."""
    return Warehouse.open(
        spark, shutil.copytree(first_deployment.root, f"{tmp_path}/warehouse")
    )


@pytest.fixture
def both_loads(tmp_path):
    raw_tables = {name: INITIAL_LOAD[name] + LATE_LOAD[name] for name in INITIAL_LOAD}
    return write_inputs(tmp_path / "both", **raw_tables, **DEMO_DIMENSIONS)


def make_feed_dfs(spark, tables):
    return {
        feed: make_df(spark, RAW, tables[feed.raw_table]) for feed in (SENSOR, POWER)
    }


def test_reset_succeeds_when_tables_do_not_exist(spark, tmp_path):
    warehouse = deployment.reset_and_reload(
        spark, str(tmp_path), make_feed_dfs(spark, LATE_LOAD)
    )
    row_counts = dict(
        to_tuples(summarize_tables(warehouse).select("table_name", "row_count"))
    )
    assert (
        row_counts["power_data"],
        row_counts["facility_raw"],
        row_counts["rack_performance"],
    ) == (2, 0, 0)


def test_merge_updates_only_affected_partitions(spark, deployed, both_loads):
    def get_unaffected_files():
        paths = set().union(*(files_of(deployed.gold(name)) for name in GOLD_TABLES))
        return {path for path in paths if path.parent.name == "event_date=2025-04-02"}

    files_before = get_unaffected_files()
    revision.merge_load(deployed, make_feed_dfs(spark, LATE_LOAD), "late")
    assert (
        len(files_before) == len(GOLD_TABLES) and get_unaffected_files() == files_before
    )
    assert_warehouse_matches_definitions(deployed, both_loads)
    assert_same_rows(
        revision.merge_actions(deployed, "late").select("time_window", "merge_action"),
        [
            (make_timestamp(1), "revised"),
            (make_timestamp(25), "kept"),
            (make_timestamp(50), "inserted"),
        ],
    )


def test_single_late_reading_writes_one_row_per_table_without_rewriting_files(
    spark, deployed
):
    tables = [deployed.totals(), *map(deployed.gold, GOLD_TABLES)]
    files_before = list(map(files_of, tables))
    revision.merge_load(
        deployed,
        {POWER: make_df(spark, RAW, [power("R001", make_timestamp(49), 2, 1)])},
        "late",
    )
    for table, old_files in zip(tables, files_before):
        assert old_files < files_of(table)
        assert [
            pq.read_metadata(path).num_rows for path in files_of(table) - old_files
        ] == [1]


def test_reads_have_snapshot_isolation(spark, deployed):
    snapshot_dfs = [deployed.gold(name).read() for name in GOLD_TABLES]
    expected = [to_tuples(deployed.gold(name).read()) for name in GOLD_TABLES]
    revision.merge_load(deployed, make_feed_dfs(spark, LATE_LOAD), "late")
    deployment.compact_warehouse(deployed)
    deployment.reset_and_reload(spark, deployed.root, {})
    for snapshot_df, expected_rows in zip(snapshot_dfs, expected):
        assert_same_rows(snapshot_df, expected_rows)


def test_compaction_preserves_rows_across_crash_and_replay(spark, deployed, both_loads):
    revision.merge_load(deployed, make_feed_dfs(spark, LATE_LOAD), "late")
    with crash_in("sensor_readings", committed=False):
        deployment.compact_warehouse(deployed)
    deployment.compact_warehouse(deployed)
    assert_warehouse_matches_definitions(deployed, both_loads)
    compacted_files = list(map(files_of, deployed.all_tables()))
    assert all(
        len(paths) == len({path.parent.name for path in paths})
        for paths in compacted_files
    )
    deployment.compact_warehouse(deployed)
    assert list(map(files_of, deployed.all_tables())) == compacted_files
    revision.merge_load(deployed, make_feed_dfs(spark, LATE_LOAD), "late")
    assert deployed.bronze(SENSOR).read().count() == 5
    assert_warehouse_matches_definitions(deployed, both_loads)


def test_compaction_skips_large_files_and_reports_replaced_directories(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    table.append(spark.range(0, 10_000, numPartitions=1))
    [large_file] = files_of(table)
    small_file_dirs = [
        table.append(spark.range(0, 2, numPartitions=2)).paths()[0] for _ in range(2)
    ]
    compact(table, target_bytes=large_file.stat().st_size)
    assert large_file in files_of(table) and len(files_of(table)) == 2
    assert table.read().count() == 10_004 and table.unused_folders() == sorted(
        small_file_dirs
    )


def test_commit_from_stale_snapshot_raises_conflict(spark, tmp_path):
    table = Table(spark, str(tmp_path), "id bigint")
    stale_snapshot = table.state()
    table.append(spark.range(3))
    with pytest.raises(FileExistsError, match="Another job"):
        stale_snapshot.swap((), table.write(spark.range(5)))
    assert table.read().count() == 3


def test_batches_are_logged_once_and_rejected_batches_are_retained(spark, deployed):
    first_load = [
        (1, "power", "[{}, 7]", make_timestamp(2)),
        (2, "power", "[{}", make_timestamp(0)),
        (3, "ups", "[1]", make_timestamp(0)),
    ]
    second_load = [
        (4, "power", "[{}, 7]", make_timestamp(1)),
        (5, "sensor", "[ ]", make_timestamp(0)),
        (6, "power", "7", make_timestamp(0)),
    ]
    for load_id, rows in [("a", first_load), ("b", second_load), ("a", first_load)]:
        deployment.bronze_append(
            deployed, make_df(spark, PAYLOAD_BATCHES, rows), load_id
        )
    assert_same_rows(
        with_redeliveries(deployed.deliveries().read()).drop("feed", "loaded_at"),
        [
            (1, "loaded", 2, 1, 4),
            (2, "not_json", 0, 0, None),
            (3, "unknown_feed", 0, 0, None),
            (4, "loaded", 2, 1, None),
            (5, "empty", 0, 0, None),
            (6, "not_array", 0, 0, None),
        ],
    )
    assert_same_rows(
        deployed.refused_batches().read().drop("outcome"),
        first_load[1:] + second_load[1:],
    )
    assert deployed.bronze(POWER).read().count() == len(INITIAL_LOAD["power_raw"]) + 4


def test_audit_reports_exactly_the_stale_rows(spark, deployed, tmp_path):
    assert audit_gold(deployed, str(tmp_path / "before")).isEmpty()
    silver_table = deployed.silver(POWER)
    readings = [
        ("R001", 10, None, None, 5, make_timestamp(1)),
        ("R001", 10.000001, None, None, 3, make_timestamp(50)),
    ]
    silver_table.replace(
        make_df(
            spark,
            silver_table.schema,
            [*readings, ("R004", 4.0, None, None, None, None)],
        )
    )
    findings_df = audit_gold(deployed, str(tmp_path / "after"))
    assert_same_rows(
        findings_df.filter("table_name = 'datacenter_efficiency'").drop(
            "table_name", "rack_id"
        ),
        [
            (
                "DC01",
                None,
                make_timestamp(0),
                "outdated",
                "cooling_kw,efficiency,it_load_kw,pue",
                1.3,
                1.5,
            ),
            ("DC01", None, make_timestamp(24), "left_over", None, 1.3, None),
            ("DC02", None, None, "missing", None, None, None),
        ],
    )
    assert findings_df.count() == 8


def test_merge_load_is_idempotent(spark, deployed, both_loads):
    for load_id, tables in [
        ("late", LATE_LOAD),
        ("late", LATE_LOAD),
        ("first", INITIAL_LOAD),
    ]:
        revision.merge_load(deployed, make_feed_dfs(spark, tables), load_id)
    assert deployed.bronze(SENSOR).read().count() == 5
    assert_warehouse_matches_definitions(deployed, both_loads)


def test_corrected_load_replaces_previous_version_in_all_partitions(
    spark, deployed, both_loads
):
    misdated_load = {
        "sensor_raw": [sensor("R001", make_timestamp(99), 20)],
        "power_raw": [power("R001", make_timestamp(99), 9)],
    }
    for tables in (misdated_load, LATE_LOAD):
        revision.merge_load(deployed, make_feed_dfs(spark, tables), "late")
    assert_warehouse_matches_definitions(deployed, both_loads)


@pytest.mark.parametrize("table_name", ["power_data", "rack_hour_totals"])
def test_reload_after_crashed_correction_leaves_no_stale_partitions(
    spark, deployed, both_loads, table_name
):
    def make_misdated_load(hour):
        rows = [sensor("R001", make_timestamp(hour), 20)], [
            power("R001", make_timestamp(hour), 7)
        ]
        return make_feed_dfs(spark, dict(zip(("sensor_raw", "power_raw"), rows)))

    revision.merge_load(deployed, make_misdated_load(99), "late")
    with crash_in(table_name, committed=True):
        revision.merge_load(deployed, make_misdated_load(199), "late")
    revision.merge_load(deployed, make_feed_dfs(spark, LATE_LOAD), "late")
    assert_warehouse_matches_definitions(deployed, both_loads)


@pytest.mark.parametrize(
    ("table_name", "committed"),
    [
        ("rack_hour_totals", True),
        ("rack_hour_totals", False),
        ("facility_summary", False),
    ],
)
def test_merge_can_be_retried_after_crash(
    spark, deployed, both_loads, table_name, committed
):
    with crash_in(table_name, committed):
        revision.merge_load(deployed, make_feed_dfs(spark, LATE_LOAD), "late")
    revision.merge_load(deployed, make_feed_dfs(spark, LATE_LOAD), "late")
    assert_warehouse_matches_definitions(deployed, both_loads)


def test_rack_updates_restate_all_history_and_are_idempotent(spark, deployed, tmp_path):
    updates = [
        (1, "R001", "F03", "C9", None, make_timestamp(5)),
        (2, "R001", "F02", "B9", 1.0, make_timestamp(4)),
    ]
    for _ in range(2):
        revision.update_racks(deployed, make_df(spark, RACK_UPDATES, updates))
    dim_rack = [("R001", "F03", "C9", None), *DEMO_DIMENSIONS["dim_rack"][1:]]
    assert_same_rows(deployed.dimension("dim_rack").read(), dim_rack)
    updated_dimensions = DEMO_DIMENSIONS | {"dim_rack": dim_rack}
    assert_warehouse_matches_definitions(
        deployed,
        write_inputs(tmp_path / "edited", **INITIAL_LOAD, **updated_dimensions),
    )


@pytest.mark.parametrize("committed", [False, True])
def test_rack_updates_recover_from_crash_during_dimension_overwrite(
    spark, deployed, committed
):
    updates_df = make_df(
        spark, RACK_UPDATES, [(1, "R006", "F03", "C3", 9.0, make_timestamp(5))]
    )
    with crash_in("dim_rack", committed):
        revision.update_racks(deployed, updates_df)
    revision.update_racks(deployed, updates_df)
    assert deployed.dimension("dim_rack").read().count() == 6


def test_dimension_reload_restates_all_history_even_after_crash(spark, deployed):
    def reassign_facility(datacenter_id):
        table = deployed.dimension("dim_facility")
        facility_df = make_df(spark, table.schema, [("F01", datacenter_id, None, None)])
        deployment.load_dimensions(deployed, {"dim_facility": facility_df})

    def get_datacenter_ids():
        return to_tuples(
            deployed.gold("datacenter_efficiency").read().select("datacenter_id")
        )

    reassign_facility("DC02")
    assert get_datacenter_ids() == 3 * [("DC02",)]
    with crash_in("datacenter_efficiency", committed=False):
        reassign_facility("DC03")
    revision.merge_load(deployed, {}, "nothing")
    assert get_datacenter_ids() == 3 * [("DC03",)]


def test_published_tables_reflect_merge_and_reset_across_sessions(spark, deployed):
    files_before = list(map(files_of, deployed.all_tables()))
    for _ in range(2):
        deployed.publish()
    assert list(map(files_of, deployed.all_tables())) == files_before
    other_session = spark.newSession()
    count_sql = (
        "SELECT count(*) FROM gold.rack_performance JOIN gold.dim_rack USING (rack_id)"
    )
    assert to_tuples(other_session.sql(count_sql)) == [(2,)]
    revision.merge_load(deployed, make_feed_dfs(spark, LATE_LOAD), "late")
    assert to_tuples(other_session.sql(count_sql)) == [(3,)]
    assert_same_rows(
        other_session.table("gold.facility_summary"),
        deployed.gold("facility_summary").read(),
    )
    deployment.reset_and_reload(spark, deployed.root, {})
    assert to_tuples(other_session.sql(count_sql)) == [(0,)]
    assert "status" not in other_session.table("silver.sensor_readings").columns


def test_warehouse_catalog_describes_all_tables_after_both_loads(spark, odd_dir):
    catalog = queries.warehouse_catalog(spark, odd_dir, date(2025, 4, 2)).toArrow()
    summary_columns = ["layer", "table_name", "row_count"]
    expected = run_reference_sql("first_deployment", odd_dir).select(summary_columns)
    assert set(to_tuples(catalog.select(summary_columns))) == set(to_tuples(expected))
    raw_rows = odd_fleet.generate_edge_case_tables()["power_raw"]
    assert [row[2:] for row in to_tuples(catalog) if row[1] == "power_raw"] == [
        (
            "raw_payload",
            1,
            "string",
            len(raw_rows),
            sum(payload is None for payload, _ in raw_rows),
        ),
        ("loaded_at", 2, "timestamp", len(raw_rows), 0),
    ]


def test_directory_with_unmanaged_tables_is_not_overwritten(spark, tmp_path):
    existing_file = tmp_path / "gold" / "dim_rack" / "precious.txt"
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("keep")
    with pytest.raises(FileExistsError):
        deployment.reset_and_reload(spark, str(tmp_path), {})
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path))
    assert existing_file.exists()


@pytest.mark.parametrize("load_id", ["", "..", "../silver", "a/b", "*"])
def test_begin_load_rejects_path_unsafe_load_ids(spark, tmp_path, load_id):
    with pytest.raises(ValueError, match="load id"):
        Warehouse.open_or_create(spark, str(tmp_path)).begin_load(load_id)


def test_partition_overwrite_clears_partitions_without_new_rows(spark, tmp_path):
    schema = "time timestamp, value int"
    table = Table(spark, str(tmp_path / "table"), schema, "time")
    assert table.read().isEmpty()
    table.replace(
        make_df(
            spark,
            schema,
            [
                (make_timestamp(0), 1),
                (make_timestamp(24), 2),
                (make_timestamp(48), 3),
                (None, 4),
            ],
        )
    )
    table.replace_days(
        make_df(spark, schema, [(make_timestamp(1), 5)]),
        {"2025-04-01", "2025-04-02", None},
    )
    assert_same_rows(table.read(), [(make_timestamp(1), 5), (make_timestamp(48), 3)])
    assert_same_rows(
        table.read_between(date(2025, 4, 2), None), [(make_timestamp(48), 3)]
    )


def test_ad_hoc_queries_write_under_shared_directory(spark, odd_dir):
    data_files = queries.silver_facility_readings(spark, odd_dir).inputFiles()
    shared_dir = urlparse(shared_folder(spark)).path
    assert data_files and all(
        urlparse(path).path.startswith(shared_dir) for path in data_files
    )


def test_checkpoint_uses_configured_session_directory(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "coldaisle.session.shared_folder", lambda session: tmp_path.as_uri()
    )
    assert checkpoint(spark.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


@pytest.mark.parametrize("time_column", [None, "loaded_at"])
def test_load_directory_lookup_avoids_per_row_regex(spark, tmp_path, time_column):
    table = Table(spark, str(tmp_path / "raw"), RAW, time_column, by_load=True)
    raw_df = make_df(
        spark,
        RAW,
        [("{}", make_timestamp(1)), ("{}", make_timestamp(25)), ("{}", None)],
    )
    table.append(raw_df, "first")
    second_load = table.append(raw_df, "second")
    assert sorted(table.state().holding("second").folders) == sorted(
        second_load.folders
    )
    plan = get_executed_plans(spark, 1)[0]
    assert "file_path" in plan and "regexp" not in plan
