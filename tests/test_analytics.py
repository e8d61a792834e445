"""Tests for analytics that have no reference SQL, plus edge cases for those that do."""

import math
import random
from collections import Counter
from datetime import date

import pytest

from coldaisle.analytics import diagnosis, queries, racks, sensors, sketches, zones
from coldaisle.analytics import power as power_analyses
from coldaisle.plans.views import WarehouseViews
from coldaisle.schemas import DIMENSIONS, INCIDENT_TICKETS
from tests.compare import (
    assert_matches_definition,
    assert_same_rows,
    run_reference_sql,
    to_tuples,
)
from tests.telemetry import (
    make_timestamp,
    make_df,
    power,
    sensor,
    weather,
    write_inputs,
)

RACK_TEMPERATURE_SCHEMA = (
    "facility_id string, rack_id string, time_window timestamp, avg_temp_c double"
)


def get_facility_readings(data_dir, *columns):
    """Return healthy, non-null sensor readings from the reference SQL as (facility, date, *columns)."""
    readings = run_reference_sql("attach_facility", data_dir).select(
        ["facility_id", "timestamp", *columns]
    )
    return [
        (row[0], row[1].date(), *row[2:])
        for row in to_tuples(readings)
        if None not in row
    ]


def test_approx_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    values_by_group = {}
    for *key, value in get_facility_readings(data_dir, "type", "value"):
        if key[2] in ("temperature", "humidity"):
            values_by_group.setdefault(tuple(key), []).append(value)
    estimates = to_tuples(queries.approx_climate_percentiles(spark, data_dir))
    assert sorted(row[:3] for row in estimates) == sorted(values_by_group)
    for *key, reading_count, p50, p95, p99 in estimates:
        values = sorted(values_by_group[tuple(key)])
        assert reading_count == len(values) and p50 <= p95 <= p99
        for quantile, estimate in ((0.5, p50), (0.95, p95), (0.99, p99)):
            min_rank = max(1, math.floor((quantile - 0.01) * reading_count))
            max_rank = min(reading_count, math.ceil((quantile + 0.01) * reading_count))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_percentiles_stay_accurate_with_skewed_rack(spark):
    readings_df = spark.range(600_000).selectExpr(
        "string(if(id < 200000, 0, id % 50)) AS rack_id",
        "'humidity' AS type",
        "timestamp_millis(id) AS timestamp",
        "id / 600000 AS value",
    )
    dim_rack = make_df(
        spark, DIMENSIONS["dim_rack"], [(str(n), "F", None, None) for n in range(50)]
    )
    [(*_, count, p50, p95, p99)] = to_tuples(
        sketches.estimate_climate_percentiles(readings_df, dim_rack)
    )
    assert count == 600_000 and (p50, p95, p99) == pytest.approx(
        (0.5, 0.95, 0.99), abs=0.005
    )


def test_approx_distinct_sensors_match_exact_counts_per_day_and_overall(
    spark, data_dir
):
    facilities_df = (
        WarehouseViews(spark, data_dir)
        .table("dim_facility")
        .select("facility_id", "datacenter_id")
    )
    facility_dcs = set(to_tuples(facilities_df.dropna()))
    rack_facilities = to_tuples(run_reference_sql("facility_racks", data_dir))
    rack_dcs = {
        (rack, dc)
        for rack, facility in rack_facilities
        for key, dc in facility_dcs
        if key == facility
    }
    readings = run_reference_sql("silver_sensor_readings", data_dir)
    sensor_ids = {}
    for rack, event_time, sensor_id in to_tuples(
        readings.select(["rack_id", "timestamp", "sensor_id"])
    ):
        for dc in (
            dc for key, dc in rack_dcs if key == rack and event_time and sensor_id
        ):
            for day in (event_time.date(), None):
                sensor_ids.setdefault((dc, day), []).append(sensor_id)
    estimates = to_tuples(queries.approx_reporting_sensors(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(sensor_ids.keys())
    for dc, day, count, estimate in estimates:
        exact_count = len(set(sensor_ids[dc, day]))
        assert count == len(sensor_ids[dc, day]) and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_sensor_sketch_size_is_bounded_at_high_cardinality(spark):
    readings_df = spark.range(300_000).selectExpr(
        "string(id % 200000) AS sensor_id",
        "'R' AS rack_id",
        "timestamp_seconds(id) AS timestamp",
    )
    dim_rack = make_df(spark, DIMENSIONS["dim_rack"], [("R", "F", None, None)])
    dim_facility = make_df(spark, DIMENSIONS["dim_facility"], [("F", "D", None, None)])
    daily_sketches_df = sketches.build_daily_sensor_sketches(
        readings_df, dim_rack, dim_facility
    )
    max_bucket_and_header_bytes = 2**sketches.DISTINCT_COUNT_BITS + 40
    assert all(
        len(row.sketch) <= max_bucket_and_header_bytes
        for row in daily_sketches_df.collect()
    )
    overall_row = (
        sketches.estimate_distinct_sensors(daily_sketches_df)
        .filter("reading_date IS NULL")
        .first()
    )
    assert overall_row.approx_sensors == pytest.approx(200_000, rel=0.05)


def assert_finds_heavy_hitters(heavy_hitters, exact_counts):
    total = exact_counts.total()
    estimates = {rack: estimate for _, rack, estimate, _ in heavy_hitters}
    assert {row[3] for row in heavy_hitters} == {total}
    assert all(
        rack in estimates
        for rack, count in exact_counts.items()
        if 200 * count >= total
    )
    assert all(250 * exact_counts[rack] >= total for rack in estimates)
    assert all(
        1000 * abs(exact_counts[rack] - estimates[rack]) <= total for rack in estimates
    )


def test_heavy_hitter_racks_match_exact_counts(spark, data_dir):
    heavy_hitters = to_tuples(queries.approx_chatty_racks(spark, data_dir))
    tables_by_feed = {
        "sensor": "silver_sensor_readings_refresh",
        "power": "silver_power_data",
    }
    for feed, table in tables_by_feed.items():
        exact_counts = Counter(
            run_reference_sql(table, data_dir)["rack_id"].drop_null().to_pylist()
        )
        assert_finds_heavy_hitters(
            [row for row in heavy_hitters if row[0] == feed], exact_counts
        )


def test_finds_heavy_hitters_when_rack_count_exceeds_sketch_capacity(spark):
    exact_counts = Counter({"flood": 70_000, "at the limit": 1000, "below": 790})
    exact_counts.update(map(str, range(200_000 - exact_counts.total())))
    rows = [(rack,) for rack in exact_counts.elements()]
    random.Random(5).shuffle(rows)
    readings_df = make_df(spark, "rack_id string", rows).repartition(70)
    assert_finds_heavy_hitters(
        to_tuples(sketches.find_heavy_hitter_racks({"sensor": readings_df})),
        exact_counts,
    )


def test_thermal_zones_are_independent_of_rack_block_size(spark, data_dir):
    zones_df = zones.thermal_zones(
        WarehouseViews(spark, data_dir).rack_performance(), racks_per_block=2
    )
    assert_matches_definition(zones_df, "thermal_zones", data_dir)


def test_thermal_zones_connect_racks_transitively_across_blocks(spark):
    def make_sine_rows(rack, phase, hours=range(24), facility="F"):
        return [
            (facility, rack, make_timestamp(h), math.sin(h * math.tau / 24 + phase))
            for h in hours
        ]

    chain_rows = [
        row for step in range(6) for row in make_sine_rows(f"c{5 - step}", 0.5 * step)
    ]
    constant_overlap_rows = [
        ("F", "flat", make_timestamp(hour), 22.1 if hour < 24 else 1e3)
        for hour in range(30)
    ]
    isolated_rows = (
        make_sine_rows("brief", 0, range(11))
        + make_sine_rows("c0", 0, facility="G")
        + constant_overlap_rows
    )
    zones_df = zones.thermal_zones(
        make_df(spark, RACK_TEMPERATURE_SCHEMA, chain_rows + isolated_rows),
        racks_per_block=2,
    )
    expected_isolated = [
        ("F", "brief", "brief", 1, 0),
        ("F", "flat", "flat", 1, 0),
        ("G", "c0", "c0", 1, 0),
    ]
    expected_connected = [
        ("F", f"c{step}", "c0", 6, 1 if step in (0, 5) else 2) for step in range(6)
    ]
    assert_same_rows(zones_df, expected_isolated + expected_connected)


def test_thermal_zones_are_independent_of_hour_chunk_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(zones, "HOURS_PER_CHUNK", 7)
    zones_df = zones.thermal_zones(WarehouseViews(spark, odd_dir).rack_performance())
    assert_matches_definition(zones_df, "thermal_zones", odd_dir)


def test_correlation_threshold_is_inclusive(spark):
    temp_offsets = {
        "a": [1, 1, -1, -1],
        "b": [7, 1, -1, -7],
        "c": [7.000001, 1, -1, -7.000001],
    }
    rows = [
        ("F", rack, make_timestamp(h), 20 + temp_offsets[rack][h % 4])
        for rack in temp_offsets
        for h in range(1200)
    ]
    zones_df = zones.thermal_zones(make_df(spark, RACK_TEMPERATURE_SCHEMA, rows))
    assert_same_rows(
        zones_df.select("rack_id", "links"), [("a", 1), ("b", 2), ("c", 1)]
    )


def test_incident_is_matched_to_ticket_with_longest_overlap(spark):
    schema = "rack_id string, started_at timestamp, ended_at timestamp"
    incidents = [
        (None, "A", make_timestamp(hour), make_timestamp(hour + 2), "weather")
        for hour in (0, 10, 20, 60)
    ]
    tickets = [
        (1, "A", make_timestamp(1.5), make_timestamp(10), "hardware_wear"),
        (2, " a", make_timestamp(0), make_timestamp(1), "Blocked airflow"),
        (3, "A", make_timestamp(19), None, "weather"),
        (4, "A", make_timestamp(60), make_timestamp(62), "see the notes"),
        (5, "B", make_timestamp(0), make_timestamp(99), "weather"),
    ]
    comparison_df = diagnosis.compare_diagnoses_to_tickets(
        make_df(spark, f"facility_id string, {schema}, likely_cause string", incidents),
        make_df(spark, INCIDENT_TICKETS, tickets),
    )
    expected = [("blocked_airflow", 1, 0.5), ("weather", 1, 0.5), (None, 2, None)]
    assert_same_rows(comparison_df, [("weather", *row) for row in expected])


def test_diagnoses_each_injected_root_cause(spark, tmp_path):
    sensor_raw, power_raw = [], []
    facility_by_rack = {
        rack: "F1"
        for rack in ("calm", "blocked", "worn", "uneven", "spike", "meter", "old")
    }
    for rack in facility_by_rack | {"outdoors": "F2"}:
        for hour in range(48):
            is_incident_hour = hour == 40
            is_overheating = is_incident_hour and rack in ("blocked", "outdoors", "old")
            cooling_kw = {
                "worn": 2 + hour / 40,
                "uneven": 5 if is_incident_hour else 2,
            }.get(rack, 2)
            sensor_raw.append(
                sensor(rack, make_timestamp(hour), 45 if is_overheating else 24)
            )
            power_raw.append(power(rack, make_timestamp(hour), 10, cooling_kw))
    power_raw += [
        power("meter", make_timestamp(40), 0, 9),
        power("uneven", make_timestamp(7), 10, 8),
    ]
    sensor_raw += [
        sensor("spike", make_timestamp(40), 150),
        *2 * [sensor("old", make_timestamp(40), 0, status="FAULT")],
    ]
    input_dir = write_inputs(
        tmp_path,
        sensor_raw=sensor_raw,
        power_raw=power_raw,
        facility_raw=[
            weather("F2", make_timestamp(40), 44, "Heat Alert"),
            weather("F1", make_timestamp(40), 20),
        ],
        dim_rack=[
            (rack, facility, None, None)
            for rack, facility in (facility_by_rack | {"outdoors": "F2"}).items()
        ],
        dim_sensor=[("old-temperature", "old", "temperature", "C", date(2020, 1, 1))],
    )
    diagnoses_df = queries.anomaly_cause_diagnosis(spark, input_dir).select(
        "rack_id", "likely_cause"
    )
    assert set(to_tuples(diagnoses_df)) == {
        ("blocked", "blocked_airflow"),
        ("worn", "hardware_wear"),
        ("uneven", "cooling_imbalance"),
        ("outdoors", "weather"),
        ("spike", "broken_sensor"),
        ("meter", "broken_sensor"),
        ("old", "broken_sensor"),
    }


def test_every_incident_has_exactly_one_diagnosis(spark, data_dir):
    diagnoses_df = queries.anomaly_cause_diagnosis(spark, data_dir).filter(
        "likely_cause IS NOT NULL"
    )
    columns = run_reference_sql("rack_anomaly_episodes", data_dir).column_names
    assert_matches_definition(
        diagnoses_df.select(columns), "rack_anomaly_episodes", data_dir
    )


def test_daily_energy_forward_fills_power_up_to_one_hour_and_splits_at_midnight(spark):
    samples = [
        (make_timestamp(23), 2.0),
        (make_timestamp(23.5), 4.0),
        (make_timestamp(23.5), 8.0),
        (make_timestamp(30), 100.0),
    ]
    schema = "rack_id string, timestamp timestamp, power_kw double"
    readings_df = make_df(spark, schema, 2 * [("R", *sample) for sample in samples])
    assert_same_rows(
        power_analyses.rack_daily_energy(readings_df),
        [("R", date(2025, 4, 1), 1.0, 4.0), ("R", date(2025, 4, 2), 0.5, 3.0)],
    )


def test_interpolates_gaps_of_up_to_six_hours(spark):
    schema = "rack_id string, type string, timestamp timestamp, value double"
    rows = [
        ("R", "temperature", make_timestamp(hour), float(hour)) for hour in (0, 7, 15)
    ]
    assert_same_rows(
        racks.rack_temperature_gap_fill(make_df(spark, schema, rows)),
        [("R", make_timestamp(hour), hour, 0 < hour < 7) for hour in (*range(8), 15)],
    )


def test_reporting_gap_must_exceed_two_hours(spark):
    timestamps = [
        make_timestamp(0),
        make_timestamp(2),
        make_timestamp(4, milliseconds=1),
    ]
    rows = [
        ("S", ts, make_timestamp(9))
        for ts in (*timestamps, make_timestamp(10), make_timestamp(-31 * 24))
    ]
    readings_df = make_df(
        spark, "sensor_id string, timestamp timestamp, loaded_at timestamp", rows
    )
    assert_same_rows(
        sensors.sensor_reporting_gaps(readings_df), [("S", *timestamps[1:], 7200.001)]
    )
