"""Test report filters, thresholds and the order in which each report applies its filters."""

from datetime import date

import pytest
from pyspark.errors import AnalysisException

from coldaisle import schemas
from coldaisle.operators import alerts
from coldaisle.plans.deployment import load_dimensions
from coldaisle.plans.warehouse import Warehouse
from coldaisle.reports import figures, pages, queries, selection
from coldaisle.reports.selection import DateRange
from tests.compare import assert_same_rows, to_tuples
from tests.demo_fleet import make_demo_dimensions
from tests.telemetry import make_timestamp, make_df

APRIL_1, APRIL_2, APRIL_3 = (date(2025, 4, day) for day in (1, 2, 3))


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    warehouse = Warehouse.open_or_create(spark, str(tmp_path_factory.mktemp("reports")))
    load_dimensions(warehouse, make_demo_dimensions(spark))
    rows_by_table = {
        "datacenter_efficiency": [
            ("DC01", make_timestamp(0), 100.0, 80.0, 20.0, 1.2, 0.8),
            ("DC01", make_timestamp(24), 10.0, 6.0, 4.0, 1.4, 0.6),
            ("DC01", None, 999.0, 0.0, 999.0, 2.0, 0.0),
            (None, make_timestamp(48), 10.0, 5.0, 5.0, 1.5, 0.5),
        ],
        "facility_summary": [
            ("F01", make_timestamp(0), 20.0, 22.0, 2, 1.2),
            ("F01", make_timestamp(24), 40.0, None, 4, 1.4),
            ("F01", make_timestamp(25), 90.0, 30.0, 1, 1.9),
            ("F03", make_timestamp(48), None, 25.0, 1, None),
        ],
        "rack_performance": [
            ("F01", "R001", make_timestamp(0), 45.0, 50.0, 10.0, 2.0, 1.2, 0.8),
            ("F03", "R004", make_timestamp(24), 0.0, 50.0, 10.0, 4.0, 1.4, 0.6),
            ("F03", "R004", make_timestamp(25), 50.0, 50.0, 10.0, 2.0, 1.2, 0.8),
        ],
    }
    for name, rows in rows_by_table.items():
        table = warehouse.gold(name)
        table.replace(make_df(spark, table.schema, rows))
    return warehouse


def test_date_range_ends_at_midnight_unless_whole_end_day_is_set(spark):
    times = [
        None,
        make_timestamp(-1),
        make_timestamp(0),
        make_timestamp(24),
        make_timestamp(25),
        make_timestamp(47),
        make_timestamp(48),
    ]
    df = make_df(spark, "time_window timestamp", [(time,) for time in times])

    def filter_times(date_range):
        return sorted(
            time for (time,) in to_tuples(selection.filter_date_range(df, date_range))
        )

    assert filter_times(DateRange(APRIL_1, APRIL_2)) == [
        make_timestamp(0),
        make_timestamp(24),
    ]
    assert filter_times(DateRange(APRIL_1, APRIL_2, whole_end_day=True)) == [
        make_timestamp(0),
        make_timestamp(24),
        make_timestamp(25),
        make_timestamp(47),
    ]
    assert filter_times(DateRange(start=APRIL_3)) == [make_timestamp(48)]
    assert filter_times(DateRange(APRIL_2, APRIL_1)) == []


@pytest.mark.parametrize(
    ("members", "kept"),
    [(None, 3), ([], 0), (["a", "a"], 1), (["A"], 0), ([None], 1), (["b", None], 2)],
)
def test_filter_members_keeps_matching_rows(spark, members, kept):
    df = make_df(spark, "id string", [("a",), ("b",), (None,)])
    assert selection.filter_members(df, "id", members).count() == kept


def test_metrics_at_thresholds_do_not_trigger_alerts(spark):
    metrics_by_rack = {
        "at the limits": (41.0, 0.69),
        "within noise": (41 + 1e-12, 0.69 - 1e-12),
        "unknown": (None, None),
        "hot": (41.001, None),
        "inefficient": (None, 0.689),
    }
    rows = [
        (None, rack, make_timestamp(0), temp_c, None, 1.0, None, 1.0, efficiency)
        for rack, (temp_c, efficiency) in metrics_by_rack.items()
    ]
    alerts_df = alerts.rack_alerts(make_df(spark, schemas.RACK_PERFORMANCE, rows))
    assert_same_rows(
        alerts_df.select("rack_id", "overheated", "inefficient", "broken"),
        [("hot", True, False, False), ("inefficient", False, True, False)],
    )


def test_pue_ranking_assigns_rank_target_flag_and_rating(spark):
    expected = [
        ("h", 1.29, 1, True, "Excellent"),
        ("g", 1.3, 2, True, "Good"),
        ("e", 1.5, 3, False, "Good"),
        ("f", 1.5 - 1e-12, 4, False, "Good"),
        ("d", 1.6, 5, False, "Moderate"),
        ("c", 2.0, 6, False, "Moderate"),
        ("b", 2.01, 7, False, "Poor"),
        ("a", None, 8, None, None),
    ]
    hourly_df = make_df(
        spark, "facility_id string, pue double", [row[:2] for row in expected]
    )
    assert_same_rows(figures.facility_pue_ranking(hourly_df), expected)


def test_latest_rows_breaks_ties_by_id(spark):
    rows = [(f"F{i:02d}", make_timestamp(hour)) for i in range(40) for hour in (0, 1)]
    latest_df = selection.get_latest_rows(
        make_df(spark, "facility_id string, time_window timestamp", rows)
    )
    assert to_tuples(latest_df)[-1] == (50, "F09", make_timestamp(0))


def test_datacenter_report_defaults_to_date_range_of_all_datacenters(warehouse):
    report = pages.datacenter_report(warehouse, ["DC01"])
    assert_same_rows(report["headline"], [(APRIL_1, APRIL_3, 1.3, 0.7, 110, 24)])
    assert_same_rows(report["pue_by_datacenter"], [("DC01", 1.3, 2)])
    empty_report = pages.datacenter_report(warehouse, [])
    assert_same_rows(empty_report["headline"], [(APRIL_1, APRIL_3, None, None, 0, 0)])


def test_facility_report_defaults_to_date_range_of_selected_scope(warehouse):
    scoped_report = pages.facility_report(warehouse, datacenter="DC01")
    assert_same_rows(scoped_report["performance"], [("F01", 60, 22, 3, 1.3, 20)])
    assert_same_rows(
        scoped_report["axis_ranges"],
        [("avg_power_per_rack", 10, 10, 9, 10.5), ("avg_temp_c", 22, 22, 21, 23)],
    )
    assert_same_rows(
        pages.facility_report(warehouse)["performance"].select(
            "facility_id", "total_power_kw"
        ),
        [("F01", 150), ("F03", 0)],
    )


def test_datacenter_and_facility_filters_are_mutually_exclusive(warehouse):
    with pytest.raises(ValueError, match="not both"):
        pages.facility_report(warehouse, datacenter="DC01", facilities=["F01"])


def test_facility_filter_does_not_apply_to_rack_alerts(warehouse, tmp_path):
    report = pages.publish(
        pages.rack_health_report(warehouse, facilities=[]), str(tmp_path)
    )
    assert {path.name for path in tmp_path.iterdir()} == set(report)
    assert to_tuples(report["alert_counts"]) == [(2, 2, 1)]
    assert report["anomalies"].count() == 2 and report["hourly_trend"].isEmpty()
    assert_same_rows(
        report["axis_ranges"],
        [("avg_temp_c", 0, 1, -1, 2), ("efficiency", 0, 1, -0.05, 1.05)],
    )


def test_publish_fails_if_output_exists(warehouse, tmp_path):
    (tmp_path / "headline").mkdir()
    with pytest.raises(AnalysisException, match="already exists"):
        pages.publish(pages.datacenter_report(warehouse), str(tmp_path))


@pytest.mark.parametrize(
    ("query", "newest_first"),
    [
        (queries.datacenter_selection_trend, False),
        (queries.facility_scope_trend, False),
        (queries.facility_with_datacenter, False),
        (queries.rack_range_trend, False),
        (queries.rack_health_report, True),
        (queries.gold_newest_first, True),
    ],
)
def test_rows_are_sorted_by_time_with_nulls_last(spark, odd_dir, query, newest_first):
    times = query(spark, odd_dir).toArrow()["time_window"].to_pylist()
    sorted_times = sorted(filter(None, times), reverse=newest_first)
    assert sorted_times and times[: len(sorted_times)] == sorted_times
