"""Check gold metrics against hand-computed values and the row-level joins in the reference SQL."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coldaisle.operators import alerts
from coldaisle.plans.views import WarehouseViews
from coldaisle.schemas import Profile
from tests.compare import assert_matches_definition, assert_same_rows, to_tuples
from tests.demo_fleet import DEMO_DIMENSIONS
from tests.telemetry import START, make_timestamp, power, sensor, write_inputs

TEN_AM = make_timestamp(10)
LAST_MILLISECOND = make_timestamp(11, milliseconds=-1)


@pytest.fixture(scope="module")
def by_hand(spark, tmp_path_factory):
    sensor_raw = [
        sensor("R001", TEN_AM, 20),
        sensor("R001", make_timestamp(10, minutes=10), 40, "humidity"),
        sensor("R001", LAST_MILLISECOND, 0, status="FAULT"),
        sensor("R002", make_timestamp(10, minutes=20), 44),
        sensor("R003", make_timestamp(10, minutes=30), 0, status="Offline"),
        sensor("R004", make_timestamp(11), 25),
        sensor("R005", TEN_AM, 50, "humidity"),
    ]
    power_raw = [
        power("R001", make_timestamp(10, minutes=5), 10, 3),
        power("R001", make_timestamp(10, minutes=35), 14, 3),
        power("R002", make_timestamp(10, minutes=15), 16, 2),
        power("R003", make_timestamp(10, minutes=45), 10, 4),
        power("R004", LAST_MILLISECOND, 8, 2),
        power("R004", None, 4, 1),
        power("R005", TEN_AM, 0, 0),
        power("R999", TEN_AM, 5, 1),
    ]
    input_dir = tmp_path_factory.mktemp("by_hand")
    write_inputs(
        input_dir, sensor_raw=sensor_raw, power_raw=power_raw, **DEMO_DIMENSIONS
    )
    return WarehouseViews(spark, str(input_dir))


def test_rack_performance_requires_healthy_reading_and_power_in_same_hour(by_hand):
    assert_same_rows(
        by_hand.rack_performance(),
        [
            ("F01", "R001", TEN_AM, 20, 40, 12, 3, 1.25, 0.75),
            ("F01", "R002", TEN_AM, 44, None, 16, 2, 1.125, 0.875),
            ("F03", "R005", TEN_AM, None, 50, 0, 0, None, None),
        ],
    )


def test_refresh_profile_includes_faulty_zero_readings_in_averages(by_hand):
    performance_df = by_hand.rack_performance(Profile.REFRESH)
    assert_same_rows(
        performance_df.select("rack_id", "avg_temp_c", "pue"),
        [
            ("R001", 10, 1.25),
            ("R002", 44, 1.125),
            ("R003", 0, 1.4),
            ("R005", None, None),
        ],
    )


def test_initial_summary_counts_power_once_per_sensor_reading(by_hand):
    assert_same_rows(
        by_hand.facility_summary(),
        [
            ("F01", TEN_AM, 2 * (10 + 14) + 16, (2 * 20 + 44) / 3, 2, 78 / 64),
            ("F02", TEN_AM, 10, None, 1, 1.4),
            ("F03", TEN_AM, 8, None, 2, 1.25),
            ("F03", None, 4, None, 1, 1.25),
        ],
    )


def test_refresh_summary_multiplies_mean_power_by_active_racks(by_hand):
    assert_same_rows(
        by_hand.facility_summary(Profile.REFRESH),
        [
            ("F01", TEN_AM, 88 / 7 * 2, 84 / 5, 2, 108 / 88),
            ("F02", TEN_AM, 10, 0, 1, 1.4),
            ("F03", TEN_AM, 8, None, 2, 1.25),
            ("F03", None, 4, None, 1, 1.25),
        ],
    )


def test_datacenter_efficiency_groups_null_timestamps_separately(by_hand):
    assert_same_rows(
        by_hand.datacenter_efficiency(),
        [
            ("DC01", START, 50, 38, 12, 1.24, 0.76),
            ("DC02", START, 8, 6, 2, 1.25, 0.75),
            ("DC02", None, 4, 3, 1, 1.25, 0.75),
        ],
    )


@pytest.mark.parametrize(
    ("profile", "anomalous", "broken"),
    [
        (Profile.INITIAL, ["R002"], ["R005"]),
        (Profile.REFRESH, ["R002", "R003"], ["R003", "R005"]),
    ],
)
def test_alerts_for_each_profile(by_hand, profile, anomalous, broken):
    performance_df = by_hand.rack_performance(profile)
    assert (
        sorted(row.rack_id for row in alerts.rack_anomalies(performance_df).collect())
        == anomalous
    )
    assert (
        sorted(row.rack_id for row in alerts.broken_sensors(performance_df).collect())
        == broken
    )


def test_ratios_are_null_when_power_sums_to_zero_in_any_order(spark, tmp_path):
    power_raw = [power("R001", TEN_AM, kw, 1) for kw in (0.1, 0.2, -0.3)]
    views = WarehouseViews(
        spark, write_inputs(tmp_path, power_raw=power_raw, **DEMO_DIMENSIONS)
    )
    assert to_tuples(views.datacenter_efficiency().select("pue", "efficiency")) == [
        (None, None)
    ]


def test_pue_is_computed_for_near_zero_power(spark, tmp_path):
    power_raw = [power("R001", TEN_AM, 5e-10, 1e-10)]
    views = WarehouseViews(
        spark, write_inputs(tmp_path, power_raw=power_raw, **DEMO_DIMENSIONS)
    )
    assert_same_rows(views.facility_summary().select("pue"), [(1.2,)])


RACK_IDS = st.sampled_from(["A", "A", "B", None])
FACILITY_IDS = st.sampled_from(["F", "F", "G", None])
TIMESTAMPS = st.sampled_from(
    [make_timestamp(0), make_timestamp(0, minutes=59), make_timestamp(24), None]
)
METRIC_VALUES = st.none() | st.integers(-3, 9)
POWER_ROWS = st.builds(power, RACK_IDS, TIMESTAMPS, METRIC_VALUES, METRIC_VALUES)
SENSOR_ROWS = st.builds(
    sensor,
    RACK_IDS,
    TIMESTAMPS,
    METRIC_VALUES,
    st.sampled_from(["temperature", "humidity", "airflow"]),
    st.sampled_from(["Normal", "FAULT"]),
)


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.too_slow],
)
@given(
    sensor_raw=st.lists(SENSOR_ROWS, min_size=8, max_size=25),
    power_raw=st.lists(POWER_ROWS, min_size=8, max_size=25),
    dim_rack=st.lists(
        st.tuples(RACK_IDS, FACILITY_IDS, st.none(), st.none()), min_size=3
    ),
    dim_facility=st.lists(
        st.tuples(FACILITY_IDS, RACK_IDS, st.none(), st.none()), min_size=2
    ),
)
def test_weighted_aggregates_match_row_level_join(spark, tmp_path_factory, **tables):
    input_dir = write_inputs(tmp_path_factory.mktemp("drawn"), **tables)
    views = WarehouseViews(spark, input_dir)
    for name, gold_df in views.gold_tables().items():
        assert_matches_definition(gold_df, f"gold_{name}", input_dir)
    refresh_summary_df = views.facility_summary(Profile.REFRESH)
    assert_matches_definition(
        refresh_summary_df, "gold_facility_summary_refresh", input_dir
    )
