"""Test models against brute-force results where exact, and on holdout data otherwise."""

import math
import sys
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from coldaisle.models import (
    clusters,
    cooling,
    evaluation,
    forecast,
    outliers,
    queries,
    risks,
)
from coldaisle.models.weather_fit import HUBER_DELTA, fit_huber_line
from coldaisle.plans.views import WarehouseViews
from coldaisle.schemas import FACILITY_READINGS, RACK_PERFORMANCE
from tests import telemetry
from tests.compare import assert_same_rows, run_reference_sql, to_tuples
from tests.odd_fleet import generate_edge_case_tables
from tests.telemetry import make_timestamp, make_df

CUTOFF = date(2025, 4, 6)
CUTOFF_TIME = datetime(2025, 4, 6, tzinfo=UTC)
FORECAST_TIME = datetime(2025, 4, 7, tzinfo=UTC)
ONE_HOUR = make_timestamp(1) - make_timestamp(0)
POWER_DRAW_SCHEMA = "rack_id string, timestamp timestamp, power_kw double"


def load_rack_series(data_dir, *columns):
    """Load each rack's hourly series from the reference SQL, skipping hours with a null in `columns`."""
    table = run_reference_sql("gold_rack_performance", data_dir)
    series = {}
    for row in to_tuples(
        table.select(["facility_id", "rack_id", "time_window", *columns])
    ):
        if None not in row[3:]:
            series.setdefault(row[:2], {})[row[2]] = row[3:]
    return series


def compute_roc_auc(labels, probabilities):
    positives = probabilities[labels][:, None]
    negatives = probabilities[~labels]
    return np.mean((positives > negatives) + 0.5 * (positives == negatives))


def error_ratio(scores, actual, predicted, baseline):
    valid_scores = scores.dropna(subset=[actual, baseline])
    assert len(valid_scores) >= 500
    errors = (
        valid_scores[[predicted, baseline]]
        .sub(valid_scores[actual], axis=0)
        .abs()
        .sum()
    )
    return errors[predicted] / errors[baseline]


def compute_huber_loss(residuals):
    abs_error = np.abs(residuals)
    return np.where(
        abs_error <= HUBER_DELTA,
        abs_error**2 / 2,
        HUBER_DELTA * (abs_error - HUBER_DELTA / 2),
    ).sum()


def find_min_huber_loss(x, y):
    """Find the minimum Huber loss by nested ternary search, which works because the loss is convex."""

    def ternary_search(objective, low, high):
        for _ in range(50):
            left = (2 * low + high) / 3
            right = (low + 2 * high) / 3
            low, high = (
                (low, right) if objective(left) < objective(right) else (left, high)
            )
        return objective(low)

    def min_loss_for_slope(slope):
        offsets = y - slope * x
        return ternary_search(
            lambda intercept: compute_huber_loss(offsets - intercept),
            offsets.min(),
            offsets.max(),
        )

    return ternary_search(min_loss_for_slope, -1, 1)


def test_outlier_scores_equal_squared_mahalanobis_distance(spark, data_dir):
    expected = []
    for rack, series in load_rack_series(data_dir, *outliers.FEATURE_COLUMNS).items():
        training = np.array(
            [values for time, values in series.items() if time < CUTOFF_TIME]
        )
        for time in (
            time for time in series if time >= CUTOFF_TIME and len(training) >= 24
        ):
            deviation = series[time] - training.mean(axis=0)
            score = float(deviation @ np.linalg.solve(np.cov(training.T), deviation))
            expected.append((*rack, time, len(training), score, score > 18.47))
    assert expected
    assert_same_rows(queries.rack_outlier_scores(spark, data_dir), expected)


def test_outlier_score_is_null_for_constant_or_collinear_features(spark, tmp_path):
    rows = []
    for hour in range(90, 121):
        temp = 20.0 + hour % 5
        humidity = 40.0 + hour % 3
        power_kw = 10.0 + hour % 7
        rows.append(
            (
                None,
                "constant",
                make_timestamp(hour),
                temp,
                40.0,
                power_kw,
                2.0 + hour % 3,
                None,
                None,
            )
        )
        rows.append(
            (
                None,
                "dependent",
                make_timestamp(hour),
                temp,
                humidity,
                power_kw,
                power_kw / 3,
                None,
                None,
            )
        )
    hourly_df = make_df(spark, RACK_PERFORMANCE, rows)
    scores = outliers.rack_outlier_scores(hourly_df, CUTOFF, str(tmp_path))
    assert to_tuples(scores.select("training_hours", "score", "outlier")) == 2 * [
        (30, None, False)
    ]


def test_weather_fit_minimizes_huber_loss(spark, data_dir):
    weather = to_tuples(run_reference_sql("hourly_weather", data_dir))
    weather = {(facility, time): temp for facility, time, temp, _ in weather if time}
    points = {}
    for facility, time, *_, pue in to_tuples(
        run_reference_sql("gold_facility_summary", data_dir)
    ):
        if pue is not None and weather.get((facility, time)) is not None:
            points.setdefault(facility, []).append((weather[facility, time], pue))
    fits = to_tuples(queries.robust_pue_weather_fit(spark, data_dir))
    assert (
        sorted(fit[0] for fit in fits)
        == sorted(f for f in points if len(points[f]) >= 24)
        != []
    )
    for facility, count, intercept, slope, loss in fits:
        x, y = np.array(points[facility]).T
        assert count == len(x) and loss == pytest.approx(
            compute_huber_loss(y - intercept - slope * x)
        )
        assert loss <= find_min_huber_loss(x, y) * 1.00001


def test_huber_fit_is_robust_to_outliers():
    x = np.arange(40.0)
    y = 1.2 + 0.01 * x
    assert fit_huber_line(x, y) == pytest.approx((1.2, 0.01, 0))
    y[[3, 30, 39]] = 500
    assert fit_huber_line(x, y)[:2] == pytest.approx((1.2, 0.01), abs=0.005)


def test_huber_fit_raises_when_not_converged():
    with pytest.raises(evaluation.ConvergenceError):
        fit_huber_line(np.arange(5.0), np.array([1, 1.1, 9, 1.3, 1.4]), max_steps=1)


def test_roc_auc_distinguishes_near_zero_probabilities(spark, many_partitions):
    rows = [(1e-9 * i, i >= 30) for i in range(40)]
    scores = make_df(spark, "probability double, label boolean", rows)
    assert evaluation.classification_quality(scores, "label").first().roc_auc == 1


def test_clusters_are_compact_and_saved_centroids_are_correct(
    spark, sample_dir, tmp_path
):
    readings = run_reference_sql("silver_power_data", sample_dir).to_pandas()
    readings = readings[readings.power_kw > 0].dropna(subset=["rack_id", "timestamp"])
    rack_stats = (
        readings.groupby("rack_id").power_kw.agg(["size", "mean"]).query("size >= 48")
    )
    hourly = readings.pivot_table(
        "power_kw", "rack_id", readings.timestamp.dt.hour
    ).loc[rack_stats.index]
    profiles = hourly.div(rack_stats["mean"], axis=0).fillna(1)

    power_df = WarehouseViews(spark, sample_dir).power_data()
    actual = clusters.rack_load_clusters(power_df, str(tmp_path)).toPandas()
    actual = actual.set_index("rack_id").sort_index()
    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert list(centroids.index) == [0, 1, 2, 3] and actual.readings.equals(
        rack_stats["size"]
    )
    assert list(distances.argmin(axis=1)) == list(actual.cluster)
    assert actual.distance.values == pytest.approx(distances.min(axis=1))
    assert (actual.distance**2).sum() <= 0.3 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()
    saved_model = pd.read_parquet(tmp_path / "model").sort_values("cluster")
    assert np.stack(saved_model.mean_profile) == pytest.approx(centroids.values)


def test_clusters_do_not_depend_on_partitioning(spark, odd_dir, request):
    expected = to_tuples(queries.rack_load_clusters(spark, odd_dir))
    request.getfixturevalue("many_partitions")
    assert_same_rows(queries.rack_load_clusters(spark, odd_dir), expected)


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_rare_profiles_get_their_own_cluster(spark, tmp_path, shapes):
    peak_hours = [*range(shapes), *30 * [0]]
    rows = [
        (f"R{i}", make_timestamp(hour), 2.0 if hour % 24 == peak_hour else 1.0)
        for i, peak_hour in enumerate(peak_hours)
        for hour in range(48)
    ]
    actual = clusters.rack_load_clusters(
        make_df(spark, POWER_DRAW_SCHEMA, rows), str(tmp_path)
    ).toPandas()
    assert actual.cluster.nunique() == shapes and actual.distance.max() < 1e-9


def test_cooling_model_beats_historical_ratio_baseline(spark, sample_dir):
    scores = queries.cooling_load_model(spark, sample_dir).toPandas()
    columns = ("avg_cooling_kw", "predicted_cooling_kw", "baseline_cooling_kw")
    assert error_ratio(scores, *columns) < 0.9


def test_cooling_model_scores_every_holdout_hour(spark, odd_dir):
    expected = []
    for rack, series in load_rack_series(
        odd_dir, "avg_power_kw", "avg_cooling_kw"
    ).items():
        series = {time: values for time, values in series.items() if values[0] > 0}
        power_sum, cooling_sum = np.sum(
            [series[time] for time in series if time < CUTOFF_TIME], axis=0
        )
        holdout_times = (time for time in series if time >= CUTOFF_TIME)
        expected += [
            (*rack, time, *series[time], series[time][0] * cooling_sum / power_sum)
            for time in holdout_times
        ]
    scores = queries.cooling_load_model(spark, odd_dir)
    assert_same_rows(scores.drop("predicted_cooling_kw"), expected)
    assert all(
        math.isfinite(kw) for (kw,) in to_tuples(scores.select("predicted_cooling_kw"))
    )


def test_cooling_model_uses_default_ratio_without_history_or_weather(spark, tmp_path):
    hourly_df = make_df(
        spark,
        RACK_PERFORMANCE,
        [(None, "R", make_timestamp(130), 20.0, 40.0, 10.0, 9.0, 1.9, 0.1)],
    )
    empty_weather_df = make_df(spark, FACILITY_READINGS, [])
    run = cooling.cooling_load_model(hourly_df, empty_weather_df, CUTOFF, str(tmp_path))
    assert_same_rows(
        run.scores,
        [
            (
                None,
                "R",
                make_timestamp(130),
                10,
                9,
                None,
                10 * cooling.DEFAULT_COOLING_RATIO,
            )
        ],
    )
    assert run.quality["rows"] == 0


def test_forecast_beats_rack_mean_baseline(spark, sample_dir, tmp_path):
    power_df = WarehouseViews(spark, sample_dir).power_data()
    run = forecast.rack_power_forecast(power_df, FORECAST_TIME.date(), str(tmp_path))
    columns = ("actual_power_kw", "forecast_power_kw", "baseline_power_kw")
    ratio = error_ratio(run.scores.toPandas(), *columns)
    assert ratio < 0.6 and run.quality["error_ratio"] == pytest.approx(ratio)


def test_forecast_covers_full_day_with_sparse_history(spark, tmp_path):
    rows = [("noon only", make_timestamp(12 - 24 * day), 5.0) for day in range(48)]
    rows += [("too short", make_timestamp(hour), 5.0) for hour in range(47)] + [
        ("noon only", make_timestamp(150), 9.0)
    ]
    run = forecast.rack_power_forecast(
        make_df(spark, POWER_DRAW_SCHEMA, rows), date(2025, 4, 7), str(tmp_path)
    )
    expected = [
        ("noon only", make_timestamp(h), 9 if h == 150 else None, 5, 5)
        for h in range(144, 168)
    ]
    assert_same_rows(run.scores, expected)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.rack_load_clusters, "distance"),
        (queries.rack_power_forecast, "forecast_power_kw"),
        (queries.cooling_load_model, "predicted_cooling_kw"),
    ],
)
def test_results_stay_finite_when_sums_overflow(spark, tmp_path, query, column):
    tables = generate_edge_case_tables()
    max_float = sys.float_info.max
    for hour in (10, 34, 130):
        tables["power_raw"] += 2 * [
            telemetry.power("R1", make_timestamp(hour), max_float, max_float)
        ]
    values = to_tuples(
        query(spark, telemetry.write_inputs(tmp_path, **tables)).select(column)
    )
    assert values and all(math.isfinite(value) for (value,) in values)


def test_overheat_label_uses_next_consecutive_hour(spark, odd_dir):
    expected = [
        (*rack, time, round(series[time + ONE_HOUR][0], 9) > 41)
        for rack, series in load_rack_series(odd_dir, "avg_temp_c").items()
        for time in series
        if time >= CUTOFF_TIME and time + ONE_HOUR in series
    ]
    scores = queries.overheat_prediction(spark, odd_dir).where(
        "probability BETWEEN 0 AND 1"
    )
    assert_same_rows(scores.drop("probability"), expected)


def test_overheat_model_meets_auc_and_brier_score_thresholds(spark, sample_dir):
    scores = queries.overheat_prediction(spark, sample_dir).toPandas()
    labels = scores.overheats_next.values
    probabilities = scores.probability.values
    assert compute_roc_auc(labels, probabilities) >= 0.9
    assert np.mean((probabilities - labels) ** 2) < labels.var()


def test_sensor_fault_model_labels_days_and_meets_auc_threshold(spark, sample_dir):
    readings = run_reference_sql("sensor_payloads", sample_dir).to_pandas()
    is_faulty = readings.status.isin(["WARNING", "FAULT", "Offline"])
    daily_counts = is_faulty.groupby(
        [readings.sensor_id, readings.timestamp.dt.date]
    ).agg(["size", "sum"])
    expected = [
        (sensor_id, day, reading_count, 10 * fault_count > reading_count)
        for (sensor_id, day), reading_count, fault_count in daily_counts.itertuples()
        if day >= CUTOFF and reading_count >= 10
    ]
    scores = queries.sensor_fault_prediction(spark, sample_dir)
    assert_same_rows(
        scores.where("probability BETWEEN 0 AND 1").drop("probability"), expected
    )
    scores = scores.toPandas()
    assert compute_roc_auc(scores.faulty_day.values, scores.probability.values) >= 0.72


def test_classification_metrics_match_their_definitions(spark):
    rows = [(True, 0.9), (True, 0.4), (False, 0.4), (False, 0.1), (False, 0.6)]
    scores = make_df(spark, "label boolean, probability double", rows)
    labels, probabilities = (np.array(column) for column in zip(*rows))
    brier_score = np.mean((probabilities - labels) ** 2)
    assert_same_rows(
        evaluation.classification_quality(scores, "label"),
        [(5, 2, compute_roc_auc(labels, probabilities), brier_score, labels.var())],
    )


def overwrite_values_since(df, time_column, start_time, column, value):
    should_overwrite = col(time_column) >= lit(start_time)
    return df.withColumn(column, when(should_overwrite, value).otherwise(col(column)))


class TestNoDataLeakage:
    """Changing data that is unavailable at prediction time must not change the predictions."""

    @pytest.fixture
    def views(self, spark, odd_dir):
        return WarehouseViews(spark, odd_dir)

    @pytest.fixture
    def assert_same_predictions(self, tmp_path):
        def check(predict, original_df, modified_df):
            expected = to_tuples(predict(original_df, str(tmp_path / "true")))
            assert expected
            assert_same_rows(predict(modified_df, str(tmp_path / "changed")), expected)

        return check

    def test_cooling(self, views, assert_same_predictions):
        def predict(hourly_df, output_dir):
            run = cooling.cooling_load_model(
                hourly_df, views.facility_readings(), CUTOFF, output_dir
            )
            return run.scores.drop("avg_cooling_kw")

        hourly_df = views.rack_performance().dropna(subset="avg_cooling_kw")
        modified_df = overwrite_values_since(
            hourly_df, "time_window", CUTOFF_TIME, "avg_cooling_kw", 99.0
        )
        assert_same_predictions(predict, hourly_df, modified_df)

    def test_forecast(self, views, assert_same_predictions):
        def predict(power_df, output_dir):
            run = forecast.rack_power_forecast(
                power_df, FORECAST_TIME.date(), output_dir
            )
            return run.scores.drop("actual_power_kw")

        power_df = views.power_data()
        modified_df = overwrite_values_since(
            power_df, "timestamp", FORECAST_TIME, "power_kw", 99.0
        )
        assert_same_predictions(predict, power_df, modified_df)

    def test_overheating(self, views, assert_same_predictions):
        def predict(hourly_df, output_dir):
            run = risks.overheat_prediction(
                hourly_df, views.facility_readings(), CUTOFF, output_dir
            )
            return run.scores.where(col("time_window") == CUTOFF_TIME).drop(
                "overheats_next"
            )

        hourly_df = views.rack_performance().dropna(subset="avg_temp_c")
        modified_df = overwrite_values_since(
            hourly_df, "time_window", CUTOFF_TIME + ONE_HOUR, "avg_temp_c", 50.0
        )
        assert_same_predictions(predict, hourly_df, modified_df)

    def test_sensor_faults(self, views, assert_same_predictions):
        def predict(readings_df, output_dir):
            run = risks.sensor_fault_prediction(
                readings_df, views.table("dim_sensor"), CUTOFF, output_dir
            )
            return run.scores.where(col("reading_date") == CUTOFF).drop("faulty_day")

        readings_df = views.sensor_readings("sensor_id", "status", "timestamp")
        modified_df = overwrite_values_since(
            readings_df, "timestamp", CUTOFF_TIME, "status", "FAULT"
        )
        assert_same_predictions(predict, readings_df, modified_df)
