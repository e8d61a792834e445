"""Test the skew-safe operators against brute-force results, with a third of the rows on one hot key."""

import random
import statistics
from collections import defaultdict
from itertools import groupby, pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    expr,
    spark_partition_id,
    timestamp_seconds,
)

from coldaisle.functions.time import MINUTE
from coldaisle.operators import ranking, sequences
from coldaisle.operators.components import connected_components
from coldaisle.operators.frames import join_null_safe, join_skewed
from tests.compare import assert_same_rows, to_tuples
from tests.telemetry import make_timestamp, make_df

pytestmark = pytest.mark.usefixtures("many_partitions")

POINT_SCHEMA = "key string, timestamp timestamp, value double"


@pytest.fixture
def chance():
    return random.Random(11)


def sample_skewed_key(rng):
    return "hot" if rng.random() < 1 / 3 else f"k{rng.randrange(40)}"


def group_into_series(rows):
    series = defaultdict(list)
    for key, *values in sorted(rows):
        series[key].append(values[0] if len(values) == 1 else tuple(values))
    return series


def generate_distinct_points(rng, count):
    key_times = {
        (sample_skewed_key(rng), make_timestamp(minutes=rng.randrange(600)))
        for _ in range(count)
    }
    return [
        (*key_time, rng.choice([1.0, 1.0, 1.0, 2.0])) for key_time in sorted(key_times)
    ]


def test_ranks_are_consecutive_across_partitions(spark, chance):
    rows = [(f"id{n:03d}", chance.choice([None, 1, 1, 1, 2, n])) for n in range(500)]
    order_by = [desc_nulls_last("value"), col("id")]
    ranked_df = ranking.with_rank(
        make_df(spark, "id string, value int", rows), order_by, "rank"
    )
    expected = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[0]))
    assert_same_rows(ranked_df, [(*row, rank) for rank, row in enumerate(expected, 1)])


def test_percentiles_and_medians_are_exact(spark, chance):
    rows = [
        (sample_skewed_key(chance), chance.choice([5.0, chance.random()]))
        for _ in range(1500)
    ]
    rows += [("single", 3.0), *(("twenty", float(n)) for n in range(20))]
    values_df = make_df(spark, "key string, value double", rows)
    percentiles = (1, 50, 95, 100)
    ranks = {
        f"p{percentile}": ranking.percentile_rank(percentile)
        for percentile in percentiles
    }
    counts_df = ranking.value_counts(values_df, ["key"], "value")
    series = group_into_series(rows).items()
    assert_same_rows(
        ranking.values_at_ranks(counts_df, ["key"], "value", ranks),
        [
            (key, len(v), *(v[(p * len(v) + 99) // 100 - 1] for p in percentiles))
            for key, v in series
        ],
    )
    assert_same_rows(
        ranking.exact_medians(values_df, ["key"], "value"),
        [(key, len(v), statistics.median(v)) for key, v in series],
    )


def test_next_time_is_found_across_populated_and_empty_hours(spark, chance):
    points = generate_distinct_points(chance, 600)
    actual_df = sequences.with_next_time(
        make_df(spark, POINT_SCHEMA, points), ["key"], "timestamp", "next"
    )
    expected = [
        (key, *point, next_point and next_point[0])
        for key, series in group_into_series(points).items()
        for point, next_point in pairwise([*series, None])
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("min_points", [1, 4])
def test_runs_are_merged_across_hour_boundaries(spark, chance, min_points):
    points = generate_distinct_points(chance, 900)
    expected = []
    for key, series in group_into_series(points).items():
        for value, run_points in groupby(series, key=lambda point: point[1]):
            times = [time for time, _ in run_points]
            if len(times) >= min_points:
                expected.append((key, times[0], times[-1], value, len(times)))
    runs_df = sequences.equal_value_runs(
        make_df(spark, POINT_SCHEMA, points), ["key"], "value", min_points
    )
    assert_same_rows(runs_df, expected)


def test_run_detection_scales_partition_count_with_input_size(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(sequences, "READINGS_PER_TASK", 100, raising=False)
    readings_df = spark.range(3000).select(
        (col("id") % 1000).alias("key"),
        timestamp_seconds("id").alias("timestamp"),
        (col("id") % 2).alias("value"),
    )
    runs_df = sequences.equal_value_runs(readings_df, ["key"], "value")
    runs_df.explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 2 and all(", 30)" in line for line in shuffles)
    partition_totals = (
        runs_df.groupBy(spark_partition_id())
        .agg(F.sum("points").alias("points"))
        .collect()
    )
    assert sum(row.points for row in partition_totals) == 3000
    assert max(row.points for row in partition_totals) <= 200


def test_intervals_merge_up_to_max_gap_inclusive(spark):
    minute_ranges = [(0, 100), (10, 20), (10, 10), (110, 111), (122, 123)]
    intervals = [
        (None, make_timestamp(minutes=start), make_timestamp(minutes=end))
        for start, end in minute_ranges
    ]
    intervals = make_df(
        spark, "key string, started_at timestamp, ended_at timestamp", intervals
    )
    assert_same_rows(
        sequences.merge_intervals(intervals, ["key"], 10 * MINUTE, F.count("*")),
        [
            (None, make_timestamp(0), make_timestamp(minutes=111), 4),
            (None, make_timestamp(minutes=122), make_timestamp(minutes=123), 1),
        ],
    )


@pytest.mark.parametrize("events_per_task", [3, sequences.EVENTS_PER_TASK])
def test_as_of_join_finds_latest_state_with_and_without_salting(
    spark, chance, events_per_task
):
    def generate_points(count):
        times = [make_timestamp(minutes=10 * step) for step in range(60)] + [
            make_timestamp(-9000),
            make_timestamp(9000),
        ]
        return [
            (sample_skewed_key(chance), chance.choice(times), chance.random())
            for _ in range(count)
        ]

    events = generate_points(600) + 50 * [
        ("hot", make_timestamp(3), 0.5),
        ("lonely", make_timestamp(3), 0.5),
    ]
    states = generate_points(200)
    joined_df = sequences.as_of_join(
        make_df(spark, POINT_SCHEMA, events),
        make_df(spark, POINT_SCHEMA, states),
        "key",
        events_per_task,
    )
    states_by_key = group_into_series(states)
    expected = [
        (
            key,
            time,
            value,
            *max((s for s in states_by_key[key] if s[0] <= time), default=(None, None)),
        )
        for key, time, value in events
    ]
    actual_df = joined_df.select("key", "timestamp", "value", "state.*").toDF(*"abcde")
    assert_same_rows(actual_df, expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark, chance):
    nodes = list(range(400))
    chance.shuffle(nodes)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:399]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise([*cycle, cycle[0]]),
    ]
    edges += [(nodes[399], nodes[399]), edges[0], edges[0][::-1]]
    roots_df = connected_components(make_df(spark, "node int, root int", edges))
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert sorted(to_tuples(roots_df)) == sorted(expected)


def test_skewed_join_between_aggregations_splits_partitions(spark, settings, capsys):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "if(id % 10 = 0, nullif(id, 10), -1) AS key", "id"
    )
    max_ids_df = skewed_df.groupBy("key").agg(F.max("id").alias("top"))
    id_ranges_df = (
        join_skewed(skewed_df, max_ids_df, ["key"])
        .groupBy("key")
        .agg(F.max(expr("top - id")))
    )
    actual = dict(id_ranges_df.collect())
    id_ranges_df.explain()
    assert "skew=true" in capsys.readouterr().out
    assert actual[-1] == 29_998 and None not in actual


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key string, a int", [(None, 1), ("x", 2)])
    right_df = make_df(spark, "key string, b int", [(None, 3)])
    assert_same_rows(
        join_null_safe(left_df, right_df, ["key"], "left"),
        [(None, 1, 3), ("x", 2, None)],
    )
