"""Time-series operators that stay parallel when a single series is very long.

A window over a whole series would put a high-volume sensor or facility into one task. These
operators partition by hour, and only each hour's boundary rows are compared across hours.
In that step, interior rows are partitioned by their hour and boundary rows share a null hour.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
)

from coldaisle.functions.measures import null_to_false, all_not_null
from coldaisle.functions.time import HOUR, micros_between, time_bucket
from coldaisle.operators.frames import join_skewed
from coldaisle.session import checkpoint

EVENTS_PER_TASK = 2_000_000
READINGS_PER_TASK = 400_000


def with_next_time(
    df: DataFrame, keys: Sequence[str], time_col: str, name: str
) -> DataFrame:
    """Add the next timestamp in each series, or null for the last. Timestamps must be distinct."""
    hour = time_bucket(time_col, HOUR)
    hour_window = Window.partitionBy(*keys, hour).orderBy(time_col)
    neighbors_df = df.withColumns(
        {
            "_previous": lag(time_col).over(hour_window),
            "_next": lead(time_col).over(hour_window),
        }
    )
    interior_hour = when(all_not_null("_previous", "_next"), hour)
    boundary_window = Window.partitionBy(*keys, interior_hour).orderBy(time_col)
    return neighbors_df.select(
        *df.columns, coalesce("_next", lead(time_col).over(boundary_window)).alias(name)
    )


def equal_value_runs(
    readings: DataFrame,
    keys: Sequence[str],
    value: str,
    min_points: int = 1,
    expected_rows: int | None = None,
) -> DataFrame:
    """Return the maximal runs of consecutive points with the same value (gaps and islands).

    Each series is deduplicated by ``timestamp``, keeping the greatest value. Values must not be
    null. Each run has its value, ``started_at``, ``ended_at`` and length in ``points``.

    Readings compress so well that partitions sized by shuffle bytes would each sort millions of
    rows. The partition count is instead based on ``expected_rows``, which is counted if omitted.
    """
    expected_rows = readings.count() if expected_rows is None else expected_rows
    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(expected_rows / READINGS_PER_TASK))
    hour_partition = Window.partitionBy(*keys, "_hour")
    hour_window = hour_partition.orderBy("timestamp")
    previous_value = lag(value).over(hour_window)
    partial_runs = (
        readings.withColumn("_hour", time_bucket("timestamp", HOUR))
        .repartition(num_partitions, *keys, "_hour")
        .withColumn(
            "_next_time",
            lead("timestamp").over(hour_partition.orderBy("timestamp", value)),
        )
        .filter(~col("_next_time").eqNullSafe(col("timestamp")))
        .withColumns(
            {
                "_changed": previous_value != col(value),
                "_opens": previous_value.isNull(),
                "_closes": lead(value).over(hour_window).isNull(),
            }
        )
        .withColumn("_piece", count_if("_changed").over(hour_window))
        .groupBy(*keys, "_hour", "_piece", value)
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("points"),
            F.max("_opens").alias("_opens"),
            F.max(col("_opens") | col("_closes")).alias("_at_edge"),
        )
        # Drop short interior runs early, since they cannot extend into an adjacent hour.
        .filter(col("_at_edge") | (col("points") >= min_points))
        .withColumn("_inside_hour", when(~col("_at_edge"), col("_hour")))
    )
    boundary_window = Window.partitionBy(*keys, "_inside_hour").orderBy("started_at")
    continues_run = col("_opens") & lag(value).over(boundary_window).eqNullSafe(
        col(value)
    )
    return (
        partial_runs.repartition(num_partitions, *keys, "_inside_hour")
        .withColumn("_starts", ~continues_run)
        .withColumn("_run", count_if("_starts").over(boundary_window))
        .groupBy(*keys, "_inside_hour", "_run", value)
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("points").alias("points"),
        )
        .filter(col("points") >= min_points)
        .select(*keys, "started_at", "ended_at", value, "points")
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], max_gap: int, *aggregates: Column
) -> DataFrame:
    """Merge intervals that overlap or are at most ``max_gap`` microseconds apart.

    Intervals run from ``started_at`` to ``ended_at``; ``aggregates`` are computed per merged
    interval. Each series runs in one task, so reduce it to a few intervals per hour first.
    """
    series_window = Window.partitionBy(*keys).orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        series_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_starts",
            ~null_to_false(micros_between(previous_max_end, "started_at") <= max_gap),
        )
        .withColumn("_span", count_if("_starts").over(series_window))
        .groupBy(*keys, "_span")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggregates,
        )
        .drop("_span")
    )


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    events_per_task: int = EVENTS_PER_TASK,
) -> DataFrame:
    """Add a ``state`` struct to each event with the latest row of ``states`` at or before it.

    Both sides need a non-null key and ``timestamp``. Timestamp ties go to the greatest state,
    compared column by column with nulls lowest. Unmatched events get a null ``state``.

    Events and states are merged in time order per key and hour, and each hour is seeded with
    the last state before it. An hour with more than ``events_per_task`` events is salted,
    and that hour's states are replicated to every salt bucket.
    """
    event_columns = events.columns
    partition_keys = [key, "_hour"]
    hour = time_bucket("timestamp", HOUR)
    events = checkpoint(
        events.withColumns({"_hour": hour, "_row": monotonically_increasing_id()})
    )
    state_columns = [name for name in states.columns if name not in (key, "timestamp")]
    states = checkpoint(
        states.groupBy(key, "timestamp").agg(
            F.max(struct("timestamp", *state_columns)).alias("state"),
            hour.alias("_hour"),
        )
    )
    salt_counts = events.groupBy(*partition_keys).agg(
        F.ceil(count("*") / events_per_task).alias("_shares")
    )

    salted_events = join_skewed(events, salt_counts, partition_keys).withColumn(
        "_share", pmod("_row", "_shares")
    )
    salted_states = (
        join_skewed(states, salt_counts, partition_keys)
        .unionByName(
            _carry_forward_states(states, salt_counts, key), allowMissingColumns=True
        )
        .withColumn("_share", explode(sequence(lit(0), col("_shares") - 1)))
    )
    # Nulls sort first: carried-forward states have a null timestamp, and all states a null _row.
    salted_window = Window.partitionBy(*partition_keys, "_share").orderBy(
        "timestamp", "_row"
    )
    return (
        salted_events.unionByName(salted_states, allowMissingColumns=True)
        .repartition(*partition_keys, "_share")
        .withColumn("state", last("state", ignorenulls=True).over(salted_window))
        .filter(all_not_null("_row"))
        .select(*event_columns, "state")
    )


def _carry_forward_states(
    states: DataFrame, salt_counts: DataFrame, key: str
) -> DataFrame:
    """Return the latest state from an earlier hour for each hour that has events."""
    hourly_last_states = states.groupBy(key, "_hour").agg(F.max("state").alias("state"))
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        salt_counts.join(hourly_last_states, [key, "_hour"], "full")
        .withColumn("state", last("state", ignorenulls=True).over(preceding_window))
        .filter(all_not_null("_shares", "state"))
    )
