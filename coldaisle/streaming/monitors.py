"""Streaming tables outside the warehouse: sensor state, fault sessions and rolling power.

Each monitor stores one table and its checkpoint in a dedicated folder, and resumes from
that checkpoint on restart.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex
from pyspark.sql.streaming import StreamingQuery

from coldaisle.functions.measures import fault_counts, all_not_null, value_when
from coldaisle.functions.time import HOUR, micros_between, offset_time, time_bucket
from coldaisle.operators.sequences import merge_intervals
from coldaisle.operators.silver import power_data, sensor_readings_all
from coldaisle.schemas import FAULTY_STATUSES, NORMAL, RAW
from coldaisle.sources import files
from coldaisle.sources.inbox import Inbox
from coldaisle.sources.tables import Table
from coldaisle.streaming.repeats import DeduplicatingSink
from coldaisle.streaming.sinks import (
    ChangeSet,
    UpsertSink,
    collect_distinct_dates,
    start_stream,
)

SESSION_GAP = HOUR
WINDOW_DURATION = "60 minutes"
SLIDE_DURATION = "30 minutes"


@dataclass(frozen=True)
class Monitor:
    """A streaming table, defined by a transform of raw payloads and a merge into stored rows.

    With ``drops_repeats``, streamed rows must have a ``digest`` column and are deduplicated on it.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    time_column: str | None
    changes: Callable[[DataFrame], DataFrame]
    revise: Callable[[Table, DataFrame], ChangeSet]
    drops_repeats: bool = False

    def table(self, spark: SparkSession, folder: str) -> Table:
        return Table(
            spark, f"{folder}/table", self.schema, self.time_column, key=self.key
        )

    def start(
        self, spark: SparkSession, inbox: Inbox, folder: str, continuous: bool = True
    ) -> StreamingQuery:
        """Start or resume the stream. Fails if the table exists without this monitor's progress."""
        table = self.table(spark, folder)
        progress_folder = f"{folder}/progress-{self.name}"
        if files.exists(spark, table.path) and not files.exists(spark, progress_folder):
            raise FileExistsError(
                f"{table.path} was not written by the {self.name} monitor"
            )
        sink = UpsertSink(table, self.revise)
        if self.drops_repeats:
            sink = DeduplicatingSink(f"{progress_folder}/digests", sink)
        return start_stream(
            self.changes(inbox.stream(spark, RAW)), progress_folder, sink, continuous
        )


def sensor_current_state(raw: DataFrame) -> DataFrame:
    """Return the latest reading per sensor and type, by event time rather than arrival time.

    Readings timestamped after their load time come from a faulty clock and are dropped, as they
    would mask every valid reading until that time. Streaming state is one row per sensor and type.
    """
    # The latest reading is the maximum by these columns, compared in this order.
    order_cols = ("timestamp", "loaded_at", "value", "status", "rack_id")
    readings = sensor_readings_all(raw, "sensor_id", "type", *order_cols)
    latest = F.max(struct(*order_cols))
    return (
        readings.filter(
            all_not_null("sensor_id", "type") & (col("timestamp") <= col("loaded_at"))
        )
        .groupBy("sensor_id", "type")
        .agg(
            *(
                latest[name].alias(name)
                for name in ("timestamp", "rack_id", "status", "value")
            ),
            F.max(value_when(col("status") == NORMAL, "timestamp")).alias(
                "last_normal_time"
            ),
            count("*").alias("readings"),
        )
    )


def upsert_sensor_states(states: Table, changed: DataFrame) -> ChangeSet:
    """Return a change set that upserts the state of each sensor that reported."""
    return ChangeSet(changed)


def digested_power(raw: DataFrame) -> DataFrame:
    """Return the valid power readings, each with a SHA-256 digest of its raw payload."""
    required_cols = ("rack_id", "timestamp", "power_kw")
    hashed_df = raw.withColumn("digest", unhex(sha2("raw_payload", 256)))
    return power_data(hashed_df, *required_cols, "digest").filter(
        all_not_null(*required_cols)
    )


def add_to_power_windows(windows: Table, readings: DataFrame) -> ChangeSet:
    """Merge new power readings into the stored aggregates of their sliding windows."""
    window = F.window("timestamp", WINDOW_DURATION, SLIDE_DURATION)
    new_df = readings.select(
        "rack_id",
        window["start"].alias("window_start"),
        lit(1).alias("readings"),
        col("power_kw").alias("avg_power_kw"),
        col("power_kw").alias("max_power_kw"),
    )
    days = collect_distinct_dates(new_df, "window_start")
    total_kw = F.sum(col("avg_power_kw") * col("readings"))
    merged_df = (
        windows.read_days(days)
        .join(new_df.select(*windows.key).distinct(), list(windows.key), "semi")
        .unionByName(new_df)
        .groupBy("rack_id", "window_start")
        .agg(
            F.sum("readings").alias("readings"),
            (total_kw / F.sum("readings")).alias("avg_power_kw"),
            F.max("max_power_kw").alias("max_power_kw"),
        )
    )
    return ChangeSet(merged_df)


def faulty_readings(raw: DataFrame) -> DataFrame:
    """Return the warning, fault and offline readings that have a sensor ID and timestamp."""
    readings = sensor_readings_all(raw, "sensor_id", "status", "timestamp")
    is_faulty = col("status").isin(*FAULTY_STATUSES)
    return readings.filter(is_faulty & all_not_null("sensor_id", "timestamp"))


def extend_fault_sessions(sessions: Table, faults: DataFrame) -> ChangeSet:
    """Merge new faulty readings into the stored sessions that they extend or connect.

    Readings in the same ``SESSION_GAP``-wide bucket always share a session, so they are
    pre-aggregated per bucket. This leaves few rows to merge even for a high-volume sensor.
    """
    buckets_df = faults.groupBy(
        "sensor_id", time_bucket("timestamp", SESSION_GAP).alias("bucket")
    ).agg(
        F.min("timestamp").alias("started_at"),
        F.max("timestamp").alias("ended_at"),
        *fault_counts(),
    )
    # Sessions are partitioned by end date, which can be much later than a matching reading's date.
    first_day = min(
        collect_distinct_dates(faults, offset_time("timestamp", -SESSION_GAP))
    )
    snapshot = sessions.state()
    candidates_df = snapshot.on(
        {day for day in snapshot.days() if day >= first_day}
    ).read()
    within_gap = [
        col("old.sensor_id") == col("new.sensor_id"),
        micros_between("old.ended_at", "new.started_at") <= SESSION_GAP,
        micros_between("new.ended_at", "old.started_at") <= SESSION_GAP,
    ]
    matched_df = candidates_df.alias("old").join(
        buckets_df.alias("new"), within_gap, "semi"
    )
    intervals_df = matched_df.unionByName(buckets_df.drop("bucket"))
    counts = [F.sum(name).alias(name) for name in ("warnings", "faults", "offline")]
    return ChangeSet(
        merge_intervals(intervals_df, ["sensor_id"], SESSION_GAP, *counts),
        withdrawn=matched_df,
    )


SENSOR_STATE = Monitor(
    name="sensor-state",
    schema=(
        "sensor_id string, type string, timestamp timestamp, rack_id string, status string, "
        "value double, last_normal_time timestamp, readings bigint"
    ),
    key=("sensor_id", "type"),
    time_column=None,
    changes=sensor_current_state,
    revise=upsert_sensor_states,
)
FAULT_SESSIONS = Monitor(
    name="fault-sessions",
    schema=(
        "sensor_id string, started_at timestamp, ended_at timestamp, warnings bigint, "
        "faults bigint, offline bigint"
    ),
    key=("sensor_id", "ended_at"),
    time_column="ended_at",
    changes=faulty_readings,
    revise=extend_fault_sessions,
)
SLIDING_POWER = Monitor(
    name="sliding-power",
    schema=(
        "rack_id string, window_start timestamp, readings bigint, avg_power_kw double, "
        "max_power_kw double"
    ),
    key=("rack_id", "window_start"),
    time_column="window_start",
    changes=digested_power,
    revise=add_to_power_windows,
    drops_repeats=True,
)
