"""Freshness metrics: how far the tables maintained by streams lag behind their inputs."""

import json
import time
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    now,
    timestamp_micros,
    unix_micros,
)

from coldaisle.functions.measures import null_to_zero
from coldaisle.functions.time import SECOND, micros_between
from coldaisle.plans.warehouse import GOLD_DEFINITIONS, Warehouse
from coldaisle.schemas import FEEDS, FRESHNESS_TARGET_SECONDS
from coldaisle.sources import files
from coldaisle.sources.inbox import Inbox, read_inboxes

_LOG_FOLDER = "refresh_log"
_INBOX_FOLDER = "inboxes"
_LOG_SCHEMA = (
    "files array<string>, refreshes array<struct<"
    "table_name string, input_rows bigint, arrived_us bigint, refreshed_us bigint>>"
)
_FEEDS_BY_TABLE = {
    **{feed.silver_table: [feed.name] for feed in FEEDS},
    **{
        name: [feed.name for feed in spec.feeds]
        for name, spec in GOLD_DEFINITIONS.items()
    },
}


def register_inboxes(warehouse: Warehouse, inboxes: Mapping[str, Inbox]) -> None:
    """Record a stream's inbox paths so the lag report can find its files while it is down."""
    for name, inbox in inboxes.items():
        entry_path = f"{warehouse.progress_folder(_INBOX_FOLDER)}/{name}"
        files.write_text(warehouse.spark, entry_path, inbox.path)


class RefreshLog:
    """Records file arrival times and table refresh times for one micro-batch."""

    def __init__(
        self, warehouse: Warehouse, load_id: str, increment: DataFrame
    ) -> None:
        # Safe to collect: one row per feed and file, and an inbox limits the files per micro-batch.
        self._arrivals = _aggregate_by_file(increment).collect()
        self._spark = warehouse.spark
        self._path = f"{warehouse.progress_folder(_LOG_FOLDER)}/{load_id}.json"
        self._refreshes: list[dict] = []
        self.feeds = [
            feed for feed in FEEDS if feed.name in {row.feed for row in self._arrivals}
        ]

    def note(self, table_name: str) -> None:
        """Record that a table was just refreshed, if the micro-batch contained input for it."""
        if inputs := [
            row for row in self._arrivals if row.feed in _FEEDS_BY_TABLE[table_name]
        ]:
            refresh = {
                "table_name": table_name,
                "input_rows": sum(row.input_rows for row in inputs),
                "arrived_us": min(row.arrived_us for row in inputs),
                "refreshed_us": time.time_ns() // 1000,
            }
            self._refreshes.append(refresh)

    def save(self) -> None:
        """Mark the micro-batch as complete. A replay does not overwrite an existing record."""
        record = {
            "files": [row.file for row in self._arrivals],
            "refreshes": self._refreshes,
        }
        if not files.exists(self._spark, self._path):
            files.write_text_atomically(self._spark, self._path, json.dumps(record))


def compute_refresh_lag(
    warehouse: Warehouse, target_seconds: int = FRESHNESS_TARGET_SECONDS
) -> DataFrame:
    """Return the current and historical refresh lag, with one row per silver and gold table.

    A file's arrival time is its modification time. ``current_lag_s`` is the age of the table's
    oldest unprocessed file, or 0 if there is none, so it keeps growing while a stream is down.
    A refresh's lag is the time from the arrival of its oldest file until the table was written.
    ``within_target`` is true if both the current lag and the last refresh's lag meet the target.
    """
    spark = warehouse.spark
    folder = warehouse.progress_folder(_LOG_FOLDER)
    files.make_folder(spark, folder)
    log_df = spark.read.schema(_LOG_SCHEMA).json(folder, mode="FAILFAST")
    refresh_lag = (col("refreshed_us") - col("arrived_us")) / SECOND
    history_df = (
        log_df.select(inline("refreshes"))
        .groupBy("table_name")
        .agg(
            count("*").alias("refreshes"),
            F.sum("input_rows").alias("input_rows"),
            timestamp_micros(F.max("refreshed_us")).alias("last_refreshed_at"),
            max_by(refresh_lag, "refreshed_us").alias("last_lag_s"),
            avg(refresh_lag).alias("avg_lag_s"),
            F.max(refresh_lag).alias("max_lag_s"),
            count_if(refresh_lag > target_seconds).alias("late_refreshes"),
        )
    )
    current_lag = micros_between(timestamp_micros(F.min("arrived_us")), now()) / SECOND
    backlog_df = (
        _build_table_feed_mapping(warehouse)
        .join(_find_pending_files(warehouse, log_df), "feed", "left")
        .groupBy("layer", "table_name")
        .agg(
            count_distinct("file").alias("pending_files"),
            null_to_zero(F.sum("input_rows")).alias("pending_rows"),
            null_to_zero(current_lag).alias("current_lag_s"),
        )
    )
    within_target = greatest("current_lag_s", "last_lag_s") <= target_seconds
    return (
        backlog_df.join(history_df, "table_name", "left")
        .select(*backlog_df.columns, *history_df.columns[1:])
        .fillna(0, ["refreshes", "input_rows", "late_refreshes"])
        .withColumns(
            {"target_lag_s": lit(target_seconds), "within_target": within_target}
        )
    )


def _aggregate_by_file(df: DataFrame) -> DataFrame:
    known_feeds_df = df.filter(col("feed").isin([feed.name for feed in FEEDS]))
    return known_feeds_df.groupBy("feed", "file").agg(
        count("*").alias("input_rows"),
        unix_micros(F.min("arrived_at")).alias("arrived_us"),
    )


def _build_table_feed_mapping(warehouse: Warehouse) -> DataFrame:
    tables = [
        (layer, name) for layer, name in warehouse.tables() if name in _FEEDS_BY_TABLE
    ]
    rows = [
        (layer, name, feed) for layer, name in tables for feed in _FEEDS_BY_TABLE[name]
    ]
    return warehouse.spark.sql(
        f"VALUES {', '.join(map(str, rows))} AS t(layer, table_name, feed)"
    )


def _find_pending_files(warehouse: Warehouse, log_df: DataFrame) -> DataFrame:
    spark = warehouse.spark
    folder = warehouse.progress_folder(_INBOX_FOLDER)
    names = files.list_names(spark, folder)
    inboxes = {
        name: Inbox(files.read_text(spark, f"{folder}/{name}")) for name in names
    }
    if not inboxes:
        return _aggregate_by_file(
            spark.createDataFrame([], "feed string, file string, arrived_at timestamp")
        )
    processed_df = log_df.select(explode("files").alias("file"))
    return _aggregate_by_file(read_inboxes(spark, inboxes, Inbox.read)).join(
        processed_df, "file", "left_anti"
    )
