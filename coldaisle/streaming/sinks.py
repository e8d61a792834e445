"""Helpers for starting streams and writing their micro-batches to tables exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode
from pyspark.sql.streaming import StreamingQuery

from coldaisle.functions.time import utc_date
from coldaisle.schemas import FRESHNESS_TARGET_SECONDS
from coldaisle.session import cached, preferring
from coldaisle.sources.compaction import compact
from coldaisle.sources.tables import Day, Table

# A file can just miss a trigger, so the interval must be a small fraction of the freshness target.
TRIGGER_SECONDS = FRESHNESS_TARGET_SECONDS // 6

# Every micro-batch writes small files, which slow down reads until they are compacted.
INCREMENTS_PER_COMPACTION = 30

# Use RocksDB to keep streaming state off the JVM heap.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    df: DataFrame,
    progress_folder: str,
    process_batch: Callable[[DataFrame, int], None],
    continuous: bool,
) -> StreamingQuery:
    """Start or resume a query that calls ``process_batch`` on each batch of new or updated rows.

    If ``continuous`` is true, the query runs until it is stopped. Otherwise it processes the
    available files and terminates.
    """
    if continuous:
        trigger = {"processingTime": f"{TRIGGER_SECONDS} seconds"}
    else:
        trigger = {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{progress_folder}/checkpoint")
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    with preferring(df.sparkSession, _STATE_STORE_SETTINGS):
        return writer.start()


def collect_distinct_dates(df: DataFrame, *timestamp_cols: Column | str) -> set[Day]:
    """Return the distinct UTC dates in the given non-null timestamp columns."""
    dates_df = df.select(
        explode(array(*map(utc_date, timestamp_cols))).alias("day")
    ).distinct()
    return {row.day for row in dates_df.select(col("day").cast("string")).collect()}


def is_compaction_due(batch_id: int) -> bool:
    return (batch_id + 1) % INCREMENTS_PER_COMPACTION == 0


@dataclass(frozen=True)
class ChangeSet:
    """Rows to upsert, and ``withdrawn`` rows to delete unless their key is also upserted."""

    rows: DataFrame
    withdrawn: DataFrame | None = None


@dataclass(frozen=True)
class UpsertSink:
    """Upserts the changes that ``revise`` computes from each micro-batch and the stored rows.

    The changes and the batch ID are committed atomically, so a replayed micro-batch is
    detected and not applied twice.
    """

    table: Table
    revise: Callable[[Table, DataFrame], ChangeSet]

    def __call__(self, increment: DataFrame, batch_id: int) -> None:
        # Evaluate replayed micro-batches too, because that is what commits Spark's state store.
        with cached(increment) as batch_df:
            if batch_df.count() > 0 and self.table.state().increment != batch_id:
                change_set = self.revise(self.table, batch_df)
                self.table.upsert(change_set.rows, change_set.withdrawn, batch_id)
        if is_compaction_due(batch_id):
            compact(self.table)
