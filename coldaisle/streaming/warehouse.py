"""Streaming ingestion that updates a warehouse as files arrive.

Each micro-batch is merged as a separate load. Arbitrarily late readings are accepted, so a
watermark could never evict streaming state. Running aggregates are therefore stored in the
warehouse, partitioned by day, and the stream itself is stateless.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from coldaisle.plans.deployment import compact_warehouse
from coldaisle.plans.revision import merge_load, update_racks
from coldaisle.plans.warehouse import Warehouse
from coldaisle.schemas import FEEDS, RACK_UPDATES, Feed
from coldaisle.session import preferring, run_concurrently
from coldaisle.sources import files
from coldaisle.sources.inbox import (
    BATCHES,
    REPLAY_MICRO_BATCHES,
    Inbox,
    read_inboxes,
    replay_to_inbox,
)
from coldaisle.sources.inputs import Inputs, repartition_for_parallelism
from coldaisle.streaming.freshness import RefreshLog, register_inboxes
from coldaisle.streaming.sinks import is_compaction_due, start_stream

# A micro-batch spans few days, so write tasks of the usual size would leave most cores idle.
_SMALL_WRITE_TASK_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}


def stream_batches(
    warehouse: Warehouse, inbox: Inbox, continuous: bool = True
) -> StreamingQuery:
    """Stream incoming payload batches through bronze and silver into gold."""
    return _start_feed_stream(warehouse, {BATCHES: inbox}, True, continuous)


def stream_feeds(
    warehouse: Warehouse,
    inboxes: Mapping[Feed, Inbox],
    continuous: bool = True,
    keep_raw: bool = True,
) -> StreamingQuery:
    """Update silver and gold as raw payloads arrive on any of the given feeds.

    The feeds arrive independently but share one query, so each micro-batch updates gold once.
    The checkpoint is tied to that set of feeds, so they must be resumed together.
    ``keep_raw=False`` skips bronze, for inboxes that are themselves the raw archive.
    """
    inboxes_by_name = {feed.name: inboxes[feed] for feed in FEEDS if feed in inboxes}
    return _start_feed_stream(warehouse, inboxes_by_name, keep_raw, continuous)


def stream_rack_updates(
    warehouse: Warehouse, inbox: Inbox, continuous: bool = True
) -> StreamingQuery:
    """Apply rack inventory updates as they arrive, serialized with the feed streams' writes."""
    return start_stream(
        inbox.stream(warehouse.spark, RACK_UPDATES),
        warehouse.progress_folder("streams/rack_updates"),
        lambda updates_df, batch_id: update_racks(warehouse, updates_df),
        continuous,
    )


def replay_feeds(
    warehouse: Warehouse,
    inputs: Inputs,
    feeds: Sequence[Feed],
    arrival_filter: Column | str = "true",
    increments: int = REPLAY_MICRO_BATCHES,
) -> None:
    """Stream archived raw feeds into silver and gold, optionally for one arrival period only.

    A later call with the same feeds resumes the same stream.
    """

    def populate_inbox(feed: Feed) -> Inbox:
        folder = warehouse.progress_folder(f"replayed/{feed.name}")
        return replay_to_inbox(
            inputs.table(feed.raw_table).filter(arrival_filter), folder, increments
        )

    inboxes = dict(
        zip(
            feeds,
            run_concurrently(inputs.spark, [partial(populate_inbox, f) for f in feeds]),
        )
    )
    stream_feeds(
        warehouse, inboxes, continuous=False, keep_raw=False
    ).awaitTermination()


def _start_feed_stream(
    warehouse: Warehouse, inboxes: Mapping[str, Inbox], keep_raw: bool, continuous: bool
) -> StreamingQuery:
    stream_name = "-".join(inboxes)
    for existing_name in files.list_names(
        warehouse.spark, warehouse.progress_folder("streams")
    ):
        if existing_name != stream_name and inboxes.keys() & existing_name.split("-"):
            raise ValueError(
                f"Streaming {stream_name} would reload what was streamed as {existing_name}"
            )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"stream-{stream_name}-{batch_id:09d}"
        # Re-reading the files is cheaper than caching their text, which is far larger.
        df = repartition_for_parallelism(batch_df)
        refresh_log = RefreshLog(warehouse, load_id, batch_df)
        dfs_by_feed = {
            feed: df.filter(col("feed") == feed.name) for feed in refresh_log.feeds
        }
        load = df if stream_name == BATCHES else dfs_by_feed
        merge_load(
            warehouse, load, load_id, keep_raw=keep_raw, on_refresh=refresh_log.note
        )
        refresh_log.save()
        if is_compaction_due(batch_id):
            compact_warehouse(warehouse)

    register_inboxes(warehouse, inboxes)
    stream_df = read_inboxes(warehouse.spark, inboxes, Inbox.stream)
    progress_folder = warehouse.progress_folder(f"streams/{stream_name}")
    with preferring(warehouse.spark, _SMALL_WRITE_TASK_SETTINGS):
        return start_stream(stream_df, progress_folder, merge_batch, continuous)
