"""Warehouse deployment, reset and table maintenance."""

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coldaisle.operators.silver import build_silver_rows
from coldaisle.operators.totals import add_totals, rack_hour_totals
from coldaisle.plans.warehouse import GOLD_TABLES, Warehouse
from coldaisle.schemas import FEEDS, POWER, SENSOR, Feed, Profile, column_names
from coldaisle.session import cached, new_run_folder, run_concurrently
from coldaisle.sources import files
from coldaisle.sources.batches import (
    LOADED,
    deliveries,
    explode_elements,
    parse_batches,
)
from coldaisle.sources.compaction import TARGET_FILE_BYTES, compact
from coldaisle.sources.inputs import Inputs
from coldaisle.sources.tables import LOAD_ID, State, Table

# The ``raw_payload`` and ``loaded_at`` of each feed, or a DataFrame of delivered batches.
LoadData = Mapping[Feed, DataFrame] | DataFrame


def deploy(
    spark: SparkSession,
    source: str,
    target: str,
    load: LoadData | None = None,
    *,
    profile: Profile = Profile.INITIAL,
    load_id: str | None = None,
) -> Warehouse:
    """Create the warehouse at ``target``, or redeploy over an existing one.

    The load, by default the raw feeds in ``source``, is appended to bronze. The dimensions
    are overwritten with those in ``source``, and silver and gold are rebuilt from all of bronze.
    Pass a ``load_id`` so that a failed deployment can be retried without appending duplicates.
    """
    inputs = Inputs(spark, source)
    warehouse = Warehouse.open_or_create(spark, target, profile).with_profile(profile)
    load = inputs.raw_feeds() if load is None else load
    ingest_job = partial(bronze_append, warehouse, load, load_id)
    with warehouse.writing():
        run_concurrently(
            spark,
            [ingest_job, partial(_write_dimensions, warehouse, inputs.dimensions())],
        )
        rebuild(warehouse)
    return warehouse


def reset_and_reload(
    spark: SparkSession, target: str, load: LoadData, profile: Profile = Profile.REFRESH
) -> Warehouse:
    """Truncate and reload the warehouse at ``target``, keeping only its dimensions."""
    warehouse = (
        Warehouse.open_or_create(spark, target)
        .with_profile(profile)
        .with_new_generation()
    )
    with warehouse.writing():
        for table in warehouse.landing_tables():
            table.empty()
        bronze_append(warehouse, load)
        rebuild(warehouse)
    return warehouse


def create_scratch_warehouse(
    inputs: Inputs,
    *dimensions: str,
    profile: Profile = Profile.INITIAL,
    gold_tables: tuple[str, ...] = GOLD_TABLES,
) -> Warehouse:
    """Create a warehouse in the shared folder that contains only the given dimensions."""
    spark = inputs.spark
    warehouse = Warehouse.open_or_create(
        spark, new_run_folder(spark), profile, gold_tables
    )
    load_dimensions(warehouse, {name: inputs.table(name) for name in dimensions})
    return warehouse


def bronze_append(
    warehouse: Warehouse, load: LoadData, load_id: str | None = None
) -> dict[Feed, DataFrame]:
    """Append raw rows to bronze unchanged, and return them as stored.

    Each batch is exploded into its elements and recorded in the deliveries table.
    Appending again with the same ``load_id`` replaces the earlier attempt.
    """
    load_id = load_id or f"load-{uuid.uuid4().hex}"
    if warehouse.has_begun(load_id):
        for table in warehouse.landing_tables():
            rollback_load(table.state().holding(load_id), load_id)
    warehouse.begin_load(load_id)
    if isinstance(load, DataFrame):
        return _ingest_batches(warehouse, load, load_id)
    null_lit = lit(None)
    null_batch_columns = {
        "batch_id": null_lit.cast("bigint"),
        "element_index": null_lit.cast("int"),
    }
    raw = {feed: df.withColumns(null_batch_columns) for feed, df in load.items()}
    return _ingest_bronze(warehouse, raw, load_id)


def rollback_load(load_state: State, load_id: str) -> None:
    """Rewrite a load's folders without its rows. Compacted folders also contain other loads."""
    if load_state.folders:
        remaining_df = load_state.scan().filter(~col(LOAD_ID).eqNullSafe(load_id))
        load_state.table.state().swap(
            load_state.folders, load_state.table.write(remaining_df)
        )


def load_dimensions(warehouse: Warehouse, dimensions: Mapping[str, DataFrame]) -> None:
    """Overwrite stored dimensions with the given rows, unchanged, and restate all gold history."""
    with warehouse.writing():
        _write_dimensions(warehouse, dimensions)
        restate_gold_if_stale(warehouse)


def rebuild(warehouse: Warehouse) -> None:
    """Rebuild the silver tables from stored bronze, then the gold tables from stored silver."""
    run_concurrently(
        warehouse.spark, [partial(_rebuild_silver, warehouse, feed) for feed in FEEDS]
    )
    sensor = warehouse.silver(SENSOR).read()
    power = warehouse.silver(POWER).read()
    warehouse.totals().replace(rack_hour_totals(sensor, power))
    restate_gold(warehouse)


def restate_gold(warehouse: Warehouse) -> None:
    """Recompute every gold table from the stored totals and the current dimensions."""
    totals_state = warehouse.totals().state()
    marker_path = _restatement_marker_path(warehouse)

    def restate_table(name: str) -> None:
        if totals_state.folders:
            warehouse.gold(name).replace(warehouse.gold_rows(name, totals_state.read()))
        else:
            warehouse.gold(name).empty()

    run_concurrently(
        warehouse.spark,
        [partial(restate_table, name) for name in warehouse.gold_tables],
    )
    files.make_folder(warehouse.spark, marker_path)


def restate_gold_if_stale(warehouse: Warehouse) -> None:
    """Restate gold unless it already reflects the current dimension versions.

    Every merge also calls this, which completes any dimension update whose job failed midway.
    """
    if not files.exists(warehouse.spark, _restatement_marker_path(warehouse)):
        restate_gold(warehouse)


def compact_warehouse(
    warehouse: Warehouse, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files in all tables. Streams may be running and keep their progress."""

    def compact_table(table: Table) -> None:
        compact(
            table, target_bytes, add_totals if table == warehouse.totals() else None
        )

    with warehouse.writing():
        jobs = [partial(compact_table, table) for table in warehouse.all_tables()]
        run_concurrently(warehouse.spark, jobs)


def _ingest_bronze(
    warehouse: Warehouse, raw: Mapping[Feed, DataFrame], load_id: str
) -> dict:
    jobs = [
        partial(warehouse.bronze(feed).append, df, load_id) for feed, df in raw.items()
    ]
    return {
        feed: appended.read()
        for feed, appended in zip(raw, run_concurrently(warehouse.spark, jobs))
    }


def _ingest_batches(warehouse: Warehouse, batches: DataFrame, load_id: str) -> dict:
    with cached(parse_batches(batches)) as parsed_df:
        raw = {
            feed: explode_elements(parsed_df.filter(col("feed") == feed.name))
            for feed in FEEDS
        }
        rejected_df = parsed_df.filter(col("outcome") != LOADED)
        jobs = [
            partial(_ingest_bronze, warehouse, raw, load_id),
            partial(warehouse.deliveries().append, deliveries(parsed_df), load_id),
            partial(warehouse.refused_batches().append, rejected_df, load_id),
        ]
        return run_concurrently(warehouse.spark, jobs)[0]


def _write_dimensions(
    warehouse: Warehouse, dimensions: Mapping[str, DataFrame]
) -> None:
    if "dim_rack" in dimensions:
        warehouse.rack_edits().empty()
    jobs = [
        partial(warehouse.dimension(name).replace, df)
        for name, df in dimensions.items()
    ]
    run_concurrently(warehouse.spark, jobs)


def _restatement_marker_path(warehouse: Warehouse) -> str:
    rack, facility = (
        warehouse.dimension(name).state() for name in ("dim_rack", "dim_facility")
    )
    return f"{warehouse.root}/_state/restated/racks-{rack.version}-facilities-{facility.version}"


def _rebuild_silver(warehouse: Warehouse, feed: Feed) -> None:
    table = warehouse.silver(feed)
    raw = warehouse.bronze(feed).state().scan()
    table.replace(
        build_silver_rows(
            raw, feed, warehouse.profile, *column_names(table.stored_schema)
        )
    )
