"""Incremental updates to an existing warehouse from new loads and rack inventory changes."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, when

from coldaisle.functions.measures import value_when
from coldaisle.operators.frames import join_null_safe
from coldaisle.operators.gold import merge_datacenter_days
from coldaisle.operators.hierarchy import apply_rack_updates, facility_racks
from coldaisle.operators.silver import build_silver_rows
from coldaisle.operators.totals import RACK_HOUR_KEY, rack_hour_totals
from coldaisle.plans.deployment import (
    LoadData,
    bronze_append,
    restate_gold_if_stale,
    rollback_load,
)
from coldaisle.plans.warehouse import Warehouse
from coldaisle.schemas import FEEDS, POWER, SENSOR, Feed
from coldaisle.session import run_concurrently
from coldaisle.sources.batches import payloads_by_feed
from coldaisle.sources.tables import LOAD_ID, Day, State

# Callback invoked with each table's name as soon as that table reflects a load.
RefreshListener = Callable[[str], None]

_AGGREGATED_FEEDS = (SENSOR, POWER)


@dataclass(frozen=True)
class _TotalsDelta:
    """The days whose totals changed, and the totals appended to them.

    ``added`` is None when all of the days are new or were recomputed in full.
    """

    days: set[Day]
    added: DataFrame | None


def merge_load(
    warehouse: Warehouse,
    load: LoadData,
    load_id: str,
    *,
    keep_raw: bool = True,
    on_refresh: RefreshListener = lambda name: None,
) -> None:
    """Append a load to silver and update the affected gold rows, however late the data is.

    The load's totals are appended to the stored ones, and only the gold rows that they change
    are computed and written. Earlier readings are not rescanned, and no file is rewritten.

    Reusing a ``load_id`` replaces the earlier attempt, which may have been applied fully,
    partially or not at all. Every day affected by any attempt is therefore recomputed from
    silver. This makes the merge idempotent and safe to retry after a failure at any step.

    ``keep_raw=False`` skips bronze, for raw feeds that are archived elsewhere. A later
    deployment rebuilds from bronze, and so omits such loads.
    """
    with warehouse.writing():
        restate_gold_if_stale(warehouse)
        is_first_attempt = not warehouse.has_begun(load_id)
        if keep_raw:
            raw = bronze_append(warehouse, load, load_id)
        else:
            warehouse.begin_load(load_id)
            raw = payloads_by_feed(load) if isinstance(load, DataFrame) else load
        if not is_first_attempt:
            _rollback_silver_load(warehouse, load_id)

        def append_silver(feed: Feed) -> State:
            table = warehouse.silver(feed)
            silver_df = build_silver_rows(raw[feed], feed, warehouse.profile)
            appended = table.append(table.gathered_by_day(silver_df), load_id)
            on_refresh(feed.silver_table)
            return appended

        jobs = [partial(append_silver, feed) for feed in raw]
        appended_by_feed = dict(zip(raw, run_concurrently(warehouse.spark, jobs)))
        readings = [
            appended_by_feed.get(feed) or State(warehouse.silver(feed))
            for feed in _AGGREGATED_FEEDS
        ]
        if warehouse.gold_tables:
            update_totals = _append_totals if is_first_attempt else _recompute_totals
            _refresh_gold(
                warehouse, update_totals(warehouse, readings, load_id), on_refresh
            )


def merge_actions(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Return the stored ``rack_performance`` rows with the latest load's merge action for each.

    ``merge_action`` is ``inserted`` where a feed's only readings came with the load,
    ``revised`` where the load added readings to an existing row, and ``kept`` elsewhere.
    The result is only valid until the next compaction.
    """
    totals_state = warehouse.totals().state()
    is_new = col(LOAD_ID).eqNullSafe(load_id)
    had_sensor_rows, had_power_rows = (
        F.sum(value_when(~is_new, name)) > 0 for name in ("sensor_rows", "power_rows")
    )
    action = when(had_sensor_rows & had_power_rows, "revised").otherwise("inserted")
    actions_df = (
        totals_state.on(totals_state.holding(load_id).days())
        .scan()
        .groupBy(*RACK_HOUR_KEY)
        .agg(when(bool_or(is_new), action).alias("merge_action"))
    )
    performance_df = warehouse.gold("rack_performance").read()
    return performance_df.join(actions_df, list(RACK_HOUR_KEY), "left").select(
        *performance_df.columns,
        coalesce("merge_action", lit("kept")).alias("merge_action"),
    )


def update_racks(warehouse: Warehouse, updates: DataFrame) -> None:
    """Upsert inventory updates into the rack dimension and restate all gold history.

    The full change log is retained, so each rack's latest update wins regardless of arrival
    order, and reapplying updates is idempotent.
    """
    dimension = warehouse.dimension("dim_rack")
    change_log = warehouse.rack_edits()
    with warehouse.writing():
        change_log.append(updates)
        dimension.replace(apply_rack_updates(dimension.read(), change_log.read()))
        restate_gold_if_stale(warehouse)


def _rollback_silver_load(warehouse: Warehouse, load_id: str) -> None:
    """Remove a load from silver, recording its days first since a retry could not recover them."""
    for feed in FEEDS:
        load_state = warehouse.silver(feed).state().holding(load_id)
        warehouse.note_load_days(load_id, load_state.days())
        rollback_load(load_state, load_id)


def _append_totals(
    warehouse: Warehouse, readings: list[State], load_id: str
) -> _TotalsDelta:
    existing_days = warehouse.totals().state().days()
    appended = warehouse.totals().append(
        rack_hour_totals(*map(State.read, readings)), load_id
    )
    return _TotalsDelta(
        appended.days(), appended.read() if appended.days() & existing_days else None
    )


def _recompute_totals(
    warehouse: Warehouse, readings: list[State], load_id: str
) -> _TotalsDelta:
    days = warehouse.note_load_days(load_id, set().union(*map(State.days, readings)))
    silver_dfs = [
        warehouse.silver(feed).state().on(days).scan() for feed in _AGGREGATED_FEEDS
    ]
    warehouse.totals().replace_days(
        rack_hour_totals(*silver_dfs, split_by=[LOAD_ID]), days
    )
    return _TotalsDelta(days, None)


def _refresh_gold(
    warehouse: Warehouse, delta: _TotalsDelta, on_refresh: RefreshListener
) -> None:
    totals = warehouse.totals().read_days(delta.days)

    def refresh_table(name: str) -> None:
        if delta.added is not None:
            _refresh_gold_table(warehouse, name, totals, delta)
        elif delta.days:
            warehouse.gold(name).replace_days(
                warehouse.gold_rows(name, totals), delta.days
            )
        on_refresh(name)

    run_concurrently(
        warehouse.spark,
        [partial(refresh_table, name) for name in warehouse.gold_tables],
    )


def _refresh_gold_table(
    warehouse: Warehouse, name: str, totals: DataFrame, delta: _TotalsDelta
) -> None:
    table = warehouse.gold(name)
    days = delta.days
    new_totals = delta.added

    def build_gold_rows(rack_hours: DataFrame) -> DataFrame:
        keys = rack_hours.select(*RACK_HOUR_KEY)
        return warehouse.gold_rows(
            name, join_null_safe(totals, keys, RACK_HOUR_KEY, "semi")
        )

    if name == "datacenter_efficiency":
        table.upsert(
            merge_datacenter_days(
                table.read_days(days), warehouse.gold_rows(name, new_totals)
            )
        )
    elif name == "facility_summary":
        racks = facility_racks(warehouse.dimension("dim_rack").read())
        affected_keys = new_totals.join(racks, "rack_id").select(*table.key).distinct()
        # A rack in two facilities also yields a partial row for the other one; filter that out.
        summary_df = build_gold_rows(affected_keys.join(racks, "facility_id"))
        table.upsert(join_null_safe(summary_df, affected_keys, table.key, "semi"))
    elif name == "rack_alerts":
        stale_alerts = join_null_safe(
            table.read_days(days),
            new_totals.select(*RACK_HOUR_KEY),
            RACK_HOUR_KEY,
            "semi",
        )
        table.upsert(build_gold_rows(new_totals), withdrawn=stale_alerts)
    else:
        table.upsert(build_gold_rows(new_totals))
