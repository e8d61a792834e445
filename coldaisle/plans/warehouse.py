"""Table definitions and storage layout for a persisted warehouse."""

import json
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from coldaisle import schemas
from coldaisle.operators import gold
from coldaisle.operators.alerts import rack_alerts
from coldaisle.operators.totals import RACK_HOUR_KEY, add_totals
from coldaisle.plans.names import register_views, refresh_views
from coldaisle.schemas import DIMENSIONS, FEEDS, POWER, SENSOR, Feed, Profile
from coldaisle.sources import files
from coldaisle.sources.tables import LOAD_ID, Day, Table, validate_load_id

LAYERS = ("bronze", "silver", "gold")

_SETTINGS_FILE = "_warehouse.json"
_WRITE_LOCKS: dict[str, threading.RLock] = {}


@dataclass(frozen=True)
class GoldDefinition:
    """A gold table's inputs and the function that builds it from profile, totals and dimensions."""

    schema: str
    key: tuple[str, ...]
    feeds: tuple[Feed, ...]
    dimensions: tuple[str, ...]
    rows: Callable[..., DataFrame]


GOLD_DEFINITIONS = {
    "rack_performance": GoldDefinition(
        schemas.RACK_PERFORMANCE,
        key=(*gold.RACK_KEY, "time_window"),
        feeds=(SENSOR, POWER),
        dimensions=("dim_rack",),
        rows=lambda profile, *inputs: gold.rack_performance(*inputs),
    ),
    "facility_summary": GoldDefinition(
        schemas.FACILITY_SUMMARY,
        key=("facility_id", "time_window"),
        feeds=(SENSOR, POWER),
        dimensions=("dim_rack", "dim_facility"),
        rows=lambda profile, *inputs: gold.facility_summary(*inputs, profile),
    ),
    "datacenter_efficiency": GoldDefinition(
        schemas.DATACENTER_EFFICIENCY,
        key=("datacenter_id", "time_window"),
        feeds=(POWER,),
        dimensions=("dim_rack", "dim_facility"),
        rows=lambda profile, *inputs: gold.datacenter_efficiency(*inputs),
    ),
    "rack_alerts": GoldDefinition(
        schemas.RACK_ALERTS,
        key=(*gold.RACK_KEY, "time_window"),
        feeds=(SENSOR, POWER),
        dimensions=("dim_rack",),
        rows=lambda profile, *inputs: rack_alerts(gold.rack_performance(*inputs)),
    ),
}

# Default gold tables for a new warehouse.
GOLD_TABLES = ("rack_performance", "facility_summary", "datacenter_efficiency")


@dataclass(frozen=True)
class Warehouse:
    """Parquet tables under ``<root>/<layer>/<table>``.

    ``profile`` and ``gold_tables`` determine which derived tables are maintained. They are
    persisted with the warehouse so that later jobs use the same definitions. ``generation``
    changes on each reset, which makes streams restart from scratch.
    """

    spark: SparkSession
    root: str
    profile: Profile
    gold_tables: tuple[str, ...]
    generation: str

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open the existing warehouse at ``root``."""
        if not files.exists(spark, f"{root}/{_SETTINGS_FILE}"):
            raise FileNotFoundError(f"No warehouse at {root}")
        settings = json.loads(files.read_text(spark, f"{root}/{_SETTINGS_FILE}"))
        profile = Profile(settings["profile"])
        gold_tables = tuple(settings["gold_tables"])
        return cls(spark, root, profile, gold_tables, settings["generation"])

    @classmethod
    def open_or_create(
        cls,
        spark: SparkSession,
        root: str,
        profile: Profile = Profile.INITIAL,
        gold_tables: tuple[str, ...] = GOLD_TABLES,
    ) -> "Warehouse":
        """Open the warehouse at ``root``, or create it with these settings if it does not exist.

        Creation fails if a layer directory contains other data, so that no job can overwrite it.
        """
        if files.exists(spark, f"{root}/{_SETTINGS_FILE}"):
            return cls.open(spark, root)
        if any(files.list_names(spark, f"{root}/{layer}") for layer in LAYERS):
            raise FileExistsError(
                f"{root} holds tables that are not part of a warehouse"
            )
        if unknown_tables := set(gold_tables) - set(GOLD_DEFINITIONS):
            raise ValueError(f"Unknown gold tables: {sorted(unknown_tables)}")
        for layer in LAYERS:
            files.make_folder(spark, f"{root}/{layer}")
        return cls(
            spark, root, Profile(profile), gold_tables, _new_generation_id()
        )._saved()

    def with_profile(self, profile: Profile) -> "Warehouse":
        """Switch to the given profile. The derived tables must be rebuilt afterwards."""
        return (
            self
            if profile == self.profile
            else replace(self, profile=Profile(profile))._saved()
        )

    def with_new_generation(self) -> "Warehouse":
        """Start a new generation, discarding stream and load progress."""
        return replace(self, generation=_new_generation_id())._saved()

    def bronze(self, feed: Feed) -> Table:
        path = f"{self.root}/bronze/{feed.raw_table}"
        return Table(self.spark, path, schemas.BRONZE, by_load=True)

    def silver(self, feed: Feed) -> Table:
        path = f"{self.root}/silver/{feed.silver_table}"
        schema = schemas.silver_schema(feed, self.profile)
        return Table(self.spark, path, schema, "timestamp", by_load=True)

    def deliveries(self) -> Table:
        """Return the table that logs the ingestion outcome of each delivered batch."""
        return Table(
            self.spark,
            f"{self.root}/bronze/deliveries",
            schemas.DELIVERIES,
            by_load=True,
        )

    def refused_batches(self) -> Table:
        """Return the table of batches that produced no rows, with their raw text and the reason."""
        path = f"{self.root}/bronze/refused_batches"
        return Table(self.spark, path, schemas.REFUSED_BATCHES, by_load=True)

    def totals(self) -> Table:
        """Return the per-load rack-hour totals table, so gold updates never rescan readings."""
        path = f"{self.root}/_state/rack_hour_totals"
        schema = schemas.RACK_HOUR_TOTALS
        key = (*RACK_HOUR_KEY, LOAD_ID)
        return Table(self.spark, path, schema, "time_window", by_load=True, key=key)

    def rack_edits(self) -> Table:
        """Return the table of inventory updates made since the rack dimension was last loaded."""
        return Table(self.spark, f"{self.root}/_state/rack_edits", schemas.RACK_UPDATES)

    def dimension(self, name: str) -> Table:
        return Table(self.spark, f"{self.root}/gold/{name}", DIMENSIONS[name])

    def gold(self, name: str) -> Table:
        path = f"{self.root}/gold/{name}"
        definition = GOLD_DEFINITIONS[name]
        return Table(
            self.spark, path, definition.schema, "time_window", key=definition.key
        )

    def gold_rows(self, name: str, totals_df: DataFrame) -> DataFrame:
        """Compute a gold table's rows from partial totals and the stored dimensions."""
        definition = GOLD_DEFINITIONS[name]
        dim_dfs = [
            self.dimension(dim_name).read() for dim_name in definition.dimensions
        ]
        return definition.rows(self.profile, add_totals(totals_df), *dim_dfs)

    def tables(self) -> dict[tuple[str, str], Table]:
        """Return the user-facing tables, keyed by layer and name."""
        return {
            **{("bronze", feed.raw_table): self.bronze(feed) for feed in FEEDS},
            **{("silver", feed.silver_table): self.silver(feed) for feed in FEEDS},
            **{("gold", name): self.dimension(name) for name in DIMENSIONS},
            **{("gold", name): self.gold(name) for name in self.gold_tables},
        }

    def landing_tables(self) -> list[Table]:
        """Return the tables that store raw loads as delivered."""
        return [*map(self.bronze, FEEDS), self.deliveries(), self.refused_batches()]

    def all_tables(self) -> list[Table]:
        internal = [
            self.deliveries(),
            self.refused_batches(),
            self.totals(),
            self.rack_edits(),
        ]
        return [*self.tables().values(), *internal]

    def publish(self) -> None:
        """Register each table as a persistent view ``<layer>.<table>``. Later jobs refresh it."""
        with self.writing():
            register_views(self.tables())

    @contextmanager
    def writing(self) -> Iterator[None]:
        """Hold the warehouse write lock. Readers and writers never block each other.

        The lock serializes jobs and streams within this process. If another process modifies a
        table concurrently, the later of the two writes fails, and its job can be rerun.
        """
        with _WRITE_LOCKS.setdefault(self.root, threading.RLock()):
            yield
            refresh_views(self.spark, self.tables())

    def progress_folder(self, name: str) -> str:
        """Return a directory path for progress state that is discarded on reset."""
        return f"{self.root}/_state/generation-{self.generation}/{name}"

    def begin_load(self, load_id: str) -> None:
        """Mark a load as started, before any of its data is written."""
        files.make_folder(self.spark, self._load_folder(load_id))

    def has_begun(self, load_id: str) -> bool:
        return files.exists(self.spark, self._load_folder(load_id))

    def note_load_days(self, load_id: str, days: Collection[Day]) -> set[Day]:
        """Record the days a load affects, and return the union across all versions of the load."""
        load_dir = self._load_folder(load_id)
        files.write_text_atomically(
            self.spark, f"{load_dir}/days-{uuid.uuid4().hex}", json.dumps(list(days))
        )
        day_files = [
            name
            for name in files.list_names(self.spark, load_dir)
            if name.startswith("days")
        ]
        recorded_days = (
            json.loads(files.read_text(self.spark, f"{load_dir}/{name}"))
            for name in day_files
        )
        return set().union(*recorded_days)

    def _load_folder(self, load_id: str) -> str:
        return f"{self.progress_folder('loads')}/{validate_load_id(load_id)}"

    def _saved(self) -> "Warehouse":
        settings = {
            "profile": self.profile,
            "gold_tables": self.gold_tables,
            "generation": self.generation,
        }
        files.write_text(
            self.spark, f"{self.root}/{_SETTINGS_FILE}", json.dumps(settings)
        )
        return self


def _new_generation_id() -> str:
    return uuid.uuid4().hex[:12]
