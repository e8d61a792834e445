"""Versioned tables made of immutable Parquet folders and a manifest of the active ones.

Spark writes every change to a new folder, which is then committed in a new manifest. Nothing is
ever overwritten or deleted, so a read sees a consistent snapshot however long it takes, and a
failed job leaves the table unchanged.
"""

import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, substring_index

from coldaisle.functions.time import utc_date
from coldaisle.schemas import column_names
from coldaisle.session import preferring
from coldaisle.sources import files

LOAD_ID = "load_id"
EVENT_DATE = "event_date"

# A date partition value as Spark writes it, such as "2025-04-01"; None means a null timestamp.
# Kept as a string because a window around an unset device clock can exceed Python's date range.
Day = str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_LOAD_ID_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]*")
_CHANGE_COLUMNS = "revision bigint, withdrawn boolean"
# Without concurrent writers, a task must buffer and sort all its rows before it writes any.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "8"}
# Apply the latest change for each key. Within a revision, an upsert takes priority over a delete.
_MERGE_CHANGES_SQL = """
SELECT {columns} FROM {{rows}} AS kept LEFT ANTI JOIN {{changes}} AS changed ON {same_key}
UNION ALL
SELECT {columns} FROM (
    SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY revision DESC, withdrawn) AS age
    FROM {{changes}})
WHERE age = 1 AND NOT withdrawn
"""


@dataclass(frozen=True)
class Table:
    """A versioned Parquet table. A table that has never been written reads as empty.

    ``time_column`` partitions the table by UTC date, so reads and rewrites can skip other
    partitions. ``by_load`` stores the load ID with each row. ``key`` enables row-level
    upserts.
    """

    spark: SparkSession
    path: str
    schema: str
    time_column: str | None = None
    by_load: bool = False
    key: tuple[str, ...] = ()

    def state(self) -> "State":
        """Return the current snapshot of the table."""
        manifest_name = files.find_max_name(self.spark, f"{self.path}/_lists/[0-9]*")
        if manifest_name is None:
            return State(self)
        manifest = json.loads(
            files.read_text(self.spark, f"{self.path}/_lists/{manifest_name}")
        )
        return State(
            self, int(manifest_name), tuple(manifest["folders"]), manifest["increment"]
        )

    def read(self) -> DataFrame:
        """Read all rows."""
        return self.state().read()

    def read_days(self, days: Collection[Day]) -> DataFrame:
        """Read the given date partitions without listing the files of any others."""
        return self.state().on(days).read()

    def read_between(self, start_date: date | None, end_date: date | None) -> DataFrame:
        """Read an inclusive date range. None leaves that end unbounded."""
        return self.state().between(start_date, end_date).read()

    def append(self, rows: DataFrame, load_id: str | None = None) -> "State":
        """Append rows and return a snapshot containing only the new folders."""
        snapshot = self.state()
        new_folders = self.write(rows.withColumn(LOAD_ID, lit(load_id).cast("string")))
        return snapshot.swap((), new_folders).only(new_folders)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table. ``rows`` may be derived from the table itself."""
        snapshot = self.state()
        snapshot.swap(snapshot.folders, self.write(rows))

    def replace_days(self, rows: DataFrame, days: Collection[Day]) -> None:
        """Overwrite the given date partitions, leaving the others untouched."""
        snapshot = self.state()
        snapshot.swap(snapshot.on(days).folders, self.write(rows))

    def empty(self) -> None:
        """Truncate the table."""
        if (snapshot := self.state()).folders:
            snapshot.swap(snapshot.folders, ())

    def upsert(
        self,
        rows: DataFrame,
        withdrawn: DataFrame | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``rows`` by key and delete the keys in ``withdrawn`` that are not upserted.

        Only the changes are written. They are merged on read until the table is compacted.
        """
        snapshot = self.state()
        changes = rows.withColumn("withdrawn", lit(False))
        if withdrawn is not None:
            changes = changes.unionByName(withdrawn.withColumn("withdrawn", lit(True)))
        changes = changes.withColumn("revision", lit(snapshot.version).cast("bigint"))
        new_folders = self._write(
            changes, "changes", f"{self.schema}, {_CHANGE_COLUMNS}"
        )
        replace(snapshot, increment=batch_id).swap((), new_folders)

    def write(self, rows: DataFrame, file_count: int | None = None) -> list[str]:
        """Stage rows in new folders, which readers do not see until ``swap`` commits them."""
        if LOAD_ID not in rows.columns:
            rows = rows.withColumn(LOAD_ID, lit(None).cast("string"))
        return self._write(rows, "rows", self.stored_schema, file_count)

    def gathered_by_day(self, rows: DataFrame) -> DataFrame:
        """Rebalance by date, splitting large days across tasks and giving small days one file."""
        dated_df = rows.withColumn(EVENT_DATE, utc_date(self.time_column))
        return dated_df.hint("rebalance", EVENT_DATE)

    def unused_folders(self) -> list[str]:
        """Return the paths missing from the current manifest, whether superseded or uncommitted."""
        write_dirs = [
            name for name in files.list_names(self.spark, self.path) if name != "_lists"
        ]
        folders = {folder for name in write_dirs for folder in self._folders_of(name)}
        return sorted(
            f"{self.path}/{folder}" for folder in folders - set(self.state().folders)
        )

    @property
    def stored_schema(self) -> str:
        return f"{self.schema}, {LOAD_ID} string" if self.by_load else self.schema

    def _write(
        self, rows: DataFrame, prefix: str, schema: str, file_count: int | None = None
    ) -> list[str]:
        write_dir = f"{prefix}-{uuid.uuid4().hex}"
        partition_cols = (
            {EVENT_DATE: utc_date(self.time_column)} if self.time_column else {}
        )
        rows = rows.select(*column_names(schema)).withColumns(partition_cols)
        if file_count:
            rows = rows.coalesce(file_count)
        elif partition_cols and self.key:
            # Keyed rows come from a shuffle, so every task holds every date. Bulk readings are
            # already in arrival order, so they are written without rebalancing.
            rows = self.gathered_by_day(rows)
        rows.write.partitionBy(*partition_cols).parquet(f"{self.path}/{write_dir}")
        return self._folders_of(write_dir)

    def _folders_of(self, write_dir: str) -> list[str]:
        if not self.time_column:
            return [write_dir]
        entries = files.list_names(self.spark, f"{self.path}/{write_dir}")
        return [
            f"{write_dir}/{entry}" for entry in entries if entry.startswith(EVENT_DATE)
        ]


@dataclass(frozen=True)
class State:
    """An immutable snapshot of a table, or of a subset of its folders.

    ``increment`` is the ID of the last streaming micro-batch committed to the table.
    """

    table: Table
    version: int = 0
    folders: tuple[str, ...] = ()
    increment: int | None = None

    def days(self) -> set[Day]:
        return set(map(day_of, self.folders))

    def paths(self) -> list[str]:
        return [f"{self.table.path}/{folder}" for folder in self.folders]

    def only(self, folders: Collection[str]) -> "State":
        return replace(self, folders=tuple(folders))

    def on(self, days: Collection[Day]) -> "State":
        return self.only([folder for folder in self.folders if day_of(folder) in days])

    def between(self, start: date | None, end: date | None) -> "State":
        start, end = (start or date.min).isoformat(), (end or date.max).isoformat()
        return self.on({day for day in self.days() if day and start <= day <= end})

    def changes(self) -> "State":
        """Select the folders that hold row-level upserts and deletes."""
        return self.only(
            [folder for folder in self.folders if folder.startswith("changes")]
        )

    def holding(self, load_id: str) -> "State":
        """Select the folders containing a load. Parquet statistics let the scan skip the rest."""
        df = self.scan().filter(col(LOAD_ID) == load_id)
        return self.only(
            [row[0] for row in df.select(self.folder_column()).distinct().collect()]
        )

    def folder_column(self) -> Column:
        """Return a column with the table-relative folder of each scanned row or file."""
        depth = 2 if self.table.time_column else 1
        relative_path = substring_index("_metadata.file_path", "/", -depth - 1)
        return substring_index(relative_path, "/", depth).alias("folder")

    def scan(self) -> DataFrame:
        """Read the base rows as stored, with their load ID and without applying changes."""
        return self._rows()._parquet(self.table.stored_schema)

    def read(self) -> DataFrame:
        """Read the snapshot's rows with all changes applied."""
        base_df = self._rows()._parquet(self.table.schema)
        if not self.changes().folders:
            return base_df
        changes_df = self.changes()._parquet(f"{self.table.schema}, {_CHANGE_COLUMNS}")
        return self.table.spark.sql(
            self._revised_rows(), rows=base_df, changes=changes_df
        )

    def sql(self) -> str:
        """Return a SQL query that reads this snapshot from any session."""
        base_relation = self._rows()._relation()
        if not self.changes().folders:
            return f"SELECT {', '.join(column_names(self.table.schema))} FROM {base_relation}"
        return self._revised_rows().format(
            rows=base_relation, changes=self.changes()._relation()
        )

    def swap(self, removed: Collection[str], added: Collection[str]) -> "State":
        """Commit the next version of this unfiltered snapshot. Fails if another job already has."""
        folders = (*sorted(set(self.folders) - set(removed)), *added)
        manifest = json.dumps({"folders": folders, "increment": self.increment})
        path = f"{self.table.path}/_lists/{self.version + 1:012d}"
        files.write_text_atomically(self.table.spark, path, manifest)
        return replace(self, version=self.version + 1, folders=folders)

    def _rows(self) -> "State":
        return self.only(
            [folder for folder in self.folders if folder.startswith("rows")]
        )

    def _parquet(self, schema: str) -> DataFrame:
        return self.table.spark.read.schema(schema).parquet(*self.paths())

    def _relation(self) -> str:
        if self.folders:
            return f"parquet.`{self.table.path}/{{{','.join(self.folders)}}}`"
        columns = map(str.split, self.table.schema.split(","))
        null_columns = ", ".join(
            f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in columns
        )
        return f"(SELECT {null_columns} LIMIT 0)"

    def _revised_rows(self) -> str:
        return _MERGE_CHANGES_SQL.format(
            columns=", ".join(column_names(self.table.schema)),
            key=", ".join(self.table.key),
            same_key=" AND ".join(
                f"kept.{name} <=> changed.{name}" for name in self.table.key
            ),
        )


def day_of(folder: str) -> Day:
    day = folder.partition(f"{EVENT_DATE}=")[2]
    return None if day in ("", _NULL_PARTITION) else day


def validate_load_id(load_id: str) -> str:
    """Return the load ID, or raise ValueError if it is not safe to use as a folder name."""
    if not _LOAD_ID_PATTERN.fullmatch(load_id):
        raise ValueError(
            f"A load id is made of letters, digits, '_', '.' and '-': {load_id!r}"
        )
    return load_id


def save(rows: DataFrame, path: str, *partitions: str) -> DataFrame:
    """Write rows to a new Parquet folder and read them back. Fails if the path exists."""
    with preferring(rows.sparkSession, _CONCURRENT_WRITER_CONF if partitions else {}):
        rows.write.partitionBy(*partitions).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
