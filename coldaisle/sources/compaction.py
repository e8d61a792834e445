"""Compact the small files left by incremental writes without changing the table's data."""

from collections.abc import Callable
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from coldaisle.session import run_concurrently
from coldaisle.sources.tables import State, Table

TARGET_FILE_BYTES = 128_000_000


def compact(
    table: Table,
    target_bytes: int = TARGET_FILE_BYTES,
    combine: Callable[[DataFrame], DataFrame] | None = None,
) -> None:
    """Merge small files until each daily partition has at most one per ``target_bytes / 2`` bytes.

    Partitions already within that limit and directories of large files are left untouched.
    A partition with updated rows is rewritten in full with its changes applied. ``combine`` can
    aggregate rows during the rewrite. Compacted files are often smaller than the sum of their
    inputs, so sizes are rechecked after each pass.
    """

    def rewrite_partition(partition: State, size_bytes: int) -> list[str]:
        df = partition.read() if partition.changes().folders else partition.scan()
        df = combine(df) if combine else df
        return table.write(df, file_count=max(round(size_bytes / target_bytes), 1))

    while candidates := _find_compaction_candidates(
        state := table.state(), target_bytes / 2
    ):
        new_folders = run_concurrently(
            table.spark,
            [partial(rewrite_partition, *candidate) for candidate in candidates],
        )
        old_folders = [
            folder for partition, _ in candidates for folder in partition.folders
        ]
        state.swap(
            old_folders, [folder for folders in new_folders for folder in folders]
        )


def folder_sizes(state: State) -> DataFrame:
    """Return the number of data ``files`` and their total ``bytes`` for each ``folder``."""
    files_df = state.table.spark.read.format("binaryFile").load(state.paths())
    return files_df.groupBy(state.folder_column()).agg(
        count("*").alias("files"), F.sum("length").alias("bytes")
    )


def _find_compaction_candidates(
    state: State, small_file_bytes: float
) -> list[tuple[State, int]]:
    """Return the directories to merge and their total size for each day that needs compaction."""
    folder_stats = (
        {row.folder: row for row in folder_sizes(state).collect()}
        if state.folders
        else {}
    )

    def sum_stat(stat: str, *folders: str) -> int:
        return sum(folder_stats[folder][stat] for folder in folders)

    candidates = []
    for partition in (state.on([day]) for day in state.days()):
        if partition.changes().folders:
            candidates.append(partition)
        elif sum_stat("files", *partition.folders) > ceil(
            sum_stat("bytes", *partition.folders) / small_file_bytes
        ):
            small_file_folders = [
                f
                for f in partition.folders
                if sum_stat("bytes", f) < small_file_bytes * sum_stat("files", f)
            ]
            candidates.append(partition.only(small_file_folders))
    return [
        (candidate, sum_stat("bytes", *candidate.folders)) for candidate in candidates
    ]
