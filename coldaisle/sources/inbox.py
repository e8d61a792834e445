"""Read inboxes (landing directories for incoming files) and replay stored tables into them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coldaisle.schemas import PAYLOAD_BATCHES, RAW
from coldaisle.session import new_run_folder
from coldaisle.sources import files

BATCHES = "batches"
FILES_PER_MICRO_BATCH = 1000
REPLAY_MICRO_BATCHES = 3

# By default Spark silently skips files more than a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Inbox:
    """A landing directory of Parquet files. ``files_per_increment`` caps the micro-batch size."""

    path: str
    files_per_increment: int = FILES_PER_MICRO_BATCH

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream existing and new files, adding ``file`` and ``arrived_at`` columns."""
        options = {
            "maxFilesPerTrigger": self.files_per_increment,
            "maxFileAge": _MAX_FILE_AGE,
        }
        return _with_arrival_time(
            spark.readStream.schema(schema).options(**options).parquet(self.path)
        )

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Batch-read the existing files, with the same columns as :meth:`stream`."""
        return _with_arrival_time(spark.read.schema(schema).parquet(self.path))


def read_inboxes(
    spark: SparkSession,
    inboxes: Mapping[str, Inbox],
    read_fn: Callable[[Inbox, SparkSession, str], DataFrame],
) -> DataFrame:
    """Union several inboxes with a ``feed`` column. Keys are feed names or ``BATCHES``."""
    inbox_dfs = [
        (
            read_fn(inbox, spark, PAYLOAD_BATCHES)
            if name == BATCHES
            else read_fn(inbox, spark, RAW).withColumn("feed", lit(name))
        )
        for name, inbox in inboxes.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), inbox_dfs)


def replay_to_inbox(
    df: DataFrame,
    folder: str | None = None,
    num_micro_batches: int = REPLAY_MICRO_BATCHES,
) -> Inbox:
    """Write stored rows to an inbox, split into files that span several micro-batches.

    Rows are copied in their stored order, without a shuffle, and their arrival time is the
    write time. If ``folder`` is omitted, a new inbox is created under the checkpoint directory.
    """
    spark = df.sparkSession
    folder = folder or new_run_folder(spark)
    existing_files = set(files.list_names(spark, folder))
    rows_per_file = ceil(
        df.count() / (num_micro_batches * spark.sparkContext.defaultParallelism)
    )
    df.write.mode("append").option("maxRecordsPerFile", rows_per_file).parquet(folder)
    new_files = [
        name
        for name in set(files.list_names(spark, folder)) - existing_files
        if name != "_SUCCESS"
    ]
    return Inbox(
        folder, min(ceil(len(new_files) / num_micro_batches), FILES_PER_MICRO_BATCH)
    )


def _with_arrival_time(df: DataFrame) -> DataFrame:
    """Add the source file's path as ``file`` and its modification time as ``arrived_at``."""
    return df.select(
        "*",
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_modification_time").alias("arrived_at"),
    )
