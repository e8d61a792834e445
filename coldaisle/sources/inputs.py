"""Read the input tables with their declared schemas."""

from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from coldaisle.functions.time import utc_midnight
from coldaisle.schemas import DIMENSIONS, FEEDS, INPUTS, Feed


@dataclass(frozen=True)
class Inputs:
    """Reader for a directory with one ``<table>.parquet`` file or subdirectory per input table."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(INPUTS[name]).parquet(self.path(name))

    def raw(self, feed: Feed, arrival_filter: Column | str = "true") -> DataFrame:
        """Read a feed's payloads, optionally for one arrival period, ready for parallel parsing."""
        return repartition_for_parallelism(
            self.table(feed.raw_table).filter(arrival_filter)
        )

    def raw_feeds(self, arrival_filter: Column | str = "true") -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed, arrival_filter) for feed in FEEDS}

    def batches(self) -> DataFrame:
        """Read the payload batches, ready for parallel parsing."""
        return repartition_for_parallelism(self.table("payload_batches"))

    def dimensions(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in DIMENSIONS}


def arrival_period_filters(*boundary_dates: date) -> list[Column]:
    """Return predicates that split ``loaded_at`` into periods at UTC midnight on each date.

    The first and last periods are open-ended.
    """
    lower_bounds = [col("loaded_at") >= utc_midnight(day) for day in boundary_dates]
    return [
        has_started & ~has_ended
        for has_started, has_ended in pairwise([lit(True), *lower_bounds, lit(False)])
    ]


def repartition_for_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the scan would leave at least half of them idle.

    JSON compresses so well that a few file splits can be expensive to parse. Inputs with enough
    splits, including all large ones, are not shuffled. Partitioning is round-robin rather than
    by key because every row in a bulk load has the same arrival time.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores)
