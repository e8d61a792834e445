"""Stream deduplication of redelivered readings, with no limit on how late a duplicate arrives."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coldaisle.functions.time import epoch_hour
from coldaisle.session import cached
from coldaisle.sources import files


@dataclass(frozen=True)
class DeduplicatingSink:
    """Deduplicates rows by ``digest`` across micro-batches before passing them to ``sink``.

    Digests never expire, so they are stored in Parquet under ``folder`` rather than in streaming
    state. A duplicate has the same ``timestamp`` as its original, so digests are partitioned by
    hour and a micro-batch reads only the partitions it touches. A replayed micro-batch ignores
    the digests it wrote itself, so it emits the same rows again.
    """

    folder: str
    sink: Callable[[DataFrame, int], None]

    def __call__(self, increment: DataFrame, batch_id: int) -> None:
        spark = increment.sparkSession
        with cached(
            increment.distinct().withColumn("hour", epoch_hour("timestamp"))
        ) as batch_df:
            batch_partitions = {
                f"hour={row.hour}"
                for row in batch_df.select("hour").distinct().collect()
            }
            existing_partitions = batch_partitions.intersection(
                files.list_names(spark, self.folder)
            )
            seen_df = spark.read.schema("digest binary, increment bigint").parquet(
                *(f"{self.folder}/{partition}" for partition in existing_partitions)
            )
            new_df = batch_df.join(
                seen_df.filter(col("increment") < batch_id), "digest", "left_anti"
            )
            self.sink(new_df.drop("digest", "hour"), batch_id)
            batch_id_col = lit(batch_id).cast("bigint").alias("increment")
            digests_df = new_df.select("hour", "digest", batch_id_col).hint(
                "rebalance", "hour"
            )
            digests_df.write.partitionBy("hour").mode("append").parquet(self.folder)
