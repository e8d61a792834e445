"""Entry points that run source queries against an input directory."""

from pyspark.sql import DataFrame, SparkSession

from coldaisle.sources import batches
from coldaisle.sources.inputs import Inputs


def flatten_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per element of every payload batch, regardless of feed."""
    return batches.flatten_payloads(Inputs(spark, data_dir).batches())
