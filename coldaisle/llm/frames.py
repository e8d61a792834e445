"""DataFrame utilities shared by the corpus operators."""

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, from_json, lit, xxhash64

from coldaisle.llm.arrays import batch_slices
from coldaisle.session import new_run_folder, register_pickle_by_value

SLICE_BYTES = 1 << 19
# Accounts for per-row memory overhead, which applies even to empty texts.
MIN_ROW_BYTES = 256
DOCUMENT_KEY = ["doc_id", "text_hash"]


def utf8_bytes(col_name: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return coalesce(col(col_name), lit("")).cast("binary")


def text_hash() -> Column:
    """Hash the ``text`` column to distinguish rows with a duplicate or null ``doc_id``."""
    return xxhash64(utf8_bytes("text")).alias("text_hash")


def nested_literal(value: object, sql_type: str) -> Column:
    """Build a nested literal from a single JSON string, which Spark parses once at plan time."""
    return from_json(lit(json.dumps(value)), sql_type)


def iter_text_slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield consecutive slices of whole texts, each at most ``SLICE_BYTES`` plus its last text."""
    sizes = pc.binary_length(texts).to_numpy().clip(min=MIN_ROW_BYTES)
    return (
        texts[batch_slice].to_pylist()
        for batch_slice in batch_slices(sizes, SLICE_BYTES)
    )


def map_texts(
    func: Callable[[list[bytes]], pa.Array], result_type: str, col_name: str = "text"
) -> Column:
    """Apply ``func`` to slices of a text column as an Arrow UDF, producing one value per text.

    Slicing keeps the function's memory usage independent of the session's Arrow batch size.
    The UDF is marked nondeterministic only so that Spark evaluates it once, instead of
    inlining it into every filter that references it.
    """

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(text_slice) for text_slice in iter_text_slices(texts)]
        )

    register_pickle_by_value()
    return arrow_udf(apply, result_type).asNondeterministic()(utf8_bytes(col_name))


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back, so it is computed once.

    The data survives executor loss, and its known size lets Spark choose between a broadcast
    join and a shuffle join before shuffling the other side.
    """
    spark = df.sparkSession
    path = new_run_folder(df.sparkSession)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
