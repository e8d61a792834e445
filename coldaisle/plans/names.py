"""Persistent views that expose a warehouse's tables in the Spark catalog.

Each view's comment records its table path and version, so any job that shares the catalog can
tell which views belong to its warehouse and which of those are stale.
"""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from coldaisle.schemas import RAW, column_names
from coldaisle.sources.tables import Table

TablesByName = Mapping[tuple[str, str], Table]


def register_views(tables: TablesByName) -> None:
    """Register a ``<layer>.<name>`` view for each table, without touching its data."""
    for (layer, name), table in tables.items():
        table.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {layer}")
        _create_or_replace_view(table, layer, name)


def refresh_views(spark: SparkSession, tables: TablesByName) -> None:
    """Update existing views of these tables to the current table versions."""
    if not spark.catalog.databaseExists("gold"):
        return
    for (layer, name), table in tables.items():
        if (
            _get_view_comment(spark, layer, name).rpartition(" version ")[0]
            == table.path
        ):
            _create_or_replace_view(table, layer, name)


def describe_columns(
    spark: SparkSession, table_names: Iterable[tuple[str, str]]
) -> DataFrame:
    """Return the data type, row count and null count of each column in the given tables."""

    def describe_table(layer: str, name: str) -> DataFrame:
        df = spark.table(f"{layer}.{name}")
        column_stats = [
            struct(
                lit(column).alias("column_name"),
                lit(position).alias("column_position"),
                lit(data_type).alias("data_type"),
                count("*").alias("row_count"),
                count_if(isnull(column)).alias("null_count"),
            )
            for position, (column, data_type) in enumerate(df.dtypes, start=1)
        ]
        return df.agg(array(*column_stats).alias("columns")).select(
            lit(layer).alias("layer"), lit(name).alias("table_name"), inline("columns")
        )

    return reduce(
        DataFrame.unionByName,
        (describe_table(*qualified_name) for qualified_name in table_names),
    )


def _get_view_comment(spark: SparkSession, layer: str, name: str) -> str:
    view = f"{layer}.{name}"
    return (
        spark.catalog.tableExists(view) and spark.catalog.getTable(view).description
    ) or ""


def _create_or_replace_view(table: Table, layer: str, name: str) -> None:
    state = table.state()
    comment = f"{table.path} version {state.version}"
    if _get_view_comment(table.spark, layer, name) != comment:
        columns = ", ".join(column_names(RAW if layer == "bronze" else table.schema))
        table.spark.sql(
            f"CREATE OR REPLACE VIEW {layer}.{name} COMMENT {comment!r} "
            f"AS SELECT {columns} FROM ({state.sql()})"
        )
