"""Warehouse statistics: row counts, control totals and file counts, by table and by day."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lit, substring_index

from coldaisle.functions.time import utc_date
from coldaisle.operators.frames import union_with_label
from coldaisle.plans.warehouse import Warehouse
from coldaisle.schemas import FEEDS
from coldaisle.sources.compaction import folder_sizes
from coldaisle.sources.tables import Table

TABLE_DAY_KEY = ("table_name", "reading_date")

# The column summed as the control total of each derived table.
_CONTROL_MEASURES = {
    "sensor_readings": "value",
    "power_data": "power_kw",
    "facility_readings": "external_temp_c",
    "rack_performance": "avg_temp_c",
    "facility_summary": "total_power_kw",
    "datacenter_efficiency": "total_power_kw",
}


def summarize_tables(warehouse: Warehouse) -> DataFrame:
    """Return each table's row count, plus the time range and control total of derived tables."""
    summaries = [
        table.read().agg(
            lit(layer).alias("layer"),
            lit(name).alias("table_name"),
            *_control_aggregates(name, table)
        )
        for (layer, name), table in warehouse.tables().items()
    ]
    return reduce(DataFrame.unionByName, summaries)


def summarize_silver_days(warehouse: Warehouse) -> DataFrame:
    """Return the row count, time range and control total per UTC day of each silver table."""

    def summarize_by_day(name: str, table: Table) -> DataFrame:
        return (
            table.read()
            .groupBy(_reading_date(table))
            .agg(*_control_aggregates(name, table))
        )

    tables = {feed.silver_table: warehouse.silver(feed) for feed in FEEDS}
    return union_with_label(
        "table_name",
        {name: summarize_by_day(name, table) for name, table in tables.items()},
    )


def summarize_silver_files(warehouse: Warehouse) -> DataFrame:
    """Return the count and total size of current data files per UTC day of each silver table."""

    def summarize_by_day(table: Table) -> DataFrame:
        day = substring_index("folder", "=", -1).try_cast("date").alias("reading_date")
        sums = [F.sum(name).alias(name) for name in ("files", "bytes")]
        return folder_sizes(table.state()).groupBy(day).agg(*sums)

    return union_with_label(
        "table_name",
        {feed.silver_table: summarize_by_day(warehouse.silver(feed)) for feed in FEEDS},
    )


def summarize_gold_days(warehouse: Warehouse) -> DataFrame:
    """Return the current row count, total power and mean PUE per UTC day of each gold table."""

    def summarize_by_day(table: Table) -> DataFrame:
        df = table.read()
        power_col = (
            "total_power_kw" if "total_power_kw" in df.columns else "avg_power_kw"
        )
        return df.groupBy(_reading_date(table)).agg(
            count("*").alias("row_count"),
            F.sum(power_col).alias("power_total"),
            avg("pue").alias("avg_pue"),
        )

    return union_with_label(
        "table_name",
        {
            name: summarize_by_day(warehouse.gold(name))
            for name in warehouse.gold_tables
        },
    )


def _reading_date(table: Table) -> Column:
    return utc_date(table.time_column).alias("reading_date")


def _control_aggregates(name: str, table: Table) -> list[Column]:
    time_col = table.time_column or lit(None).cast("timestamp")
    measure = _CONTROL_MEASURES.get(name) or lit(None).cast("double")
    return [
        count("*").alias("row_count"),
        F.min(time_col).alias("first_time"),
        F.max(time_col).alias("last_time"),
        F.sum(measure).alias("measure_total"),
    ]
