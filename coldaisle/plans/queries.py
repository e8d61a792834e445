"""Entry points that run each warehouse job end to end on an input folder.

Each run writes the tables it needs to a new folder under the shared checkpoint folder, and
returns rows read back from there.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.payload import with_payload_values
from coldaisle.operators import hierarchy, totals
from coldaisle.operators.frames import union_with_label
from coldaisle.operators.silver import power_data, build_silver_rows
from coldaisle.operators.totals import POWER_COLUMNS, SENSOR_COLUMNS
from coldaisle.plans import deployment, revision
from coldaisle.plans.deployment import create_scratch_warehouse
from coldaisle.plans.names import describe_columns
from coldaisle.plans.stock import summarize_tables
from coldaisle.plans.views import WarehouseViews
from coldaisle.schemas import DIMENSIONS, FACILITY, POWER, SENSOR, Feed, Profile
from coldaisle.session import new_run_folder
from coldaisle.sources.batches import with_redeliveries
from coldaisle.sources.inputs import Inputs, arrival_period_filters

SECOND_LOAD_START = date(2025, 4, 5)


def first_deployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from the raw feeds and dimensions, and summarize the tables."""
    return summarize_tables(deployment.deploy(spark, data_dir, new_run_folder(spark)))


def redeploy_with_new_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy, redeploy with the delivered batches, and summarize the tables."""
    target = deployment.deploy(spark, data_dir, new_run_folder(spark)).root
    load = Inputs(spark, data_dir).batches()
    return summarize_tables(deployment.deploy(spark, data_dir, target, load))


def reset_and_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy, reset and reload from the delivered batches, and summarize the tables."""
    target = deployment.deploy(spark, data_dir, new_run_folder(spark)).root
    load = Inputs(spark, data_dir).batches()
    return summarize_tables(deployment.reset_and_reload(spark, target, load))


def bronze_ingest_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered batches into bronze, and return each row with its payload's IDs."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    id_columns = ("facility_id", "rack_id")
    bronze_dfs = {
        feed.name: with_payload_values(raw, id_columns, (), feed.key_order)
        for feed, raw in deployment.bronze_append(warehouse, inputs.batches()).items()
    }
    return union_with_label("feed", bronze_dfs).select(
        "batch_id", "element_index", "feed", "loaded_at", "raw_payload", *id_columns
    )


def batch_delivery_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered batches, and report what each loaded or why it was rejected."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs)
    deployment.bronze_append(warehouse, inputs.batches())
    return with_redeliveries(warehouse.deliveries().read())


def load_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four dimensions and return their rows in one DataFrame."""
    warehouse = create_scratch_warehouse(Inputs(spark, data_dir), *DIMENSIONS)
    dimension_dfs = {name: warehouse.dimension(name).read() for name in DIMENSIONS}
    return hierarchy.dimension_members(dimension_dfs)


def silver_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the healthy sensor readings to silver."""
    return _materialize_silver(Inputs(spark, data_dir), SENSOR)


def silver_sensor_readings_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sensor readings to silver, including faulty ones."""
    return _materialize_silver(Inputs(spark, data_dir), SENSOR, Profile.REFRESH)


def silver_power_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the power readings to silver."""
    return _materialize_silver(Inputs(spark, data_dir), POWER)


def silver_power_data_epoch_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse power readings with epoch timestamps only, to show the effect of the ISO fallback."""
    return power_data(Inputs(spark, data_dir).raw(POWER), iso_fallback=False)


def silver_facility_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the weather and mains supply readings to silver."""
    return _materialize_silver(Inputs(spark, data_dir), FACILITY)


def join_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join power readings to the rack-hour averages of healthy sensor readings."""
    return _power_with_climate(WarehouseViews(spark, data_dir), "inner")


def left_join_same_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join power readings to the rack-hour averages of healthy sensor readings."""
    return _power_with_climate(WarehouseViews(spark, data_dir), "left")


def attach_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join healthy sensor readings to ``dim_rack``, giving one row per reading and facility."""
    views = WarehouseViews(spark, data_dir)
    return hierarchy.attach_facility(views.healthy_readings(), views.table("dim_rack"))


def attach_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add facility and datacenter to power readings, dropping those with no matching facility."""
    views = WarehouseViews(spark, data_dir)
    return hierarchy.attach_hierarchy(
        views.power_data(*POWER_COLUMNS), *views.hierarchy()
    )


def gold_rack_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rack's hourly climate, power and efficiency metrics, from healthy readings."""
    views = WarehouseViews(spark, data_dir)
    return _materialize_gold(views, "rack_performance", views.rack_performance())


def gold_rack_performance_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each rack's hourly metrics, including the zeros reported by faulty sensors."""
    views = WarehouseViews(spark, data_dir)
    profile = Profile.REFRESH
    return _materialize_gold(
        views, "rack_performance", views.rack_performance(profile), profile
    )


def gold_facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each facility's hourly total power, temperature, active racks and PUE."""
    views = WarehouseViews(spark, data_dir)
    return _materialize_gold(views, "facility_summary", views.facility_summary())


def gold_facility_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly facility summary, computing power as mean rack power times active racks."""
    views = WarehouseViews(spark, data_dir)
    profile = Profile.REFRESH
    return _materialize_gold(
        views, "facility_summary", views.facility_summary(profile), profile
    )


def gold_datacenter_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each datacenter's daily power, IT load, cooling, PUE and efficiency."""
    views = WarehouseViews(spark, data_dir)
    return _materialize_gold(
        views, "datacenter_efficiency", views.datacenter_efficiency()
    )


def late_readings_merge(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_START
) -> DataFrame:
    """Load data that arrived before a cutoff, merge the rest, and report per-row merge actions."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_scratch_warehouse(inputs, "dim_rack", "dim_facility")
    for load_id, arrival_filter in zip(
        ("first", "second"), arrival_period_filters(second_load_from)
    ):
        load = {feed: inputs.raw(feed, arrival_filter) for feed in (SENSOR, POWER)}
        revision.merge_load(warehouse, load, load_id, keep_raw=False)
    return revision.merge_actions(warehouse, "second")


def warehouse_catalog(
    spark: SparkSession, data_dir: str, second_load_from: date = SECOND_LOAD_START
) -> DataFrame:
    """Deploy and publish, merge a later load, and describe the tables using only the catalog."""
    inputs = Inputs(spark, data_dir)
    first_load, second_load = map(
        inputs.raw_feeds, arrival_period_filters(second_load_from)
    )
    warehouse = deployment.deploy(spark, data_dir, new_run_folder(spark), first_load)
    warehouse.publish()
    revision.merge_load(warehouse, second_load, "second")
    return describe_columns(spark.newSession(), warehouse.tables())


def rack_updates_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, apply the rack inventory updates, and return the restated facility summary."""
    views = WarehouseViews(spark, data_dir)
    warehouse = create_scratch_warehouse(views, "dim_rack", "dim_facility")
    warehouse.totals().replace(views.totals())
    deployment.restate_gold(warehouse)
    revision.update_racks(warehouse, views.table("rack_updates"))
    return warehouse.gold("facility_summary").read()


def _power_with_climate(views: WarehouseViews, how: str) -> DataFrame:
    power = views.power_data(*POWER_COLUMNS)
    sensor = views.healthy_readings(*SENSOR_COLUMNS)
    return totals.join_same_hour(power, sensor, how)


def _materialize_silver(
    inputs: Inputs, feed: Feed, profile: Profile = Profile.INITIAL
) -> DataFrame:
    table = create_scratch_warehouse(inputs, profile=profile).silver(feed)
    return table.append(
        build_silver_rows(inputs.raw(feed), feed, profile), "first"
    ).read()


def _materialize_gold(
    inputs: Inputs, name: str, rows: DataFrame, profile: Profile = Profile.INITIAL
) -> DataFrame:
    table = create_scratch_warehouse(inputs, profile=profile, gold_tables=(name,)).gold(
        name
    )
    table.replace(rows)
    return table.read()
