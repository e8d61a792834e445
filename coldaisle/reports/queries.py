"""Entry points that build each report, or one of its tables, from an input directory."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from coldaisle.functions.measures import all_not_null
from coldaisle.operators import alerts, gold, hierarchy
from coldaisle.operators.frames import union_with_label
from coldaisle.operators.totals import POWER_COLUMNS
from coldaisle.plans.deployment import create_scratch_warehouse
from coldaisle.plans.views import WarehouseViews
from coldaisle.reports import figures, pages, selection
from coldaisle.reports.selection import DateRange, MemberFilter
from coldaisle.schemas import Profile
from coldaisle.session import checkpoint, run_concurrently

# Default query parameters.
TREND_DATACENTERS = ("DC-AVR", "DC-BLQ", "DC-CYS", "DC-LOM")
TREND_DATES = DateRange(date(2025, 4, 1), date(2025, 4, 7))
SCOPE_DATACENTER = "DC-AVR"
RACK_TREND_DATES = DateRange(date(2025, 4, 1), date(2025, 4, 6), whole_end_day=True)
LOCAL_ZONE = "Australia/Adelaide"


def datacenter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the executive report and return its headline metrics."""
    views = WarehouseViews(spark, data_dir)
    warehouse = create_scratch_warehouse(views)
    warehouse.gold("datacenter_efficiency").replace(views.datacenter_efficiency())
    report = pages.datacenter_report(warehouse)
    return pages.publish(report, f"{warehouse.root}/reports/datacenter")["headline"]


def facility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the facility operations report and return its per-facility summary."""
    views = WarehouseViews(spark, data_dir)
    warehouse = create_scratch_warehouse(views, "dim_facility")
    warehouse.gold("facility_summary").replace(views.facility_summary())
    report = pages.facility_report(warehouse)
    return pages.publish(report, f"{warehouse.root}/reports/facility")["performance"]


def rack_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the rack health report and return its anomaly alerts, newest first."""
    views = WarehouseViews(spark, data_dir)
    warehouse = create_scratch_warehouse(views)
    warehouse.gold("rack_performance").replace(views.rack_performance())
    report = pages.publish(
        pages.rack_health_report(warehouse), f"{warehouse.root}/reports/rack"
    )
    return selection.newest_first(report["anomalies"])


def datacenter_selection_trend(
    spark: SparkSession,
    data_dir: str,
    datacenters: MemberFilter = TREND_DATACENTERS,
    dates: DateRange = TREND_DATES,
) -> DataFrame:
    """Return daily power, cooling and efficiency for the selected datacenters and dates."""
    daily_df = selection.filter_date_range(
        WarehouseViews(spark, data_dir).datacenter_efficiency(), dates
    )
    return pages.datacenter_trend(
        selection.filter_members(daily_df, "datacenter_id", datacenters)
    )


def pue_by_datacenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean daily PUE for each datacenter."""
    daily_df = WarehouseViews(spark, data_dir).datacenter_efficiency()
    return figures.pue_by_datacenter(daily_df.filter(all_not_null("time_window")))


def datacenter_local_days(
    spark: SparkSession, data_dir: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return datacenter efficiency aggregated by calendar day in the given time zone."""
    views = WarehouseViews(spark, data_dir)
    return gold.datacenter_local_days(
        views.power_data(*POWER_COLUMNS), *views.hierarchy(), zone
    )


def facility_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fleet-wide means of hourly facility power, temperature, PUE and active racks."""
    return figures.facility_kpis(WarehouseViews(spark, data_dir).facility_summary())


def facility_with_datacenter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full facility summary joined to each facility's datacenter, oldest first."""
    views = WarehouseViews(spark, data_dir)
    hourly_df = views.facility_summary()
    dim_facility = views.table("dim_facility")
    return selection.sort_oldest_first(
        hierarchy.attach_datacenter(hourly_df, dim_facility)
    )


def pue_by_facility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean hourly PUE for each facility, with no date filter."""
    return figures.pue_by_facility(WarehouseViews(spark, data_dir).facility_summary())


def facility_scope_trend(
    spark: SparkSession,
    data_dir: str,
    datacenter: str | None = SCOPE_DATACENTER,
    facilities: MemberFilter = None,
) -> DataFrame:
    """Return the hourly time series for one datacenter's facilities or a list of facilities."""
    views = WarehouseViews(spark, data_dir)
    hourly_df = checkpoint(views.facility_summary())
    dim_facility = views.table("dim_facility")
    return selection.sort_oldest_first(
        pages.scoped_facility_hours(hourly_df, dim_facility, datacenter, facilities)
    )


def facility_pue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank facilities by mean PUE, compare them with the target and assign a rating."""
    hourly_df = checkpoint(WarehouseViews(spark, data_dir).facility_summary())
    return figures.facility_pue_ranking(selection.filter_date_range(hourly_df))


def facility_latest_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a preview of the latest hourly rows across all facilities."""
    views = WarehouseViews(spark, data_dir)
    hourly_df = checkpoint(views.facility_summary())
    return selection.get_latest_rows(
        pages.scoped_facility_hours(hourly_df, views.table("dim_facility"))
    )


def broken_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rack-hours with a zero metric, using the profile that keeps faulty readings."""
    hourly_df = checkpoint(
        WarehouseViews(spark, data_dir).rack_performance(Profile.REFRESH)
    )
    return alerts.broken_sensors(selection.filter_date_range(hourly_df))


def rack_alert_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rack-hours that trigger each alert type under each profile."""
    views = WarehouseViews(spark, data_dir)

    def count_alerts(totals_df: DataFrame) -> DataFrame:
        hourly_df = gold.rack_performance(totals_df, views.table("dim_rack"))
        return alerts.alert_counts(selection.filter_date_range(hourly_df))

    totals_by_profile = views.totals_by_profile()
    return union_with_label(
        "profile",
        {profile: count_alerts(df) for profile, df in totals_by_profile.items()},
    )


def rack_range_trend(
    spark: SparkSession, data_dir: str, dates: DateRange = RACK_TREND_DATES
) -> DataFrame:
    """Return hourly temperature and efficiency for each rack within a date range."""
    hourly_df = WarehouseViews(spark, data_dir).rack_performance()
    return pages.rack_trend(selection.filter_date_range(hourly_df, dates))


def gold_newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of all three gold tables, newest first, for inspecting a deployment."""
    return selection.newest_first(
        union_with_label("table_name", WarehouseViews(spark, data_dir).gold_tables())
    )


def report_filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's datacenter and facility filter options and default date range."""
    views = WarehouseViews(spark, data_dir)
    tables = views.gold_tables()
    key_dfs = [
        tables["datacenter_efficiency"].select("datacenter_id", "time_window"),
        tables["facility_summary"].select("facility_id", "time_window"),
        tables["rack_performance"].select("facility_id", "time_window").distinct(),
    ]
    checkpointed_dfs = run_concurrently(
        spark, [partial(checkpoint, df) for df in key_dfs]
    )
    return pages.filter_options(*checkpointed_dfs, views.table("dim_facility"))


def metric_axis_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return padded axis ranges for the trend metrics in the facility and rack reports."""
    tables = WarehouseViews(spark, data_dir).gold_tables()
    facility_df = selection.filter_date_range(tables["facility_summary"])
    facility_df = figures.hourly_power_per_rack(facility_df)
    rack_df = selection.filter_date_range(tables["rack_performance"])
    ranges_by_report = {
        "facility": figures.metric_ranges(facility_df, figures.FACILITY_AXES),
        "rack": figures.metric_ranges(
            rack_df, figures.RACK_AXES, figures.EMPTY_RACK_AXIS
        ),
    }
    return union_with_label("report", ranges_by_report)
