"""The three reports, each a set of DataFrames built from the stored gold tables.

Filter order affects the results, because default dates are derived from the rows that
remain when the date filter is applied.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct

from coldaisle.functions.time import date_literal
from coldaisle.operators import alerts
from coldaisle.operators.gold import RACK_KEY
from coldaisle.operators.hierarchy import attach_datacenter
from coldaisle.plans.warehouse import Warehouse
from coldaisle.reports import figures, selection
from coldaisle.reports.selection import DEFAULT_DATES, DateRange, MemberFilter
from coldaisle.session import run_concurrently
from coldaisle.sources.tables import save

Report = Mapping[str, DataFrame]


def datacenter_report(
    warehouse: Warehouse,
    datacenters: MemberFilter = None,
    date_range: DateRange = DEFAULT_DATES,
) -> Report:
    """Build the executive report. Default dates come from all datacenters, selected or not."""
    snapshot = warehouse.gold("datacenter_efficiency").state()
    date_range = date_range.defaulting_to(snapshot.read())
    in_range_df = selection.filter_date_range(
        snapshot.between(date_range.start, date_range.end).read(), date_range
    )
    daily_df = selection.filter_members(in_range_df, "datacenter_id", datacenters)
    return {
        "headline": figures.datacenter_kpis(daily_df).select(
            date_literal(date_range.start).alias("start_date"),
            date_literal(date_range.end).alias("end_date"),
            "*",
        ),
        "daily_trend": datacenter_trend(daily_df),
        "pue_by_datacenter": figures.pue_by_datacenter(daily_df),
    }


def facility_report(
    warehouse: Warehouse,
    datacenter: str | None = None,
    facilities: MemberFilter = None,
    date_range: DateRange = DEFAULT_DATES,
) -> Report:
    """Build the operations report for one datacenter or a set of facilities."""
    hourly_df = scoped_facility_hours(
        warehouse.gold("facility_summary").read_between(
            date_range.start, date_range.end
        ),
        warehouse.dimension("dim_facility").read(),
        datacenter,
        facilities,
        date_range,
    )
    trend_metrics = ["total_power_kw", *figures.FACILITY_AXES]
    return {
        "performance": figures.facility_performance(hourly_df),
        "hourly_trend": selection.metric_trend(
            hourly_df, ["facility_id"], trend_metrics
        ),
        "axis_ranges": figures.metric_ranges(hourly_df, figures.FACILITY_AXES),
        "pue_ranking": figures.facility_pue_ranking(hourly_df),
        "latest_rows": selection.get_latest_rows(hourly_df),
    }


def rack_health_report(
    warehouse: Warehouse,
    date_range: DateRange = DEFAULT_DATES,
    facilities: MemberFilter = None,
    thresholds: alerts.AlertThresholds = alerts.DEFAULT_THRESHOLDS,
) -> Report:
    """Build the rack health report. The facility filter applies to trends but not to alerts."""
    stored_df = warehouse.gold("rack_performance").read_between(
        date_range.start, date_range.end
    )
    hourly_df = selection.filter_date_range(stored_df, date_range)
    selected_df = selection.filter_members(hourly_df, "facility_id", facilities)
    return {
        "anomalies": selection.newest_first(
            alerts.rack_anomalies(hourly_df, thresholds)
        ),
        "broken_sensors": alerts.broken_sensors(hourly_df),
        "alert_counts": alerts.alert_counts(hourly_df, thresholds),
        "hourly_trend": rack_trend(selected_df),
        "axis_ranges": figures.metric_ranges(
            selected_df, figures.RACK_AXES, figures.EMPTY_RACK_AXIS
        ),
    }


def publish(report: Report, output_dir: str) -> Report:
    """Write a report's tables to a new directory, and return DataFrames over the written data."""
    spark = next(iter(report.values())).sparkSession
    jobs = [partial(save, df, f"{output_dir}/{name}") for name, df in report.items()]
    return dict(zip(report, run_concurrently(spark, jobs)))


def scoped_facility_hours(
    facility_hourly_df: DataFrame,
    dim_facility: DataFrame,
    datacenter: str | None = None,
    facilities: MemberFilter = None,
    date_range: DateRange = DEFAULT_DATES,
) -> DataFrame:
    """Return the facility report's rows. Default dates come from the selected facilities only."""
    facilities_df = selection.filter_facility_scope(
        dim_facility, datacenter, facilities
    )
    scoped_df = attach_datacenter(facility_hourly_df, facilities_df)
    return figures.hourly_power_per_rack(
        selection.filter_date_range(scoped_df, date_range)
    )


def datacenter_trend(datacenter_daily_df: DataFrame) -> DataFrame:
    """Return daily power, cooling and efficiency per datacenter."""
    metrics = ["total_power_kw", "cooling_kw", "efficiency"]
    return selection.metric_trend(datacenter_daily_df, ["datacenter_id"], metrics)


def rack_trend(rack_hourly_df: DataFrame) -> DataFrame:
    """Return hourly temperature and efficiency per rack."""
    return selection.metric_trend(rack_hourly_df, RACK_KEY, list(figures.RACK_AXES))


def filter_options(
    datacenter_daily_df: DataFrame,
    facility_hourly_df: DataFrame,
    rack_hourly_df: DataFrame,
    dim_facility: DataFrame,
) -> DataFrame:
    """Return the available filter values and default date range for each report."""
    facility_ids_df = facility_hourly_df.select("facility_id").distinct()
    facilities_df = attach_datacenter(facility_ids_df, dim_facility)
    filter_specs = [
        ("datacenter", "datacenter", datacenter_daily_df, datacenter_daily_df),
        ("facility", "facility", facilities_df, facility_hourly_df),
        ("facility", "datacenter", facilities_df, facility_hourly_df),
        (
            "rack",
            "facility",
            selection.filter_date_range(rack_hourly_df),
            rack_hourly_df,
        ),
    ]
    return reduce(
        DataFrame.unionByName, [_build_report_options(*spec) for spec in filter_specs]
    )


def _build_report_options(
    report_name: str, member_kind: str, options_df: DataFrame, gold_df: DataFrame
) -> DataFrame:
    members_df = selection.distinct_members(options_df, f"{member_kind}_id")
    default_dates = selection.date_bounds(gold_df).select(struct("*")).scalar()
    return members_df.withColumn("dates", default_dates).select(
        lit(report_name).alias("report"),
        lit(member_kind).alias("member_kind"),
        "member_id",
        members_df.agg(count("*")).scalar().alias("member_count"),
        "dates.*",
    )
