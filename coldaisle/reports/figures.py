"""Report metrics computed from filtered gold rows.

Average PUE and efficiency are simple means of the per-window ratios, not weighted by power.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, inline, lit, struct, when

from coldaisle.functions.measures import safe_ratio, round_for_comparison, sum_or_zero
from coldaisle.operators.ranking import with_rank

# A facility is efficient if its PUE is below the target. The thresholds define the rating bands.
TARGET_PUE = 1.5
EXCELLENT_PUE_THRESHOLD = 1.3
GOOD_PUE_THRESHOLD = 1.6
MODERATE_PUE_THRESHOLD = 2.0


@dataclass(frozen=True)
class AxisPadding:
    """Chart axis padding: the min and max are scaled by their factors, then extended by a margin."""

    low_factor: float = 1.0
    high_factor: float = 1.0
    margin: float = 0.0


# Axis padding for each trend metric in the facility and rack reports.
FACILITY_AXES = {
    "avg_power_per_rack": AxisPadding(low_factor=0.9, high_factor=1.05),
    "avg_temp_c": AxisPadding(margin=1.0),
}
RACK_AXES = {
    "avg_temp_c": AxisPadding(margin=1.0),
    "efficiency": AxisPadding(margin=0.05),
}
EMPTY_RACK_AXIS = (0.0, 1.0)


def datacenter_kpis(datacenter_daily_df: DataFrame) -> DataFrame:
    """Return a single row with mean PUE and efficiency, and total power and cooling."""
    return datacenter_daily_df.agg(
        avg("pue").alias("avg_pue"),
        avg("efficiency").alias("avg_efficiency"),
        sum_or_zero("total_power_kw").alias("total_power_kw"),
        sum_or_zero("cooling_kw").alias("total_cooling_kw"),
    )


def pue_by_datacenter(datacenter_daily_df: DataFrame) -> DataFrame:
    """Return each datacenter's mean daily PUE and the number of days with a non-null PUE."""
    return datacenter_daily_df.groupBy("datacenter_id").agg(
        avg("pue").alias("avg_pue"), count("pue").alias("pue_days")
    )


def facility_kpis(facility_hourly_df: DataFrame) -> DataFrame:
    """Return a single row with mean power, temperature, PUE and active racks per facility-hour."""
    return facility_hourly_df.agg(
        avg("total_power_kw").alias("avg_power_kw"),
        avg("avg_temp_c").alias("avg_temp_c"),
        avg("pue").alias("avg_pue"),
        avg("racks_active").alias("avg_racks_active"),
    )


def facility_performance(facility_hourly_df: DataFrame) -> DataFrame:
    """Aggregate metrics per facility over the whole period.

    Power per rack is the period's total power divided by the mean number of active racks.
    """
    return (
        facility_hourly_df.groupBy("facility_id")
        .agg(
            sum_or_zero("total_power_kw").alias("total_power_kw"),
            avg("avg_temp_c").alias("avg_temp_c"),
            avg("racks_active").alias("avg_racks_active"),
            avg("pue").alias("avg_pue"),
        )
        .withColumn(
            "avg_power_per_rack", safe_ratio("total_power_kw", "avg_racks_active")
        )
    )


def hourly_power_per_rack(facility_hourly_df: DataFrame) -> DataFrame:
    """Add hourly power per active rack, so that facilities of different sizes are comparable."""
    power_per_rack = safe_ratio("total_power_kw", "racks_active")
    return facility_hourly_df.withColumn("avg_power_per_rack", power_per_rack)


def pue_by_facility(facility_hourly_df: DataFrame) -> DataFrame:
    """Return each facility's mean hourly PUE."""
    return facility_hourly_df.groupBy("facility_id").agg(avg("pue").alias("avg_pue"))


def with_pue_target_flag(
    df: DataFrame, pue_col: str = "avg_pue", target: float = TARGET_PUE
) -> DataFrame:
    """Add an ``efficient`` column: whether PUE is below the target, or null if PUE is null."""
    return df.withColumn("efficient", round_for_comparison(pue_col) < target)


def with_pue_rating(df: DataFrame, pue_col: str = "avg_pue") -> DataFrame:
    """Add a ``rating`` column with the PUE efficiency band, or null if PUE is null."""
    pue = round_for_comparison(pue_col)
    rating = (
        when(pue < EXCELLENT_PUE_THRESHOLD, "Excellent")
        .when(pue < GOOD_PUE_THRESHOLD, "Good")
        .when(pue <= MODERATE_PUE_THRESHOLD, "Moderate")
        .when(pue > MODERATE_PUE_THRESHOLD, "Poor")
    )
    return df.withColumn("rating", rating)


def facility_pue_ranking(
    facility_hourly_df: DataFrame, target: float = TARGET_PUE
) -> DataFrame:
    """Rank facilities by ascending mean PUE, and add the target flag and rating."""
    order_by = [round_for_comparison("avg_pue").asc_nulls_last(), col("facility_id")]
    ranked_df = with_rank(pue_by_facility(facility_hourly_df), order_by, "pue_rank")
    return with_pue_rating(with_pue_target_flag(ranked_df, target=target))


def metric_ranges(
    df: DataFrame,
    axes: Mapping[str, AxisPadding],
    default_range: tuple[float | None, float | None] = (None, None),
) -> DataFrame:
    """Return one row per metric with its min, max and padded axis range.

    The min and max fall back to ``default_range`` if ``df`` is empty.
    """
    is_empty = count("*") == 0
    ranges = []
    for metric, padding in axes.items():
        low = when(is_empty, default_range[0]).otherwise(F.min(metric))
        high = when(is_empty, default_range[1]).otherwise(F.max(metric))
        ranges.append(
            struct(
                lit(metric).alias("metric"),
                low.alias("min_value"),
                high.alias("max_value"),
                (low * padding.low_factor - padding.margin).alias("range_low"),
                (high * padding.high_factor + padding.margin).alias("range_high"),
            )
        )
    return df.agg(array(*ranges).alias("ranges")).select(inline("ranges"))
