"""Gold-layer transforms: hourly rack and facility metrics and daily datacenter metrics.

These build on the aggregates in :mod:`coldaisle.operators.totals`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, try_divide

from coldaisle.functions.measures import efficiency, it_load, net_sum, pue
from coldaisle.functions.time import (
    DAY,
    local_midnight,
    time_bucket,
    to_local_timestamp,
)
from coldaisle.operators.frames import union_with_label
from coldaisle.operators.hierarchy import (
    attach_facility,
    attach_hierarchy,
    attach_registered_facility,
)
from coldaisle.operators.totals import (
    hourly_mean,
    filter_paired_hours,
    pairs_per_power_reading,
    filter_hours_with_power,
)
from coldaisle.schemas import Profile

# A rack assigned to two facilities has a separate hourly time series for each.
RACK_KEY = ("facility_id", "rack_id")


def rack_performance(totals: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Compute hourly climate, power and efficiency metrics for each rack in ``dim_rack``.

    Only hours with readings on both feeds are included. Within a rack-hour, all readings from
    a feed have equal weight, so the weights cancel.
    """
    power = col("power_sum")
    cooling = col("cooling_sum")
    return attach_facility(filter_paired_hours(totals), dim_rack).select(
        *RACK_KEY,
        "time_window",
        hourly_mean("temp").alias("avg_temp_c"),
        hourly_mean("humidity").alias("avg_humidity"),
        hourly_mean("power").alias("avg_power_kw"),
        hourly_mean("cooling").alias("avg_cooling_kw"),
        pue(power, cooling).alias("pue"),
        efficiency(power, cooling).alias("efficiency"),
    )


def facility_summary(
    totals: DataFrame,
    dim_rack: DataFrame,
    dim_facility: DataFrame,
    profile: Profile = Profile.INITIAL,
) -> DataFrame:
    """Compute power, temperature, active racks and PUE per facility-hour with power readings.

    Metrics are computed over paired readings: power is weighted by the number of matching
    sensor readings, and temperature by the number of power readings. The initial profile sums
    the paired power, which inflates the total. The refresh profile multiplies its mean by the
    active rack count.
    """
    listing_count = col("listings").cast("double")
    power_weight = listing_count * pairs_per_power_reading()
    sensor_weight = listing_count * col("power_rows")
    power = _weighted_sum("power_sum", power_weight)
    cooling = _weighted_sum("cooling_sum", power_weight)
    active_racks = count("*")
    if profile is Profile.INITIAL:
        total_power = power
    else:
        total_power = _weighted_mean("power", power_weight) * active_racks
    return (
        attach_registered_facility(
            filter_hours_with_power(totals), dim_rack, dim_facility
        )
        .groupBy("facility_id", "time_window")
        .agg(
            total_power.alias("total_power_kw"),
            _weighted_mean("temp", sensor_weight).alias("avg_temp_c"),
            active_racks.alias("racks_active"),
            pue(power, cooling).alias("pue"),
        )
    )


def datacenter_efficiency(
    totals: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame
) -> DataFrame:
    """Compute power, IT load, cooling, PUE and efficiency per datacenter and UTC day.

    The totals are sums of samples, so they scale with the sampling rate and do not measure energy.
    """
    return (
        attach_hierarchy(filter_hours_with_power(totals), dim_rack, dim_facility)
        .groupBy("datacenter_id", time_bucket("time_window", DAY).alias("time_window"))
        .agg(*_efficiency_metrics())
    )


def merge_datacenter_days(existing: DataFrame, increment: DataFrame) -> DataFrame:
    """The rows of :func:`datacenter_efficiency` that further readings change, from both sums."""
    column_mapping = {"total_power_kw": "power_sum", "cooling_kw": "cooling_sum"}
    return (
        union_with_label("origin", {"stored": existing, "added": increment})
        .withColumnsRenamed(column_mapping)
        .withColumn("listings", lit(1))
        .groupBy("datacenter_id", "time_window")
        .agg(*_efficiency_metrics(), bool_or(col("origin") == "added").alias("changed"))
        .filter("changed")
        .drop("changed")
    )


def datacenter_local_days(
    power: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame, time_zone: str
) -> DataFrame:
    """The figures of :func:`datacenter_efficiency` per calendar day of a time zone.

    It starts from readings, because a local day need not start on a full UTC hour.
    """
    rack_days = power.groupBy(
        "rack_id",
        to_local_timestamp("timestamp", time_zone).cast("date").alias("local_date"),
    ).agg(
        net_sum("power_kw").alias("power_sum"), F.sum("cooling_kw").alias("cooling_sum")
    )
    return (
        attach_hierarchy(rack_days, dim_rack, dim_facility)
        .groupBy("datacenter_id", "local_date")
        .agg(
            local_midnight("local_date", time_zone).alias("time_window"),
            col("local_date").cast("timestamp_ntz").alias("wall_clock"),
            *_efficiency_metrics(),
        )
    )


def _efficiency_metrics() -> list[Column]:
    power = _weighted_sum("power_sum", col("listings"))
    cooling = _weighted_sum("cooling_sum", col("listings"))
    return [
        power.alias("total_power_kw"),
        it_load(power, cooling).alias("it_load_kw"),
        cooling.alias("cooling_kw"),
        pue(power, cooling).alias("pue"),
        efficiency(power, cooling).alias("efficiency"),
    ]


def _weighted_sum(col_name: str, weight: Column) -> Column:
    return net_sum(col(col_name) * weight)


def _weighted_mean(measure: str, weight: Column) -> Column:
    return try_divide(
        _weighted_sum(f"{measure}_sum", weight),
        _weighted_sum(f"{measure}_count", weight),
    )
