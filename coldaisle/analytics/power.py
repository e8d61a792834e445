"""Capacity, energy and demand metrics. Readings are aggregated per rack before dimension joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    grouping,
    inline,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from coldaisle.functions.measures import (
    net_mean,
    net_sum,
    null_to_zero,
    all_not_null,
    pue,
    safe_ratio,
    round_for_comparison,
    sum_or_zero,
    value_when,
)
from coldaisle.functions.time import (
    DAY,
    HOUR,
    MINUTE,
    micros_between,
    offset_time,
    time_bucket,
    utc_date,
)
from coldaisle.operators.frames import join_skewed
from coldaisle.operators.hierarchy import attach_hierarchy, facility_racks
from coldaisle.operators.ranking import (
    count_occurrences_where,
    percentile_rank,
    value_counts,
    values_at_ranks,
)
from coldaisle.session import checkpoint

MAX_FORWARD_FILL = HOUR

_BUCKET_DURATION = 5 * MINUTE
_HIERARCHY_KEYS = ("datacenter_id", "facility_id", "rack_id")


def power_cooling_stats(power: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the reading count and the sum and mean of power and cooling per group."""
    return power.groupBy(*keys).agg(
        count("*").alias("readings"),
        net_sum("power_kw").alias("total_power_kw"),
        avg("power_kw").alias("avg_power_kw"),
        F.sum("cooling_kw").alias("total_cooling_kw"),
        avg("cooling_kw").alias("avg_cooling_kw"),
    )


def rack_capacity_use(power: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Compare power draw with rated capacity for every rack in ``dim_rack``.

    If a rack has multiple capacities, the smallest positive one is used.
    """
    capacity = col("capacity_kw")
    rack_capacities = (
        dim_rack.filter(all_not_null("rack_id"))
        .groupBy("rack_id")
        .agg(F.min(value_when(capacity > 0, capacity)).alias("capacity_kw"))
    )
    power_counts = checkpoint(
        value_counts(
            power.filter(all_not_null("rack_id", "power_kw")), ["rack_id"], "power_kw"
        )
    )
    p95_df = values_at_ranks(
        power_counts, ["rack_id"], "power_kw", {"p95_power_kw": percentile_rank(95)}
    )
    total_kw = F.sum(col("power_kw") * col("occurrences"))
    usage_stats = (
        join_skewed(power_counts, rack_capacities, ["rack_id"])
        .groupBy("rack_id")
        .agg(
            (total_kw / F.sum("occurrences")).alias("avg_power_kw"),
            F.max("power_kw").alias("max_power_kw"),
            count_occurrences_where(col("power_kw") > capacity).alias("overloads"),
        )
    )
    return rack_capacities.join(
        usage_stats.join(p95_df, "rack_id"), "rack_id", "left"
    ).select(
        "rack_id",
        "capacity_kw",
        null_to_zero("group_size").alias("readings"),
        "avg_power_kw",
        "p95_power_kw",
        "max_power_kw",
        (col("p95_power_kw") / capacity).alias("p95_use"),
        value_when(all_not_null("capacity_kw"), null_to_zero("overloads")).alias(
            "overloads"
        ),
    )


def rack_daily_energy(power: DataFrame) -> DataFrame:
    """Compute energy consumption in kWh per rack and UTC date.

    Power is forward-filled until the rack's next reading, for at most one hour. Readings with
    the same timestamp are averaged. Power is integrated within short time buckets, which keeps
    window partitions small even for high-volume racks. Only the last reading in a bucket needs
    to look at the next bucket, and only that reading can be forward-filled past midnight.
    """
    bucket_window = Window.partitionBy("rack_id", "stretch").orderBy("timestamp")
    buckets = (
        power.filter(all_not_null("rack_id", "timestamp", "power_kw"))
        .groupBy("rack_id", "timestamp")
        .agg(
            net_mean("power_kw").alias("kw"),
            time_bucket("timestamp", _BUCKET_DURATION).alias("stretch"),
        )
        .withColumn(
            "held", micros_between("timestamp", lead("timestamp").over(bucket_window))
        )
        .groupBy("rack_id", "stretch")
        .agg(
            F.min("timestamp").alias("first"),
            F.max("timestamp").alias("last"),
            max_by("kw", "timestamp").alias("last_kw"),
            sum_or_zero(col("kw") * col("held")).alias("inner_work"),
        )
    )
    next_reading_time = lead("first").over(
        Window.partitionBy("rack_id").orderBy("stretch")
    )
    fill_micros = least(
        null_to_zero(micros_between("last", next_reading_time)), lit(MAX_FORWARD_FILL)
    )
    next_midnight = offset_time(time_bucket("last", DAY), DAY)
    fill_before_midnight = least("tail", micros_between("last", next_midnight))
    fill_after_midnight = col("tail") - fill_before_midnight
    same_day_energy = struct(
        utc_date("last").alias("reading_date"),
        (micros_between("first", "last") + fill_before_midnight).alias("held"),
        (col("inner_work") + col("last_kw") * fill_before_midnight).alias("work"),
    )
    next_day_energy = struct(
        utc_date(next_midnight).alias("reading_date"),
        fill_after_midnight.alias("held"),
        (col("last_kw") * fill_after_midnight).alias("work"),
    )
    return (
        buckets.withColumn("tail", fill_micros)
        .select("rack_id", inline(array(same_day_energy, next_day_energy)))
        .filter(col("held") > 0)
        .groupBy("rack_id", "reading_date")
        .agg(
            (F.sum("held") / HOUR).alias("covered_hours"),
            (F.sum("work") / HOUR).alias("energy_kwh"),
        )
    )


def hierarchy_power_rollup(
    power: DataFrame,
    dim_rack: DataFrame,
    dim_facility: DataFrame,
    dim_datacenter: DataFrame,
) -> DataFrame:
    """Roll up power, cooling and PUE at the rack, facility, datacenter and fleet levels."""
    weighted_cols = [
        (col(name) * col("listings")).alias(name)
        for name in ("readings", "total_power_kw", "total_cooling_kw")
    ]
    enriched_df = attach_hierarchy(
        power_cooling_stats(power, ["rack_id"]), dim_rack, dim_facility
    )
    rack_totals = checkpoint(
        enriched_df.select(
            *_HIERARCHY_KEYS, col("rack_id").alias("member"), *weighted_cols
        )
    )
    agg_exprs = [
        sum_or_zero("readings").alias("readings"),
        count_distinct("member").alias("racks"),
        net_sum("total_power_kw").alias("total_power_kw"),
        F.sum("total_cooling_kw").alias("cooling_kw"),
    ]
    level = (
        when(grouping("rack_id") == 0, "rack")
        .when(grouping("facility_id") == 0, "facility")
        .otherwise("datacenter")
    )
    grouped = rack_totals.groupingSets(
        [_HIERARCHY_KEYS[:depth] for depth in (1, 2, 3)], *_HIERARCHY_KEYS
    )
    level_totals = grouped.agg(level.alias("hierarchy_level"), *agg_exprs)
    # Aggregate the fleet separately because rollup() returns no grand total row for empty input.
    fleet_totals = rack_totals.agg(lit("fleet").alias("hierarchy_level"), *agg_exprs)
    datacenter_names = dim_datacenter.groupBy("datacenter_id").agg(
        F.min("name").alias("datacenter_name")
    )
    return (
        join_skewed(level_totals, datacenter_names, ["datacenter_id"], "left")
        .unionByName(fleet_totals, allowMissingColumns=True)
        .select(
            "hierarchy_level",
            *_HIERARCHY_KEYS,
            "datacenter_name",
            "readings",
            "racks",
            "total_power_kw",
            "cooling_kw",
            pue(col("total_power_kw"), col("cooling_kw")).alias("pue"),
        )
    )


def facility_peak_demand(power: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Compute peak hourly demand, peak hour and load factor per facility and UTC date.

    Demand is the sum of each rack's mean power. Ties are broken by the earliest hour.
    """
    hourly_demand = (
        power.filter(all_not_null("timestamp", "power_kw"))
        .groupBy("rack_id", time_bucket("timestamp", HOUR).alias("hour"))
        .agg(net_mean("power_kw").alias("kw"))
        .join(facility_racks(dim_rack), "rack_id")
        .groupBy("facility_id", "hour")
        .agg(net_sum("kw").alias("kw"))
    )
    return hourly_demand.groupBy(
        "facility_id", utc_date("hour").alias("reading_date")
    ).agg(
        count("*").alias("hours_observed"),
        F.max("kw").alias("peak_kw"),
        min_by("hour", struct(-round_for_comparison("kw"), "hour")).alias("peak_hour"),
        avg("kw").alias("mean_kw"),
        safe_ratio(avg("kw"), F.max("kw")).alias("load_factor"),
    )


def top_cooling_racks(
    power: DataFrame, dim_rack: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the top racks by mean cooling per facility and UTC date, with their share of the total.

    Filtering on the rank lets each task keep only its local top N racks before the shuffle.
    """
    facility_day_keys = ["facility_id", "reading_date"]
    rack_days = checkpoint(
        power.filter(all_not_null("timestamp", "cooling_kw"))
        .groupBy("rack_id", utc_date("timestamp").alias("reading_date"))
        .agg(net_mean("cooling_kw").alias("avg_cooling_kw"))
        .join(facility_racks(dim_rack), "rack_id")
    )
    rank_window = Window.partitionBy(*facility_day_keys).orderBy(
        round_for_comparison("avg_cooling_kw").desc(), "rack_id"
    )
    facility_cooling = rack_days.groupBy(*facility_day_keys).agg(
        net_sum("avg_cooling_kw").alias("facility_kw")
    )
    return (
        rack_days.withColumn("cooling_rank", row_number().over(rank_window))
        .filter(col("cooling_rank") <= top_n)
        .join(facility_cooling, facility_day_keys)
        .select(
            *facility_day_keys,
            "cooling_rank",
            "rack_id",
            "avg_cooling_kw",
            safe_ratio("avg_cooling_kw", "facility_kw").alias("facility_share"),
        )
    )
