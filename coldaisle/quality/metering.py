"""Power metric checks: meter consistency and the effect of sensor-to-power join fan-out."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when

from coldaisle.functions.measures import (
    net_sum,
    all_not_null,
    safe_ratio,
    round_for_comparison,
)
from coldaisle.operators.frames import join_null_safe
from coldaisle.operators.gold import facility_summary
from coldaisle.operators.hierarchy import facility_racks
from coldaisle.operators.totals import (
    RACK_HOUR_KEY,
    hourly_mean,
    inner_pair_count,
    pairs_per_power_reading,
)
from coldaisle.schemas import Profile

METER_COLUMNS = ("rack_id", "power_kw", "voltage_v", "current_a")
METER_TOLERANCE = 0.05

_FACILITY_HOUR_KEY = ("facility_id", "time_window")


def power_meter_consistency(
    power_df: DataFrame, tolerance: float = METER_TOLERANCE
) -> DataFrame:
    """Count the readings per rack whose power deviates from voltage times current.

    A rack is flagged ``suspect`` if more than half of its readings are out of tolerance.
    """
    implied_kw = col("voltage_v") * col("current_a") / 1000
    excess_error = F.abs(implied_kw - col("power_kw")) - tolerance * F.abs("power_kw")
    return (
        power_df.filter(all_not_null(*METER_COLUMNS))
        .groupBy("rack_id")
        .agg(
            count("*").alias("readings"),
            count_if(
                (excess_error > 0) & (round_for_comparison(excess_error) > 0)
            ).alias("mismatches"),
            avg("power_kw").alias("avg_power_kw"),
            avg(implied_kw).alias("avg_implied_kw"),
        )
        .withColumn("suspect", 2 * col("mismatches") > col("readings"))
    )


def rack_hour_pairing_audit(totals_df: DataFrame) -> DataFrame:
    """Return each feed's row count and the join cardinality per rack-hour with a non-null window."""
    coverage = (
        when(col("power_rows") == 0, "sensor_only")
        .when(col("sensor_rows") == 0, "power_only")
        .otherwise("both")
    )
    return totals_df.filter(all_not_null("time_window")).select(
        *RACK_HOUR_KEY,
        "sensor_rows",
        "power_rows",
        inner_pair_count().alias("inner_pairs"),
        (pairs_per_power_reading() * col("power_rows")).alias("left_pairs"),
        coverage.alias("coverage"),
    )


def facility_power_reconciliation(
    totals_by_profile: Mapping[Profile, DataFrame],
    dim_rack: DataFrame,
    dim_facility: DataFrame,
) -> DataFrame:
    """Compare both profiles' hourly facility metrics with the sum of per-rack mean power.

    ``inflation`` is the factor by which the initial profile overstates that metered power.
    """

    def get_profile_metrics(profile: Profile) -> DataFrame:
        return facility_summary(
            totals_by_profile[profile], dim_rack, dim_facility, profile
        ).select(
            *_FACILITY_HOUR_KEY,
            col("total_power_kw").alias(f"{profile}_power_kw"),
            col("avg_temp_c").alias(f"{profile}_temp_c"),
        )

    metered_df = (
        totals_by_profile[Profile.INITIAL]
        .join(facility_racks(dim_rack), "rack_id")
        .groupBy(*_FACILITY_HOUR_KEY)
        .agg(net_sum(hourly_mean("power")).alias("metered_power_kw"))
    )
    profiles_df = join_null_safe(
        get_profile_metrics(Profile.INITIAL),
        get_profile_metrics(Profile.REFRESH),
        _FACILITY_HOUR_KEY,
    )
    return join_null_safe(profiles_df, metered_df, _FACILITY_HOUR_KEY).select(
        *_FACILITY_HOUR_KEY,
        "initial_power_kw",
        "refresh_power_kw",
        "metered_power_kw",
        safe_ratio("initial_power_kw", "metered_power_kw").alias("inflation"),
        "initial_temp_c",
        "refresh_temp_c",
    )
