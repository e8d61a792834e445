"""Impact of outdoor weather and utility power outages on facilities."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    timestamp_micros,
    when,
)

from coldaisle.functions.measures import all_not_null, value_when
from coldaisle.functions.time import HOUR, micros_between, offset_time, time_bucket
from coldaisle.operators.frames import join_skewed
from coldaisle.operators.hierarchy import facility_racks
from coldaisle.operators.sequences import (
    as_of_join,
    equal_value_runs,
    merge_intervals,
    with_next_time,
)
from coldaisle.schemas import FACILITY, HEAT_ALERT, NORMAL, PARTIAL_OUTAGE
from coldaisle.session import checkpoint


def with_hourly_weather(hourly_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the mean ``external_temp_c`` for each facility-hour, or null if it has no reading."""
    hourly_weather = _group_by_facility_hour(weather).agg(
        avg("external_temp_c").alias("external_temp_c")
    )
    return join_skewed(
        hourly_df, hourly_weather, ["facility_id", "time_window"], "left"
    )


def with_weather_situation(hourly_df: DataFrame, weather: DataFrame) -> DataFrame:
    """Add the mean ``external_temp_c`` and most severe ``situation`` for each facility-hour.

    In order of precedence, ``situation`` is ``outage``, ``heat_alert`` or ``normal``. It is
    ``unknown`` if the hour has no reading.
    """
    situation = (
        when(bool_or(col("power_status") == PARTIAL_OUTAGE), "outage")
        .when(bool_or(col("weather_condition") == HEAT_ALERT), "heat_alert")
        .otherwise("normal")
    )
    hourly_weather = _group_by_facility_hour(weather).agg(
        avg("external_temp_c").alias("external_temp_c"), situation.alias("situation")
    )
    joined_df = join_skewed(
        hourly_df, hourly_weather, ["facility_id", "time_window"], "left"
    )
    return joined_df.fillna({"situation": "unknown"})


def weather_impact_on_pue(facility_hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Compute mean PUE and temperatures per facility and observed ``situation``."""
    return (
        with_weather_situation(
            facility_hours.filter(all_not_null("time_window")), weather
        )
        .groupBy("facility_id", "situation")
        .agg(
            count("*").alias("hours_observed"),
            avg("pue").alias("avg_pue"),
            avg("avg_temp_c").alias("avg_temp_c"),
            avg("external_temp_c").alias("avg_external_temp_c"),
        )
    )


def power_with_latest_weather(
    power: DataFrame, weather: DataFrame, dim_rack: DataFrame, max_age: int = 2 * HOUR
) -> DataFrame:
    """As-of join each timestamped power reading to its facility's latest weather.

    The weather columns are null if the latest weather reading is older than ``max_age``.
    """
    valid_weather = weather.filter(
        all_not_null("facility_id", "timestamp", "external_temp_c")
    ).select("facility_id", "timestamp", *FACILITY.number_keys)
    is_fresh = micros_between("state.timestamp", "timestamp") <= max_age
    return (
        as_of_join(_with_facility_id(power, dim_rack), valid_weather, "facility_id")
        .withColumn("state", value_when(is_fresh, "state"))
        .select(
            "facility_id",
            "rack_id",
            "timestamp",
            "power_kw",
            "cooling_kw",
            col("state.timestamp").alias("weather_time"),
            "state.external_temp_c",
            "state.external_humidity",
        )
    )


def outage_episodes(
    weather: DataFrame,
    power: DataFrame,
    dim_rack: DataFrame,
    weather_rows: int | None = None,
) -> DataFrame:
    """Return each facility's outages with rack power and voltage statistics during each one.

    An outage ends at the next reading with a normal power status; ``ended_at`` is null if there
    is none. Pass an approximate row count as ``weather_rows`` to avoid counting the input.
    """
    facility_keys = ["facility_id"]
    status = col("power_status")
    status_readings = weather.filter(
        all_not_null("facility_id", "timestamp") & status.isin(NORMAL, PARTIAL_OUTAGE)
    ).withColumn("outage", status == PARTIAL_OUTAGE)
    status_runs = equal_value_runs(
        status_readings, facility_keys, "outage", expected_rows=weather_rows
    )
    transitions = checkpoint(status_runs.select(*facility_keys, "started_at", "outage"))
    outages = with_next_time(
        transitions, facility_keys, "started_at", "ended_at"
    ).filter("outage")
    states = transitions.withColumnRenamed("started_at", "timestamp")
    outage_stats = (
        as_of_join(
            _filter_to_outage_hours(_with_facility_id(power, dim_rack), outages),
            states,
            "facility_id",
        )
        .filter("state.outage")
        .groupBy(*facility_keys, col("state.timestamp").alias("started_at"))
        .agg(
            count("*").alias("power_readings"),
            count_distinct("rack_id").alias("racks"),
            avg("power_kw").alias("avg_power_kw"),
            F.min("voltage_v").alias("min_voltage_v"),
        )
    )
    episodes = outages.drop("outage").join(
        outage_stats, [*facility_keys, "started_at"], "left"
    )
    return episodes.fillna({"power_readings": 0, "racks": 0})


def _filter_to_outage_hours(readings: DataFrame, outages: DataFrame) -> DataFrame:
    """Filter readings to the facility-hours that overlap an outage, usually a small subset.

    Outages are expanded to hour boundaries and merged, so there are few intervals to join even
    when the power status is flapping.
    """
    last_hour = coalesce(time_bucket("ended_at", HOUR), timestamp_micros(lit(2**62)))
    aligned_outages = outages.groupBy(
        "facility_id", time_bucket("started_at", HOUR).alias("started_at")
    ).agg(offset_time(F.max(last_hour), HOUR).alias("ended_at"))
    intervals = merge_intervals(aligned_outages, ["facility_id"], 0).withColumnRenamed(
        "facility_id", "affected"
    )
    in_interval = col("timestamp").between(col("started_at"), col("ended_at"))
    return readings.join(
        intervals, (col("facility_id") == col("affected")) & in_interval, "semi"
    )


def _group_by_facility_hour(weather: DataFrame) -> GroupedData:
    return weather.groupBy(
        "facility_id", time_bucket("timestamp", HOUR).alias("time_window")
    )


def _with_facility_id(power: DataFrame, dim_rack: DataFrame) -> DataFrame:
    return power.filter(all_not_null("timestamp")).join(
        facility_racks(dim_rack), "rack_id"
    )
