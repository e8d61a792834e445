"""Rule-based root cause analysis of rack incidents, with supporting evidence.

Rules are evaluated in order, and the first match sets the incident's ``likely_cause``:

``broken_sensor``
    For most of the incident's hours, the alert clears once untrusted readings are excluded:
    out-of-range values, non-Celsius temperatures, and readings from a sensor overdue for
    calibration during an hour in which it mostly reported faults.
``weather``
    Most of the incident's hours fall in a heat alert or outage, or the outdoor temperature
    was well above the facility's average.
``blocked_airflow``
    The rack is overheated for most hours and much hotter than the other racks in its facility.
``hardware_wear``
    The rack is inefficient for most hours and its efficiency declines over its full history.
``cooling_imbalance``
    Fallback when no other rule explains the mismatch between the rack's cooling and its load.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    greatest,
    least,
    lower,
    max_by,
    regexp_replace,
    struct,
    trim,
    try_divide,
    upper,
    when,
)

from coldaisle.analytics.racks import rack_anomaly_episodes, rack_efficiency_slope
from coldaisle.analytics.weather import with_weather_situation
from coldaisle.functions.measures import (
    efficiency,
    null_to_false,
    net_sum,
    all_not_null,
    value_when,
)
from coldaisle.functions.time import (
    DAY,
    HOUR,
    micros_between,
    offset_time,
    time_bucket,
    utc_date,
)
from coldaisle.operators.alerts import DEFAULT_THRESHOLDS, AlertThresholds
from coldaisle.operators.frames import join_null_safe, join_skewed
from coldaisle.operators.gold import RACK_KEY
from coldaisle.operators.hierarchy import attach_facility
from coldaisle.operators.totals import RACK_HOUR_KEY
from coldaisle.schemas import CELSIUS, FAULTY_STATUSES, NORMAL, TEMPERATURE
from coldaisle.session import checkpoint

PLAUSIBLE_TEMP_C = (1.0, 65.0)
CALIBRATION_VALID_DAYS = 365
WARM_WEATHER_THRESHOLD_C = 5.0
HOT_SPOT_THRESHOLD_C = 5.0

# Valid values for the cause that technicians record on a ticket.
TICKET_CAUSES = (
    "blocked_airflow",
    "broken_sensor",
    "cooling_imbalance",
    "hardware_wear",
    "no_fault_found",
    "weather",
)

_FACILITY_HOUR_KEYS = ["facility_id", "time_window"]


def anomaly_cause_diagnosis(
    readings: DataFrame,
    power: DataFrame,
    weather: DataFrame,
    dim_rack: DataFrame,
    dim_sensor: DataFrame,
    limits: AlertThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one diagnosis per rack incident. ``readings`` holds sensor rows of all statuses."""
    rack_hours = _aggregate_hourly_temperature(readings, dim_sensor).join(
        _aggregate_hourly_efficiency(power), list(RACK_HOUR_KEY)
    )
    hourly_df = checkpoint(attach_facility(rack_hours, dim_rack))

    has_trusted_alert = limits.overheated("trusted_temp_c") | limits.inefficient(
        "trusted_efficiency"
    )
    rack_temp = col("trusted_temp_c")
    peer_avg_temp = try_divide(
        col("summed_temp_c") - rack_temp, col("measured_racks") - 1
    )
    incidents = rack_anomaly_episodes(
        join_skewed(
            hourly_df,
            _aggregate_facility_conditions(hourly_df, weather),
            _FACILITY_HOUR_KEYS,
            "left",
        ),
        count_if(~has_trusted_alert).alias("untrusted_hours"),
        count_if(col("situation").isin("heat_alert", "outage")).alias(
            "weather_alert_hours"
        ),
        avg("outdoor_excess_c").alias("outdoor_excess_c"),
        avg(rack_temp - peer_avg_temp).alias("peer_excess_c"),
        limits=limits,
    )
    trends = rack_efficiency_slope(
        hourly_df.withColumn("efficiency", col("trusted_efficiency"))
    )
    trends = trends.select(
        *RACK_KEY, col("slope_per_day").alias("efficiency_per_day"), "declining"
    )
    evidence = join_null_safe(incidents, trends, RACK_KEY, "left")
    return evidence.withColumn("likely_cause", _classify_likely_cause()).drop(
        "declining"
    )


def compare_diagnoses_to_tickets(diagnoses: DataFrame, tickets: DataFrame) -> DataFrame:
    """Count ``incidents`` by diagnosed ``likely_cause`` and technician-reported ``ticket_cause``.

    Each incident is matched to the same rack's ticket with the longest overlap; ``ticket_cause``
    is null if there is no match. ``share`` is the fraction of the ticketed incidents with that
    ``likely_cause``. Tickets are entered manually, so matching ignores case and surrounding
    spaces, a missing or invalid end time defaults to one day after the start, and tickets with
    an unrecognized cause are dropped.
    """
    opened_at = col("started_at")
    closed_at = col("ended_at")
    cleaned_tickets = tickets.select(
        "ticket_id",
        upper(trim("rack_id")).alias("rack"),
        opened_at.alias("opened"),
        when(closed_at > opened_at, closed_at)
        .otherwise(offset_time(opened_at, DAY))
        .alias("closed"),
        regexp_replace(lower(trim("cause")), "[ -]+", "_").alias("cause"),
    ).filter(col("cause").isin(*TICKET_CAUSES))
    overlap = micros_between(
        greatest("started_at", "opened"), least("ended_at", "closed")
    )
    ticketed_count = value_when(all_not_null("ticket_cause"), "incidents")
    return (
        diagnoses.join(
            cleaned_tickets,
            [upper(trim("rack_id")) == col("rack"), overlap > 0],
            "left",
        )
        .groupBy(*RACK_KEY, "started_at", "likely_cause")
        .agg(max_by("cause", struct(overlap, "ticket_id")).alias("ticket_cause"))
        .groupBy("likely_cause", "ticket_cause")
        .agg(count("*").alias("incidents"))
        .withColumn(
            "share",
            ticketed_count
            / F.sum(ticketed_count).over(Window.partitionBy("likely_cause")),
        )
    )


def _classify_likely_cause() -> Column:
    def is_majority(hours_col: str) -> Column:
        return 2 * col(hours_col) > col("alert_hours")

    is_warm_weather = col("outdoor_excess_c") >= WARM_WEATHER_THRESHOLD_C
    return (
        when(is_majority("untrusted_hours"), "broken_sensor")
        .when(is_majority("weather_alert_hours") | is_warm_weather, "weather")
        .when(
            is_majority("hot_hours") & (col("peer_excess_c") >= HOT_SPOT_THRESHOLD_C),
            "blocked_airflow",
        )
        .when(is_majority("inefficient_hours") & col("declining"), "hardware_wear")
        .otherwise("cooling_imbalance")
    )


def _aggregate_hourly_temperature(
    readings: DataFrame, dim_sensor: DataFrame
) -> DataFrame:
    """Compute overall and trusted-only mean temperature per rack-hour with a healthy reading."""
    is_healthy = col("status") == NORMAL
    is_healthy_temp = is_healthy & (col("type") == TEMPERATURE) & all_not_null("value")
    is_non_celsius = null_to_false(col("unit") != CELSIUS)
    is_plausible = (
        is_healthy_temp & ~is_non_celsius & col("value").between(*PLAUSIBLE_TEMP_C)
    )
    sensor_hours = readings.groupBy("sensor_id", "rack_id", _hour_bucket()).agg(
        bool_or(is_healthy).alias("healthy"),
        (2 * count_if(col("status").isin(*FAULTY_STATUSES)) > count("*")).alias(
            "failing"
        ),
        count_if(is_healthy_temp).alias("counted"),
        F.sum(value_when(is_healthy_temp, "value")).alias("counted_sum"),
        count_if(is_plausible).alias("plausible"),
        F.sum(value_when(is_plausible, "value")).alias("plausible_sum"),
    )
    calibrations = dim_sensor.groupBy("sensor_id").agg(
        F.max("calibration_date").alias("calibrated")
    )
    is_calibrated = null_to_false(
        datediff(utc_date("time_window"), "calibrated") <= CALIBRATION_VALID_DAYS
    )
    is_trusted = is_calibrated | ~col("failing")
    trusted_sum, trusted_count = (
        F.sum(value_when(is_trusted, name)) for name in ("plausible_sum", "plausible")
    )
    return (
        join_skewed(sensor_hours, calibrations, ["sensor_id"], "left")
        .filter("healthy")
        .groupBy(*RACK_HOUR_KEY)
        .agg(
            try_divide(F.sum("counted_sum"), F.sum("counted")).alias("avg_temp_c"),
            try_divide(trusted_sum, trusted_count).alias("trusted_temp_c"),
        )
    )


def _aggregate_hourly_efficiency(power: DataFrame) -> DataFrame:
    """Compute efficiency per rack-hour from all readings and from physically valid ones only."""
    power_kw = col("power_kw")
    cooling_kw = col("cooling_kw")
    is_valid = (cooling_kw >= 0) & (cooling_kw < power_kw)
    trusted_efficiency = efficiency(
        F.sum(value_when(is_valid, power_kw)), F.sum(value_when(is_valid, cooling_kw))
    )
    return power.groupBy("rack_id", _hour_bucket()).agg(
        efficiency(net_sum(power_kw), F.sum(cooling_kw)).alias("efficiency"),
        trusted_efficiency.alias("trusted_efficiency"),
    )


def _aggregate_facility_conditions(
    rack_hours: DataFrame, weather: DataFrame
) -> DataFrame:
    """Aggregate rack temperatures per facility-hour and add the weather.

    ``outdoor_excess_c`` is the outdoor temperature's deviation from its mean for the facility.
    """
    facility_temps = rack_hours.groupBy(*_FACILITY_HOUR_KEYS).agg(
        F.sum("trusted_temp_c").alias("summed_temp_c"),
        count("trusted_temp_c").alias("measured_racks"),
    )
    baseline_temp = avg("external_temp_c").over(Window.partitionBy("facility_id"))
    return with_weather_situation(facility_temps, weather).withColumn(
        "outdoor_excess_c", col("external_temp_c") - baseline_temp
    )


def _hour_bucket() -> Column:
    return time_bucket("timestamp", HOUR).alias("time_window")
