"""Alert rules that flag rack-hours for overheating, low efficiency or suspected sensor faults."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from coldaisle.functions.measures import any_of, null_to_false, round_for_comparison
from coldaisle.operators.gold import RACK_KEY

_ZERO_CHECK_COLUMNS = ("avg_temp_c", "avg_power_kw", "efficiency", "pue")


@dataclass(frozen=True)
class AlertThresholds:
    """Thresholds for hourly metrics. Nulls and values equal to a threshold raise no alert."""

    max_temp_c: float = 41.0
    min_efficiency: float = 0.69

    def overheated(self, temp_c: Column | str = "avg_temp_c") -> Column:
        return null_to_false(round_for_comparison(temp_c) > self.max_temp_c)

    def inefficient(self, efficiency: Column | str = "efficiency") -> Column:
        return null_to_false(round_for_comparison(efficiency) < self.min_efficiency)

    def exceeded(self) -> Column:
        return self.overheated() | self.inefficient()


DEFAULT_THRESHOLDS = AlertThresholds()


def has_zero_metric() -> Column:
    """Check whether any hourly metric is zero. One healthy reading in the hour masks a fault."""
    return any_of(round_for_comparison(name) == 0 for name in _ZERO_CHECK_COLUMNS)


def rack_anomalies(
    rack_hours: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return rack-hours that breach the temperature or efficiency threshold."""
    return rack_hours.filter(thresholds.exceeded()).select(
        *RACK_KEY, "time_window", "avg_temp_c", "efficiency", "pue"
    )


def broken_sensors(rack_hours: DataFrame) -> DataFrame:
    """Return rack-hours whose temperature, power, efficiency or PUE is zero."""
    return rack_hours.filter(has_zero_metric()).select(
        *RACK_KEY, "time_window", *_ZERO_CHECK_COLUMNS
    )


def rack_alerts(
    rack_hours: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return rack-hours that trigger any alert, with a flag column for each alert type."""
    flags = {
        "overheated": thresholds.overheated(),
        "inefficient": thresholds.inefficient(),
        "broken": has_zero_metric(),
    }
    flagged = rack_hours.select(
        *RACK_KEY, "time_window", *_ZERO_CHECK_COLUMNS
    ).withColumns(flags)
    return flagged.filter(any_of(col(name) for name in flags))


def alert_counts(
    rack_hours: DataFrame, thresholds: AlertThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row with the total, anomalous and broken-sensor rack-hour counts."""
    return rack_hours.agg(
        count("*").alias("rack_hours"),
        count_if(thresholds.exceeded()).alias("anomalies"),
        count_if(has_zero_metric()).alias("broken"),
    )
