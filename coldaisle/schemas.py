"""Feed definitions, the two warehouse profiles and the declared schema of every table."""

from dataclasses import dataclass
from enum import StrEnum


class Profile(StrEnum):
    """The two definitions of the derived tables.

    ``INITIAL`` keeps only healthy sensor readings and sums a facility's power.
    ``REFRESH`` keeps every sensor reading and computes a facility's power as its mean rack
    power multiplied by its active rack count.
    """

    INITIAL = "initial"
    REFRESH = "refresh"


@dataclass(frozen=True)
class Feed:
    """A telemetry payload type and the JSON keys extracted into its silver table.

    ``key_order`` is the order in which devices usually serialize their keys. It is only a
    performance hint that speeds up parsing of payloads in that order.
    """

    name: str
    raw_table: str
    silver_table: str
    id_key: str
    text_keys: tuple[str, ...]
    number_keys: tuple[str, ...]
    key_order: tuple[str, ...]
    iso_time_key: str | None = None


EPOCH_TIME_KEY = "timestamp_ms"

SENSOR = Feed(
    name="sensor",
    raw_table="sensor_raw",
    silver_table="sensor_readings",
    id_key="rack_id",
    text_keys=("sensor_id", "rack_id", "type", "status", "unit"),
    number_keys=("value",),
    key_order=(
        "facility_id",
        "rack_id",
        "sensor_id",
        "status",
        "type",
        "unit",
        "value",
        EPOCH_TIME_KEY,
    ),
)
POWER = Feed(
    name="power",
    raw_table="power_raw",
    silver_table="power_data",
    id_key="rack_id",
    text_keys=("rack_id",),
    number_keys=("power_kw", "voltage_v", "current_a", "cooling_kw"),
    key_order=(
        "facility_id",
        "rack_id",
        "racks_active",
        "power_kw",
        "voltage_v",
        "current_a",
        "cooling_kw",
        "timestamp",
        EPOCH_TIME_KEY,
    ),
    iso_time_key="timestamp",
)
FACILITY = Feed(
    name="facility",
    raw_table="facility_raw",
    silver_table="facility_readings",
    id_key="facility_id",
    text_keys=("facility_id", "weather_condition", "power_status"),
    number_keys=("external_temp_c", "external_humidity"),
    key_order=(
        "facility_id",
        "external_temp_c",
        "external_humidity",
        "weather_condition",
        "power_status",
        EPOCH_TIME_KEY,
    ),
)
FEEDS = (SENSOR, POWER, FACILITY)

# Latency target for loading a reading, and again for the loaded reading to reach the tables.
FRESHNESS_TARGET_SECONDS = 60

# String values sent by devices. Comparisons are exact and case-sensitive.
TEMPERATURE = "temperature"
HUMIDITY = "humidity"
CELSIUS = "C"
PERCENT = "%"
NORMAL = "Normal"
WARNING = "WARNING"
FAULT = "FAULT"
OFFLINE = "Offline"
HEAT_ALERT = "Heat Alert"
PARTIAL_OUTAGE = "Partial Outage"
FAULTY_STATUSES = (WARNING, FAULT, OFFLINE)

RAW = "raw_payload string, loaded_at timestamp"
BRONZE = f"{RAW}, batch_id bigint, element_index int"
PAYLOAD_BATCHES = "batch_id bigint, feed string, payloads string, loaded_at timestamp"
DELIVERIES = (
    "batch_id bigint, feed string, loaded_at timestamp, outcome string, elements bigint, "
    "non_objects bigint, digest binary"
)
REFUSED_BATCHES = f"{PAYLOAD_BATCHES}, outcome string"
RACK_UPDATES = (
    "update_id bigint, rack_id string, facility_id string, position string, "
    "capacity_kw double, changed_at timestamp"
)
INCIDENT_TICKETS = "ticket_id bigint, rack_id string, started_at timestamp, ended_at timestamp, cause string"

DIMENSIONS = {
    "dim_datacenter": "datacenter_id string, name string, location string",
    "dim_facility": "facility_id string, datacenter_id string, name string, floors int",
    "dim_rack": "rack_id string, facility_id string, position string, capacity_kw double",
    "dim_sensor": (
        "sensor_id string, rack_id string, type string, unit string, calibration_date date"
    ),
}

INPUTS = {
    **{feed.raw_table: RAW for feed in FEEDS},
    **DIMENSIONS,
    "payload_batches": PAYLOAD_BATCHES,
    "rack_updates": RACK_UPDATES,
    "incident_tickets": INCIDENT_TICKETS,
}

HEALTHY_SENSOR_READINGS = (
    "sensor_id string, rack_id string, type string, status string, unit string, value double, "
    "timestamp timestamp"
)
ALL_SENSOR_READINGS = "sensor_id string, rack_id string, type string, unit string, value double, timestamp timestamp"
POWER_DATA = (
    "rack_id string, power_kw double, voltage_v double, current_a double, cooling_kw double, "
    "timestamp timestamp"
)
FACILITY_READINGS = (
    "facility_id string, external_temp_c double, external_humidity double, "
    "weather_condition string, power_status string, timestamp timestamp"
)

RACK_HOUR_TOTALS = (
    "rack_id string, time_window timestamp, "
    "sensor_rows bigint, temp_sum double, temp_count bigint, "
    "humidity_sum double, humidity_count bigint, "
    "power_rows bigint, power_sum double, power_count bigint, "
    "cooling_sum double, cooling_count bigint"
)
RACK_PERFORMANCE = (
    "facility_id string, rack_id string, time_window timestamp, avg_temp_c double, "
    "avg_humidity double, avg_power_kw double, avg_cooling_kw double, pue double, "
    "efficiency double"
)
FACILITY_SUMMARY = (
    "facility_id string, time_window timestamp, total_power_kw double, avg_temp_c double, "
    "racks_active bigint, pue double"
)
DATACENTER_EFFICIENCY = (
    "datacenter_id string, time_window timestamp, total_power_kw double, it_load_kw double, "
    "cooling_kw double, pue double, efficiency double"
)
RACK_ALERTS = (
    "facility_id string, rack_id string, time_window timestamp, avg_temp_c double, "
    "avg_power_kw double, efficiency double, pue double, overheated boolean, "
    "inefficient boolean, broken boolean"
)


def silver_schema(feed: Feed, profile: Profile = Profile.INITIAL) -> str:
    """Return the schema of a feed's silver table for the given profile."""
    sensor_schema = (
        HEALTHY_SENSOR_READINGS if profile is Profile.INITIAL else ALL_SENSOR_READINGS
    )
    return {SENSOR: sensor_schema, POWER: POWER_DATA, FACILITY: FACILITY_READINGS}[feed]


def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a flat DDL schema, in order."""
    return tuple(column.split()[0] for column in schema.split(","))
