"""A small synthetic fleet that covers the edge cases the input schemas allow.

The sensor and power feeds are skewed towards one rack. The data includes duplicate and null
keys, tied readings, missing or implausible timestamps, and malformed payloads. Metric values
are multiples of 0.25 so that floating-point sums are exact and ties occur.
"""

import math
import random
from datetime import UTC, date, datetime, timedelta

from tests.telemetry import START, make_timestamp, make_batch, power, sensor, weather

SKEWED_RACK = "R1"
RACKS = ["R1", "R2", "R3", "R4", "R5", "R6", "R7", "Ｒ8", "𝐑9", ""]
UNKNOWN_RACKS = ["r1", " R2 ", "ghost", None]
STATUSES = ["Normal"] * 20 + ["WARNING", "FAULT", "Offline", "normal", None]
HOURS = range(7 * 24)
INVALID_TIMESTAMPS = [
    None,
    datetime(1, 1, 2, tzinfo=UTC),
    datetime(1582, 10, 10, 12, 30, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 999000, tzinfo=UTC),
    datetime(1970, 1, 21, 4, tzinfo=UTC),
]
MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "17",
    '"ping"',
    "[]",
    "{}",
    '{"rack_id": "R1", "v',
    '{"a": 1} x',
]

DIMENSIONS = {
    "dim_datacenter": [
        ("DC-AVR", "Zeta", "Northtown"),
        ("DC-AVR", "Alpha", None),
        ("DC-BLQ", None, "Southtown"),
        (None, "Nameless", ""),
    ],
    "dim_facility": [
        ("F1", "DC-AVR", "One", 2),
        ("F1", "DC-AVR", "One", 2),
        ("F2", "DC-AVR", "Two", None),
        ("F2", "DC-BLQ", None, 1),
        ("F3", None, "Three", 1),
        ("F4", "DC-GONE", "Four", 1),
        (None, "DC-BLQ", "Nameless", 1),
    ],
    "dim_rack": [
        ("R1", "F1", "a", 12.0),
        ("R1", "F1", "a", 12.0),
        ("R1", "F1", "b", 10.0),
        ("R2", "F1", None, 0.0),
        ("R2", "F2", "c", None),
        ("R3", "F1", "d", -1.0),
        ("R4", "F2", "e", 9.0),
        ("R5", "F3", "f", 9.0),
        ("R6", None, "g", 9.0),
        ("R7", "F-GONE", "h", 9.0),
        ("Ｒ8", "F1", "i", 9.0),
        ("𝐑9", "F1", "j", 9.0),
        ("", "F4", "k", 9.0),
        ("silent", "F4", "l", 9.0),
        (None, "F1", "m", 9.0),
    ],
    "dim_sensor": [
        ("R1-temperature", "R1", "temperature", "C", date(2024, 1, 1)),
        ("R1-temperature", "R1", "temperature", "C", date(2025, 4, 3)),
        ("R1-temperature", "R1", "temperature", "C", date(2025, 4, 3)),
        ("R1-humidity", "R1", "temperature", "%", date(2025, 1, 3)),
        ("R2-temperature", "R-OLD", "temperature", None, None),
        ("R3-temperature", None, None, "C", date(2030, 1, 1)),
        ("quiet", "R4", "humidity", "%", date(2023, 5, 5)),
        (None, "R4", "humidity", "%", date(2023, 5, 5)),
    ],
}
RACK_UPDATES = [
    (1, "R5", "F1", "x", 5.0, make_timestamp(2)),
    (3, "R4", "F4", "y", None, make_timestamp(1)),
    (2, "R4", "F1", "z", 7.0, make_timestamp(1)),
    (4, "R4", "F3", "z", 7.0, make_timestamp(0)),
    (5, "ghost", "F2", None, 7.0, make_timestamp(0)),
    (6, None, "F2", "n", 7.0, make_timestamp(9)),
    (7, "R3", None, "o", 7.0, make_timestamp(0)),
]


def generate_edge_case_tables():
    """Return the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    feeds = {"sensor": _generate_sensor_rows(rng), "power": _generate_power_rows(rng)}
    feeds["facility"] = _generate_weather_rows(rng)
    batches = [
        make_batch(100 * feed_index + batch_index, feed, rows[batch_index::40])
        for feed_index, (feed, rows) in enumerate(feeds.items())
        for batch_index in range(12)
    ]
    malformed_batches = [
        *MALFORMED_PAYLOADS,
        '[null, 1, "x", [2, {"rack_id": "R1"}], {"rack_id": 7}]',
        "[1] [2]",
    ]
    batches += [
        (1000 + n, "sensor", payload, START)
        for n, payload in enumerate(malformed_batches)
    ]
    batches += [
        make_batch(2000, "SENSOR", feeds["sensor"][:3]),
        make_batch(2001, "door", [("{}", START)]),
    ]
    raw_tables = {
        f"{feed}_raw": _inject_delivery_faults(rows, rng)
        for feed, rows in feeds.items()
    }
    return (
        raw_tables
        | DIMENSIONS
        | {"payload_batches": batches, "rack_updates": RACK_UPDATES}
    )


def _generate_timestamps(rng, rack):
    for hour in HOURS:
        in_reporting_gap = rack == "R3" and (20 <= hour < 26 or 50 <= hour < 57)
        reading_count = 6 if rack == SKEWED_RACK else rng.choice([0, 1, 1, 2])
        for _ in range(0 if in_reporting_gap else reading_count):
            yield hour, make_timestamp(
                hour, minutes=rng.choice([0, 0, 10, 20, 30, 40, 50])
            )


def _compute_daily_cycle(hour, rack_index):
    return round(8 * math.sin((hour + 6 * (rack_index % 3)) * math.tau / 24)) / 4


def _generate_sensor_rows(rng):
    rows = []
    for rack_index, rack in enumerate(RACKS):
        for hour, event_time in _generate_timestamps(rng, rack):
            is_stuck = rack in ("R1", "R4") and 30 <= hour < 42
            baseline = 40 if rack == SKEWED_RACK else 24
            temp_c = (
                baseline
                if is_stuck
                else baseline
                + _compute_daily_cycle(hour, rack_index)
                + rng.randrange(3) / 4
            )
            status = rng.choice(STATUSES)
            for sensor_type, value in (
                ("temperature", temp_c),
                ("humidity", rng.randrange(40, 44)),
            ):
                value = value if status == "Normal" else 0
                value = rng.choice(
                    [value] * 30 + [str(value), None, "NaN", "21,5", True, [1]]
                )
                rows.append(sensor(rack, event_time, value, sensor_type, status))
    rows += [
        sensor(rack, make_timestamp(3), 20, extra={"value": 1})
        for rack in UNKNOWN_RACKS
    ]
    rows += [
        sensor("R2", make_timestamp(4), 1, "airflow"),
        sensor("R2", make_timestamp(5), 20, timestamp_ms="unset"),
    ]
    for status in ("Normal", "FAULT"):
        rows += [
            sensor("R1", event_time, 21, status=status, loaded_at=START)
            for event_time in INVALID_TIMESTAMPS
        ]
    return rows


def _generate_power_rows(rng):
    rows = []
    for rack_index, rack in enumerate(RACKS):
        for hour, event_time in _generate_timestamps(rng, rack):
            power_kw = (
                10 + _compute_daily_cycle(hour, rack_index) + rng.randrange(3) / 4
            )
            power_kw = rng.choice([power_kw] * 40 + [0, -10, None])
            cooling_kw = rng.choice([2, 2.25, 2.5, 3] * 10 + [power_kw, None, "n/a"])
            meter_fields = {"voltage_v": rng.choice([250, 250, None]), "current_a": 42}
            rows.append(power(rack, event_time, power_kw, cooling_kw, **meter_fields))
    rows += [power(rack, make_timestamp(3), 5, 1) for rack in UNKNOWN_RACKS]
    rows += [
        power("R1", event_time, 8, 2, loaded_at=START)
        for event_time in INVALID_TIMESTAMPS
    ]
    rows += [
        power(
            "R2", make_timestamp(7), 8, 2, timestamp="2025-04-01T23:59:59.999999-00:30"
        )
    ]
    rows += [power("R2", make_timestamp(7), 8, 2, timestamp_ms=1743465600000.5)]
    return rows


def _generate_weather_rows(rng):
    rows = []
    for facility in ("F1", "F2", "F-UNLISTED", None):
        for hour, event_time in _generate_timestamps(rng, facility):
            rows.append(
                weather(
                    facility,
                    event_time,
                    rng.choice([20 + _compute_daily_cycle(hour, 0)] * 6 + [30, None]),
                    rng.choice(["Normal"] * 8 + ["Heat Alert", "heat alert", None]),
                    rng.choice(
                        ["Normal"] * 3 + ["Partial Outage"] * 2 + ["normal", None]
                    ),
                    external_humidity=rng.choice([50, 60, None]),
                )
            )
    for invalid_time in INVALID_TIMESTAMPS:
        rows.append(
            weather("F1", invalid_time, 5, supply="Partial Outage", loaded_at=START)
        )
    return [*rows, weather("F2", make_timestamp(160), 25, supply="Partial Outage")]


def _inject_delivery_faults(rows, rng):
    """Return the rows with duplicates, malformed payloads and random ingestion delays added."""
    rows = (
        rows
        + rng.sample(rows, len(rows) // 20)
        + 2 * [(payload, START) for payload in MALFORMED_PAYLOADS]
    )
    delay_seconds = [0, 1.5, 30, 30, 60, 60.001, 4000, 400_000, -5]
    return [
        (payload, loaded_at + timedelta(seconds=rng.choice(delay_seconds)))
        for payload, loaded_at in rows
    ]
