"""Helpers for building small test inputs. All IDs, readings and malformed payloads are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from coldaisle.schemas import INPUTS, RAW

START = datetime(2025, 4, 1, tzinfo=UTC)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

_ARROW_TYPES = {
    "string": pa.string(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_timestamp(hours=0, **more):
    """Return the timestamp at the given offset from 2025-04-01 00:00 UTC."""
    return START + timedelta(hours=hours, **more)


def to_epoch_ms(instant):
    return instant and (instant - EPOCH) // timedelta(milliseconds=1)


def sensor(
    rack, instant, value, type="temperature", status="Normal", sensor_id=None, **more
):
    fields = {"sensor_id": sensor_id or f"{rack}-{type}", "rack_id": rack, "type": type}
    unit = "C" if type == "temperature" else "%"
    return _raw(
        instant, fields | {"status": status, "unit": unit, "value": value}, **more
    )


def power(rack, instant, power_kw, cooling_kw=None, **more):
    fields = {"rack_id": rack, "power_kw": power_kw, "cooling_kw": cooling_kw}
    iso_timestamp = instant and instant.replace(tzinfo=None).isoformat()
    return _raw(
        instant, fields | {"timestamp": iso_timestamp, "timestamp_ms": None}, **more
    )


def weather(facility, instant, temp_c, condition="Normal", supply="Normal", **more):
    fields = {"facility_id": facility, "external_temp_c": temp_c}
    return _raw(
        instant,
        fields | {"weather_condition": condition, "power_status": supply},
        **more,
    )


def make_batch(batch_id, feed, rows):
    """Build a payload_batches row that holds the payloads of the raw rows as a JSON array."""
    return batch_id, feed, "[" + ", ".join(payload for payload, _ in rows) + "]", START


def make_arrow_table(schema, rows):
    column_types = {
        name: _ARROW_TYPES[type_name]
        for name, type_name in map(str.split, schema.split(","))
    }
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(column_types))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_raw_df(spark, payloads):
    """Create a DataFrame with the raw schema from payload strings."""
    return make_df(spark, RAW, [(payload, START) for payload in payloads])


def write_inputs(input_dir, **tables):
    """Write every input table as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in INPUTS.items():
        write_parquet(Path(input_dir) / f"{name}.parquet", schema, tables.get(name, []))
    return str(input_dir)


def write_parquet(path, schema, rows):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def _raw(instant, fields, loaded_at=None, **more):
    payload = {"timestamp_ms": to_epoch_ms(instant)} | fields | more
    return json.dumps(payload, ensure_ascii=False), loaded_at or instant or START
