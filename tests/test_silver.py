"""Tests for payload parsing. All malformed and adversarial payloads here are synthetic."""

import json
import math
from datetime import UTC, date, datetime
from itertools import permutations, product

from pyspark.sql.functions import col, concat, format_string, lit, repeat

from coldaisle.functions import time
from coldaisle.functions.json_text import split_json
from coldaisle.functions.payload import _marked_object
from coldaisle.operators import silver
from coldaisle.quality.payloads import payload_key_profile, validate_payloads
from coldaisle.schemas import PAYLOAD_BATCHES, POWER, SENSOR
from coldaisle.sources.batches import flatten_payloads, payloads_by_feed
from tests.compare import assert_same_rows, to_tuples
from tests.telemetry import START, make_timestamp, to_epoch_ms, make_df, make_raw_df

INVALID_JSON_PAYLOADS = [
    None,
    "",
    "  ",
    '{"rack_id": "R1"',
    '{"rack_id": "R1", "value": 2',
    '{"rack_id": "R1"} trailing',
    '{"rack_id": "R1"}{"rack_id": "R2"}',
    '{"rack_id": "R1"}, {"rack_id": "R2"}',
    '{"rack_id": "R1"}, "value": 2',
    '{"rack_id": "R1"}}',
    '{"rack_id": "R1"}]}',
    '{"rack_id": "R1",}',
    "{'rack_id': 'R1'}",
    '{rack_id: "R1"}',
    '{"rack_id": "R1", "value": NaN}',
    '{"rack_id": "R1", "other": Infinity}',
    '{"rack_id": "R1", "other": 01}',
    '{"rack_id": "R1", "other": "raw\ttab"}',
    '{"rack_id": "R1", "other": "bad \\q escape"}',
    '{"rack_id": "R1", "other": {"inner": [1, }}',
    '{"rack_id": "R1"} // remark',
    '{"rack_id":"R1","power_kw":5},{"__end__":1}]} junk',
    '{"rack_id": "R0"}], "items": [{"rack_id": "R1"}',
    '{"rack_id": "R1"}, {}], "other": [1',
    '{"rack_id": "R1", "other": "cut \\1}',
    '{"rack_id": "R1", "other": --1}',
    '{"rack_id": "R1", "other": 1.5.5}',
    '{"rack_id": "R1", 7: 1}',
    "1, 2",
    '1], "other": [2',
]
NON_OBJECT_PAYLOADS = [
    "null",
    "3",
    "true",
    '"text"',
    "[]",
    '[{"rack_id": "R1"}]',
    '[{"a": 1, "a": 2}]',
]
# Valid JSON that exceeds typical parser limits on nesting depth, key length and number length.
OVERSIZED_PAYLOADS = [
    "[" * 1100 + "]" * 1100,
    '{"' + "k" * 60_000 + '": 1}',
    "9" * 1200,
]


def read(spark, feed, column, payloads):
    parsed_df = silver.parse_readings(
        make_raw_df(spark, payloads), feed, "raw_payload", column
    )
    return dict(to_tuples(parsed_df))


def parse_json_values(spark, feed, key, json_values, column=None):
    """Map each JSON value to its parsed result, asserting that key order has no effect."""
    ordered = {text: f'{{"facility_id":"F","{key}":{text}}}' for text in json_values}
    reordered = {text: f'{{"{key}":{text},"facility_id":"F"}}' for text in json_values}
    parsed = read(spark, feed, column or key, [*ordered.values(), *reordered.values()])
    assert all(parsed[ordered[text]] == parsed[reordered[text]] for text in json_values)
    return {text: parsed[payload] for text, payload in ordered.items()}


def test_invalid_and_non_object_payloads_parse_as_null(spark):
    payloads = INVALID_JSON_PAYLOADS + NON_OBJECT_PAYLOADS
    assert read(spark, SENSOR, "rack_id", payloads) == dict.fromkeys(payloads)


def test_validation_distinguishes_invalid_json_from_non_objects(spark):
    validated_df = validate_payloads(
        make_raw_df(spark, INVALID_JSON_PAYLOADS + NON_OBJECT_PAYLOADS), SENSOR
    )
    expected = dict.fromkeys(INVALID_JSON_PAYLOADS, "not_json") | dict.fromkeys(
        NON_OBJECT_PAYLOADS, "not_object"
    )
    assert dict(to_tuples(validated_df.select("raw_payload", "reason"))) == expected


def test_keys_are_top_level_and_case_sensitive(spark):
    expected = {
        ' \n{ "other" : [1, {"a": null}] , "rack_id" : "R1" }\t': "R1",
        '{"rack\\u005fid": "R1"}': "R1",
        '{"other": 1, "other": 2, "rack_id": "R1"}': "R1",
        '{"meta": {"rack_id": "spare"}, "rack_id": "R1"}': "R1",
        '{"note": "' + "é}]" * 20_000 + '", "rack_id": "R1"}': "R1",
        '{"meta": {"rack_id": "spare"}}': None,
        '{"Rack_id": "R1"}': None,
        "{}": None,
    }
    assert read(spark, SENSOR, "rack_id", expected) == expected


def test_oversized_extra_field_does_not_break_parsing(spark):
    payloads = [
        f'{{"extra": {value}, "rack_id": "R1", "timestamp_ms": 0}}'
        for value in OVERSIZED_PAYLOADS
    ]
    assert read(spark, SENSOR, "rack_id", payloads) == dict.fromkeys(payloads, "R1")
    reasons_df = validate_payloads(
        make_raw_df(spark, payloads + OVERSIZED_PAYLOADS), SENSOR
    ).select("reason")
    assert [row[0] for row in to_tuples(reasons_df)] == 3 * [None] + [
        "not_object",
        "no_id",
        "not_object",
    ]
    profile_df = payload_key_profile({SENSOR: make_raw_df(spark, payloads)})
    types_df = profile_df.filter("payload_key = 'extra'").select("json_type")
    assert_same_rows(types_df, [("array",), ("object",), ("number",)])


def test_building_a_plan_does_not_modify_session_config(spark):
    new_session = spark.newSession()
    conf_before = new_session.conf.getAll
    validate_payloads(make_raw_df(new_session, ["{}"]), SENSOR)
    flatten_payloads(make_df(new_session, PAYLOAD_BATCHES, []))
    assert new_session.conf.getAll == conf_before


def test_string_fields_are_not_normalized(spark):
    expected = {
        '" r1 "': " r1 ",
        '""': "",
        '"null"': "null",
        '"e\\u0301"': "é",
        "17": "17",
        "2.5": "2.5",
        "1.50": "1.50",
        "1e2": "1e2",
        "-0": "-0",
        "true": "true",
        "null": None,
    }
    assert parse_json_values(spark, SENSOR, "rack_id", expected) == expected


def test_numeric_fields_accept_only_finite_json_numbers_quoted_or_unquoted(spark):
    expected = {
        "21": 21.0,
        "-0.25": -0.25,
        "1e2": 100.0,
        '"21.5"': 21.5,
        '"-2E-1"': -0.2,
    }
    invalid_strings = [
        "",
        "NaN",
        "Infinity",
        "21,5",
        " 1",
        "1\\n",
        "+1",
        ".5",
        "01",
        "1d",
        "0x10",
        "1e999",
    ]
    invalid_values = [f'"{text}"' for text in invalid_strings] + [
        "1e999",
        "true",
        "null",
        "[1]",
        '{"a": 1}',
    ]
    expected |= dict.fromkeys(invalid_values)
    assert parse_json_values(spark, SENSOR, "value", expected) == expected


def test_epoch_millis_must_be_integral_and_in_timestamp_range(spark):
    millis = to_epoch_ms(make_timestamp(1, milliseconds=7))
    expected = {
        f"{millis}": make_timestamp(1, milliseconds=7),
        f'"{millis}"': make_timestamp(1, milliseconds=7),
        f"{millis}.0": make_timestamp(1, milliseconds=7),
        "-1": datetime(1969, 12, 31, 23, 59, 59, 999000, UTC),
        "-62135596800000": datetime(1, 1, 1, tzinfo=UTC),
        "253402300799999": datetime(9999, 12, 31, 23, 59, 59, 999000, UTC),
        **dict.fromkeys(
            [f"{millis}.5", "-62135596800001", "253402300800000", "1e30", '"soon"']
        ),
    }
    assert (
        parse_json_values(spark, SENSOR, "timestamp_ms", expected, "timestamp")
        == expected
    )


def test_iso_timestamps_without_offset_default_to_utc(spark):
    invalid_strings = [
        "2025-04-01",
        "2025",
        "01:00:00",
        "2025-02-30T01:00:00",
        "now",
        "epoch",
    ]
    expected = {
        '"2025-04-01T01:00:00"': make_timestamp(1),
        '"2025-04-01T01:00:00.000250"': make_timestamp(1, microseconds=250),
        '"2025-04-01T01:00:00.5Z"': make_timestamp(1, milliseconds=500),
        '"2025-04-01T06:30:00+05:30"': make_timestamp(1),
        '"2025-03-31T23:00:00-0200"': make_timestamp(1),
        '"2025-04-01T01:00:00.1234567"': None,
        **{f'"{text}"': None for text in invalid_strings},
    }
    assert (
        parse_json_values(spark, POWER, "timestamp", expected, "timestamp") == expected
    )


def test_epoch_millis_take_precedence_and_iso_fallback_can_be_disabled(spark):
    iso_field = {"timestamp": "2025-04-01T01:00:00"}
    payloads = [
        {"rack_id": "both", "timestamp_ms": to_epoch_ms(make_timestamp(2))} | iso_field,
        {"rack_id": "unreadable", "timestamp_ms": "unset"} | iso_field,
        {"rack_id": "iso"} | iso_field,
    ]
    raw_df = make_raw_df(spark, map(json.dumps, payloads))
    timestamps = dict(to_tuples(silver.power_data(raw_df, "rack_id", "timestamp")))
    assert timestamps == {
        "both": make_timestamp(2),
        "unreadable": make_timestamp(1),
        "iso": make_timestamp(1),
    }
    timestamps = dict(
        to_tuples(silver.power_data(raw_df, "rack_id", "timestamp", iso_fallback=False))
    )
    assert timestamps == {"both": make_timestamp(2), "unreadable": None, "iso": None}


def test_simple_payloads_and_their_mutations_match_json_loads(spark):
    base_payload = (
        '{"facility_id":"F","rack_id": "R 1", "status":7,"unit":"%","value":-10.5}'
    )
    payloads = {
        base_payload,
        base_payload.replace("-10.5", "9" * 400),
        base_payload.replace("R 1", ""),
    }
    for pos in range(len(base_payload) + 1):
        for char in ["", *'0 -.,:e"\\{}\n$𝐑']:
            payloads.update(
                base_payload[:pos] + char + base_payload[pos + skip :]
                for skip in (0, 1)
            )

    def build_expected_row(text):
        try:
            record = json.loads(text, parse_int=float)
        except json.JSONDecodeError:
            return text, None, None
        value = record.get("value")
        return text, record.get("rack_id"), None if value in (None, math.inf) else value

    columns = ("raw_payload", "rack_id", "value")
    parsed_df = silver.parse_readings(make_raw_df(spark, payloads), SENSOR, *columns)
    assert_same_rows(parsed_df, list(map(build_expected_row, payloads)))


def test_simple_payloads_bypass_json_parser_in_any_key_order(spark, monkeypatch):
    def stub_parser(text, keys):
        return _marked_object(lit(None).cast("string"), keys)

    monkeypatch.setattr("coldaisle.functions.payload._marked_object", stub_parser)
    members = ['"facility_id":"F"', '"rack_id": "R-é"', '"unit":"%"', '"value":-1.50']
    payloads = ["{" + ", ".join(order) + "}" for order in permutations(members)]
    parsed_df = silver.parse_readings(
        make_raw_df(spark, payloads), SENSOR, "rack_id", "value"
    )
    assert to_tuples(parsed_df) == 24 * [("R-é", -1.5)]


def test_reordered_and_duplicate_keys_match_json_loads(spark):
    base_payload = (
        '{"value":3, "rack_id":"R1","status":7,"value": -10.5,"rack_id":"R 2"}'
    )
    payloads = {
        base_payload[:pos] + char + base_payload[pos + skip :]
        for pos in range(len(base_payload) + 1)
        for char in ["", *'0 -.,:e"\\{}\n$𝐑']
        for skip in (0, 1)
    }

    def build_expected_row(text):
        try:
            record = json.loads(text, parse_int=float)
        except json.JSONDecodeError:
            return text, None, None
        return text, record.get("rack_id"), record.get("value")

    columns = ("raw_payload", "rack_id", "value")
    parsed_df = silver.parse_readings(make_raw_df(spark, payloads), SENSOR, *columns)
    assert_same_rows(parsed_df, list(map(build_expected_row, payloads)))


def test_payload_truncated_inside_multibyte_character_parses_as_nulls(spark):
    truncated = '{"facility_id":"F","rack_id":"é'.encode()[:-1]
    raw_df = spark.range(1).select(lit(truncated).cast("string").alias("raw_payload"))
    assert to_tuples(silver.power_data(raw_df)) == [6 * (None,)]


def test_normal_status_filter_requires_exact_match(spark):
    statuses = ["Normal", "Normal", "normal", "Normal ", "FAULT", None]
    raw_df = make_raw_df(spark, [json.dumps({"status": status}) for status in statuses])
    assert silver.sensor_readings_normal(raw_df).count() == 2
    assert silver.sensor_readings_all(raw_df).count() == len(statuses)


def test_flatten_preserves_json_value_of_each_element(spark):
    elements = [
        {"a": {"b": [1.5, None]}, "é": '"'},
        None,
        "text",
        3,
        False,
        [1, [2]],
        {},
        {},
    ]
    batches_df = make_df(
        spark, PAYLOAD_BATCHES, [(1, "power", json.dumps(elements), START)]
    )
    rows = sorted(
        to_tuples(flatten_payloads(batches_df).select("element_index", "raw_payload"))
    )
    assert [(index, json.loads(text)) for index, text in rows] == list(
        enumerate(elements)
    )


def test_flatten_preserves_raw_element_text_regardless_of_size(spark):
    elements = [
        "1e999",
        "1" * 45,
        '"a\\ud800b"',
        '{"b": 1.50 , "a":[ ]}',
        *OVERSIZED_PAYLOADS,
        "{}",
    ]
    batches_df = make_df(
        spark, PAYLOAD_BATCHES, [(1, "power", f" [{' , '.join(elements)}] ", START)]
    )
    flattened_df = flatten_payloads(batches_df).select("element_index", "raw_payload")
    assert sorted(to_tuples(flattened_df)) == list(enumerate(elements))


def test_flatten_returns_all_rows_of_140_mb_batch(spark):
    element = format_string('{"note": "%s"},', repeat(col("id").cast("string"), 70_000))
    json_array = concat(lit("["), repeat(element, 2000), lit("{}]"))
    batches_df = spark.range(1).select(
        lit("power").alias("feed"), json_array.alias("payloads")
    )
    assert flatten_payloads(batches_df).count() == 2001


def test_split_json_accepts_same_inputs_as_json_loads():
    valid_json = '[{"a": [1, {"b": null}, []], "": {}}, -2.5e3, "x\\n", [[true]]]'
    for pos in range(len(valid_json) + 1):
        for char, skip in product(["", *'0 -.,:e"\\{}[]\n'], (0, 1)):
            text = valid_json[:pos] + char + valid_json[pos + skip :]
            json_type, members = split_json(text.encode())
            try:
                assert json.loads(text) == [json.loads(value) for _, value in members]
            except json.JSONDecodeError:
                assert json_type is None


def test_only_valid_arrays_from_known_feeds_are_loaded(spark):
    batch_texts = [
        None,
        "",
        "[]",
        "[1, 2",
        "[1] x",
        "[1]]",
        "[1], [2]",
        '{"a": [1]}',
        '"[1]"',
    ]
    rows = [
        (1, "sensor", text, START)
        for text in [*batch_texts, '[{"a": 1}],{"__end__":""}']
    ]
    rows += [(2, "Sensor", "[1]", START), (3, "sensor", '[{"a": 1, "a": 2}]', START)]
    feed_dfs = payloads_by_feed(make_df(spark, PAYLOAD_BATCHES, rows))
    loaded_batch_ids = {
        feed.name: to_tuples(df.select("batch_id")) for feed, df in feed_dfs.items()
    }
    assert loaded_batch_ids == {"sensor": [(3,)], "power": [], "facility": []}


def test_key_profile_includes_empty_objects_and_counts_duplicate_keys_once(spark):
    payloads = [
        "{}",
        '{"a": 1, "a": 2, "": null}',
        '{"a": "1", "b.c": {"d": 1}}',
        '{"a": 1e2}',
    ]
    profile_df = payload_key_profile(
        {
            SENSOR: make_raw_df(
                spark, payloads + INVALID_JSON_PAYLOADS + NON_OBJECT_PAYLOADS
            )
        }
    )
    assert_same_rows(
        profile_df.select("payload_key", "json_type", "payload_count", "share"),
        [
            ("a", "number", 2, 0.5),
            ("a", "string", 1, 0.25),
            ("", "null", 1, 0.25),
            ("b.c", "object", 1, 0.25),
        ],
    )


def test_time_buckets_are_utc_even_before_1970(spark):
    instant = datetime(1969, 12, 31, 23, 59, 59, 500000, UTC)
    time_parts_df = make_df(spark, "t timestamp", [(instant,)]).select(
        time.time_bucket("t", time.HOUR).alias("hour"),
        time.time_bucket("t", time.DAY).alias("day"),
        time.utc_date("t"),
        time.hour_of_day("t"),
        time.epoch_hour("t"),
        time.parse_iso_timestamp(time.format_iso_timestamp(col("t"))),
    )
    midnight = datetime(1969, 12, 31, tzinfo=UTC)
    last_hour = midnight.replace(hour=23)
    assert to_tuples(time_parts_df) == [
        (last_hour, midnight, midnight.date(), 23, -1, instant)
    ]


def test_local_midnight_handles_dst_transitions(spark):
    days_df = make_df(spark, "day date", [(date(2025, 4, 6),), (date(2025, 4, 7),)])
    day_start = time.local_midnight("day", "Australia/Adelaide")
    assert_same_rows(
        days_df.select(
            day_start, time.to_local_timestamp(day_start, "Australia/Adelaide")
        ),
        [
            (datetime(2025, 4, 5, 13, 30, tzinfo=UTC), datetime(2025, 4, 6)),
            (datetime(2025, 4, 6, 14, 30, tzinfo=UTC), datetime(2025, 4, 7)),
        ],
    )
