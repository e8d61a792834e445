"""Test the files written and the results returned by the payload quality checks."""

from collections import Counter

import pyarrow.parquet as pq

from coldaisle.quality import payloads
from coldaisle.schemas import FEEDS, POWER
from coldaisle.sources.inputs import Inputs
from tests.compare import to_tuples
from tests.odd_fleet import generate_edge_case_tables
from tests.telemetry import make_raw_df
from tests.warehouses import get_executed_plans

RAW_COLUMNS = ["raw_payload", "loaded_at"]


def test_accepted_and_quarantined_rows_reconcile_with_input(spark, odd_dir, tmp_path):
    payloads.quarantine_payloads(
        Inputs(spark, odd_dir).raw_feeds(), str(tmp_path / "checked")
    )
    for feed in FEEDS:
        accepted, quarantined = (
            pq.read_table(tmp_path / f"checked/verdict={verdict}/feed={feed.name}")
            for verdict in ("accepted", "quarantined")
        )
        written_rows = to_tuples(accepted.select(RAW_COLUMNS)) + to_tuples(
            quarantined.select(RAW_COLUMNS)
        )
        assert Counter(written_rows) == Counter(
            generate_edge_case_tables()[feed.raw_table]
        )


def test_quarantine_writes_payloads_without_sorting(spark, odd_dir, tmp_path):
    original_conf = spark.conf.getAll
    payloads.quarantine_payloads(
        Inputs(spark, odd_dir).raw_feeds(), str(tmp_path / "checked")
    )
    plan = get_executed_plans(spark, 1)[0]
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.getAll == original_conf


def test_deduplication_keeps_earliest_load_of_each_payload(spark, odd_dir, tmp_path):
    payloads.deduplicate_payloads(
        Inputs(spark, odd_dir).raw_feeds(), str(tmp_path / "cleaned")
    )
    for feed in FEEDS:
        rows = [
            row
            for row in generate_edge_case_tables()[feed.raw_table]
            if row[0] is not None
        ]
        earliest_load_times = dict(sorted(rows, reverse=True))
        deduplicated = pq.read_table(
            tmp_path / f"cleaned/feed={feed.name}", columns=RAW_COLUMNS
        )
        assert sorted(to_tuples(deduplicated)) == sorted(earliest_load_times.items())


def test_validation_reports_first_failure_reason_and_invalid_key(spark):
    # Synthetic payloads, each with several problems at once.
    expected = {
        '{"voltage_v": "x", "current_a": [], "power_kw": ""}': (
            "bad_number",
            "current_a",
        ),
        '{"timestamp_ms": 1.5}': ("bad_number", "timestamp_ms"),
        '{"timestamp_ms": 1e18, "timestamp": "2025-04-01T00:00"}': (
            "bad_number",
            "timestamp_ms",
        ),
        '{"rack_id": null, "power_kw": null}': ("no_id", None),
        '{"rack_id": "", "timestamp": "noon"}': ("no_time", None),
        '{"rack_id": "?", "timestamp_ms": 0, "racks_active": "x"}': (None, None),
    }
    validated_df = payloads.validate_payloads(make_raw_df(spark, expected), POWER)
    assert {
        payload: (reason, key) for payload, _, reason, key in to_tuples(validated_df)
    } == expected
