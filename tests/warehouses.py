"""Helpers for validating stored warehouses and injecting failures into their jobs."""

from contextlib import contextmanager
from pathlib import Path

import pytest

from coldaisle.schemas import FACILITY, POWER, SENSOR, Profile
from coldaisle.sources.tables import State
from tests.compare import assert_matches_definition, run_reference_sql, to_tuples


def assert_warehouse_matches_definitions(warehouse, data_dir):
    """Assert that the six silver and gold tables match their definitions run on ``data_dir``."""
    suffix = "_refresh" if warehouse.profile is Profile.REFRESH else ""
    tables = {
        f"silver_sensor_readings{suffix}": warehouse.silver(SENSOR),
        "silver_power_data": warehouse.silver(POWER),
        "silver_facility_readings": warehouse.silver(FACILITY),
        f"gold_rack_performance{suffix}": warehouse.gold("rack_performance"),
        f"gold_facility_summary{suffix}": warehouse.gold("facility_summary"),
        "gold_datacenter_efficiency": warehouse.gold("datacenter_efficiency"),
    }
    for name, table in tables.items():
        assert_matches_definition(table.read(), name, data_dir)


def unpack_batch_payloads(data_dir):
    """Return the expected raw rows for the batches in ``data_dir``, keyed by raw table name."""
    rows = run_reference_sql("bronze_ingest_batches", data_dir)
    rows = to_tuples(rows.select(["feed", "raw_payload", "loaded_at"]))
    return {
        feed.raw_table: [
            (payload, ts) for name, payload, ts in rows if name == feed.name
        ]
        for feed in (SENSOR, POWER, FACILITY)
    }


def files_of(table):
    """Return the paths of the table's current Parquet data files."""
    return {
        path
        for data_dir in table.state().paths()
        for path in Path(data_dir).glob("*.parquet")
    }


def get_executed_plans(spark, count):
    """Return the physical plans of the last ``count`` SQL executions, as writes lack ``explain``."""
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(count)
    )
    return [
        executions.apply(i).physicalPlanDescription() for i in range(executions.size())
    ]


@contextmanager
def crash_in(table_name, committed):
    """Inject a crash while committing to a table and assert that the job fails.

    Data files are already written at that point. If ``committed``, the crash follows the commit.
    """
    original_swap = State.swap

    def failing_swap(state, old, new):
        if not state.table.path.endswith(table_name):
            return original_swap(state, old, new)
        if committed:
            original_swap(state, old, new)
        raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated crash"
    ):
        patch.setattr(State, "swap", failing_swap)
        yield
