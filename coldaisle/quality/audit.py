"""Reconcile stored gold tables against a recomputation from stored silver and dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, greatest, isnull, lit, struct, when

from coldaisle.functions.measures import null_to_false
from coldaisle.operators.frames import union_with_label
from coldaisle.operators.totals import rack_hour_totals
from coldaisle.plans.warehouse import Warehouse
from coldaisle.schemas import POWER, SENSOR
from coldaisle.session import checkpoint
from coldaisle.sources.tables import save

# Tolerance relative to the expected value, or absolute when its magnitude is below 1.
AUDIT_TOLERANCE = 1e-6

_ID_COLUMNS = ("datacenter_id", "facility_id", "rack_id")


def audit_gold(warehouse: Warehouse, output_dir: str) -> DataFrame:
    """Write the ``missing``, ``left_over`` and ``outdated`` gold rows to a new directory.

    Totals are recomputed from silver rather than trusting the stored ones. The warehouse is
    not modified.
    """
    # Start the reads under the write lock to get a consistent snapshot of silver and gold.
    with warehouse.writing():
        silver_dfs = [warehouse.silver(feed).read() for feed in (SENSOR, POWER)]
        gold_dfs = {name: warehouse.gold(name).read() for name in warehouse.gold_tables}
    totals_df = checkpoint(rack_hour_totals(*silver_dfs))
    diff_dfs = {
        name: _diff_rows(
            stored_df, warehouse.gold_rows(name, totals_df), warehouse.gold(name).key
        )
        for name, stored_df in gold_dfs.items()
    }
    return save(union_with_label("table_name", diff_dfs), output_dir)


def _diff_rows(
    stored_df: DataFrame, expected_df: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    metric_cols = sorted(set(expected_df.columns) - set(key_cols))
    dfs_by_side = {"stored": stored_df, "expected": expected_df}
    metrics_struct = struct(
        *(col(name).cast("double").alias(name) for name in metric_cols)
    )
    comparison_df = (
        union_with_label("side", dfs_by_side)
        .groupBy(*key_cols)
        .agg(
            *(
                F.max(when(col("side") == side, metrics_struct)).alias(side)
                for side in dfs_by_side
            )
        )
    )
    differing_cols = concat_ws(
        ",", *(when(_column_differs(name), name) for name in metric_cols)
    )
    diff_type = (
        when(isnull("stored"), "missing")
        .when(isnull("expected"), "left_over")
        .when(differing_cols != "", "outdated")
    )
    null_id = lit(None).cast("string")
    return comparison_df.filter(diff_type.isNotNull()).select(
        *(name if name in key_cols else null_id.alias(name) for name in _ID_COLUMNS),
        "time_window",
        diff_type.alias("problem"),
        when(diff_type == "outdated", differing_cols).alias("differing_columns"),
        *(col(side)["pue"].alias(f"{side}_pue") for side in dfs_by_side),
    )


def _column_differs(col_name: str) -> Column:
    stored = col("stored")[col_name]
    expected = col("expected")[col_name]
    is_close = F.abs(stored - expected) <= AUDIT_TOLERANCE * greatest(
        lit(1), F.abs(expected)
    )
    return ~(stored.eqNullSafe(expected) | null_to_false(is_close))
