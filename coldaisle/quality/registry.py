"""Key constraint and referential integrity checks for dimensions and device readings."""

from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, translate, trim, when

from coldaisle.functions.measures import all_not_null, value_when
from coldaisle.operators.frames import join_skewed, union_with_label
from coldaisle.operators.hierarchy import dimension_members
from coldaisle.session import checkpoint

# Maps each parent dimension to the child dimension that references it.
_CHILD_DIMENSIONS = {
    "dim_datacenter": "dim_facility",
    "dim_facility": "dim_rack",
    "dim_rack": "dim_sensor",
}


def find_key_violations(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Find null keys, duplicate keys and orphaned foreign keys in the four dimensions."""
    members_df = dimension_members(dimensions)

    def count_rows_by(id_column: str) -> DataFrame:
        key_value = col(id_column).alias("key_value")
        return members_df.groupBy("dimension", key_value).agg(
            count("*").alias("row_count")
        )

    keys_df = count_rows_by("member_id")
    parent_keys_df = keys_df.filter(col("dimension").isin(*_CHILD_DIMENSIONS)).replace(
        _CHILD_DIMENSIONS, subset=["dimension"]
    )
    foreign_keys_df = count_rows_by("parent_id").filter(all_not_null("key_value"))
    violations = {
        "null_key": keys_df.filter(isnull("key_value")),
        "duplicate_key": keys_df.filter(
            all_not_null("key_value") & (col("row_count") > 1)
        ),
        "orphan": foreign_keys_df.join(
            parent_keys_df, ["dimension", "key_value"], "left_anti"
        ),
    }
    return union_with_label("violation", violations).select(
        "dimension", "violation", "key_value", "row_count"
    )


def find_unmatched_readings(
    readings_by_feed: Mapping[str, DataFrame],
    dim_rack: DataFrame,
    dim_facility: DataFrame,
) -> DataFrame:
    """Count the silver readings that join to no facility, per feed and rack ID, with the reason.

    For an unknown rack ID, ``likely_rack_id`` is an ID in ``dim_rack`` that differs only in
    leading or trailing spaces or ASCII case.
    """
    rack_stats_df = (
        union_with_label("feed", readings_by_feed)
        .groupBy("feed", "rack_id")
        .agg(
            count("*").alias("readings"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
        )
    )
    racks_df = (
        _with_match_flag(dim_rack, dim_facility, ["facility_id"], "placed")
        .groupBy("rack_id")
        .agg(F.max("placed").alias("placed"))
    )
    normalized_ids_df = dim_rack.groupBy(
        _normalize_id("rack_id").alias("loose_id")
    ).agg(F.min("rack_id").alias("likely_rack_id"))
    is_unknown_rack = isnull("placed")
    reason = (
        when(isnull("rack_id"), "no_rack_id")
        .when(is_unknown_rack, "unknown_rack")
        .otherwise("unknown_facility")
    )
    return (
        rack_stats_df.join(racks_df, "rack_id", "left")
        .filter(is_unknown_rack | ~col("placed"))
        .join(normalized_ids_df, _normalize_id("rack_id") == col("loose_id"), "left")
        .withColumns(
            {
                "reason": reason,
                "likely_rack_id": value_when(is_unknown_rack, "likely_rack_id"),
            }
        )
        .select(
            "feed",
            "rack_id",
            "reason",
            "readings",
            "first_time",
            "last_time",
            "likely_rack_id",
        )
    )


def sensor_registry_mismatches(
    readings_df: DataFrame, dim_sensor: DataFrame
) -> DataFrame:
    """Find sensors that are unregistered, report a different rack or type, or have no readings."""
    join_keys = ["sensor_id", "rack_id", "type"]
    reported_df = checkpoint(
        readings_df.groupBy(*join_keys).agg(
            count("*").alias("readings"), F.max("timestamp").alias("last_time")
        )
    )
    unmatched_df = reported_df.filter(all_not_null(*join_keys)).join(
        dim_sensor.select(*join_keys).distinct(), join_keys, "left_anti"
    )
    unmatched_df = _with_match_flag(unmatched_df, dim_sensor, ["sensor_id"], "listed")
    unmatched_df = _with_match_flag(
        unmatched_df, dim_sensor, ["sensor_id", "rack_id"], "on_rack"
    )
    mismatch_type = (
        when(~col("listed"), "unlisted")
        .when(~col("on_rack"), "other_rack")
        .otherwise("other_type")
    )
    no_readings_df = (
        dim_sensor.select("sensor_id")
        .filter(all_not_null("sensor_id"))
        .subtract(reported_df.select("sensor_id"))
        .withColumns({"problem": lit("silent"), "readings": lit(0)})
    )
    mismatches_df = unmatched_df.select(
        *join_keys, mismatch_type.alias("problem"), "readings", "last_time"
    )
    return mismatches_df.unionByName(no_readings_df, allowMissingColumns=True)


def _with_match_flag(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], flag_col: str
) -> DataFrame:
    """Add a boolean column indicating whether each row has a match in ``lookup_df``."""
    lookup_keys_df = lookup_df.select(*join_keys, lit(True).alias(flag_col)).distinct()
    return join_skewed(df, lookup_keys_df, join_keys, "left").fillna({flag_col: False})


def _normalize_id(col_name: str) -> Column:
    return translate(trim(col_name), ascii_lowercase, ascii_uppercase)
