"""Map racks to facilities and datacenters through the dimension hierarchy.

Dimension keys are not enforced as unique, so a rack or facility can have duplicate rows.
Duplicates are aggregated into a ``listings`` weight before joining to avoid join fan-out.
The dimensions grow with the fleet, so there are no broadcast hints: Spark broadcasts
them while they are small enough and falls back to a shuffle join otherwise.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by, struct

from coldaisle.functions.measures import all_not_null
from coldaisle.operators.frames import join_skewed, union_with_label

_MEMBER_COLUMNS = {
    "dim_datacenter": {"datacenter_id": "member_id", "name": "label"},
    "dim_facility": {
        "facility_id": "member_id",
        "datacenter_id": "parent_id",
        "name": "label",
    },
    "dim_rack": {
        "rack_id": "member_id",
        "facility_id": "parent_id",
        "position": "label",
    },
    "dim_sensor": {"sensor_id": "member_id", "rack_id": "parent_id", "type": "label"},
}


def dimension_members(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Union all four dimensions into one table with common ID, parent and label columns."""
    renamed = {
        name: dimensions[name].withColumnsRenamed(column_mapping)
        for name, column_mapping in _MEMBER_COLUMNS.items()
    }
    attribute_cols = ("location", "floors", "capacity_kw", "unit", "calibration_date")
    return union_with_label("dimension", renamed).select(
        "dimension", "member_id", "parent_id", "label", *attribute_cols
    )


def facility_racks(dim_rack: DataFrame) -> DataFrame:
    """Return distinct (rack, facility) pairs where both IDs are non-null."""
    key_cols = ("rack_id", "facility_id")
    return dim_rack.filter(all_not_null(*key_cols)).select(*key_cols).distinct()


def datacenter_racks(dim_rack: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Return distinct (rack, datacenter) pairs in the hierarchy where both IDs are non-null."""
    key_cols = ("rack_id", "datacenter_id")
    paths = _build_hierarchy_paths(
        dim_rack, dim_facility.select("facility_id", "datacenter_id")
    )
    return paths.filter(all_not_null(*key_cols)).select(*key_cols).distinct()


def attach_facility(facts: DataFrame, dim_rack: DataFrame) -> DataFrame:
    """Join each fact to its rack's distinct facility IDs, including null. Drop unmatched facts."""
    return facts.join(dim_rack.select("rack_id", "facility_id").distinct(), "rack_id")


def attach_registered_facility(
    facts: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame
) -> DataFrame:
    """Join each fact to its rack's facilities in ``dim_facility``, with a ``listings`` weight."""
    return facts.join(
        _build_hierarchy_paths(dim_rack, dim_facility.select("facility_id")), "rack_id"
    )


def attach_hierarchy(
    facts: DataFrame, dim_rack: DataFrame, dim_facility: DataFrame
) -> DataFrame:
    """Join each fact to its rack's (facility, datacenter) pairs, with a ``listings`` weight."""
    facilities = dim_facility.select("facility_id", "datacenter_id")
    return facts.join(_build_hierarchy_paths(dim_rack, facilities), "rack_id")


def attach_datacenter(facility_df: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Add ``datacenter_id``, producing one output row per matching ``dim_facility`` row."""
    return facility_df.join(
        dim_facility.select("facility_id", "datacenter_id"), "facility_id"
    )


def apply_rack_updates(dim_rack: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert each rack's latest update into the dimension, replacing all of its existing rows."""
    ordering_key = struct("changed_at", "update_id")
    latest_updates = (
        updates.filter(all_not_null("rack_id"))
        .groupBy("rack_id")
        .agg(max_by(struct(*dim_rack.columns), ordering_key).alias("row"))
        .select("row.*")
    )
    return dim_rack.join(latest_updates, "rack_id", "left_anti").unionByName(
        latest_updates
    )


def _build_hierarchy_paths(dim_rack: DataFrame, facilities: DataFrame) -> DataFrame:
    """Return distinct rack hierarchy paths. ``listings`` counts the source row pairs per path."""
    rack_counts = dim_rack.groupBy("rack_id", "facility_id").agg(
        count("*").alias("rack_listings")
    )
    facility_counts = facilities.groupBy(*facilities.columns).agg(
        count("*").alias("facility_listings")
    )
    listing_count = col("rack_listings") * col("facility_listings")
    return join_skewed(rack_counts, facility_counts, ["facility_id"]).select(
        "rack_id", *facilities.columns, listing_count.alias("listings")
    )
