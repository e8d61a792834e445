"""A five-rack demo fleet, small enough to compute expected results by hand."""

from coldaisle.schemas import DIMENSIONS
from tests.telemetry import make_df

# Rows for each dimension table of the demo fleet.
DEMO_DIMENSIONS = {
    "dim_datacenter": [
        ("DC01", "Datacenter 1", "Sydney"),
        ("DC02", "Datacenter 2", "Melbourne"),
    ],
    "dim_facility": [
        ("F01", "DC01", "Facility 1", 3),
        ("F02", "DC01", "Facility 2", 2),
        ("F03", "DC02", "Facility 3", 4),
    ],
    "dim_rack": [
        ("R001", "F01", "A1", 10.0),
        ("R002", "F01", "A2", 12.0),
        ("R003", "F02", "B1", 15.0),
        ("R004", "F03", "C1", 10.0),
        ("R005", "F03", "C2", 12.0),
    ],
    "dim_sensor": [],
}


def make_demo_dimensions(spark):
    return {
        name: make_df(spark, DIMENSIONS[name], rows)
        for name, rows in DEMO_DIMENSIONS.items()
    }
