"""Silver and gold views computed directly from the input files, for ad hoc queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coldaisle.operators import gold, silver
from coldaisle.operators.totals import (
    POWER_COLUMNS,
    SENSOR_COLUMNS,
    add_totals,
    rack_hour_totals,
)
from coldaisle.schemas import FACILITY, NORMAL, POWER, SENSOR, Profile
from coldaisle.session import checkpoint
from coldaisle.sources.inputs import Inputs


class WarehouseViews(Inputs):
    """Expose the warehouse's derived tables as lazy DataFrames over an input directory."""

    def sensor_readings(self, *columns: str) -> DataFrame:
        """Return all sensor readings, regardless of status."""
        return silver.sensor_readings_all(self.raw(SENSOR), *columns)

    def healthy_readings(self, *columns: str) -> DataFrame:
        return silver.sensor_readings_normal(self.raw(SENSOR), *columns)

    def power_data(self, *columns: str) -> DataFrame:
        return silver.power_data(self.raw(POWER), *columns)

    def facility_readings(self, *columns: str) -> DataFrame:
        return silver.facility_readings(self.raw(FACILITY), *columns)

    def totals(self, profile: Profile = Profile.INITIAL) -> DataFrame:
        sensor_df = silver.build_silver_rows(
            self.raw(SENSOR), SENSOR, profile, *SENSOR_COLUMNS
        )
        return rack_hour_totals(sensor_df, self.power_data(*POWER_COLUMNS))

    def totals_by_profile(self) -> dict[Profile, DataFrame]:
        """Compute rack-hour totals for both profiles in one checkpointed scan of the feeds."""
        sensor_df = self.sensor_readings(*SENSOR_COLUMNS, "status")
        totals_by_health_df = rack_hour_totals(
            sensor_df.withColumn("healthy", col("status").eqNullSafe(NORMAL)),
            self.power_data(*POWER_COLUMNS).withColumn("healthy", lit(True)),
            split_by=["healthy"],
        )
        totals_by_health_df = checkpoint(totals_by_health_df)
        return {
            Profile.INITIAL: totals_by_health_df.filter("healthy").drop("healthy"),
            Profile.REFRESH: add_totals(totals_by_health_df),
        }

    def power_totals(self) -> DataFrame:
        """Compute rack-hour power totals without scanning the sensor feed."""
        return rack_hour_totals(power=self.power_data(*POWER_COLUMNS))

    def rack_performance(self, profile: Profile = Profile.INITIAL) -> DataFrame:
        return gold.rack_performance(self.totals(profile), self.table("dim_rack"))

    def facility_summary(self, profile: Profile = Profile.INITIAL) -> DataFrame:
        return gold.facility_summary(self.totals(profile), *self.hierarchy(), profile)

    def datacenter_efficiency(self) -> DataFrame:
        return gold.datacenter_efficiency(self.power_totals(), *self.hierarchy())

    def gold_tables(self) -> dict[str, DataFrame]:
        """Return all three gold tables by name, using one checkpointed scan of the feeds."""
        totals_df = checkpoint(self.totals())
        dim_rack, dim_facility = self.hierarchy()
        return {
            "datacenter_efficiency": gold.datacenter_efficiency(
                totals_df, dim_rack, dim_facility
            ),
            "facility_summary": gold.facility_summary(
                totals_df, dim_rack, dim_facility
            ),
            "rack_performance": gold.rack_performance(totals_df, dim_rack),
        }

    def hierarchy(self) -> tuple[DataFrame, DataFrame]:
        """Return the rack and facility dimensions."""
        return self.table("dim_rack"), self.table("dim_facility")
