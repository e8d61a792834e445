"""Filter and sort gold tables by dimension member and date."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    isnull,
    row_number,
)

from coldaisle.functions.time import DAY, offset_time, utc_date, utc_midnight

# IDs to keep. A None element matches null IDs; None instead of a collection disables the filter.
MemberFilter = Collection[str | None] | None

PREVIEW_ROWS = 50


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates.

    By default the range ends at 00:00 on the end date, so it includes only that day's first
    hourly bucket. Set ``whole_end_day`` to include the remaining hours.
    """

    start: date | None = None
    end: date | None = None
    whole_end_day: bool = False

    def defaulting_to(self, df: DataFrame) -> "DateRange":
        """Return this range with missing bounds filled from the first and last dates in ``df``."""
        if self.start and self.end:
            return self
        first_date, last_date = date_bounds(df).first()
        return replace(self, start=self.start or first_date, end=self.end or last_date)


DEFAULT_DATES = DateRange()


def date_bounds(df: DataFrame) -> DataFrame:
    """Return one row with the min and max UTC dates of ``time_window``, or nulls if it has none."""
    return df.agg(
        utc_date(F.min("time_window")).alias("first_date"),
        utc_date(F.max("time_window")).alias("last_date"),
    )


def filter_date_range(df: DataFrame, dates: DateRange = DEFAULT_DATES) -> DataFrame:
    """Keep rows whose ``time_window`` is non-null and within the date range.

    Resolving a missing bound triggers a scan, so ``df`` should already be materialized.
    """
    dates = dates.defaulting_to(df)
    if not (dates.start and dates.end):
        return df.limit(0)
    end_timestamp = offset_time(
        utc_midnight(dates.end), DAY - 1 if dates.whole_end_day else 0
    )
    return df.filter(
        col("time_window").between(utc_midnight(dates.start), end_timestamp)
    )


def filter_members(df: DataFrame, column: str, members: MemberFilter) -> DataFrame:
    """Keep rows whose ``column`` value is in ``members``. An empty collection matches no rows."""
    if members is None:
        return df
    is_selected = col(column).isin([member for member in members if member is not None])
    return df.filter(is_selected | isnull(column) if None in members else is_selected)


def filter_facility_scope(
    df: DataFrame, datacenter: str | None = None, facilities: MemberFilter = None
) -> DataFrame:
    """Filter by either one datacenter or a list of facilities. Keep all rows by default."""
    if datacenter is None:
        return filter_members(df, "facility_id", facilities)
    if facilities is not None:
        raise ValueError("Choose one datacenter or a list of facilities, not both")
    return df.filter(col("datacenter_id") == datacenter)


def distinct_members(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct IDs in a column, including null, as ``member_id``."""
    return df.select(col(column).alias("member_id")).distinct()


def sort_oldest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(asc_nulls_last("time_window"), *_tiebreaker_columns(df))


def newest_first(df: DataFrame) -> DataFrame:
    return df.orderBy(*_newest_first_order(df))


def get_latest_rows(df: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the latest rows overall, numbered by ``row_rank``. Each task keeps only its top N."""
    row_rank = row_number().over(Window.orderBy(*_newest_first_order(df)))
    return newest_first(df).limit(limit).select(row_rank.alias("row_rank"), "*")


def metric_trend(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return a time series of the given metrics for each key, oldest first."""
    return sort_oldest_first(df.select(*keys, "time_window", *metrics))


def _newest_first_order(df: DataFrame) -> list[Column]:
    return [desc_nulls_last("time_window"), *_tiebreaker_columns(df)]


def _tiebreaker_columns(df: DataFrame) -> list[Column]:
    """Return the ID sort keys, which make ordering deterministic and split up skewed hours."""
    return [asc_nulls_last(name) for name in df.columns if name.endswith("_id")]
