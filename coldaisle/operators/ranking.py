"""Compute exact ranks and quantiles without shuffling a whole group to a single task.

Rows are range-partitioned into similarly sized partitions, regardless of value distribution.
Only the per-partition counts need a sequential prefix sum; all other work is partition-local.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, from_json, lit, spark_partition_id

from coldaisle.functions.measures import any_of, sum_or_zero, value_when
from coldaisle.session import checkpoint

# Maps a group size to a 1-based rank in ascending order.
RankFunction = Callable[[Column], Column]


def percentile_rank(percent: int) -> RankFunction:
    """Return a rank function for the nearest-rank percentile, ``ceil(percent * n / 100)``."""
    return lambda size: ceil(size * percent / 100)


def with_rank(df: DataFrame, order_by: Sequence[Column], output_col: str) -> DataFrame:
    """Add a global 1-based row number. ``order_by`` must have no ties."""
    return with_running_count(df, order_by, lit(1), output_col)


def with_running_count(
    df: DataFrame, order_by: Sequence[Column], count: Column, output_col: str
) -> DataFrame:
    """Add a global, inclusive cumulative sum of ``count``. ``order_by`` must have no ties."""
    partitioned = _with_range_partition_id(df, order_by)
    # Collects only one sum per shuffle partition, regardless of the row count.
    partition_sums = dict(partitioned.groupBy("_slice").agg(F.sum(count)).collect())
    offsets = accumulate(
        (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    partition_offset = from_json(lit(json.dumps(list(offsets))), "array<bigint>")[
        col("_slice")
    ]
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.select(
        *df.columns,
        (partition_offset + F.sum(count).over(running_window)).alias(output_col)
    )


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each value in each group."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))


def count_occurrences_where(condition: Column) -> Column:
    """Return an aggregate over :func:`value_counts` that sums occurrences matching a condition."""
    return sum_or_zero(value_when(condition, "occurrences"))


def values_at_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    rank_fns: Mapping[str, RankFunction],
) -> DataFrame:
    """Return ``group_size`` and the value at each named rank, per group of :func:`value_counts`.

    Keys and values must not be null.
    """
    partitioned = _with_range_partition_id(counts, [*keys, value_col])
    group_window = Window.partitionBy(*keys)
    partition_stats = (
        partitioned.groupBy(*keys, "_slice")
        .agg(F.sum("occurrences").alias("_rows"))
        .withColumns(
            {
                "_before": F.sum("_rows").over(group_window.orderBy("_slice"))
                - col("_rows"),
                "group_size": F.sum("_rows").over(group_window),
            }
        )
    )
    # Target ranks relative to the group's first row in each partition.
    local_ranks = {
        name: rank_fn(col("group_size")) - col("_before")
        for name, rank_fn in rank_fns.items()
    }
    target_partitions = partition_stats.filter(
        any_of(rank.between(1, col("_rows")) for rank in local_ranks.values())
    )
    running_count = F.sum("occurrences").over(
        Window.partitionBy(*keys, "_slice").orderBy(value_col)
    )
    first_rank = col("_reached") - col("occurrences") + 1
    return (
        partitioned.join(target_partitions, [*keys, "_slice"])
        .withColumn("_reached", running_count)
        .groupBy(*keys, "group_size")
        .agg(
            *(
                F.max(
                    value_when(rank.between(first_rank, col("_reached")), value_col)
                ).alias(name)
                for name, rank in local_ranks.items()
            )
        )
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return ``group_size`` and ``median`` per group, averaging the middle two for even sizes."""
    median_ranks = {
        "lower": percentile_rank(50),
        "upper": lambda size: floor(size / 2) + 1,
    }
    return values_at_ranks(
        value_counts(df, keys, value_col), keys, value_col, median_ranks
    ).select(*keys, "group_size", ((col("lower") + col("upper")) / 2).alias("median"))


def _with_range_partition_id(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add ``_slice``, a partition ID that follows the sort order.

    Spark derives range boundaries from a sample, so the result is checkpointed to ensure that
    every consumer and every retried task sees the same partitions.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_slice", spark_partition_id())
    )
