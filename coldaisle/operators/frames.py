"""Union and join helpers for DataFrames."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from coldaisle.functions.measures import all_not_null


def union_with_label(label: str, frames: Mapping[str, DataFrame]) -> DataFrame:
    """Union several DataFrames, prepending a column that identifies each row's source.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    labelled = [
        df.select(lit(str(name)).alias(label), "*") for name, df in frames.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join in which null keys match each other."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def join_skewed(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left equi-join that allows Spark to split skewed partitions.

    Adaptive query execution does not split a join that shares its partitioning with an upstream
    or downstream aggregate, as a join to a per-key summary does. A null-safe join partitions on
    different expressions, so this uses one after dropping the summary rows with null keys.
    """
    return join_null_safe(df, summary.filter(all_not_null(*keys)), keys, how)
