"""Detect multivariate outliers in each rack's hourly climate, power and cooling metrics.

The score is the squared Mahalanobis distance from the rack's history. With only four features
the linear algebra can be written as column expressions, so execution stays in the JVM.
"""

from datetime import date
from math import prod

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, covar_samp, least, sqrt, try_divide

from coldaisle.functions.measures import (
    TOLERANCE,
    null_to_false,
    all_not_null,
    total,
    value_when,
)
from coldaisle.functions.time import utc_midnight
from coldaisle.operators.frames import join_null_safe
from coldaisle.operators.gold import RACK_KEY
from coldaisle.session import checkpoint
from coldaisle.sources.tables import save

FEATURE_COLUMNS = ("avg_temp_c", "avg_humidity", "avg_power_kw", "avg_cooling_kw")
MIN_TRAINING_HOURS = 24

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
OUTLIER_THRESHOLD = 18.47

_FEATURE_INDICES = range(len(FEATURE_COLUMNS))


def rack_outlier_scores(
    rack_hours: DataFrame, cutoff: date, output_dir: str
) -> DataFrame:
    """Train a per-rack model on hours before the cutoff, save it, and score the remaining hours."""
    valid_hours = checkpoint(
        rack_hours.filter(all_not_null(*FEATURE_COLUMNS)).select(
            *RACK_KEY, "time_window", *FEATURE_COLUMNS
        )
    )
    is_training = col("time_window") < utc_midnight(cutoff)
    model = save(
        fit_outlier_model(valid_hours.filter(is_training)), f"{output_dir}/model"
    )
    return score_hours(valid_hours.filter(~is_training), model)


def fit_outlier_model(rack_hours: DataFrame) -> DataFrame:
    """Compute feature means and the covariance Cholesky factor for each rack with enough hours.

    ``invertible`` is false when a feature is constant or linearly dependent on the others.
    """
    model = rack_hours.groupBy(*RACK_KEY).agg(
        count("*").alias("training_hours"),
        *(avg(FEATURE_COLUMNS[i]).alias(f"mean_{i}") for i in _FEATURE_INDICES),
        *(
            covar_samp(FEATURE_COLUMNS[i], FEATURE_COLUMNS[j]).alias(
                f"covariance_{i}{j}"
            )
            for i in _FEATURE_INDICES
            for j in range(i + 1)
        ),
    )

    def residual_covariance(i: int, j: int) -> Column:
        explained = sum(_cholesky_entry(i, k) * _cholesky_entry(j, k) for k in range(j))
        return col(f"covariance_{i}{j}") - explained

    for j in _FEATURE_INDICES:
        pivot = sqrt(
            value_when(residual_covariance(j, j) > 0, residual_covariance(j, j))
        )
        model = model.withColumns(
            {
                f"factor_{i}{j}": residual_covariance(i, j) / pivot
                for i in _FEATURE_INDICES[j:]
            }
        )

    variances = [col(f"covariance_{i}{i}") for i in _FEATURE_INDICES]
    correlation_determinant = prod(
        try_divide(_cholesky_entry(i, i) ** 2, variances[i]) for i in _FEATURE_INDICES
    )
    is_invertible = (least(*variances) >= TOLERANCE) & (
        correlation_determinant >= TOLERANCE
    )
    model = model.withColumn("invertible", null_to_false(is_invertible))
    return model.filter(col("training_hours") >= MIN_TRAINING_HOURS)


def score_hours(rack_hours: DataFrame, model: DataFrame) -> DataFrame:
    """Return a ``score`` and an ``outlier`` flag for each hour of every rack in the model."""
    joined = join_null_safe(rack_hours, model, RACK_KEY)
    # Forward substitution whitens the four deviations into uncorrelated z-scores.
    for i in _FEATURE_INDICES:
        expected = col(f"mean_{i}") + sum(
            _cholesky_entry(i, k) * col(f"z_{k}") for k in range(i)
        )
        joined = joined.withColumn(
            f"z_{i}",
            try_divide(col(FEATURE_COLUMNS[i]) - expected, _cholesky_entry(i, i)),
        )
    score = value_when(
        col("invertible"), total(col(f"z_{i}") ** 2 for i in _FEATURE_INDICES)
    )
    scores = joined.select(
        *RACK_KEY, "time_window", "training_hours", score.alias("score")
    )
    return scores.withColumn("outlier", null_to_false(col("score") > OUTLIER_THRESHOLD))


def _cholesky_entry(row: int, column: int) -> Column:
    return col(f"factor_{row}{column}")
