"""Per-facility linear regression of PUE on outdoor temperature, robust to meter errors."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    flatten,
    sort_array,
)

from coldaisle.analytics.weather import with_hourly_weather
from coldaisle.functions.measures import TOLERANCE, all_not_null
from coldaisle.models.evaluation import ConvergenceError
from coldaisle.session import register_pickle_by_value

MIN_POINTS = 24

# The loss is quadratic for residuals up to this magnitude and linear beyond it.
HUBER_DELTA = 0.02

_RELATIVE_TOLERANCE = 1e-6
_ABSOLUTE_TOLERANCE = 1e-14
_LINE_FIELDS = ("intercept", "slope", "loss")


def robust_pue_weather_fit(facility_hours: DataFrame, weather: DataFrame) -> DataFrame:
    """Fit a Huber regression for each facility with enough hours and non-constant temperature.

    A facility has at most one point per hour, so its points can be collected into a single row.
    """
    register_pickle_by_value()
    x_col, y_col = "external_temp_c", "pue"
    fit_udf = arrow_udf(
        _fit_lines, ", ".join(f"{name} double" for name in _LINE_FIELDS)
    )
    return (
        with_hourly_weather(facility_hours, weather)
        .filter(all_not_null(x_col, y_col))
        .groupBy("facility_id")
        .agg(
            count("*").alias("points"),
            (F.max(x_col) - F.min(x_col)).alias("span"),
            collect_list(array(x_col, y_col)).alias("coordinates"),
        )
        .filter((col("points") >= MIN_POINTS) & (col("span") > TOLERANCE))
        .withColumn("line", fit_udf(flatten(sort_array("coordinates"))))
        .select("facility_id", "points", "line.*")
    )


def fit_huber_line(x: np.ndarray, y: np.ndarray, max_steps: int = 200_000) -> tuple:
    """Fit a line by iteratively reweighted least squares and return its intercept, slope and loss.

    Each iteration's weighted residuals give a lower bound on the optimal Huber loss via the
    dual problem. Iteration stops once the duality gap is within tolerance. If the readings are
    so large that the loss overflows, all three results are ``None``.
    """
    weights = np.ones(len(x))
    for _ in range(max_steps):
        mean_x = np.average(x, weights=weights)
        mean_y = np.average(y, weights=weights)
        dx, dy = x - mean_x, y - mean_y
        slope = (weights * dx) @ dy / ((weights * dx) @ dx)
        residuals = dy - slope * dx
        clipped = np.clip(residuals, -HUBER_DELTA, HUBER_DELTA)
        loss = clipped @ (residuals - clipped / 2)
        if not np.isfinite(loss):
            return None, None, None

        dual = weights * residuals
        dual *= HUBER_DELTA / max(HUBER_DELTA, np.abs(dual).max())
        if (
            loss - dual @ (residuals - dual / 2)
            <= _RELATIVE_TOLERANCE * loss + _ABSOLUTE_TOLERANCE
        ):
            return mean_y - slope * mean_x, slope, loss
        weights = HUBER_DELTA / np.maximum(HUBER_DELTA, np.abs(residuals))
    raise ConvergenceError(f"No best line within {max_steps} steps")


def _fit_lines(coordinates: pa.Array) -> pa.Array:
    """Fit one line per row of interleaved x and y values."""
    lines = [
        fit_huber_line(*row.values.to_numpy().reshape(-1, 2).T) for row in coordinates
    ]
    return pa.array(lines, pa.struct({name: pa.float64() for name in _LINE_FIELDS}))
