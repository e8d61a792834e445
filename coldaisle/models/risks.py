"""Classifiers that predict next-hour rack overheating and daily sensor faults."""

from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, isnull, lag, lit, log

from coldaisle.analytics.racks import next_hour_value
from coldaisle.analytics.sensors import total_fault_count, aggregate_sensor_daily_stats
from coldaisle.analytics.weather import with_weather_situation
from coldaisle.functions.measures import clamp, null_to_zero, all_not_null
from coldaisle.functions.time import (
    HOUR,
    date_literal,
    epoch_hour,
    offset_time,
    utc_midnight,
)
from coldaisle.models.evaluation import (
    ModelRun,
    ConvergenceError,
    classification_quality,
    publish_run,
)
from coldaisle.operators.alerts import DEFAULT_THRESHOLDS, AlertThresholds
from coldaisle.operators.gold import RACK_KEY
from coldaisle.session import checkpoint

# Clip the margin to the alert threshold at this distance; larger margins add no predictive signal.
MARGIN_RANGE_C = 10.0

# Minimum readings to include a sensor-day, and the fault rate above which it is labelled faulty.
MIN_DAILY_READINGS = 10
FAULTY_DAY_RATIO = 0.1

# Pseudocounts added to each sensor's history to avoid overconfidence on short histories.
_PRIOR_FAULTY, _PRIOR_HEALTHY = 2, 20
_MAX_AGE_YEARS = 5.0


def overheat_prediction(
    rack_hours: DataFrame,
    weather: DataFrame,
    cutoff: date,
    output_dir: str,
    thresholds: AlertThresholds = DEFAULT_THRESHOLDS,
) -> ModelRun:
    """Train a next-hour overheating classifier on hours before the cutoff and score the rest.

    Features come from the rack's current and recent temperatures and the current hour's weather.
    """
    rack_window = Window.partitionBy(*RACK_KEY).orderBy("hour_number")
    margin = clamp(
        col("avg_temp_c") - thresholds.max_temp_c, -MARGIN_RANGE_C, MARGIN_RANGE_C
    )
    features = {
        "margin": margin,
        "rise": margin - lag(margin).over(rack_window),
        "above_daily_mean": margin - avg(margin).over(rack_window.rangeBetween(-23, 0)),
        "weather_stress": col("situation").isin("heat_alert", "outage"),
    }
    examples = checkpoint(
        with_weather_situation(rack_hours.filter(all_not_null("avg_temp_c")), weather)
        .withColumn("hour_number", epoch_hour("time_window"))
        .withColumns({**features, "next_temp_c": next_hour_value("avg_temp_c")})
        .filter(all_not_null("next_temp_c"))
        .withColumn("overheats_next", thresholds.overheated("next_temp_c"))
        .select(*RACK_KEY, "time_window", "overheats_next", *features)
    )
    cutoff_time = utc_midnight(cutoff)
    # The hour that supplies a training label must also precede the cutoff, to avoid leakage.
    is_training = offset_time("time_window", HOUR) < cutoff_time
    is_holdout = col("time_window") >= cutoff_time
    return _train_and_score_classifier(
        examples, list(features), "overheats_next", is_training, is_holdout, output_dir
    )


def sensor_fault_prediction(
    readings: DataFrame, dim_sensor: DataFrame, cutoff: date, output_dir: str
) -> ModelRun:
    """Train a fault classifier on sensor-days before the cutoff and score the rest.

    Features come from the sensor's faults on prior days and its calibration age.
    """
    history_window = Window.partitionBy("sensor_id").orderBy("reading_date")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    past_faulty = (
        null_to_zero(F.sum(total_fault_count()).over(history_window)) + _PRIOR_FAULTY
    )
    past_healthy = (
        null_to_zero(F.sum(col("readings") - total_fault_count()).over(history_window))
        + _PRIOR_HEALTHY
    )
    features = {
        "past_log_odds": log(past_faulty / past_healthy),
        "age_years": clamp(col("age_days") / 365, 0.0, _MAX_AGE_YEARS),
        "uncalibrated": isnull("age_days"),
    }
    is_faulty_day = total_fault_count() / col("readings") > FAULTY_DAY_RATIO
    examples = checkpoint(
        aggregate_sensor_daily_stats(readings, dim_sensor)
        .withColumns(features)
        .filter(col("readings") >= MIN_DAILY_READINGS)
        .select(
            "sensor_id",
            "reading_date",
            "readings",
            is_faulty_day.alias("faulty_day"),
            *features,
        )
    )
    is_training = col("reading_date") < date_literal(cutoff)
    return _train_and_score_classifier(
        examples, list(features), "faulty_day", is_training, ~is_training, output_dir
    )


def _train_and_score_classifier(
    examples: DataFrame,
    feature_cols: list[str],
    label: str,
    is_training: Column,
    is_holdout: Column,
    output_dir: str,
) -> ModelRun:
    """Fit and save a logistic regression, then score the holdout rows with the saved model.

    Null features are imputed as 0. One all-zero example per class acts as a prior, so that
    single-class or empty training data still produces a model.
    """
    feature_values = [
        coalesce(col(name).cast("double"), lit(0.0)) for name in feature_cols
    ]
    feature_vector = array_to_vector(array(*feature_values)).alias("features")
    prior = examples.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias(label)
    )
    train_df = examples.filter(is_training).unionByName(prior, allowMissingColumns=True)
    estimator = LogisticRegression(
        regParam=1e-4, tol=1e-4, maxIter=500, aggregationDepth=3
    )
    fitted_model = estimator.fit(
        train_df.select(feature_vector, col(label).cast("double").alias("label"))
    )
    if fitted_model.summary.totalIterations >= estimator.getMaxIter():
        raise ConvergenceError(f"The {label} model did not settle")
    fitted_model.save(f"{output_dir}/model")

    model = LogisticRegressionModel.load(f"{output_dir}/model")
    passthrough_cols = [name for name in examples.columns if name not in feature_cols]
    scores = model.transform(
        examples.filter(is_holdout).select(*passthrough_cols, feature_vector)
    ).select(
        *passthrough_cols, vector_to_array(col("probability"))[1].alias("probability")
    )
    return publish_run(scores, partial(classification_quality, label=label), output_dir)
