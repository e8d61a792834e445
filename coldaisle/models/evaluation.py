"""Evaluate models on held-out data and save their scores and quality metrics."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide

from coldaisle.functions.measures import all_not_null, sum_or_zero
from coldaisle.operators.ranking import with_running_count
from coldaisle.sources.tables import save

logger = logging.getLogger(__name__)


class ConvergenceError(ArithmeticError):
    """Raised when a fit reaches its iteration limit without converging."""


@dataclass(frozen=True)
class ModelRun:
    """A model's saved scores and the quality metrics computed from them."""

    scores: DataFrame
    quality: dict[str, float | None]


def publish_run(
    scores: DataFrame, evaluator: Callable[[DataFrame], DataFrame], output_dir: str
) -> ModelRun:
    """Write ``scores`` and the one-row ``quality`` table to ``output_dir``, and log the metrics."""
    saved_scores = save(scores, f"{output_dir}/scores")
    quality = save(evaluator(saved_scores), f"{output_dir}/quality").first().asDict()
    logger.info("Model quality at %s: %s", output_dir, quality)
    return ModelRun(saved_scores, quality)


def absolute_errors(
    scores: DataFrame, actual: str, predicted: str, baseline: str
) -> DataFrame:
    """Return one row with model and baseline MAE, skipping rows with a null actual or baseline."""
    model_mae, baseline_mae = (
        avg(F.abs(col(estimate) - col(actual))) for estimate in (predicted, baseline)
    )
    return scores.filter(all_not_null(actual, baseline)).agg(
        count("*").alias("rows"),
        model_mae.alias("model_mae"),
        baseline_mae.alias("baseline_mae"),
        try_divide(model_mae, baseline_mae).alias("error_ratio"),
    )


def classification_quality(scores: DataFrame, label: str) -> DataFrame:
    """Return one row with the ROC AUC and MSE of ``probability``, and a constant baseline's MSE."""
    error = col("probability") - col(label).cast("double")
    score_counts = scores.groupBy("probability").agg(
        count_if(label).cast("double").alias("positives"),
        count_if(~col(label)).alias("negatives"),
        F.sum(error * error).alias("squared_error"),
    )
    ranked = with_running_count(
        score_counts, [col("probability")], col("negatives"), "reached"
    )
    # Each positive outranks all negatives with a lower probability; ties count as half.
    outranked_negatives = col("reached") - col("negatives") / 2
    positives = sum_or_zero("positives")
    negatives = sum_or_zero("negatives")
    row_count = positives + negatives
    pair_count = positives * negatives
    return ranked.agg(
        row_count.cast("bigint").alias("rows"),
        positives.cast("bigint").alias("positives"),
        try_divide(F.sum(col("positives") * outranked_negatives), pair_count).alias(
            "roc_auc"
        ),
        try_divide(F.sum("squared_error"), row_count).alias("model_mse"),
        try_divide(pair_count, row_count * row_count).alias("baseline_mse"),
    )
