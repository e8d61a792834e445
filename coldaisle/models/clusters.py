"""Racks grouped by the shape of their daily power curve."""

from functools import partial
from math import ceil

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    try_element_at,
    zip_with,
)

from coldaisle.functions.measures import DECIMALS, finite_or_null, all_not_null
from coldaisle.functions.time import hour_of_day
from coldaisle.models.evaluation import ConvergenceError
from coldaisle.session import checkpoint, run_concurrently
from coldaisle.sources.tables import save

DEFAULT_NUM_CLUSTERS = 4
MIN_READINGS = 48

# K-means can settle on a poor grouping, so it is run from several seeds.
_SEEDS = (1, 2, 3)
_RACKS_PER_PARTITION = 100_000


def rack_load_clusters(
    power: DataFrame, folder: str, clusters: int = DEFAULT_NUM_CLUSTERS
) -> DataFrame:
    """Each rack's cluster and its distance from that cluster's mean profile, which is stored."""
    assigned = _assign_clusters(checkpoint(daily_profiles(power)), clusters)
    means = assigned.groupBy("cluster").agg(
        count("*").alias("racks"),
        vector_to_array(Summarizer.mean(col("features"))).alias("mean_profile"),
    )
    means = save(means, f"{folder}/model")
    squares = zip_with("profile", "mean_profile", lambda own, mean: (own - mean) ** 2)
    distance = sqrt(
        aggregate(squares, lit(0.0), lambda so_far, square: so_far + square)
    )
    # One row per cluster, so it is safe to broadcast.
    return assigned.join(broadcast(means), "cluster").select(
        "rack_id", "readings", "cluster", distance.alias("distance")
    )


def daily_profiles(power: DataFrame) -> DataFrame:
    """Per rack with enough readings, its mean power in each UTC hour over its overall mean.

    An hour without readings counts as 1.
    """
    racks = (
        power.filter(all_not_null("rack_id", "timestamp") & (col("power_kw") > 0))
        .groupBy("rack_id", hour_of_day("timestamp").alias("hour"))
        .agg(count("*").alias("readings"), avg("power_kw").alias("kw"))
        .groupBy("rack_id")
        .agg(
            F.sum("readings").alias("readings"),
            (F.sum(col("kw") * col("readings")) / F.sum("readings")).alias("mean_kw"),
            map_from_entries(collect_list(struct("hour", "kw"))).alias("curve"),
        )
    )

    def relative_power(hour: Column) -> Column:
        return coalesce(
            finite_or_null(try_element_at("curve", hour) / col("mean_kw")), lit(1.0)
        )

    profile = transform(sequence(lit(0), lit(23)), relative_power)
    return racks.filter(col("readings") >= MIN_READINGS).select(
        "rack_id", "readings", profile.alias("profile")
    )


def _assign_clusters(profiles: DataFrame, clusters: int) -> DataFrame:
    vectors = profiles.withColumn("features", array_to_vector(col("profile")))
    racks = profiles.count()
    if racks == 0:
        return vectors.withColumn("cluster", lit(0))
    # Seeding depends on the order of the rows, so their layout is made to follow from the
    # data alone, whatever the cluster's size and settings.
    layout = vectors.repartition(ceil(racks / _RACKS_PER_PARTITION), "rack_id")
    ordered = checkpoint(layout.sortWithinPartitions("rack_id"))
    learners = [
        KMeans(k=clusters, seed=seed, initSteps=clusters, tol=1e-6, maxIter=500)
        for seed in _SEEDS
    ]
    fits = run_concurrently(
        profiles.sparkSession, [partial(each.fit, ordered) for each in learners]
    )
    fits = [fit for fit in fits if fit.summary.numIter < fit.getMaxIter()]
    if not fits:
        raise ConvergenceError("The clusters did not settle from any seed")
    best = min(fits, key=lambda fit: round(fit.summary.trainingCost / racks, DECIMALS))
    return best.transform(ordered).withColumnRenamed("prediction", "cluster")
