"""Cluster stations into usage types, such as home, work and leisure, by the shape of their daily profile."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    transform,
)

from docklake.analytics import basis
from docklake.concurrency import run_concurrently
from docklake.functions.clock import LOCAL_ZONE, local_hour
from docklake.scratch import materialize


def daily_profiles(status: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return each station's mean bike count per local hour, normalized by its peak.

    Stations are excluded unless they have data for all 24 hours and a positive peak.
    """
    means = sort_array(collect_list(struct("local_hour", "mean")))["mean"]
    return (
        basis.get_slot_levels(status)
        .groupBy("station_id", local_hour("slot_start", zone).alias("local_hour"))
        .agg(avg("bikes").alias("mean"))
        .groupBy("station_id")
        .agg(means.alias("means"), F.max("mean").alias("peak"))
        .filter((F.size("means") == 24) & (col("peak") > 0))
        .select(
            "station_id",
            transform("means", lambda mean: mean / col("peak")).alias("profile"),
        )
    )


def usage_clusters(
    status: DataFrame, num_clusters: int = 4, restarts: int = 4, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Return each station's profile and ``cluster_no``, assigned by k-means on the mean-centred profiles.

    The cluster count is reduced only if there are fewer distinct centred profiles. k-means can converge to a poor
    local optimum or leave a cluster empty, so the best model from several seeded ``restarts`` is used.
    """
    profiles = materialize(daily_profiles(status, zone), "profiles")
    features = profiles.withColumn(
        "average", aggregate("profile", lit(0.0), lambda acc, x: acc + x) / 24
    )
    features = features.withColumn(
        "shape", transform("profile", lambda x: x - col("average"))
    )
    k = len(features.select("shape").distinct().take(num_clusters))
    if k < 2:
        return profiles.select("station_id", lit(0).alias("cluster_no"), "profile")

    features = features.withColumn("features", array_to_vector("shape"))
    fit_jobs = {
        f"k-means with seed {seed}": partial(
            KMeans(k=k, seed=seed, maxIter=100, initSteps=k).fit, features
        )
        for seed in range(restarts)
    }
    best_model = min(
        run_concurrently(status.sparkSession, fit_jobs).values(),
        key=_model_selection_key,
    )
    return best_model.transform(features).select(
        "station_id", col("prediction").alias("cluster_no"), "profile"
    )


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    return (
        -sum(size > 0 for size in model.summary.clusterSizes),
        model.summary.trainingCost,
    )
