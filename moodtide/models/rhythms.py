"""Cluster keywords by their hour-of-day volume profile."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moodtide.operators.trends import HOURS_PER_DAY, build_day_profiles
from moodtide.session import in_parallel, materialize


class Rhythms(NamedTuple):
    keywords: DataFrame
    """Each keyword's total `count`, its `cluster`, and its `distance` from the cluster centroid."""
    clusters: DataFrame
    """Each cluster's number of `keywords` and its `mean` profile."""


def cluster_rhythms(
    history: DataFrame, num_clusters: int = 4, num_runs: int = 3
) -> Rhythms:
    """Run k-means on each keyword's normalized 24-hour volume profile.

    K-means can converge to a poor local optimum, so the best of `num_runs` seeded runs is used.
    """
    shares = F.transform(
        "hours", lambda hour: F.coalesce(hour["count"], F.lit(0)) / F.col("total")
    )
    active = build_day_profiles(history).filter(F.col("total") > 0)
    profiles = active.select(
        "keyword", F.col("total").alias("count"), shares.alias("profile")
    )
    profiles = materialize(profiles, "rhythms")
    assignments = _assign_clusters(profiles, num_clusters, num_runs)
    centroid = F.array(
        *(F.avg(F.get("profile", hour)) for hour in range(HOURS_PER_DAY))
    )
    centroids = assignments.groupBy("cluster").agg(
        F.count("*").alias("keywords"), centroid.alias("mean")
    )
    squared_diffs = F.zip_with(
        "profile", "mean", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    keywords = assignments.join(F.broadcast(centroids), "cluster")
    keywords = keywords.select(
        "keyword", "count", "cluster", distance.alias("distance")
    )
    return Rhythms(keywords, centroids)


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, num_runs: int
) -> DataFrame:
    num_clusters = profiles.select("profile").distinct().limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    k_means = KMeans(
        k=num_clusters, predictionCol="cluster", maxIter=100, initSteps=num_clusters
    )
    models = in_parallel(
        points.sparkSession,
        lambda seed: k_means.fit(points, {k_means.seed: seed}),
        range(num_runs),
    )
    return min(models, key=_model_selection_key).transform(points)


def _model_selection_key(model: KMeansModel) -> tuple[int, float]:
    """Rank models by most non-empty clusters, then by lowest training cost."""
    num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
    return -num_nonempty, model.summary.trainingCost
