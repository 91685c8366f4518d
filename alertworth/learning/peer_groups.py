"""Unsupervised clustering of payers by behaviour."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertworth.functions.numbers import sum_money
from alertworth.session import run_concurrently
from alertworth.sources.scratch import checkpoint

PROFILE_FEATURES = ("payments", "volume", "payees", "wires")

_KMEANS_RUNS = 3


def build_payer_profiles(payments: DataFrame) -> DataFrame:
    """Aggregate the `PROFILE_FEATURES` for each payer. Volume excludes refunds and other non-positive amounts."""
    return (
        payments.where(F.isnotnull("org_id"))
        .groupBy("org_id")
        .agg(
            F.count("*").alias("payments"),
            sum_money(F.when(F.col("amount") > 0, F.col("amount"))).alias("volume"),
            F.count_distinct("delivery_method_id").alias("payees"),
            F.count_if(F.col("delivery_type") == "domestic_wire").alias("wires"),
        )
    )


def assign_peer_groups(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Add each payer's k-means `peer_group` and its `distance` from the cluster centroid.

    Features are log-transformed and standardised. The lowest-cost model of several seeded runs is used.
    """
    profiles = checkpoint(profiles)
    log_features = [F.log1p(feature) for feature in PROFILE_FEATURES]
    stddev_exprs = [
        F.when(F.min(col) < F.max(col), F.stddev_pop(col)) for col in log_features
    ]
    means, stddevs = profiles.agg(
        F.array(*map(F.avg, log_features)), F.array(*stddev_exprs)
    ).first()
    if not any(stddevs):
        return profiles.withColumns({"peer_group": F.lit(0), "distance": F.lit(0.0)})

    z_scores = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, mean, stddev in zip(log_features, means, stddevs)
    ]
    points = profiles.withColumn("point", F.array(*z_scores)).withColumn(
        "features", array_to_vector(F.col("point"))
    )
    kmeans_params = {
        "k": num_clusters,
        "maxIter": 30,
        "tol": 1e-2,
        "solver": "row",
        "predictionCol": "peer_group",
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **kmeans_params).fit, points)
        for seed in range(_KMEANS_RUNS)
    ]
    models = run_concurrently(profiles.sparkSession, fit_tasks)
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        points
    )

    point, centroid = F.col("point"), F.col("centre")
    centroids = clustered.groupBy("peer_group").agg(
        F.array(*[F.avg(point[dim]) for dim in range(len(z_scores))]).alias("centre")
    )
    distance = F.sqrt(
        sum((point[dim] - centroid[dim]) ** 2 for dim in range(len(z_scores)))
    )
    # The centroids are safe to broadcast: one row per cluster.
    return clustered.join(F.broadcast(centroids), "peer_group").select(
        *profiles.columns, "peer_group", distance.alias("distance")
    )
