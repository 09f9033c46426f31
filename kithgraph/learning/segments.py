"""Cluster users into segments with similar topic frequencies."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithgraph.functions.numbers import total
from kithgraph.learning import linear
from kithgraph.learning.linear import DIGITS
from kithgraph.operators.interests import TOPICS, merge_finite_profiles
from kithgraph.plans.scratch import Snapshot
from kithgraph.plans.skew import ROWS_PER_PARTITION

MIN_PARTITIONS = 8


def _fit_centroids(
    points: Snapshot, topics: Sequence[str], k: int, num_runs: int
) -> list[list[float]]:
    """Run k-means to convergence ``num_runs`` times and return the centroids of the lowest-cost run.

    MLlib seeds its sampling per partition, so the points are partitioned and sorted based only on
    the data. This makes the centroids deterministic for a given input.
    """
    num_partitions = max(
        MIN_PARTITIONS, math.ceil(points.metrics["count"] / ROWS_PER_PARTITION)
    )
    partitioned = points.rows.repartition(
        num_partitions, "user_id"
    ).sortWithinPartitions("user_id")
    vectors = partitioned.select(
        array_to_vector(F.array(*topics)).alias("features")
    ).persist()
    try:
        models = [
            KMeans(k=k, seed=seed, maxIter=linear.MAX_ITERATIONS).fit(vectors)
            for seed in range(num_runs)
        ]
    finally:
        vectors.unpersist()
    linear.require_convergence(
        "k-means clustering", max(model.summary.numIter for model in models)
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.{DIGITS}e}")
    )
    return sorted(
        [round(float(value), DIGITS) for value in centroid]
        for centroid in best_model.clusterCenters()
    )


def cluster_by_interests(
    profiles: DataFrame, k: int = 8, num_runs: int = 1, topics: Sequence[str] = TOPICS
) -> DataFrame:
    """Cluster users with k-means, returning ``user_id``, its ``segment`` and the segment's ``centre_<topic>``.

    Only users with a finite frequency in every topic are assigned a segment. Frequencies are not scaled.
    """
    points = Snapshot(
        merge_finite_profiles(profiles, topics).dropna(), count=F.count("*")
    )
    centroids = (
        _fit_centroids(points, topics, k, num_runs)
        if points.metrics["count"]
        else [[0.0] * len(topics)]
    )
    candidates = (
        F.struct(
            total(
                F.pow(F.col(topic) - value, 2) for topic, value in zip(topics, centroid)
            ).alias("distance"),
            F.lit(segment).alias("segment"),
            *(
                F.lit(value).alias(f"centre_{topic}")
                for topic, value in zip(topics, centroid)
            ),
        )
        for segment, centroid in enumerate(centroids)
    )
    nearest = points.rows.select(
        "user_id", F.array_min(F.array(*candidates)).alias("nearest")
    )
    return nearest.select("user_id", "nearest.*").drop("distance")
