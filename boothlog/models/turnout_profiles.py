"""Cluster terminals' voting days by the time-of-day distribution of their votes."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    hour,
    isnotnull,
    lit,
    to_date,
)

from boothlog.models.fitting import fit_in_parallel
from boothlog.sources.scratch import stage

# Inclusive range of local hours for each part of the day.
DAY_PARTS = {
    "share_early": (0, 9),
    "share_morning": (10, 11),
    "share_midday": (12, 13),
    "share_afternoon": (14, 23),
}
MIN_VOTES_FOR_PROFILE = 10


def turnout_profiles(timeline: DataFrame) -> DataFrame:
    """Return the share of votes in each part of the day, per log and date with enough votes."""
    in_day_part = {
        name: hour("done_at").between(*hours) for name, hours in DAY_PARTS.items()
    }
    return (
        timeline.filter(isnotnull("done_at"))
        .groupBy("log_file_name", to_date("done_at").alias("vote_date"))
        .agg(
            count("*").alias("votes"),
            *(avg(flag.cast("int")).alias(name) for name, flag in in_day_part.items()),
        )
        .filter(col("votes") >= MIN_VOTES_FOR_PROFILE)
        .drop("votes")
    )


def cluster_turnout_profiles(
    timeline: DataFrame, num_clusters: int = 3, num_restarts: int = 3, seed: int = 0
) -> DataFrame:
    """Return turnout profiles with a k-means ``cluster_no``; cluster 0 has the earliest voters."""
    profiles = stage(turnout_profiles(timeline), "profiles")
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))

    features = VectorAssembler(
        inputCols=list(DAY_PARTS), outputCol="features"
    ).transform(profiles)
    estimators = [
        KMeans(k=num_clusters, maxIter=100, seed=seed + n) for n in range(num_restarts)
    ]
    models = fit_in_parallel(
        features.sparkSession, lambda kmeans: kmeans.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = sorted(
        best_model.clusterCenters(), key=lambda shares: shares @ np.arange(len(shares))
    )

    distances = array(
        *(
            sum(
                (col(name) - float(share)) ** 2
                for name, share in zip(DAY_PARTS, centroid)
            )
            for centroid in centroids
        )
    )
    nearest_cluster = array_position(distances, array_min(distances)) - 1
    return profiles.withColumn("cluster_no", nearest_cluster.cast("int"))
