"""Cluster series by their weekly seasonality profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    dayofweek,
    least,
    lit,
    sqrt,
    transform,
    when,
)

from shelfwave.columns import SERIES_KEYS
from shelfwave.sources.folders import materialize

_WEEKDAYS = range(7)


def weekly_profiles(silver: DataFrame, min_rows_per_weekday: int = 8) -> DataFrame:
    """Return each series' mean demand per weekday, Sunday first, normalized to average 1.

    Series with too few observations on any weekday, or with no demand, are excluded.
    """
    day_demand = [
        when(dayofweek("date") == day + 1, col("demand")) for day in _WEEKDAYS
    ]
    stats_df = silver.groupBy(*SERIES_KEYS).agg(
        array(*map(avg, day_demand)).alias("means"),
        least(*map(count, day_demand)).alias("fewest_rows"),
    )
    level = sum(col("means")[day] for day in _WEEKDAYS) / len(_WEEKDAYS)
    return stats_df.where(
        (col("fewest_rows") >= min_rows_per_weekday) & (level > 0)
    ).select(
        *SERIES_KEYS, transform("means", lambda mean: mean / level).alias("profile")
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, restarts: int = 3, seed: int = 42
) -> DataFrame:
    """Add each profile's ``cluster_no`` and its Euclidean ``distance`` to the cluster centroid.

    K-means only finds a local optimum, so the lowest-cost model from ``restarts`` runs is used.
    The number of clusters is capped at the number of distinct profiles.
    """
    profiles = materialize(profiles)
    k = profiles.select("profile").distinct().limit(n_clusters).count()
    if k < 2:
        return profiles.withColumns({"cluster_no": lit(0), "distance": lit(0.0)})

    features_df = profiles.withColumn("features", array_to_vector(col("profile")))
    k_means = KMeans(predictionCol="cluster_no", k=k, initSteps=3, maxIter=100)
    models = [
        k_means.fit(features_df, {k_means.seed: seed + i}) for i in range(restarts)
    ]
    clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )

    profile = [col("profile")[day] for day in _WEEKDAYS]
    centroids = clustered.groupBy("cluster_no").agg(
        array(*map(avg, profile)).alias("centre")
    )
    squared_distance = sum(
        (profile[day] - col("centre")[day]) ** 2 for day in _WEEKDAYS
    )
    return clustered.join(broadcast(centroids.limit(k)), "cluster_no").select(
        *profiles.columns, "cluster_no", sqrt(squared_distance).alias("distance")
    )
