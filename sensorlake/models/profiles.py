"""Build and cluster normalized daily PM2.5 profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

from sensorlake.functions.times import utc_date
from sensorlake.models.linear import warn_unless_converged
from sensorlake.plans.history import usable_pm2_5
from sensorlake.sources.workspace import materialize, materialize_with_count

_HOURS = range(24)
_MAX_ITERATIONS = 200


def daily_profiles(history: DataFrame) -> DataFrame:
    """Return the mean-normalized hourly ``profile`` of each station-day with 24 usable hours and a positive mean."""
    sorted_hours = sort_array(collect_list(struct("window_start", "pm2_5_mean")))
    profile = transform(
        "hours.pm2_5_mean", lambda hourly_mean: hourly_mean / col("level")
    )
    return (
        usable_pm2_5(history)
        .groupBy("station_id", utc_date("window_start").alias("profile_date"))
        .agg(sorted_hours.alias("hours"), avg("pm2_5_mean").alias("level"))
        .filter((size("hours") == len(_HOURS)) & (col("level") > 0))
        .select("station_id", "profile_date", profile.alias("profile"))
    )


def cluster_profiles(
    history: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Return each daily profile's k-means ``cluster_id`` and its squared distance from the cluster centroid."""
    profiles, profile_count = materialize_with_count(daily_profiles(history))
    if profile_count:
        features_df = profiles.withColumn("features", array_to_vector("profile"))
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01, solver="row"
        )
        model = k_means.setPredictionCol("cluster_id").fit(features_df)
        warn_unless_converged("k-means", model.summary.numIter, _MAX_ITERATIONS)
        assignments = materialize(model.transform(features_df).drop("features"))
    else:
        assignments = profiles.withColumn("cluster_id", lit(0))
    # Recompute centroids, as the fitted ones lag the final assignment by one iteration. One row per cluster is broadcast.
    profile = col("profile")
    centroid = col("centre")
    centroids = assignments.groupBy("cluster_id").agg(
        array(*(avg(profile[hour]) for hour in _HOURS)).alias("centre")
    )
    squared_distance = aggregate(
        zip_with(profile, centroid, lambda a, b: (a - b) ** 2),
        lit(0.0),
        lambda acc, x: acc + x,
    )
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "station_id",
        "profile_date",
        "cluster_id",
        squared_distance.alias("squared_distance"),
    )
