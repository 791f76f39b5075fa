"""Cluster routes by the distribution of their scheduled departures over the hours of the day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    map_from_entries,
    max_by,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from tarmac.schemas import ROUTE_KEY
from tarmac.sources.scratch import materialize

HOURS_PER_DAY = 24


def hour_profiles(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Return each route's 24 flight shares by scheduled hour, and its earliest ``peak_hour``."""
    scheduled = flights.filter(isnotnull("scheduled_dep_ts"))
    hourly_counts = scheduled.groupBy(
        *ROUTE_KEY, F.hour("scheduled_dep_ts").alias("hour")
    ).count()
    routes = hourly_counts.groupBy(*ROUTE_KEY).agg(
        F.sum("count").alias("flights"),
        max_by("hour", struct("count", -col("hour"))).alias("peak_hour"),
        map_from_entries(collect_list(struct("hour", "count"))).alias("by_hour"),
    )
    profile = transform(
        sequence(lit(0), lit(HOURS_PER_DAY - 1)),
        lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("flights"),
    )
    eligible_routes = routes.filter(col("flights") >= min_flights)
    return eligible_routes.select(
        *ROUTE_KEY, "flights", "peak_hour", profile.alias("profile")
    )


def cluster_timetables(
    flights: DataFrame, max_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster route profiles with k-means and compute each route's distance from its centroid.

    Centroids are recomputed from the final assignments, because k-means may stop before its
    centres have converged.
    """
    profiles = materialize(hour_profiles(flights), "profiles")
    # Spark's k-means fails unless its initialization finds at least k distinct points.
    num_clusters = profiles.select("profile").distinct().limit(max_clusters).count()
    if num_clusters < 2:
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("profile"))
        k_means = KMeans(
            k=num_clusters, initSteps=num_clusters, seed=seed, predictionCol="cluster"
        )
        clustered = k_means.fit(points).transform(points)

    mean_profile = array(*(avg(col("profile")[hour]) for hour in range(HOURS_PER_DAY)))
    centroids = clustered.groupBy("cluster").agg(mean_profile.alias("mean"))
    squared_diffs = zip_with(
        "profile", "mean", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    # Safe to broadcast: there are at most max_clusters centroids.
    return clustered.join(broadcast(centroids), "cluster").select(
        *ROUTE_KEY, "flights", "peak_hour", "cluster", distance.alias("distance")
    )
