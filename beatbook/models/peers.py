"""Cluster stations by crime type distribution, so that each can be compared with its peers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    avg,
    col,
    lit,
    sqrt,
    when,
    zip_with,
)

from beatbook.errors import BeatbookError
from beatbook.functions.literals import array_literal
from beatbook.models import UNLIMITED_ITERATIONS
from beatbook.operators.ranking import top_k
from beatbook.runtime.scratch import materialise

_NUM_RESTARTS = 20

# K-means has converged once no centroid moves further than this in an iteration.
_TOLERANCE = 1e-6


def peer_groups(
    crimes: DataFrame, num_clusters: int = 5, num_types: int = 10, min_crimes: int = 20
) -> DataFrame:
    """Assign each station name with at least ``min_crimes`` a ``cluster_id`` and its ``distance`` to the centroid.

    A station's profile is the share of its crimes in each of the ``num_types`` most frequent types. No cluster is
    empty, so there are fewer than ``num_clusters`` only if there are fewer distinct profiles.
    """
    profiles_df = materialise(_build_station_profiles(crimes, num_types, min_crimes))
    distinct_profiles = [
        row.profile
        for row in top_k(
            profiles_df.select("profile").distinct(), ["profile"], num_clusters + 1
        ).collect()
    ]
    if len(distinct_profiles) <= num_clusters:
        clustered_df = profiles_df.withColumn(
            "cluster_id",
            (
                array_position(_matrix_literal(distinct_profiles), col("profile")) - 1
            ).cast("int"),
        )
    else:
        clustered_df = _fit_kmeans(profiles_df, num_clusters)

    mean_profile = array(*[avg(col("profile")[index]) for index in range(num_types)])
    centroids = [
        centroid
        for _, centroid in sorted(
            clustered_df.groupBy("cluster_id").agg(mean_profile).collect()
        )
    ]
    squared_diffs = zip_with(
        "profile",
        _matrix_literal(centroids)[col("cluster_id")],
        lambda x, y: (x - y) ** 2,
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered_df.select(
        "station_name", "crimes", "cluster_id", distance.alias("distance")
    )


def _build_station_profiles(
    crimes: DataFrame, num_types: int, min_crimes: int
) -> DataFrame:
    counts_df = materialise(crimes.groupBy("station_name", "crime_type").count())
    type_totals_df = (
        counts_df.filter("crime_type IS NOT NULL")
        .groupBy("crime_type")
        .agg(F.sum("count").alias("count"))
    )
    top_types = [
        row.crime_type
        for row in top_k(type_totals_df, ["-count", "crime_type"], num_types).collect()
    ]
    top_types += [None] * (num_types - len(top_types))

    crime_type = col("crime_type")
    count = col("count")
    shares = [
        F.sum(when(crime_type == name, count).otherwise(0)) / F.sum(count)
        for name in top_types
    ]
    by_station = counts_df.filter("station_name IS NOT NULL").groupBy("station_name")
    profiles_df = by_station.agg(
        F.sum("count").alias("crimes"), array(*shares).alias("profile")
    )
    return profiles_df.filter(col("crimes") >= min_crimes)


def _fit_kmeans(profiles_df: DataFrame, num_clusters: int) -> DataFrame:
    """Assign clusters with k-means, retrying with a new seed and more initialisation steps if any is empty."""
    features_df = profiles_df.withColumn("features", array_to_vector(col("profile")))
    kmeans = KMeans(k=num_clusters, maxIter=UNLIMITED_ITERATIONS, tol=_TOLERANCE)
    for attempt in range(_NUM_RESTARTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(features_df)
        if all(model.summary.clusterSizes):
            return model.setPredictionCol("cluster_id").transform(features_df)
    raise BeatbookError(
        f"The stations did not divide into {num_clusters} clusters in {_NUM_RESTARTS} attempts"
    )


def _matrix_literal(rows: list[list[float]]) -> Column:
    return array_literal(rows, "array<double>")
