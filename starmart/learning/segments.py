"""Clustering companies by their response behaviour."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.measures import row_count
from starmart.operators.frames import create_literal_df
from starmart.sources.scratch import materialize

Point = tuple[float, float]

_RATE_COLUMNS = ("timely_response_rate", "relief_rate")
_CONVERGENCE_TOLERANCE = 0.002


def company_segments(
    scorecard: DataFrame, num_segments: int = 4, min_complaints: int = 5, seed: int = 7
) -> DataFrame:
    """Segment companies by k-means on timely and relief rates, numbered by ascending relief rate.

    Companies with fewer than ``min_complaints`` are excluded, since their rates are unreliable.
    """
    eligible = scorecard.filter(F.col("complaint_count") >= min_complaints)
    companies = materialize(
        eligible.select("company_name", "complaint_count", *_RATE_COLUMNS), "segments"
    )
    centroids, means = _refine_centroids(
        companies, _fit_initial_centroids(companies, num_segments, seed), num_segments
    )
    sorted_means = sorted(means.items(), key=lambda item: item[1][::-1])
    segment_lookup = create_literal_df(
        companies.sparkSession,
        [
            (cluster, segment, *mean)
            for segment, (cluster, mean) in enumerate(sorted_means, start=1)
        ],
        "cluster int, segment int, centre_timely double, centre_relief double",
    )
    assigned = companies.withColumn("cluster", _nearest_centroid(centroids)["cluster"])
    return assigned.join(segment_lookup, "cluster").drop("cluster")


def _fit_initial_centroids(
    companies: DataFrame, num_segments: int, seed: int
) -> list[Point]:
    points = companies.groupBy(*_RATE_COLUMNS).agg(row_count("weight"))
    sample_points = [point[:2] for point in points.take(num_segments + 1)]
    if len(sample_points) <= num_segments or num_segments == 1:
        return sample_points[:num_segments] or [(0.0, 0.0)]
    points = points.withColumn("features", array_to_vector(F.array(*_RATE_COLUMNS)))
    model = KMeans(
        k=num_segments, seed=seed, weightCol="weight", tol=_CONVERGENCE_TOLERANCE
    ).fit(points)
    return [tuple(map(float, centroid)) for centroid in model.clusterCenters()]


def _refine_centroids(
    companies: DataFrame, centroids: list[Point], num_segments: int
) -> tuple[list[Point], dict[int, Point]]:
    """Run further k-means iterations, since ``KMeans`` can stop early or leave a cluster empty.

    Returns the converged centroids, with no empty clusters, and each cluster's mean.
    """
    while True:
        cluster_stats = (
            companies.select(
                *_RATE_COLUMNS, _nearest_centroid(centroids).alias("nearest")
            )
            .groupBy("nearest.cluster")
            .agg(
                F.struct(*map(F.avg, _RATE_COLUMNS)).alias("mean"),
                F.max(F.struct("nearest.distance", *_RATE_COLUMNS)).alias("outlier"),
                (
                    F.min(F.struct(*_RATE_COLUMNS)) != F.max(F.struct(*_RATE_COLUMNS))
                ).alias("can_split"),
            )
            .collect()
        )
        means = {row.cluster: tuple(row.mean) for row in cluster_stats}
        outliers = [row.outlier for row in cluster_stats if row.can_split]
        if len(means) < num_segments and outliers:
            centroids = [*means.values(), max(outliers)[1:]]
        elif any(
            math.dist(centroids[cluster], mean) > _CONVERGENCE_TOLERANCE
            for cluster, mean in means.items()
        ):
            centroids = list(means.values())
        else:
            return centroids, means


def _nearest_centroid(centroids: list[Point]) -> Column:
    distance_exprs = (
        f"struct(hypot({_RATE_COLUMNS[0]} - {x}D, {_RATE_COLUMNS[1]} - {y}D) AS distance, {cluster} AS cluster)"
        for cluster, (x, y) in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(distance_exprs)}))")
