"""Build compact service territories using k-means on planar coordinates in kilometres."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiledger.archive import MapArchive
from poiledger.functions.tags import is_shop
from poiledger.operators.areas import filter_points_in_areas
from poiledger.workspace import checkpoint_with_metrics

KM_PER_DEGREE_LON = 70.0
KM_PER_DEGREE_LAT = 111.0
# Convergence tolerance: the maximum distance between a centroid and the mean of its territory.
TOLERANCE_KM = 1.0

Centroids = list[tuple[float, float]]


def shop_territories(
    spark: SparkSession, data_dir: str, count: int = 16, seed: int = 0
) -> DataFrame:
    """Cluster the shops inside the postcode areas into ``count`` territories, each with a centroid."""
    archive = MapArchive(spark, data_dir)
    shops = archive.table("base_nodes").where(is_shop()).select("node_id", "lon", "lat")
    return cluster_territories(
        filter_points_in_areas(shops, archive.areas), count, seed
    )


def cluster_territories(nodes: DataFrame, count: int, seed: int = 0) -> DataFrame:
    """Cluster nodes and return ``node_id``, a zero-based ``territory``, ``centre_lon`` and ``centre_lat``.

    Each node is assigned to its nearest centroid, and no territory is empty. There are fewer than
    ``count`` territories only if there are fewer distinct positions.
    """
    projected = nodes.select(
        "node_id",
        (F.col("lon") * KM_PER_DEGREE_LON).alias("x"),
        (F.col("lat") * KM_PER_DEGREE_LAT).alias("y"),
    )
    projected, metrics = checkpoint_with_metrics(projected, nodes="count(*)")
    centroids = [(0.0, 0.0)]
    if metrics["nodes"]:
        if count > 1:
            kmeans = KMeans(k=count, seed=seed, tol=TOLERANCE_KM / 2, maxIter=100)
            model = kmeans.fit(
                projected.select(array_to_vector(F.array("x", "y")).alias("features"))
            )
            centroids = sorted((float(x), float(y)) for x, y in model.clusterCenters())
        centroids = _refine_centroids(projected, centroids, count)
    return projected.withColumn("centre", _nearest_centroid(centroids)).select(
        "node_id",
        "centre.territory",
        (F.col("centre.x") / KM_PER_DEGREE_LON).alias("centre_lon"),
        (F.col("centre.y") / KM_PER_DEGREE_LAT).alias("centre_lat"),
    )


def _refine_centroids(
    projected: DataFrame, centroids: Centroids, count: int
) -> Centroids:
    """Iterate until each centroid is at the mean of a non-empty cluster, which Spark's k-means does not guarantee.

    Missing centroids are seeded from the nodes farthest from their assigned centroid. Each iteration
    reduces the sum of squared distances, so the loop terminates.
    """
    while True:
        cluster_stats = (
            projected.withColumn("centre", _nearest_centroid(centroids))
            .groupBy("centre.territory")
            .agg(
                F.expr("struct(avg(x), avg(y)) AS mean"),
                F.expr("max(struct(centre.gap, x, y)) AS farthest"),
            )
            .collect()
        )
        outliers = sorted(
            (row.farthest for row in cluster_stats if row.farthest.gap > 1e-7),
            reverse=True,
        )
        new_centroids = [
            (node.x, node.y) for node in outliers[: count - len(cluster_stats)]
        ]
        has_converged = all(
            math.dist(row.mean, centroids[row.territory]) <= TOLERANCE_KM
            for row in cluster_stats
        )
        if has_converged and not new_centroids and len(cluster_stats) == len(centroids):
            return centroids
        centroids = sorted(
            {*(tuple(row.mean) for row in cluster_stats), *new_centroids}
        )


def _nearest_centroid(centroids: Centroids) -> Column:
    candidates = (
        f"named_struct('gap', hypot(x - {x!r}D, y - {y!r}D), 'territory', {territory_id}, 'x', {x!r}D, 'y', {y!r}D)"
        for territory_id, (x, y) in enumerate(centroids)
    )
    return F.expr(f"array_min(array({', '.join(candidates)}))")
