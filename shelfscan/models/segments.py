"""Segment stores by compliance and availability using k-means.

Lloyd's algorithm is initialized from equal-size groups ordered by compliance instead of random centroids, which Spark
ML's estimator does not support. The segments are therefore deterministic and never fit worse than that initial split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    element_at,
    expr,
    lit,
)

from shelfscan.operators.daily import MEAN_COLUMNS, store_means
from shelfscan.operators.ranking import with_ordinal
from shelfscan.sources.instance import Instance

Point = Sequence[float]

# Convergence tolerance: stop when no store could get closer to a centroid by more than this distance.
_TOLERANCE = 1e-3
_MAX_ITERATIONS = 1000


def _distances(centroids: Sequence[Point]) -> Column:
    """Return the Euclidean distance from a row's `point` to each centroid."""
    centroids_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids
    )
    return expr(
        f"""transform(array({centroids_sql}), centre ->
            sqrt(aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, square) -> sum + square)))"""
    )


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    distances = _distances(centroids)
    return array_position(distances, array_min(distances))


def _compute_centroids(stores: DataFrame, cluster_id: Column) -> list[Point]:
    """Return the centroid of each non-empty cluster, ordered by cluster id."""
    means = stores.groupBy(cluster_id).agg(
        expr(f"array({', '.join(f'avg({name})' for name in MEAN_COLUMNS)})")
    )
    return [centroid for _, centroid in sorted(means.collect())]


def _kmeans_step(
    stores: DataFrame, centroids: Sequence[Point], k: int
) -> tuple[Column, list[Point]]:
    """Run one k-means iteration and return the cluster assignments and updated centroids.

    An empty cluster is reseeded with the store farthest from its nearest centroid.
    """
    new_centroids = _compute_centroids(stores, _nearest_centroid(centroids))
    while len(new_centroids) < k:
        centroids = [
            *new_centroids,
            stores.orderBy(
                array_min(_distances(new_centroids)).desc(), "store_id"
            ).first()["point"],
        ]
        new_centroids = _compute_centroids(stores, _nearest_centroid(centroids))
    return _nearest_centroid(centroids), new_centroids


def _equal_size_groups(n_groups: int) -> Column:
    """Bucket stores by `rank` into equal-size groups, giving the first groups one extra store each if needed."""
    group_size = f"(stores div {n_groups})"
    remainder = f"(stores % {n_groups})"
    return expr(
        f"greatest((rank - 1) div ({group_size} + 1), (rank - 1 - {remainder}) div {group_size})"
    )


def _run_kmeans(stores: DataFrame, k: int) -> tuple[Column, list[Point]]:
    """Run k-means to convergence and return the 1-based cluster assignments and the centroids."""
    distinct_points = [
        point for (point,) in stores.select("point").distinct().take(k + 1)
    ]
    if len(distinct_points) <= k:
        return _nearest_centroid(distinct_points), distinct_points
    centroids = _compute_centroids(stores, _equal_size_groups(k))
    for _ in range(_MAX_ITERATIONS):
        cluster_id, new_centroids = _kmeans_step(stores, centroids, k)
        if all(
            math.dist(old, new) <= _TOLERANCE / 2
            for old, new in zip(centroids, new_centroids)
        ):
            return cluster_id, new_centroids
        centroids = new_centroids
    raise ArithmeticError(f"the segments did not settle in {_MAX_ITERATIONS} steps")


def segment_stores(instance: Instance, n_segments: int = 4) -> DataFrame:
    """Return each store with its four means, its `segment` and its `distance` from the segment centroid.

    Segments are numbered from 1 in ascending order of compliance. If there are fewer distinct points than segments,
    each point forms its own segment.
    """
    is_finite = " AND ".join(f"abs({name}) < double('inf')" for name in MEAN_COLUMNS)
    points = (
        store_means(instance)
        .filter(is_finite)
        .withColumn("point", array(*MEAN_COLUMNS))
    )
    stores = with_ordinal(points, "rank", ["pre_pog", "store_id"], total="stores")
    if stores.isEmpty():
        return stores.selectExpr(
            "store_id",
            *MEAN_COLUMNS,
            "int(NULL) AS segment",
            "double(NULL) AS distance",
        )
    cluster_id, centroids = _run_kmeans(stores, n_segments)
    segment_ids = lit([sorted(centroids).index(centroid) + 1 for centroid in centroids])
    return stores.withColumn("group", cluster_id.cast("int")).select(
        "store_id",
        *MEAN_COLUMNS,
        element_at(segment_ids, col("group")).alias("segment"),
        element_at(_distances(centroids), col("group")).alias("distance"),
    )
