"""Lloyd's k-means with caller-supplied initial centroids, which MLlib's DataFrame API doesn't support."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Centroids = list[list[float]]


@dataclass(frozen=True)
class KMeansResult:
    """The points with their final ``cluster_id``, and each cluster's centroid and size after that assignment."""

    points: DataFrame
    centres: Centroids
    sizes: list[int]


def _assign_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: Centroids
) -> DataFrame:
    """Add the nearest centroid's ``cluster_id`` and the squared ``distance`` to it. Ties go to the lowest id."""
    distance_exprs = (
        " + ".join(
            f"({name} - {value!r}D) * ({name} - {value!r}D)"
            for name, value in zip(feature_cols, centroid)
        )
        for centroid in centroids
    )
    distances_df = points.selectExpr(
        "*", f"array({', '.join(distance_exprs)}) AS distances"
    )
    cluster_id_expr = (
        "int(array_position(distances, array_min(distances))) - 1 AS cluster_id"
    )
    return distances_df.selectExpr(
        *points.columns, cluster_id_expr, "array_min(distances) AS distance"
    )


def kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    centroids: Centroids,
    iterations: int,
    *,
    refill_empty: bool = False,
) -> KMeansResult:
    """Assign points and update centroids up to ``iterations`` times, stopping early only on exact convergence.

    Each iteration aggregates ``points`` to one row per cluster, so ``points`` should be materialised. An empty cluster
    keeps its centroid or, with ``refill_empty``, is reinitialised at the point farthest from its assigned centroid.
    """
    if iterations < 1:
        raise ValueError("k-means needs at least one iteration")
    mean_vector = F.expr(f"array({', '.join(f'avg({name})' for name in feature_cols)})")
    for _ in range(iterations):
        assigned_df = _assign_clusters(points, feature_cols, centroids)
        new_centroids = list(centroids)
        sizes = [0] * len(centroids)
        for cluster_id, size, centroid in (
            assigned_df.groupBy("cluster_id").agg(F.count("*"), mean_vector).collect()
        ):
            new_centroids[cluster_id], sizes[cluster_id] = centroid, size
        if refill_empty and 0 in sizes:
            candidates = assigned_df.filter(F.col("distance") > 0).orderBy(
                F.desc("distance"), *feature_cols
            )
            if farthest_point := candidates.select(*feature_cols).first():
                new_centroids[sizes.index(0)] = list(farthest_point)
        if new_centroids == centroids:
            break
        centroids = new_centroids
    return KMeansResult(assigned_df.drop("distance"), centroids, sizes)
