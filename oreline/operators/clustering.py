"""K-means with caller-supplied initial clusters, for a small number of standardized features.

MLlib's DataFrame k-means only supports randomized initialization. Initializing from an existing business grouping
makes the result reproducible and at least as compact as that grouping, since no iteration increases the
within-cluster sum of squares.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = tuple[float, ...]

CONVERGENCE_THRESHOLD = 0.02
MAX_ITERATIONS = 200

# Histogram for centroid initialization: the maximum cells per initial cluster, covering -3 to 3 plus overflow bins.
HISTOGRAM_CELLS = 20_000
HISTOGRAM_BOUND = 3.0


def assign_cluster(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    """Return the 1-based index of each row's nearest centroid. Ties go to the lowest index."""
    distances = _squared_distances(features, centroids)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def k_means(
    points: DataFrame, features: Sequence[str], initial_cluster: Column
) -> list[Point]:
    """Run k-means from the ``initial_cluster`` assignment until almost no rows are reassigned; return the centroids.

    Each iteration is one aggregation that returns a row per cluster. No returned cluster is empty, so there are
    fewer centroids than initial clusters only if there are fewer distinct points.
    """
    means = F.array(*map(F.avg, features)).alias("mean")
    centroids, updated = [], _initialize_centroids(points, features, initial_cluster)
    k = len(updated)
    for _ in range(MAX_ITERATIONS):
        assigned = points.withColumns(
            {
                "before": assign_cluster(features, centroids),
                "group": assign_cluster(features, updated),
            }
        )
        reassigned = F.count_if(~F.col("group").eqNullSafe(F.col("before"))).alias(
            "moved"
        )
        clusters = sorted(
            assigned.groupBy("group")
            .agg(means, F.count("*").alias("rows"), reassigned)
            .collect()
        )
        if len(clusters) < k:
            k = min(k, points.select(*features).distinct().count())
        converged = sum(row.moved for row in clusters) <= CONVERGENCE_THRESHOLD * sum(
            row.rows for row in clusters
        )
        if converged and len(clusters) == len(centroids) == k:
            return centroids
        centroids, updated = [updated[row.group - 1] for row in clusters], [
            tuple(row.mean) for row in clusters
        ]
        if len(updated) < k:
            updated.append(_find_farthest_point(points, features, updated))
    raise RuntimeError(f"The groups had not settled after {MAX_ITERATIONS} passes")


def _initialize_centroids(
    points: DataFrame, features: Sequence[str], initial_cluster: Column
) -> list[Point]:
    """Run k-means on the driver over a histogram of the points. This one pass replaces dozens of slow iterations."""
    num_bins = F.lit(max(int(HISTOGRAM_CELLS ** (1 / len(features))) - 2, 1))
    bin_indices = (
        F.width_bucket(name, F.lit(-HISTOGRAM_BOUND), F.lit(HISTOGRAM_BOUND), num_bins)
        for name in features
    )
    histogram = points.groupBy(
        initial_cluster.alias("group"), F.array(*bin_indices).alias("cell")
    )
    cells = sorted(
        histogram.agg(F.array(*map(F.avg, features)), F.count("*")).collect()
    )
    if not cells:
        return []
    labels, _, means, weights = map(np.array, zip(*cells, strict=True))
    for _ in range(MAX_ITERATIONS):
        centroids = np.array(
            [
                np.average(means[labels == c], 0, weights[labels == c])
                for c in np.unique(labels)
            ]
        )
        new_labels = ((means[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        if np.array_equal(new_labels, labels) or len(np.unique(new_labels)) < len(
            centroids
        ):
            break
        labels = new_labels
    return [tuple(centroid) for centroid in centroids.tolist()]


def _find_farthest_point(
    points: DataFrame, features: Sequence[str], centroids: Sequence[Point]
) -> Point:
    distance = F.array_min(_squared_distances(features, centroids))
    return tuple(points.agg(F.max(F.array(distance, *features))).collect()[0][0][1:])


def _squared_distances(features: Sequence[str], centroids: Sequence[Point]) -> Column:
    def build_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow(`{name}` - ({value!r}D), 2)"
            for name, value in zip(features, centroid, strict=True)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centroids))})").cast(
        "array<double>"
    )
