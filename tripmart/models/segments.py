"""Trip segmentation using k-means on distance, duration and total amount."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    ln,
    max_by,
    var_pop,
    when,
)

from tripmart.functions.columns import alias_columns, any_of
from tripmart.functions.numbers import clamp
from tripmart.operators.frames import create_small_dataframe

# Each feature is log-transformed and standardized.
FEATURE_COLUMNS = {
    "distance": "trip_distance",
    "minutes": "trip_duration_minutes",
    "amount": "total_amount",
}

Centroids = list[list[float]]

# Pre-aggregation grid: five cells per log unit, at most 61 per axis.
_CELLS_PER_UNIT = 5
_LOWEST_CELL, _HIGHEST_CELL = -25, 35

# A standard deviation below this is rounding noise, so the feature is treated as constant.
_SPREAD_EPSILON = 1e-9

_NUM_INITIALIZATIONS = 6
_MAX_GRID_ITERATIONS = 100
_MAX_ITERATIONS = 100

_SCHEMA = "segment_no INT, trip_count BIGINT, " + ", ".join(
    f"centre_{name} DOUBLE" for name in FEATURE_COLUMNS
)


def segment_trips(
    metrics: DataFrame, n_clusters: int = 4, tolerance: float = 0.05
) -> DataFrame:
    """Cluster trips into ``n_clusters`` segments and return each centroid with its trip count.

    Standard k-means would scan the trips dozens of times. Instead, one scan aggregates them into a
    fixed-size grid to find good initial centroids. Further full scans, usually just one, count each
    cluster's trips and update its centroid until it is within ``tolerance`` of the cluster mean.
    """
    log_features = metrics.where("trip_duration_minutes > 0").select(
        [ln(column).alias(name) for name, column in FEATURE_COLUMNS.items()]
    )
    weights, cells, variances = _aggregate_grid_cells(log_features)
    if not len(weights):
        return create_small_dataframe(metrics.sparkSession, [], _SCHEMA)

    mean = np.average(cells, axis=0, weights=weights)
    stddev = np.sqrt(
        np.average(variances + (cells - mean) ** 2, axis=0, weights=weights)
    )
    scale = np.divide(
        1, stddev, out=np.zeros_like(stddev), where=stddev > _SPREAD_EPSILON
    )
    points = log_features.withColumns(
        {
            name: (col(name) - mean[axis]) * scale[axis]
            for axis, name in enumerate(FEATURE_COLUMNS)
        }
    )
    initial_centroids = _init_centroids((cells - mean) * scale, weights, n_clusters)
    centroids, counts = _refine_centroids(
        points, initial_centroids, n_clusters, tolerance
    )
    rows = [
        (index + 1, counts[index], *centroid)
        for index, centroid in enumerate(centroids)
    ]
    return create_small_dataframe(metrics.sparkSession, rows, _SCHEMA)


def _aggregate_grid_cells(
    log_features: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the count, mean and variance of the points in each non-empty grid cell."""
    cell_keys = {
        f"cell_{name}": clamp(
            floor(col(name) * _CELLS_PER_UNIT), _LOWEST_CELL, _HIGHEST_CELL
        )
        for name in FEATURE_COLUMNS
    }
    means = {f"mean_{name}": avg(name) for name in FEATURE_COLUMNS}
    variances = {f"variance_{name}": var_pop(name) for name in FEATURE_COLUMNS}
    grid = (
        log_features.groupBy(*alias_columns(cell_keys))
        .agg(count("*").alias("points"), *alias_columns(means | variances))
        .toArrow()
        .to_pandas()
        .sort_values(list(cell_keys))
    )
    return (
        grid["points"].to_numpy(),
        grid[list(means)].to_numpy(),
        grid[list(variances)].to_numpy(),
    )


def _init_centroids(
    cells: np.ndarray, weights: np.ndarray, n_clusters: int
) -> Centroids:
    """Run weighted k-means on the grid and return the best of several seeded k-means++ runs."""
    rng = np.random.default_rng(0)

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.array(
            [((cells - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    def run_kmeans() -> np.ndarray:
        centroids = np.empty((0, cells.shape[1]))
        sampling_weights = weights.astype(float)
        while len(centroids) < n_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=0)
        labels = None
        for _ in range(_MAX_GRID_ITERATIONS):
            previous_labels = labels
            labels = squared_distances(centroids).argmin(axis=0)
            if np.array_equal(previous_labels, labels):
                break
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
        return centroids

    candidates = (run_kmeans() for _ in range(_NUM_INITIALIZATIONS))
    return min(
        candidates,
        key=lambda centroids: weights @ squared_distances(centroids).min(axis=0),
    ).tolist()


def _refine_centroids(
    points: DataFrame, centroids: Centroids, n_clusters: int, tolerance: float
) -> tuple[Centroids, dict[int, int]]:
    """Run Lloyd's algorithm on all trips, seeding missing centroids from the farthest point."""
    for _ in range(_MAX_ITERATIONS):
        centroids = sorted(centroids)
        clusters = _assign_clusters(points, centroids).collect()
        means = [cluster.mean for cluster in clusters]
        splittable = [cluster for cluster in clusters if cluster.is_varied]
        if len(clusters) < n_clusters and splittable:
            means.append(
                max(splittable, key=lambda cluster: cluster.worst_gap).worst_point
            )
        elif len(clusters) == len(centroids) and all(
            np.linalg.norm(np.subtract(cluster.mean, centroids[cluster.centre_no]))
            <= tolerance
            for cluster in clusters
        ):
            return centroids, {
                cluster.centre_no: cluster.points for cluster in clusters
            }
        centroids = means
    raise RuntimeError(f"The centres did not settle within {_MAX_ITERATIONS} passes.")


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Assign points to the nearest centroid (first on ties) and aggregate non-empty clusters."""
    features = list(map(col, FEATURE_COLUMNS))
    squared_distances = {
        f"gap_{index}": sum(
            (feature - value) ** 2
            for feature, value in zip(features, centroid, strict=True)
        )
        for index, centroid in enumerate(centroids)
    }
    nearest = (
        when(col(name) == col("gap"), index)
        for index, name in enumerate(squared_distances)
    )
    return (
        points.withColumns(squared_distances)
        .withColumn("gap", least(*squared_distances, lit(np.inf)))
        .groupBy(coalesce(*nearest).alias("centre_no"))
        .agg(
            count("*").alias("points"),
            array(*map(avg, features)).alias("mean"),
            any_of(F.min(feature) < F.max(feature) for feature in features).alias(
                "is_varied"
            ),
            F.max("gap").alias("worst_gap"),
            array(*(max_by(feature, "gap") for feature in features)).alias(
                "worst_point"
            ),
        )
    )
