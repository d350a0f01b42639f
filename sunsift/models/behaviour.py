"""Cluster strings by the mean and spread of their deviation, using k-means.

Spark aggregates the strings into a weighted grid whose size is independent of the string count.
This makes multiple restarts cheap. A single distributed run can't afford them, and without them a
few outliers often trap k-means in a local minimum. Spark then refines the best centroids on all
strings and assigns the clusters.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asinh,
    avg,
    col,
    count,
    expr,
    floor,
    lit,
    struct,
)

from sunsift.analytics.strings import MIN_READINGS, STRING_KEY
from sunsift.operators.strings import to_string_readings
from sunsift.workspace import checkpoint

# Cells widen with their distance from zero. Deviations within 100% occupy at most 7,000 cells,
# and the full range of a reading's data type occupies fewer than a million.
_CELLS_PER_LOG_UNIT = 16
_FEATURE_COLUMNS = ("mean_deviation", "spread")
_RESTARTS = 24
# Relative cost differences below this are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-12


def cluster_strings(
    validated: DataFrame,
    clusters: int = 4,
    min_readings: int = MIN_READINGS,
    seed: int = 0,
) -> DataFrame:
    """Return each string's mean deviation, spread and ``cluster``; cluster 0 is the healthiest."""
    points = checkpoint(
        to_string_readings(validated)
        .groupBy(*STRING_KEY)
        .agg(
            expr("count(*) AS readings"),
            expr("avg(deviation) AS mean_deviation"),
            expr("stddev_pop(deviation) AS spread"),
        )
        .filter(f"readings >= {min_readings}")
    )
    initial_centres = _fit_best_centroids(
        *_aggregate_to_grid(points), clusters, np.random.default_rng(seed)
    )
    centres = _run_lloyd(partial(_lloyd_step_on_strings, points), initial_centres)
    sorted_centres = sorted(centres.tolist(), reverse=True)
    return points.withColumn(
        "cluster", _find_nearest_centroid(sorted_centres)["cluster"]
    )


def describe_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size and centroid of each cluster."""
    return clustered.groupBy("cluster").agg(
        expr("count(*) AS strings"),
        expr("avg(mean_deviation) AS mean_deviation"),
        expr("avg(spread) AS spread"),
    )


def _aggregate_to_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean point and point count of each non-empty grid cell."""
    cell_key = [floor(asinh(axis) * _CELLS_PER_LOG_UNIT) for axis in _FEATURE_COLUMNS]
    summary = array(*map(avg, _FEATURE_COLUMNS), count("*")).alias("summary")
    cells = sorted(
        row.summary for row in points.groupBy(*cell_key).agg(summary).collect()
    )
    grid = np.array(cells or [(0.0, 0.0, 1.0)])
    return grid[:, :2], grid[:, 2]


def _fit_best_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    trials = (
        _run_lloyd(
            partial(_lloyd_step_on_grid, points, weights),
            _init_centroids(points, weights, k, rng),
        )
        for _ in range(_RESTARTS)
    )
    return min(
        trials,
        key=lambda centres: weights @ _squared_distances(points, centres).min(axis=1),
    )


def _init_centroids(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``k`` initial centroids with k-means++, or fewer if there are not enough points."""
    indices, sampling_weights = [], weights
    while len(indices) < k and sampling_weights.any():
        indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(points, points[indices]).min(
            axis=1
        )
    return points[indices]


def _run_lloyd(
    step: Callable[[np.ndarray], tuple[np.ndarray, float]], centres: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm while the cost decreases, which ensures that no assignment repeats.

    ``step`` takes centroids and returns the updated centroids and the cost of the input ones.
    """
    previous_cost = np.inf
    while True:
        new_centres, cost = step(centres)
        if cost >= previous_cost * (1 - _ROUNDING_TOLERANCE):
            return centres
        centres, previous_cost = new_centres, cost


def _lloyd_step_on_grid(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    distances = _squared_distances(points, centres)
    labels = distances.argmin(axis=1)
    member_weights = (labels == np.unique(labels)[:, None]) * weights
    return member_weights @ points / member_weights.sum(
        axis=1, keepdims=True
    ), weights @ distances.min(axis=1)


def _lloyd_step_on_strings(
    points: DataFrame, centres: np.ndarray
) -> tuple[np.ndarray, float]:
    clusters = (
        points.select(
            *_FEATURE_COLUMNS, _find_nearest_centroid(centres.tolist()).alias("nearest")
        )
        .groupBy("nearest.cluster")
        .agg(
            array(*map(avg, _FEATURE_COLUMNS)).alias("mean"),
            F.sum("nearest.cost").alias("cost"),
        )
        .collect()
    )
    means = [cluster.mean for cluster in sorted(clusters)]
    return np.array(means or centres), sum(cluster.cost for cluster in clusters)


def _find_nearest_centroid(centres: list[list[float]]) -> Column:
    """Return a struct of the nearest centroid's ``cluster`` and squared distance (``cost``)."""
    mean, spread = map(col, _FEATURE_COLUMNS)
    candidates = (
        struct(
            ((mean - x) ** 2 + (spread - y) ** 2).alias("cost"), lit(n).alias("cluster")
        )
        for n, (x, y) in enumerate(centres)
    )
    return array_min(array(*candidates))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)
