"""Cluster candle shapes with k-means, as a counterpart to the rule-based patterns.

A shape's three fractions sum to one in absolute value, so all shapes lie on a bounded 2D surface.
Shapes are binned on a fine grid in a single pass, and weighted k-means on one sample per cell gives
the initial centroids. Lloyd iterations over the full dataset, one Spark job each, then refine them.
The result is deterministic.
"""

import logging

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlytics.functions.candles import Candle
from barlytics.settings import PRICES

log = logging.getLogger(__name__)

SHAPE_FEATURES = ("body", "upper_wick", "lower_wick")
# Grid cells per unit of body and of upper wick, giving about 4,000 cells in total.
GRID_RESOLUTION = 64
NUM_RESTARTS = 6
MAX_ITERATIONS = 50
# Convergence threshold on centroid movement, as a fraction of a candle's range.
TOLERANCE = 0.002
# Features are summed as fixed-point integers, so the result is independent of summation order.
_FIXED_POINT_SCALE = 2**20


def candle_shapes(bars: DataFrame) -> DataFrame:
    """Return each well-formed, non-flat bar's signed body and wicks as fractions of its range."""
    bar = Candle(*map(F.col, PRICES))
    lengths = (bar.close - bar.open, bar.upper_wick, bar.lower_wick)
    well_formed = (bar.high > bar.low) & (bar.top <= bar.high) & (bar.bottom >= bar.low)
    return bars.where(well_formed).select(
        "ticker",
        "ts",
        *(
            (length / bar.range).alias(name)
            for name, length in zip(SHAPE_FEATURES, lengths)
        ),
    )


def fit_centroids(shapes: DataFrame, k: int = 8, seed: int = 0) -> np.ndarray:
    """Fit ``k`` centroids with no empty clusters; fewer only if there are fewer distinct shapes."""
    sample_hash = F.xxhash64(*SHAPE_FEATURES)
    cells = (
        shapes.groupBy(
            F.round(F.col("body") * GRID_RESOLUTION),
            F.round(F.col("upper_wick") * GRID_RESOLUTION),
        )
        .agg(
            *(F.min_by(name, sample_hash).alias(name) for name in SHAPE_FEATURES),
            F.count("*").alias("bars"),
        )
        .select(*SHAPE_FEATURES, "bars")
        .collect()
    )
    counts = {tuple(shape): bar_count for *shape, bar_count in cells}
    if len(counts) < k:
        distinct = (
            shapes.select(*SHAPE_FEATURES).distinct().orderBy(*SHAPE_FEATURES).take(k)
        )
        counts = {tuple(shape): 1 for shape in distinct} | counts
    points = np.reshape(sorted(counts), (-1, len(SHAPE_FEATURES)))
    if len(points) <= k:
        return points

    weights = np.array([counts[shape] for shape in sorted(counts)], dtype=float)
    rng = np.random.default_rng(seed)
    runs = (_k_means(points, weights, k, rng) for _ in range(NUM_RESTARTS))
    _, centroids = min(runs, key=lambda run: run[0])
    centroids = refine_centroids(shapes, centroids)
    return centroids[np.argsort(centroids[:, 0])]


def refine_centroids(
    shapes: DataFrame, centroids: np.ndarray, steps: int = MAX_ITERATIONS
) -> np.ndarray:
    """Run Lloyd iterations until the centroids converge or a cluster would become empty."""
    sums = [
        F.sum(F.rint(F.col(name) * _FIXED_POINT_SCALE).cast("long"))
        for name in SHAPE_FEATURES
    ]
    candidate = centroids
    for _ in range(steps):
        clusters = assign_clusters(shapes, candidate).groupBy("shape_cluster")
        totals = np.array(sorted(clusters.agg(F.count("*"), *sums).collect()))
        if len(totals) < len(centroids):
            break
        centroids = candidate
        candidate = totals[:, 2:] / totals[:, 1:2] / _FIXED_POINT_SCALE
        if np.abs(candidate - centroids).max() <= TOLERANCE:
            return centroids
    log.warning("the candle shapes have not converged")
    return centroids


def assign_clusters(shapes: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add the index of each shape's nearest centroid as ``shape_cluster``, and its ``distance``."""

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (F.col(name) - coord) * (F.col(name) - coord)
            for name, coord in zip(SHAPE_FEATURES, centroid)
        )

    squared_distances = F.array(*map(squared_distance, centroids.tolist())).cast(
        "array<double>"
    )
    nearest = F.array_position("_squares", F.array_min("_squares")) - 1
    return shapes.withColumn("_squares", squared_distances).select(
        *shapes.columns,
        nearest.cast("int").alias("shape_cluster"),
        F.sqrt(F.array_min("_squares")).alias("distance"),
    )


def describe_clusters(assignments: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Return each cluster's centroid and bar count."""
    coordinates = {
        name: F.get(F.lit(values).cast("array<double>"), F.col("shape_cluster"))
        for name, values in zip(SHAPE_FEATURES, centroids.T.tolist())
    }
    sizes = assignments.groupBy("shape_cluster").agg(F.count("*").alias("bar_count"))
    return sizes.withColumns(coordinates)


def _k_means(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ and return the cost and centroids.

    Stops before any iteration that would leave a cluster empty.
    """

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    centroids, sampling_weights = np.empty((0, points.shape[1])), weights
    for _ in range(k):
        centroids = np.vstack(
            [centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())]
        )
        sampling_weights = weights * squared_distances(centroids).min(axis=1)

    labels = squared_distances(centroids).argmin(axis=1)
    for _ in range(MAX_ITERATIONS):
        member_weights = (labels == np.arange(k)[:, None]) * weights
        new_centroids = (
            member_weights @ points / member_weights.sum(axis=1, keepdims=True)
        )
        labels = squared_distances(new_centroids).argmin(axis=1)
        if np.array_equal(new_centroids, centroids) or len(np.unique(labels)) < k:
            break
        centroids = new_centroids
    return weights @ squared_distances(centroids).min(axis=1), centroids
