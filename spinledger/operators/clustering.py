"""k-means clustering for low-dimensional data."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    expr,
    least,
    lit,
    struct,
    width_bucket,
)

MAX_GRID_CELLS = 10_000
RESTARTS = 30
SEEDING_STEPS = 25

# Convergence tolerance: stop once updating the centres would cut the cost by at most this fraction.
MIN_IMPROVEMENT = 1e-4


def k_means(
    points: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    output_col: str,
    seed: int = 0,
) -> DataFrame:
    """Add a zero-based cluster ID as ``output_col``, using all ``k`` IDs given enough distinct points.

    A single k-means run often converges to a poor local optimum, and each MLlib restart costs many
    scans. Restarts therefore run on a histogram of at most ``MAX_GRID_CELLS`` cells, and only the
    best initialization is refined on the full data, with one aggregation per iteration. ``points``
    should be cheap to scan.
    """
    cells = _build_grid_histogram(points, feature_cols)
    if not len(cells):
        return points.withColumn(output_col, lit(0).cast("long"))
    centres = _fit_best_centres(
        cells[:, 1:], cells[:, 0], k, np.random.default_rng(seed)
    )
    while True:
        assignments = points.withColumn(
            "_nearest", _nearest_centre(feature_cols, centres)
        )
        clusters = (
            assignments.groupBy(col("_nearest.cluster"))
            .agg(
                count("*").alias("size"),
                array(*[avg(feature) for feature in feature_cols]).alias("mean"),
                F.sum("_nearest.distance").alias("cost"),
                F.max(struct("_nearest.distance", *feature_cols)).alias("farthest"),
            )
            .orderBy("cluster")
            .take(k)
        )
        means = np.array([cluster["mean"] for cluster in clusters])
        active_centres = centres[[cluster["cluster"] for cluster in clusters]]
        max_distance, *farthest_point = max(cluster["farthest"] for cluster in clusters)
        if len(clusters) < k and max_distance > 0:
            centres = np.vstack([active_centres, farthest_point])
            continue
        improvement = ((means - active_centres) ** 2).sum(axis=1) @ [
            cluster["size"] for cluster in clusters
        ]
        cost = sum(cluster["cost"] for cluster in clusters)
        if improvement <= MIN_IMPROVEMENT * cost or np.allclose(
            means, active_centres, rtol=1e-9, atol=0
        ):
            active_ids = lit([cluster["cluster"] for cluster in clusters])
            cluster_id = array_position(active_ids, col("_nearest.cluster")) - 1
            return assignments.withColumn(output_col, cluster_id).drop("_nearest")
        centres = means


def _build_grid_histogram(points: DataFrame, feature_cols: Sequence[str]) -> np.ndarray:
    """Bin points on a grid over their bounding box and return each non-empty cell's count and mean."""
    bins_per_axis = int(MAX_GRID_CELLS ** (1 / len(feature_cols)))
    bounds = points.select(
        *[array(F.min(name), F.max(name)) for name in feature_cols]
    ).first()
    bin_exprs = [
        least(
            width_bucket(name, lit(low), lit(high), bins_per_axis), lit(bins_per_axis)
        )
        for name, (low, high) in zip(feature_cols, bounds)
    ]
    summary = array(count("*"), *[avg(name) for name in feature_cols]).alias("summary")
    cells = points.groupBy(*bin_exprs).agg(summary).select("summary").collect()
    return np.array(sorted(np.around(row["summary"], 12).tolist() for row in cells))


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    squared_norms = (points**2).sum(axis=1)[:, None] + (centres**2).sum(axis=1)
    return np.maximum(squared_norms - 2 * points @ centres.T, 0)


def _fit_best_centres(
    cells: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Run weighted k-means++ on the cells several times and return the lowest-cost centres."""
    if len(cells) <= k:
        return cells

    def fit_centres() -> np.ndarray:
        centres, sampling_weights = cells[:0], weights
        while len(centres) < k and sampling_weights.any():
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * _squared_distances(cells, centres).min(axis=1)
        for _ in range(SEEDING_STEPS):
            labels = _squared_distances(cells, centres).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            centres = member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
        return centres

    def compute_cost(centres: np.ndarray) -> float:
        return weights @ _squared_distances(cells, centres).min(axis=1)

    return min((fit_centres() for _ in range(RESTARTS)), key=compute_cost)


def _nearest_centre(feature_cols: Sequence[str], centres: np.ndarray) -> Column:
    """Return the nearest centre's squared ``distance`` and ``cluster`` ID, breaking ties by lowest ID."""

    def squared_distance(centre: list[float]) -> Column:
        return expr(
            " + ".join(f"pow(`{f}` - {x!r}D, 2)" for f, x in zip(feature_cols, centre))
        )

    candidates = [
        struct(
            squared_distance(centre).alias("distance"), lit(cluster_id).alias("cluster")
        )
        for cluster_id, centre in enumerate(centres.tolist())
    ]
    return array_min(array(*candidates))
