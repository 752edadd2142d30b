"""K-means initialization: select the best of several runs on a weighted summary of all rows.

A single run can converge to a poor local optimum, and restarts on the full table require many passes.
Instead, one pass aggregates all rows into a few thousand small k-d tree cells, and each run clusters the
cell means, weighted by row count. As long as no cell is split across clusters, the clustering cost on the
cells equals the cost on the rows minus a constant. Only the cell boundaries depend on sampling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, expr, var_pop

from tablewright.functions.columns import double_sql
from tablewright.functions.routing import Level, with_destination
from tablewright.functions.tickets import to_unit_interval

CELLS_PER_CLUSTER = 400
MAX_CELL_DEPTH = 16
SAMPLES_PER_CELL = 4


def collect_as_matrix(df: DataFrame) -> np.ndarray:
    """Collect a small numeric DataFrame into a matrix with deterministic row order."""
    matrix = np.column_stack(
        [column.to_numpy() for column in df.toArrow().columns]
    ).astype(float)
    return matrix[np.lexsort(matrix.T[::-1])]


def _group_means(
    points: np.ndarray, weights: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    group_weights = np.bincount(group_ids, weights, n_groups)
    sums = np.column_stack(
        [np.bincount(group_ids, weights * values, n_groups) for values in points.T]
    )
    return sums / np.where(group_weights > 0, group_weights, 1)[:, None]


def _sample_points(
    df: DataFrame, features: Sequence[str], n_samples: int
) -> np.ndarray:
    """Sample about ``n_samples`` rows: half uniformly, half by squared distance from the mean.

    The distance-weighted half helps cover outlying clusters.
    """
    moments = count("*"), array(*map(avg, features)), array(*map(var_pop, features))
    n_rows, means, variances = df.agg(*moments).first()
    if not n_rows:
        return np.empty((0, len(features)))
    sq_dist = expr(
        " + ".join(
            f"pow({feature} - {double_sql(mean)}, 2)"
            for feature, mean in zip(features, means)
        )
    )
    probability = (sq_dist / (sum(variances) or 1.0) + 1) * (n_samples / 2 / n_rows)
    return collect_as_matrix(
        df.where(to_unit_interval(col("ticket")) < probability).select(*features)
    )


def _build_kd_tree(samples: np.ndarray, depth: int) -> list[Level]:
    """Build a k-d tree, splitting each cell at the sample mean of its highest-variance axis."""
    levels = []
    cell_ids = np.zeros(len(samples), np.intp)
    weights = np.ones(len(samples))
    for n_cells in (2**level for level in range(depth)):
        means = _group_means(samples, weights, cell_ids, n_cells)
        split_axes = _group_means(
            np.square(samples - means[cell_ids]), weights, cell_ids, n_cells
        ).argmax(axis=1)
        thresholds = means[np.arange(n_cells), split_axes]
        levels.append(list(zip(split_axes.tolist(), thresholds.tolist())))
        cell_ids = 2 * cell_ids + (
            samples[np.arange(len(samples)), split_axes[cell_ids]]
            > thresholds[cell_ids]
        )
    return levels


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centroids with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each step samples a few candidates by weighted squared distance and keeps the one that minimizes the cost.
    """
    centroids = [rng.choice(points, p=weights / weights.sum())]
    sq_dists = np.square(points - centroids[0]).sum(axis=1)
    while len(centroids) < k and sq_dists.any():
        candidates = rng.choice(
            points, 2 + int(math.log(k)), p=weights * sq_dists / (weights @ sq_dists)
        )
        candidate_sq_dists = np.minimum(
            sq_dists, np.square(points - candidates[:, None]).sum(axis=2)
        )
        best_idx = (candidate_sq_dists @ weights).argmin()
        centroids = [*centroids, candidates[best_idx]]
        sq_dists = candidate_sq_dists[best_idx]
    return np.array(centroids)


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm until the cost stops decreasing, and return the final cost and centroids."""
    cost = math.inf
    while True:
        labels = (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(
            axis=1
        )
        means = _group_means(points, weights, labels, len(centroids))
        if (
            new_cost := weights @ np.square(points - means[labels]).sum(axis=1)
        ) >= cost:
            return cost, centroids
        cost = new_cost
        centroids = means[np.bincount(labels, minlength=len(centroids)) > 0]


def init_centroids(
    df: DataFrame, features: Sequence[str], k: int, restarts: int, seed: int
) -> np.ndarray:
    """Return up to ``k`` initial centroids, or an empty array if ``df`` is empty.

    ``df`` must have a ``ticket`` column holding a random sort key for each row.
    """
    depth = min((CELLS_PER_CLUSTER * k).bit_length(), MAX_CELL_DEPTH)
    samples = _sample_points(df, features, SAMPLES_PER_CELL * 2**depth)
    if not len(samples):
        return samples
    assigned_df = with_destination(df, features, _build_kd_tree(samples, depth), "cell")
    summary = collect_as_matrix(
        assigned_df.groupBy("cell").agg(count("*"), *map(avg, features))
    )
    origin = np.median(summary[:, 2:], axis=0)
    weights = summary[:, 1]
    rng = np.random.default_rng(abs(seed))
    cell_means = np.asfortranarray(summary[:, 2:] - origin)
    runs = [
        _run_lloyd(
            cell_means, weights, _init_kmeans_plus_plus(cell_means, weights, k, rng)
        )
        for _ in range(restarts)
    ]
    # Round costs so floating-point error cannot decide the label order when runs find the same clusters.
    return origin + min(runs, key=lambda run: float(f"{run[0]:.8g}"))[1]
