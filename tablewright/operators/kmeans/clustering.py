"""k-means model fitting and cluster assignment."""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, avg, expr, get, lit, sqrt, when, xxhash64

from tablewright.frames import create_small_df
from tablewright.functions.columns import (
    all_finite,
    col,
    optimization_barrier,
    literal_array,
    quote,
)
from tablewright.functions.tickets import ticket
from tablewright.operators.kmeans.bounds import (
    Assignment,
    BoundedRows,
    non_null_coordinate,
    squared_distance_sql,
    with_nearest_centroid,
)
from tablewright.operators.kmeans.seeding import init_centroids

# Move centroids past their cluster means to speed up convergence. Any factor below 2 still lowers the cost.
OVERRELAXATION_FACTOR = 1.8
# Recompute and restage all bounds once a pass has to evaluate more than this fraction of the rows.
STALE_FRACTION = 0.25
# A distance must exceed its threshold by this margin, so rounding error cannot create an outlier.
OUTLIER_MARGIN = 1e-9


def _add_farthest_centroids(
    points: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray, k: int
) -> np.ndarray:
    """Add centroids by farthest-first traversal until there are ``k`` or no distinct points remain."""
    while len(centroids) < k:
        candidates = with_nearest_centroid(
            points, feature_cols, centroids, "cluster"
        ).where("array_min(_gaps) > 0")
        farthest = (
            candidates.orderBy(array_min("_gaps").desc(), *feature_cols)
            .select(*feature_cols)
            .first()
        )
        if farthest is None:
            break
        centroids = np.vstack([centroids, farthest])
    return centroids


def _reseed_empty_clusters(
    points: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray, k: int
) -> BoundedRows:
    """Compute assignments and distance bounds for ``centroids``, reseeding until no cluster is empty."""
    while True:
        bounded_rows = BoundedRows(
            points,
            feature_cols,
            _add_farthest_centroids(points, feature_cols, centroids, k),
        )
        if bounded_rows.stored.sizes.all():
            return bounded_rows
        centroids = bounded_rows.stored.anchors[bounded_rows.stored.sizes > 0]


def _iterate_to_convergence(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_centroids: np.ndarray,
    k: int,
    tolerance: float,
    max_passes: int,
) -> tuple[Assignment, float]:
    """Return an assignment with no empty clusters, and the exact fraction of rows closer to another cluster's mean.

    The fraction is estimated from net reassignments between passes, and only computed exactly
    once the estimate is within ``tolerance`` or ``max_passes`` is reached.
    """
    bounded_rows = _reseed_empty_clusters(points, feature_cols, initial_centroids, k)
    current = bounded_rows.stored
    n_rows = bounded_rows.stored.sizes.sum()
    moved_fraction = 0.0
    for _ in range(max_passes - 1):
        if moved_fraction <= tolerance:
            updated = bounded_rows.assign(current.means, current)
            if (moved_fraction := updated.n_moved / n_rows) <= tolerance:
                return current, moved_fraction
        else:
            updated = bounded_rows.assign(
                current.anchors
                + OVERRELAXATION_FACTOR * (current.means - current.anchors)
            )
            moved_fraction = np.abs(updated.flows - current.flows).sum() / (
                2 * OVERRELAXATION_FACTOR * n_rows
            )
        current = updated
        if current.n_measured > STALE_FRACTION * n_rows or not current.sizes.all():
            bounded_rows = _reseed_empty_clusters(
                points, feature_cols, current.means[current.sizes > 0], k
            )
            current = bounded_rows.stored
    return current, bounded_rows.assign(current.means, current).n_moved / n_rows


@dataclass(frozen=True, eq=False)
class Clustering:
    """A fitted k-means model. Each row is assigned to the nearest centroid in ``anchors``.

    ``centres`` and ``sizes`` are the exact means and row counts of the resulting clusters.
    ``moving_share`` is the fraction of rows closer to another cluster's mean than to their own.
    """

    features: Sequence[str]
    anchors: np.ndarray
    centres: np.ndarray
    sizes: np.ndarray
    moving_share: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        k: int = 10,
        *,
        key: str,
        seed: int = 0,
        restarts: int = 10,
        tolerance: float = 0.001,
        max_passes: int = 300,
    ) -> Clustering:
        """Fit ``k`` clusters to the complete rows, or fewer if there are fewer than ``k`` distinct points.

        Each restart runs to completion on a summary of all rows. The lowest-cost result is then refined
        on the full data until the fraction of rows that would change cluster is at most ``tolerance``.
        A warning is issued if ``max_passes`` is reached first. Randomness depends only on the unique
        ``key`` and ``seed``, not on partitioning or row order.
        """
        if min(k, restarts, max_passes) < 1:
            raise ValueError("k, restarts and max_passes must be at least 1")
        feature_cols = [f"x{i}" for i in range(len(features))]
        coords = [
            non_null_coordinate(name).alias(alias)
            for name, alias in zip(features, feature_cols)
        ]
        points = df.where(all_finite(features)).select(
            xxhash64(col(key)).alias("key"), *coords
        )
        points = points.withColumn("ticket", ticket(points, "key", f"clusters-{seed}"))
        initial_centroids = (
            init_centroids(points, feature_cols, k, restarts, seed)
            if features
            else np.empty((0, 0))
        )
        if not len(initial_centroids):
            return cls(
                features,
                initial_centroids,
                initial_centroids,
                np.empty(0, dtype=np.int64),
            )
        assignment, moved_fraction = _iterate_to_convergence(
            points, feature_cols, initial_centroids, k, tolerance, max_passes
        )
        if moved_fraction > tolerance:
            message = f"k-means stopped after {max_passes} passes with {moved_fraction:.2%} of the rows moving"
            warnings.warn(message, RuntimeWarning, stacklevel=2)
        return cls(
            features,
            assignment.anchors,
            assignment.means,
            assignment.sizes,
            float(moved_fraction),
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Return the complete rows with ``cluster_no``, ``cluster_rows`` (the fitted size) and ``centre_distance``."""
        labelled_df = self._labelled(
            df.where(all_finite(self.features) & lit(len(self.anchors) > 0))
        )
        cluster_size = get(literal_array(self.sizes.tolist(), "long"), "cluster_no")
        return labelled_df.withColumn("cluster_rows", cluster_size)

    def mark_outliers(self, df: DataFrame, factor: float = 3.0) -> DataFrame:
        """Add ``cluster_no``, ``centre_distance`` and ``is_outlier``; all three are null for incomplete rows.

        A row is an outlier if its distance to the cluster mean exceeds ``factor`` times the root mean
        square distance of that cluster's rows in ``df``, including outliers.
        """
        labelled_df = self._labelled(df)
        distance = F.col("centre_distance")
        rms_by_cluster = dict(
            labelled_df.groupBy("cluster_no")
            .agg(sqrt(avg(distance * distance)))
            .collect()
        )
        rms_distance = get(
            literal_array(map(rms_by_cluster.get, range(len(self.anchors))), "double"),
            "cluster_no",
        )
        return labelled_df.withColumn(
            "is_outlier", distance - factor * rms_distance > OUTLIER_MARGIN
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return one row per cluster with ``cluster_no``, ``cluster_rows`` and its mean in each feature column."""
        return create_small_df(
            spark,
            [
                (cluster_no, size, *centroid)
                for cluster_no, (size, centroid) in enumerate(
                    zip(self.sizes, self.centres)
                )
            ],
            ", ".join(
                [
                    "cluster_no int",
                    "cluster_rows long",
                    *(f"{quote(name)} double" for name in self.features),
                ]
            ),
        )

    def _labelled(self, df: DataFrame) -> DataFrame:
        if not len(self.anchors):
            null_col = lit(None)
            return df.withColumns(
                {
                    "cluster_no": null_col.cast("int"),
                    "centre_distance": null_col.cast("double"),
                }
            )
        coords = {
            f"_axis{i}": non_null_coordinate(name)
            for i, name in enumerate(self.features)
        }
        return (
            with_nearest_centroid(
                df.withColumns(coords), list(coords), self.anchors, "cluster_no"
            )
            .withColumn(
                "cluster_no", when(all_finite(self.features), F.col("cluster_no"))
            )
            .withColumn(
                "_centre",
                get(
                    literal_array(self.centres.tolist(), "array<double>"), "cluster_no"
                ),
            )
            .withColumn(
                "centre_distance",
                optimization_barrier(
                    sqrt(expr(squared_distance_sql(list(coords), "_centre")))
                ),
            )
            .drop("_gaps", "_centre", *coords)
        )
