"""Lloyd's algorithm with distance bounds to skip rows that cannot change cluster (Hamerly, 2010).

Each row is staged once with its cluster and margin: the distance to the second-nearest centroid minus the
distance to the nearest. When centroids move, the distance to each changes by at most that centroid's drift.
A row therefore keeps its cluster if its margin exceeds the combined drift of its own centroid and any other.
Rows are sorted by margin, so each pass reads only the narrow band near the cluster boundaries and
incrementally updates the stored sums for the reassigned rows.

Each row also stores its second-nearest centroid (``rival``) and its margin to all the remaining centroids
(``outer_margin``), following Drake and Hamerly (2012). Unless the row lies where three clusters meet, the
second-nearest centroid is the only other one whose drift matters.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, get, least, lit, sort_array

from tablewright.functions.columns import (
    col,
    optimization_barrier,
    double_sql,
    literal_array,
)
from tablewright.operators.kmeans.seeding import collect_as_matrix
from tablewright.scratch import stage

# Unroll distance expressions for codegen within these term and row limits. Otherwise a higher-order function is cheaper.
MAX_PLAIN_TERMS, MIN_PLAIN_ROWS = 400, 100_000
FIRST_BAND_FRACTION = 0.02
ROUNDING_TOLERANCE = 1e-9

# A tie for nearest leaves no unique second-nearest centroid, so the outer margin is 0 and the row is never pruned.
_BOUND_EXPRS = (
    "sqrt(_rising[0]) AS upper",
    "int(array_position(_gaps, get(_rising, 1)) - 1) AS rival",
    "sqrt(get(_rising, 1)) - sqrt(_rising[0]) AS margin",
    "IF(get(_rising, 1) = _rising[0], 0D, sqrt(get(_rising, 2)) - sqrt(_rising[0])) AS outer_margin",
)


def non_null_coordinate(name: str) -> Column:
    """Cast a feature to a non-nullable double, avoiding a null check in every distance term."""
    return coalesce(col(name).cast("double"), lit(0.0))


def squared_distance_sql(feature_cols: Sequence[str], point: str | np.ndarray) -> str:
    """Build SQL for the squared distance to ``point``, given as coordinates or the name of an array."""
    coords = (
        (f"{point}[{i}]" for i in range(len(feature_cols)))
        if isinstance(point, str)
        else map(double_sql, point)
    )
    return " + ".join(
        f"pow({feature} - {coord}, 2D)" for feature, coord in zip(feature_cols, coords)
    )


def with_nearest_centroid(
    df: DataFrame,
    feature_cols: Sequence[str],
    centroids: np.ndarray,
    output_col: str,
    expected_rows: float = np.inf,
) -> DataFrame:
    """Add the nearest centroid's index (the lowest on ties) and ``_gaps``, the squared distances to all centroids."""
    if centroids.size <= MAX_PLAIN_TERMS and expected_rows >= MIN_PLAIN_ROWS:
        distances_sql = f"array({', '.join(squared_distance_sql(feature_cols, centroid) for centroid in centroids)})"
    else:
        df = df.withColumn("_gaps", literal_array(centroids.tolist(), "array<double>"))
        distances_sql = f"transform(_gaps, _centre -> {squared_distance_sql(feature_cols, '_centre')})"
    nearest_index = optimization_barrier(
        expr("int(array_position(_gaps, array_min(_gaps)) - 1)")
    )
    return df.withColumn("_gaps", expr(distances_sql)).withColumn(
        output_col, nearest_index
    )


class Assignment(NamedTuple):
    """An assignment of rows to the nearest centroid in ``anchors``. ``flows[a, b]`` counts rows staged in cluster a, now in b."""

    anchors: np.ndarray
    flows: np.ndarray
    sums: np.ndarray
    n_measured: int = 0
    n_moved: int = 0

    @property
    def sizes(self) -> np.ndarray:
        return self.flows.sum(axis=0)

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster; an empty cluster keeps its current centroid."""
        return np.divide(
            self.sums,
            self.sizes[:, None],
            out=self.anchors.copy(),
            where=self.sizes[:, None] > 0,
        )


class BoundedRows:
    """Points staged with their distance bounds for a set of centroids. ``stored`` is the baseline assignment."""

    def __init__(
        self, points: DataFrame, feature_cols: Sequence[str], centroids: np.ndarray
    ) -> None:
        assigned_df = with_nearest_centroid(
            points, feature_cols, centroids, "home"
        ).withColumn("_rising", sort_array("_gaps"))
        self._axes = feature_cols
        self._rows = stage(
            assigned_df.selectExpr(
                *feature_cols, "home", *_BOUND_EXPRS
            ).sortWithinPartitions("margin")
        )
        stats = collect_as_matrix(
            self._rows.groupBy("home").agg(
                count("*"), F.max("upper"), *map(F.sum, feature_cols)
            )
        )
        totals = np.zeros((len(centroids), stats.shape[1]))
        totals[stats[:, 0].astype(int)] = stats
        self._radii = totals[:, 2]
        self._band_rows = FIRST_BAND_FRACTION * totals[:, 1].sum()
        self.stored = Assignment(
            centroids, np.diag(totals[:, 1].astype(np.int64)), totals[:, 3:]
        )

    def assign(
        self, centroids: np.ndarray, previous: Assignment | None = None
    ) -> Assignment:
        """Return the exact assignment of all rows to ``centroids``, counting rows reassigned since ``previous``."""
        previous = previous or self.stored
        candidates = self._band(
            *np.maximum(
                self._drifts_and_limits(centroids),
                self._drifts_and_limits(previous.anchors),
            )
        )
        if previous is self.stored:
            candidates = candidates.withColumn("earlier", F.col("home"))
        else:
            candidates = with_nearest_centroid(
                candidates, self._axes, previous.anchors, "earlier", self._band_rows
            )
        transitions = with_nearest_centroid(
            candidates, self._axes, centroids, "cluster", self._band_rows
        ).groupBy("home", "cluster")
        stats = collect_as_matrix(
            transitions.agg(
                count("*"),
                expr("count_if(earlier <> cluster)"),
                *map(F.sum, self._axes),
            )
        )
        self._band_rows = int(stats[:, 2].sum())

        flows = self.stored.flows.copy()
        sums = self.stored.sums.copy()
        for (source, target, n_rows), moved_sums in zip(
            stats[:, :3].astype(np.int64), stats[:, 4:]
        ):
            if source != target:
                flows[source, [source, target]] += [-n_rows, n_rows]
                sums[[source, target]] += [-moved_sums, moved_sums]
        return Assignment(
            centroids, flows, sums, self._band_rows, int(stats[:, 3].sum())
        )

    def _band(self, drifts: np.ndarray, limits: np.ndarray) -> DataFrame:
        """Return rows that may have changed cluster. The first filter is pushed down to the scan to skip larger margins."""
        drift = literal_array(drifts.tolist(), "double")
        limit = get(literal_array(limits.tolist(), "double"), "home")
        may_move_to_second = F.col("margin") <= least(
            get(drift, "home") + get(drift, "rival"), limit
        )
        boundary_df = self._rows.where(F.col("margin") <= float(limits.max()))
        return boundary_df.where(may_move_to_second | (F.col("outer_margin") <= limit))

    def _drifts_and_limits(self, centroids: np.ndarray) -> np.ndarray:
        """Return each cluster's centroid drift and the largest margin at which its rows could be reassigned.

        A centroid more than twice the cluster's radius away cannot be nearest to any of its rows, regardless of drift.
        """
        drifts = np.linalg.norm(centroids - self.stored.anchors, axis=1)
        radius_bounds = (self._radii + drifts) * (1 + ROUNDING_TOLERANCE)
        is_neighbor = (
            np.array(
                [np.linalg.norm(centroids - centroid, axis=1) for centroid in centroids]
            )
            <= 2 * radius_bounds[:, None]
        )
        np.fill_diagonal(is_neighbor, False)
        return (
            np.array([drifts, drifts + (is_neighbor * drifts).max(axis=1)])
            + ROUNDING_TOLERANCE * radius_bounds
        )
