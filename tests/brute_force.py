"""Brute-force reference implementations, written from the algorithms' definitions, for verifying Spark results."""

from __future__ import annotations

import csv
import math
import re
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np

from tablewright.schema import TableSchema

NULL_MARKERS = ("", "NA", "N/A", "NULL", "NaN")


def split_line(line: bytes, schema: TableSchema) -> list[str | None] | None:
    """Split a CSV line into fields. Return None if it is empty, a header, malformed or has the wrong field count."""
    try:
        text = line.decode("cp949")
        (fields,) = csv.reader([text], strict=True)
    except (UnicodeDecodeError, csv.Error):
        return None
    if text == ",".join(schema.titles) or len(fields) != len(schema.fields):
        return None
    return [None if field in NULL_MARKERS else field for field in fields]


def parse_line(line: bytes, schema: TableSchema) -> tuple | None:
    """Parse a CSV line into typed values, or return None if it is invalid."""
    raw_values = split_line(line, schema)
    integer_pattern = r"-?[0-9]{1,18}"
    parsers = {
        "string": (r"(?s).*", str),
        "bigint": (integer_pattern, int),
        "double": (integer_pattern + r"(\.[0-9]+)?", float),
    }
    values = []
    for text, field in zip(raw_values or (), schema.fields):
        pattern, convert = parsers[field.type]
        if text is not None and not re.fullmatch(pattern, text):
            return None
        values.append(None if text is None else convert(text))
    return tuple(values) or None


def chi_square_p_value(statistic: float, dof: int) -> float:
    """Compute the p-value as 1 minus the power series of the regularized lower incomplete gamma function."""
    if statistic == 0:
        return 1.0
    a, x = dof / 2, statistic / 2
    return 1 - math.fsum(
        math.exp((a + k) * math.log(x) - x - math.lgamma(a + k + 1))
        for k in range(int(2 * x) + 200)
    )


def chi_square(table: Sequence[Counter]) -> tuple[float, int]:
    """Compute the statistic and degrees of freedom over all cells of a contingency table (one Counter per row)."""
    column_totals = sum(table, Counter())
    cells = [
        (row[name], row.total() * total / column_totals.total())
        for row in table
        for name, total in column_totals.items()
    ]
    return sum((observed - expected) ** 2 / expected for observed, expected in cells), (
        len(table) - 1
    ) * (len(column_totals) - 1)


def chimerge(
    rows: Sequence[tuple],
    bin_size: int,
    significance: float,
    max_iterations: float = math.inf,
) -> list[tuple]:
    """Return the ChiMerge cut points for ``(value, key, class)`` rows."""
    rows = sorted(rows)
    intervals = [
        (start, start + bin_size)
        for start in range(0, len(rows) - bin_size + 1, bin_size)
    ]
    while max_iterations > 0:
        next_intervals = []
        for pair in (intervals[i : i + 2] for i in range(0, len(intervals), 2)):
            statistic, dof = chi_square(
                [Counter(row[2] for row in rows[start:stop]) for start, stop in pair]
            )
            should_merge = dof > 0 and chi_square_p_value(statistic, dof) > significance
            next_intervals += [(pair[0][0], pair[1][1])] if should_merge else pair
        if next_intervals == intervals:
            break
        intervals, max_iterations = next_intervals, max_iterations - 1
    return [(stop - 1, rows[stop - 1][0]) for _, stop in intervals]


def entropy(values: Sequence[float]) -> float:
    """Return the entropy, in nats, of the values normalized to sum to 1."""
    values = np.asarray(values, dtype=float)
    probabilities = values[values > 0] / values.sum()
    return float(-(probabilities * np.log(probabilities)).sum())


def entropy_cuts(
    values: Sequence[float], threshold: float, max_depth: float = math.inf
) -> list[tuple]:
    """Find cut points by recomputing the entropy of both sides for every candidate split."""
    sorted_values = np.sort(values)
    cuts = []
    segments = [(0, len(sorted_values) - 1, 1)]
    for low, high, depth in segments:
        if high - low < 2 or depth > max_depth:
            continue
        splits = {
            i: (sorted_values[low : i + 1], sorted_values[i + 1 : high + 1])
            for i in range(low + 1, high)
        }
        costs = {
            i: sum(entropy(side) * len(side) for side in sides) / (high - low + 1)
            for i, sides in splits.items()
        }
        min_cost = min(costs.values())
        cut = min(i for i, cost in costs.items() if cost <= min_cost + 1e-9)
        cuts.append((cut, sorted_values[cut].item()))
        if costs[cut] >= threshold:
            segments += [(low, cut, depth + 1), (cut, high, depth + 1)]
    return cuts


def natural_partition_edges(low: int, high: int, depth: int = 2) -> list[int]:
    """Compute bin edges with the 3-4-5 rule by enumerating every integer in the range."""
    if depth == 0:
        return sorted({low, high})
    n_leading_digits = len({str(number)[0] for number in range(low, high + 1)})
    n_parts = (
        7
        if n_leading_digits == 7
        else (
            3
            if n_leading_digits % 3 == 0
            else 4 if n_leading_digits in (2, 4, 8) else 5
        )
    )
    step = round(Fraction(high - low, n_parts))
    inner_edges = [
        min(low + step * n, high)
        for n in ((2, 5) if n_parts == 7 else range(1, n_parts))
    ]
    return sorted(
        {
            edge
            for interval in pairwise([low, *inner_edges, high])
            for edge in natural_partition_edges(*interval, depth - 1)
        }
    )


def haar_transform(signal: Sequence[float], levels: int) -> list[tuple]:
    """Compute the Haar transform level by level, returning ``(kind, level, index, coefficient)`` rows."""
    rows, values = [], np.asarray(signal, dtype=float)
    for level in range(1, levels + 1):
        if len(values) % 2:
            values = np.append(values, values[0])
        details, values = (values[::2] - values[1::2]) / 2**0.5, (
            values[::2] + values[1::2]
        ) / 2**0.5
        rows += [
            ("detail", level, index, value)
            for index, value in enumerate(details.tolist())
        ]
    return rows + [
        ("approximation", levels, index, value)
        for index, value in enumerate(values.tolist())
    ]


def principal_components(
    values: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run PCA via SVD. Return all explained variance ratios, and the weights and scores of the components covering 95%."""
    has_variance = (
        np.ptp(values, axis=0) > 0 if len(values) else np.zeros(1, dtype=bool)
    )
    if not has_variance.any():
        return np.empty(0), np.empty((0, values.shape[1])), np.empty((len(values), 0))
    standardized = (values - values.mean(axis=0)) / np.where(
        has_variance, values.std(axis=0), np.inf
    )
    _, singular_values, weights = np.linalg.svd(standardized, full_matrices=False)
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    weights = weights[: np.argmax(variance_ratios.cumsum() >= 0.95) + 1]
    weights *= np.sign([row[np.abs(row).argmax()] for row in weights])[:, None]
    return variance_ratios, weights, standardized @ weights.T


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances as a matrix of shape ``(n_points, n_centroids)``."""
    return np.stack(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids], axis=1
    )


def best_kmeans_cost(points: np.ndarray, k: int, n_runs: int = 10) -> float:
    """Return the lowest sum of squared distances across several converged k-means++ runs."""
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_runs):
        centroids = points[rng.integers(len(points))][None]
        while (
            len(centroids) < k
            and (
                min_sq_distances := squared_distances(points, centroids).min(axis=1)
            ).any()
        ):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        assignments = None
        while True:
            previous_assignments, assignments = assignments, (
                (centroids**2).sum(axis=1) - 2 * points @ centroids.T
            ).argmin(axis=1)
            if np.array_equal(previous_assignments, assignments):
                break
            centroids = np.array(
                [
                    points[assignments == cluster_id].mean(axis=0)
                    for cluster_id in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


class ExhaustiveTree:
    """An entropy-based decision tree that evaluates every candidate threshold."""

    def __init__(self, points: np.ndarray, labels: np.ndarray, depth: int = 3):
        self.majority = Counter(labels).most_common(1)[0][0]
        self.gains = np.zeros(points.shape[1])
        self.split = None
        class_ids = np.unique(labels, return_inverse=True)[1]
        candidates = [
            (
                sum(self._nats(class_ids[mask]) for mask in (column <= a, column > a)),
                feature,
                (a + b) / 2,
            )
            for feature, column in enumerate(
                points.T if depth and class_ids.any() else ()
            )
            for a, b in pairwise(np.unique(column))
        ]
        if candidates:
            split_entropy, feature, threshold = min(candidates)
            is_left = points[:, feature] <= threshold
            children = [
                ExhaustiveTree(points[mask], labels[mask], depth - 1)
                for mask in (is_left, ~is_left)
            ]
            self.split = (feature, threshold, children)
            self.gains = children[0].gains + children[1].gains
            self.gains[feature] += self._nats(class_ids) - split_entropy

    @staticmethod
    def _nats(class_ids: np.ndarray) -> float:
        return entropy(np.bincount(class_ids)) * len(class_ids)

    def predict(self, point: np.ndarray) -> str:
        if self.split is None:
            return self.majority
        feature, threshold, children = self.split
        return children[int(point[feature] > threshold)].predict(point)


def build_tree_nodes(
    points: np.ndarray, labels: np.ndarray, max_depth: int
) -> dict[int, tuple]:
    """Fit a decision tree and return ``(class_counts, feature, threshold)`` by node ID. Ties go to the first split."""
    one_hot_labels = labels[:, None] == np.array(sorted(set(labels)))
    nodes = {}

    def weighted_entropy(counts: np.ndarray) -> np.ndarray:
        probabilities = counts / counts.sum(axis=-1, keepdims=True)
        return -(counts * np.log2(np.where(counts > 0, probabilities, 1))).sum(axis=-1)

    pending = [(1, np.arange(len(points)))]
    for node_id, indices in pending:
        counts, candidates = one_hot_labels[indices].sum(axis=0), []
        for feature in range(
            points.shape[1]
            if node_id < 2 ** max_depth and counts.max() < len(indices)
            else 0
        ):
            order = indices[np.argsort(points[indices, feature])]
            values = points[order, feature]
            boundaries = np.flatnonzero(values[:-1] < values[1:])
            left_counts = one_hot_labels[order].cumsum(axis=0)[boundaries]
            gains = (
                weighted_entropy(counts)
                - weighted_entropy(left_counts)
                - weighted_entropy(counts - left_counts)
            ) / len(indices)
            candidates += zip(
                [feature] * len(boundaries),
                ((values[boundaries] + values[boundaries + 1]) / 2).tolist(),
                gains.tolist(),
            )
        best_gain = max((gain for *_, gain in candidates), default=0)
        feature, threshold, _ = next(
            (split for split in candidates if split[2] >= best_gain - 1e-9), (None,) * 3
        )
        nodes[node_id] = (tuple(counts.tolist()), feature, threshold)
        if candidates:
            is_left = points[indices, feature] <= threshold
            pending += [
                (2 * node_id, indices[is_left]),
                (2 * node_id + 1, indices[~is_left]),
            ]
    return nodes


def cross_validate_tree(
    points: np.ndarray, labels: np.ndarray, max_depth: int, n_folds: int
) -> list[tuple]:
    """Return ``(depth, fold, n_leaves, n_tested, n_correct)`` rows by traversing the tree for each held-out row."""
    scores = []
    for fold in range(n_folds if len(points) >= n_folds else 0):
        is_test = np.arange(len(points)) % n_folds == fold
        nodes, class_names = build_tree_nodes(
            points[~is_test], labels[~is_test], max_depth
        ), sorted(set(labels[~is_test]))
        node_ids = [1] * is_test.sum()
        for depth in range(1, max_depth + 1):
            node_ids = [
                (
                    k
                    if nodes[k][1] is None
                    else 2 * k + int(point[nodes[k][1]] > nodes[k][2])
                )
                for k, point in zip(node_ids, points[is_test])
            ]
            n_leaves = 1 + sum(
                feature is not None
                for k, (_, feature, _) in nodes.items()
                if k < 2**depth
            )
            n_correct = sum(
                class_names[np.argmax(nodes[k][0])] == label
                for k, label in zip(node_ids, labels[is_test])
            )
            scores.append((depth, fold, n_leaves, len(node_ids), n_correct))
    return scores
