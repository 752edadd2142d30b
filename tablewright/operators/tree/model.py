"""Decision tree model: prediction, feature importances, profiling and serialization."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, get, lit

from tablewright.frames import create_small_df
from tablewright.functions.columns import all_finite, col, literal_array
from tablewright.functions.routing import with_destination
from tablewright.operators.tree.growth import (
    MAX_BINS,
    ROOT_NODE_ID,
    FittedTree,
    grow_trees,
)

# Information gain below this fraction of a node's entropy is treated as floating-point noise.
NOISE_TOLERANCE = 1e-12
_PROFILE_SCHEMA = """node_id int, feature string, threshold double, n_rows long, class_counts array<long>, entropy double,
    majority string, path string"""


def _weighted_entropy(counts: np.ndarray) -> np.ndarray:
    """Return row count times entropy, in bits, for the class counts along the last axis."""
    counts = np.asarray(counts, dtype=float)
    probabilities = counts / counts.sum(axis=-1, keepdims=True)
    return (counts * np.log2(1 / np.where(counts > 0, probabilities, 1))).sum(axis=-1)


@dataclass(frozen=True)
class Node:
    """A tree node. Node k routes rows with ``feature`` <= ``threshold`` to node 2k and the rest to node 2k + 1."""

    class_counts: tuple[int, ...]
    feature: str | None = None
    threshold: float | None = None

    @property
    def n_rows(self) -> int:
        return sum(self.class_counts)

    @property
    def bits(self) -> float:
        return float(_weighted_entropy(self.class_counts))

    @property
    def majority(self) -> int:
        return self.class_counts.index(max(self.class_counts))


@dataclass(frozen=True)
class DecisionTree:
    """A fitted tree. ``classes`` holds the labels as strings in code-point order. Empty training data yields no nodes."""

    features: Sequence[str]
    classes: Sequence[str]
    nodes: Mapping[int, Node]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        *,
        max_depth: int = 3,
        max_bins: int = MAX_BINS,
    ) -> DecisionTree:
        """Fit a tree on the rows with no missing label or features, scanning ``df`` once.

        Candidate thresholds are the midpoints between adjacent values in a node. The split with the highest
        information gain is chosen, even if that gain is zero; ties are broken by feature order, then by lowest
        threshold. A node that is pure or has no candidate thresholds becomes a leaf. ``max_bins`` limits the
        work per pass and does not affect the result.
        """
        return cls.from_growth(
            features, *grow_trees(df, features, label, max_depth, max_bins)
        )

    @classmethod
    def from_growth(cls, features: Sequence[str], fitted: FittedTree) -> DecisionTree:
        """Build a model from the split rules and training class counts of a ``FittedTree``."""
        classes = tuple(sorted(fitted.training.get(ROOT_NODE_ID, ())))
        nodes = {
            node_id: Node(
                tuple(counts[name] for name in classes), *fitted.rules.get(node_id, ())
            )
            for node_id, counts in sorted(fitted.training.items())
        }
        return cls(features, classes, nodes)

    def leaves(self) -> dict[int, Node]:
        """Return the leaf nodes, keyed by node ID."""
        return {
            node_id: node
            for node_id, node in self.nodes.items()
            if node.feature is None
        }

    def truncated(self, max_depth: int) -> DecisionTree:
        """Return the tree pruned to ``max_depth``, which is equivalent to fitting with that smaller depth."""
        nodes = {
            node_id: node if node_id < 2 ** max_depth else Node(node.class_counts)
            for node_id, node in self.nodes.items()
            if node_id < 2 ** (max_depth + 1)
        }
        return replace(self, nodes=nodes)

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the leaf's majority class as ``predicted`` and its proportion as ``confidence``; drop rows missing a feature."""
        splits = {
            k: (self.features.index(n.feature), n.threshold)
            for k, n in self.nodes.items()
            if n.feature
        }
        levels, frontier = [], [ROOT_NODE_ID] if self.nodes else []
        while any(node_id in splits for node_id in frontier):
            levels.append([splits.get(node_id) for node_id in frontier])
            frontier = [
                child
                for k in frontier
                for child in ((2 * k, 2 * k + 1) if k in splits else (k,))
            ]
        leaves = [self.nodes[node_id] for node_id in frontier]
        predictions = {
            "predicted": literal_array(
                [self.classes[leaf.majority] for leaf in leaves], "string"
            ),
            "confidence": literal_array(
                [max(leaf.class_counts) / leaf.n_rows for leaf in leaves], "double"
            ),
        }
        valid_df = df.where(all_finite(self.features) & lit(bool(self.nodes)))
        routed_df = with_destination(valid_df, self.features, levels, "_leaf")
        return routed_df.withColumns(
            {name: get(by_leaf, "_leaf") for name, by_leaf in predictions.items()}
        ).drop("_leaf")

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total information gain, or all zeros if there is no gain."""
        gains = dict.fromkeys(self.features, 0.0)
        for node_id, node in self.nodes.items():
            if node.feature:
                gain = (
                    node.bits
                    - self.nodes[2 * node_id].bits
                    - self.nodes[2 * node_id + 1].bits
                )
                gains[node.feature] += (
                    gain if gain > NOISE_TOLERANCE * node.bits else 0.0
                )
        total = sum(gains.values()) or 1.0
        return {feature: gain / total for feature, gain in gains.items()}

    def profile(self, spark: SparkSession) -> DataFrame:
        """Return one summary row per node. ``node_id`` is null beyond depth 30, where it would overflow an int."""
        return self.to_frame(spark).drop("path", "features", "classes")

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the tree as its profile plus feature names, class names and each node's ``path`` (0 = left, 1 = right)."""
        rows = [
            (
                node_id if node_id < 2**31 else None,
                node.feature,
                node.threshold,
                node.n_rows,
                node.class_counts,
            )
            + (node.bits / node.n_rows, self.classes[node.majority], f"{node_id:b}"[1:])
            for node_id, node in sorted(self.nodes.items())
        ]
        metadata = {
            "features": literal_array(self.features, "string"),
            "classes": literal_array(self.classes, "string"),
        }
        return create_small_df(spark, rows, _PROFILE_SCHEMA).withColumns(metadata)

    @classmethod
    def from_frame(cls, model_df: DataFrame) -> DecisionTree:
        """Deserialize a tree from the output of ``to_frame``."""
        rows = model_df.collect()
        nodes = {
            int(f"1{row.path}", 2): Node(
                tuple(row.class_counts), row.feature, row.threshold
            )
            for row in rows
        }
        return (
            cls(tuple(rows[0].features), tuple(rows[0].classes), nodes)
            if rows
            else cls((), (), {})
        )


def accuracy(
    predictions_df: DataFrame, label: str, prediction_col: str = "predicted"
) -> float | None:
    """Return the fraction of labelled rows predicted correctly, or None if there are no labelled rows."""
    return predictions_df.agg(
        avg((col(label).cast("string") == col(prediction_col)).cast("double"))
    ).first()[0]
