"""Level-wise decision tree training. Multiple trees, each trained on its own subset of rows, share every pass."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    count,
    explode,
    expr,
    get,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from tablewright.functions.columns import all_finite, col, literal_array
from tablewright.functions.routing import Level, with_destination
from tablewright.operators.tree.splits import find_best_splits
from tablewright.scratch import materialize, persist_with_metrics

ROOT_NODE_ID = 1
MAX_BINS = 1024
SKETCH_ACCURACY_PER_BIN = 10
DISTINCT_COUNT_ERROR = 0.15


class FittedTree(NamedTuple):
    """Split rules (feature, threshold) and training and held-out class counts, each keyed by node ID."""

    rules: dict[int, tuple[str, float]]
    training: dict[int, Counter[str]]
    held_out: dict[int, Counter[str]]


def _with_bins(df: DataFrame, feature_cols: Sequence[str], max_bins: int) -> DataFrame:
    """Add a quantile bin index ``<feature>_bin`` per feature, using a binary search with one projection per step."""
    probabilities = literal_array(
        np.linspace(0, 1, max_bins + 1)[1:-1].tolist(), "double"
    )
    sketches = (
        percentile_approx(feature, probabilities, SKETCH_ACCURACY_PER_BIN * max_bins)
        for feature in feature_cols
    )
    bin_edges = [
        literal_array(sorted(set(quantiles)), "double")
        for quantiles in df.agg(*sketches).first()
    ]
    bin_cols = [f"{feature}_bin" for feature in feature_cols]
    df = df.withColumns(dict.fromkeys(bin_cols, lit(0)))
    for stride in (2**bit for bit in reversed(range((max_bins - 1).bit_length()))):
        is_above = (
            get(edges, F.col(name) + (stride - 1)) < F.col(feature)
            for feature, name, edges in zip(feature_cols, bin_cols, bin_edges)
        )
        bin_updates = {
            name: F.col(name) + when(condition, stride).otherwise(0)
            for name, condition in zip(bin_cols, is_above)
        }
        df = df.withColumns(bin_updates)
    return materialize(df)


class _TrainingRows:
    """Valid rows, materialized once. High-cardinality features are binned for the first pass over large nodes."""

    def __init__(
        self,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        fold: Column,
        max_bins: int,
    ) -> None:
        self._axes = [f"x{feature_idx}" for feature_idx in range(len(features))]
        self._max_bins = max_bins
        valid_df = df.where(all_finite(features) & col(label).isNotNull()).select(
            *(
                col(name).cast("double").alias(alias)
                for name, alias in zip(features, self._axes)
            ),
            col(label).cast("string").alias("label"),
            fold.alias("fold"),
        )
        cardinality_exprs = (
            approx_count_distinct(name, DISTINCT_COUNT_ERROR) for name in self._axes
        )
        valid_df, self.n_rows, *n_distinct = persist_with_metrics(
            materialize, valid_df, count("*"), *cardinality_exprs
        )
        self._binned = [
            name
            for name, n_values in zip(self._axes, n_distinct)
            if n_values > max_bins
        ]
        self._values = (
            _with_bins(valid_df, self._binned, max_bins) if self._binned else valid_df
        )

    def routed(self, n_trees: int, levels: Sequence[Level]) -> DataFrame:
        """Replicate each row per ``tree``, adding the ``node`` it reaches and an ``is_held_out`` flag for that tree."""
        exploded_df = self._values.withColumn(
            "tree", explode(lit(list(range(n_trees))))
        )
        exploded_df = exploded_df.withColumn("is_held_out", expr("fold <=> tree"))
        return with_destination(exploded_df, self._axes, levels, "node", F.col("tree"))

    def by_feature(self, routed_df: DataFrame, node_sizes: Sequence[int]) -> DataFrame:
        """Unpivot the training rows for ``find_best_splits``, keeping nodes with a ``node_sizes`` entry of at least 2."""
        is_large = F.col("node_rows") > self._max_bins
        cell_exprs = {
            name: when(is_large, F.col(f"{name}_bin")).otherwise(F.col(name))
            for name in self._binned
        }
        feature_structs = (
            struct(
                lit(feature_idx).alias("place"),
                F.col(name).alias("x"),
                cell_exprs.get(name, F.col(name)).alias("cell"),
            )
            for feature_idx, name in enumerate(self._axes)
        )
        sized_df = routed_df.withColumn(
            "node_rows", get(literal_array(node_sizes, "long"), "node")
        )
        return sized_df.where("NOT is_held_out AND node_rows > 1").select(
            "node", "label", inline(array(*feature_structs))
        )


def grow_trees(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    max_depth: int,
    max_bins: int = MAX_BINS,
    fold: Column | None = None,
    n_folds: int = 0,
) -> list[FittedTree]:
    """Train one tree per 0-based ``fold`` with that fold held out, followed by one tree on all rows.

    Rows with a missing label or feature value are excluded. ``max_bins`` limits the number of histogram
    cells per pass and does not affect the result.
    """
    if max_depth < 0 or max_bins < 2 or not features:
        raise ValueError("needs a feature, a depth of 0 or more and at least two bins")
    n_trees = n_folds + 1
    training_rows = _TrainingRows(df, features, label, lit(fold).cast("int"), max_bins)
    trees = [
        FittedTree({}, defaultdict(Counter), defaultdict(Counter))
        for _ in range(n_trees)
    ]
    # Each frontier entry is (tree, node ID, row count), with a row count of 0 for known leaves.
    frontier, levels = [
        (tree, ROOT_NODE_ID, training_rows.n_rows) for tree in trees
    ], []
    while len(levels) < max_depth:
        values_df = training_rows.by_feature(
            training_rows.routed(n_trees, levels), [size for *_, size in frontier]
        )
        if not (splits := find_best_splits(values_df, max_bins)):
            break
        levels.append(
            [
                splits[node_idx][:2] if node_idx in splits else None
                for node_idx in range(len(frontier))
            ]
        )
        next_frontier = []
        for node_idx, (tree, node_id, _) in enumerate(frontier):
            if split := splits.get(node_idx):
                tree.rules[node_id] = features[split.place], split.threshold
                next_frontier += [
                    (tree, 2 * node_id, split.n_lower),
                    (tree, 2 * node_id + 1, split.n_upper),
                ]
            else:
                next_frontier.append((tree, node_id, 0))
        frontier = next_frontier

    leaf_counts_df = (
        training_rows.routed(n_trees, levels)
        .groupBy("node", "is_held_out", "label")
        .count()
    )
    for node_idx, is_held_out, class_name, n_rows in leaf_counts_df.collect():
        tree, node_id, _ = frontier[node_idx]
        for height in range(node_id.bit_length()):
            (tree.held_out if is_held_out else tree.training)[node_id >> height][
                class_name
            ] += n_rows
    return trees
