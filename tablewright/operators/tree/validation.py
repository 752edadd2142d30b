"""Decision tree depth selection by k-fold cross-validation.

Splits do not depend on the maximum depth, so a fold's shallower trees are truncations of its deepest
tree. The per-fold trees and the final tree are trained together, in as many passes as a single tree needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.frames import create_small_df
from tablewright.functions.columns import all_finite, col
from tablewright.operators.ranking import with_rank
from tablewright.operators.tree.growth import MAX_BINS, ROOT_NODE_ID, grow_trees
from tablewright.operators.tree.model import DecisionTree


class FoldScore(NamedTuple):
    """Validation result on one held-out fold for a tree of a given depth trained on the other folds."""

    max_depth: int
    fold_no: int
    n_leaves: int
    n_test: int
    n_correct: int


@dataclass(frozen=True)
class DepthSelection:
    """Scores per depth and fold (empty if there are fewer rows than folds), and the deepest tree fitted on all rows."""

    scores: Sequence[FoldScore]
    deepest: DecisionTree

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        *,
        key: str,
        max_depth: int = 12,
        n_folds: int = 5,
        max_bins: int = MAX_BINS,
    ) -> DepthSelection:
        """Cross-validate depths 1 to ``max_depth``. Valid rows are assigned to folds round-robin by unique ``key``."""
        if n_folds < 2 or max_depth < 1:
            raise ValueError("needs at least two folds and a depth of 1 or more")
        valid_df = df.where(all_finite(features) & col(label).isNotNull())
        ranked_df = with_rank(valid_df, [key], "_number")
        fold = F.col("_number") % n_folds
        *fold_trees, final_tree = grow_trees(
            ranked_df, features, label, max_depth, max_bins, fold, n_folds
        )
        scores = []
        for fold_no, fitted in enumerate(
            fold_trees if all(fitted.held_out for fitted in fold_trees) else ()
        ):
            tree, n_test = (
                DecisionTree.from_growth(features, fitted),
                fitted.held_out[ROOT_NODE_ID].total(),
            )
            for depth in range(1, max_depth + 1):
                leaves = tree.truncated(depth).leaves()
                n_correct = sum(
                    fitted.held_out[node_id][tree.classes[leaf.majority]]
                    for node_id, leaf in leaves.items()
                )
                scores.append(FoldScore(depth, fold_no, len(leaves), n_test, n_correct))
        return cls(sorted(scores), DecisionTree.from_growth(features, final_tree))

    def accuracies(self) -> dict[int, float]:
        """Return the accuracy for each depth, pooled over the held-out rows of all folds."""
        by_depth = {
            depth: [s for s in self.scores if s.max_depth == depth]
            for depth, *_ in self.scores
        }
        return {
            depth: sum(s.n_correct for s in scores) / sum(s.n_test for s in scores)
            for depth, scores in by_depth.items()
        }

    @property
    def chosen_depth(self) -> int | None:
        """The depth with the highest accuracy, preferring the smallest on ties."""
        accuracies = self.accuracies()
        return max(accuracies, key=accuracies.get, default=None)

    @property
    def tree(self) -> DecisionTree:
        """The tree fitted on all rows at the chosen depth, or only its root if there are no scores."""
        return self.deepest.truncated(self.chosen_depth or 0)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scores as a DataFrame, with a ``chosen`` flag marking the rows of the chosen depth."""
        chosen = self.chosen_depth
        ddl = "max_depth int, fold_no int, n_leaves int, n_test long, n_correct long"
        return create_small_df(
            spark,
            [(*s, s.max_depth == chosen) for s in self.scores],
            f"{ddl}, chosen boolean",
        )
