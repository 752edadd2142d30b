"""Decision tree classifiers that split on information gain and evaluate every threshold.

MLlib's decision tree evaluates only a few thresholds per feature, does not expose class counts in Python,
and prunes splits whose children predict the same class. In this package, ``splits`` finds the exact best
split for all nodes at a given depth at once, ``growth`` uses it to train one or more trees level by level,
and ``model`` defines the fitted tree.
"""

from tablewright.operators.tree.model import DecisionTree, accuracy
from tablewright.operators.tree.validation import DepthSelection

__all__ = ["DecisionTree", "DepthSelection", "accuracy"]
