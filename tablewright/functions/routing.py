"""Route rows through array-encoded binary trees, so the query plan grows with tree depth rather than node count."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, get, lit, when

from tablewright.functions.columns import col, optimization_barrier, literal_array

# The nodes at one depth: (column index, threshold) for a split, or None for a leaf. Values <= threshold go to
# the left child. The next level lists both children of each split in order and repeats each leaf.
Level = Sequence[tuple[int, float] | None]


def with_destination(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Level],
    output_col: str,
    root: Column | int = 0,
) -> DataFrame:
    """Add the index of the node each row reaches after the last level, starting at ``root`` in the first."""
    features = optimization_barrier(
        array(*(col(column).cast("double") for column in columns))
    )
    routed_df = df.withColumn("_point", features).withColumn("_node", lit(root))
    node = F.col("_node")
    for level in levels:
        feature_indices, thresholds = zip(*(split or (None, None) for split in level))
        child_offsets = accumulate(
            (2 if split else 1 for split in level[:-1]), initial=0
        )
        is_right = get(
            "_point", get(literal_array(feature_indices, "int"), node)
        ) > get(literal_array(thresholds, "double"), node)
        first_child = get(literal_array(child_offsets, "int"), node)
        routed_df = routed_df.withColumn(
            "_node", first_child + when(is_right, 1).otherwise(0)
        )
    # Block predicate pushdown, which would multiply the size of the filter expression at every level.
    return routed_df.withColumn(output_col, optimization_barrier(node)).drop(
        "_point", "_node"
    )
