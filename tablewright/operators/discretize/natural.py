"""The 3-4-5 rule: split a range into three, four or five subranges based on how many leading digits it spans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_sort,
    array_union,
    col,
    collect_set,
    element_at,
    expr,
    least,
    posexplode,
    size,
    struct,
    transform,
)

from tablewright.functions.columns import cols, literal_array, lookup_name, present
from tablewright.functions.numbers import div_half_even, leading_character_count

# Maps the number of distinct leading characters in a range to its subranges' start offsets, in steps
# from the lower bound. The last element is the total number of steps in the range.
STEPS_BY_LEADING_DIGITS = {
    (3, 6, 9): (0, 1, 2, 3),
    (7,): (0, 2, 5, 7),
    (2, 4, 8): (0, 1, 2, 3, 4),
    (1, 5, 10, 11): (0, 1, 2, 3, 4, 5),
}


def _compute_integer_ranges(
    df: DataFrame, columns: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Return ``column_no``, ``low`` and ``high`` for each group and column with values, rounded outward to integers."""
    ranges = []
    for name in columns:
        value = present(df, name)
        # The cast raises on bigint overflow, whereas ``floor`` and ``ceil`` would saturate silently.
        low = F.min(value).cast("long") - (F.min(value) % 1 < 0).cast("int")
        high = F.max(value).cast("long") + (F.max(value) % 1 > 0).cast("int")
        ranges.append(struct(low.alias("low"), high.alias("high")))
    wide_df = df.groupBy(cols(by)).agg(array(*ranges).alias("ranges"))
    long_df = wide_df.select(
        *cols(by), posexplode("ranges").alias("column_no", "range")
    )
    return long_df.select(*cols(by), "column_no", "range.*").dropna(subset="low")


def _split(ranges: DataFrame) -> DataFrame:
    """Split each range into subranges. The step size is rounded, so edges are capped at ``high``."""
    low = col("low")
    high = col("high")
    steps = col("_steps")
    offsets_by_count = {
        count: offsets
        for counts, offsets in STEPS_BY_LEADING_DIGITS.items()
        for count in counts
    }
    rules = literal_array(
        [offsets_by_count[count] for count in sorted(offsets_by_count)], "array<long>"
    )
    step = div_half_even(high - low, element_at(steps, -1))
    starts = transform(
        F.slice(steps, 1, size(steps) - 1),
        lambda n_steps: least(low + n_steps * step, high),
    )
    edges = array_append(starts, high)
    return (
        ranges.withColumn(
            "_steps", element_at(rules, leading_character_count(low, high))
        )
        .withColumn("_edges", edges)
        .withColumn("_part", expr("explode(sequence(1, size(_edges) - 1))"))
        .withColumns({"low": expr("_edges[_part - 1]"), "high": expr("_edges[_part]")})
        .select(cols(ranges.columns))
    )


def compute_natural_edges(
    df: DataFrame, columns: Sequence[str], *, by: Sequence[str] = (), depth: int = 2
) -> DataFrame:
    """Split the range of each column in each group ``depth`` levels deep, in a single pass over the table.

    Returns ``by``, ``column_name`` and each distinct ``edge``, including both endpoints, with its ascending
    0-based ``edge_no``. Edges are integers, so a range's bounds and width must fit in a bigint.
    """
    ranges = _compute_integer_ranges(df, columns, by)
    for _ in range(depth):
        ranges = _split(ranges)
    # A range has at most 5 ** depth subranges.
    edges = array_sort(array_union(collect_set("low"), collect_set("high")))
    return (
        ranges.groupBy(*cols(by), "column_no")
        .agg(edges.alias("edges"))
        .withColumn("column_name", lookup_name(columns, "column_no"))
        .select(*cols(by), "column_name", posexplode("edges").alias("edge_no", "edge"))
    )
