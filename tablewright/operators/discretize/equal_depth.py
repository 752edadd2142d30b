"""Equal-depth (equal-frequency) binning: each interval holds the same number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tablewright.operators.discretize.runs import build_sorted_runs, count_values

DEFAULT_SIZE = 30
INTERVALS_PER_BLOCK = 2**14


def build_equal_depth_intervals(
    df: DataFrame, column: str, size: int = DEFAULT_SIZE
) -> DataFrame:
    """Split the sorted non-missing values into intervals of ``size`` rows; only the last may be smaller.

    Equal values can fall into different intervals. Returns ``interval_no``, ``first_rank``, ``n_rows``,
    ``low_value`` and ``high_value``.
    """
    if size < 1:
        raise ValueError(f"an interval holds at least one row, not {size}")
    runs = build_sorted_runs(count_values(df, column), size * INTERVALS_PER_BLOCK)
    start = f"interval_no * {size}"
    return (
        runs.selectExpr(
            "*",
            f"explode(sequence(first_rank DIV {size}, last_rank DIV {size})) AS interval_no",
        )
        .groupBy("block", "interval_no")
        .agg(
            expr(
                f"sum(least(last_rank + 1, {start} + {size}) - greatest(first_rank, {start})) AS n_rows"
            ),
            F.min("value").alias("low_value"),
            F.max("value").alias("high_value"),
        )
        .selectExpr(
            "interval_no", f"{start} AS first_rank", "n_rows", "low_value", "high_value"
        )
    )
