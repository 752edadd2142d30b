"""Reshaping between wide and long formats, and joining DataFrames by row position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, lit, posexplode, when

from tablewright.functions.columns import col, cols, finite, lookup_name, present
from tablewright.operators.ranking import with_rank
from tablewright.session import run_concurrently


def stack_columns(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Unpivot columns into a single signal by concatenating them end to end, each in ``key`` order.

    Returns the consecutive index ``pos``, ``column_name``, ``key``, ``value`` (null where missing) and
    the signal's ``length``. Rows are numbered once, before they are exploded.
    """
    n_rows = df.count()
    ranked_df = with_rank(
        df.select(cols([key, *columns])), [key], "_row_no", n_rows=n_rows
    )
    exploded_values = posexplode(array(*map(finite, columns))).alias(
        "_column_no", "value"
    )
    return ranked_df.select(col(key), "_row_no", exploded_values).select(
        (F.col("_column_no").cast("long") * n_rows + F.col("_row_no")).alias("pos"),
        lookup_name(columns, "_column_no").alias("column_name"),
        col(key),
        "value",
        lit(n_rows * len(columns)).cast("long").alias("length"),
    )


def pivot_min(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    value_col: str,
    outputs: Mapping[object, str],
) -> DataFrame:
    """Pivot to one row per group, with ``n_rows`` and the minimum non-missing ``value_col`` per pivot value.

    ``outputs`` maps values of ``pivot_col`` to output column names.
    """
    measure = present(df, value_col)
    min_exprs = [
        F.min(when(col(pivot_col) == value, measure)).alias(name)
        for value, name in outputs.items()
    ]
    return df.groupBy(cols(by)).agg(count("*").alias("n_rows"), *min_exprs)


def align_by_position(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    output_col: str = "row_no",
) -> DataFrame:
    """Join two DataFrames by row position, each ordered by its unique key; the shorter is padded with nulls."""
    ranked_left_df, ranked_right_df = run_concurrently(
        left.sparkSession,
        lambda: with_rank(left, [left_key], output_col),
        lambda: with_rank(right, [right_key], output_col),
    )
    return ranked_left_df.join(ranked_right_df, output_col, "full")
