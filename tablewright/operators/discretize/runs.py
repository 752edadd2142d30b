"""Run-length encoding of a sorted column, which is sufficient to compute rank-based cuts."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tablewright.functions.columns import present
from tablewright.operators.ranking import with_running_totals
from tablewright.scratch import materialize, persist_with_metrics
from tablewright.session import choose_task_count


class ValueCounts(NamedTuple):
    """The frequency (``repeats``) of each non-missing ``value``, plus the distinct count, row count and minimum value."""

    counts: DataFrame
    n_distinct: int
    n_rows: int
    least: object


def count_values(df: DataFrame, column: str) -> ValueCounts:
    """Count the occurrences of each non-missing value in a column. This is the only pass over ``df``."""
    values = df.select(present(df, column).alias("value")).dropna()
    counts = values.groupBy("value").agg(count("*").alias("repeats"))
    return ValueCounts(
        *persist_with_metrics(
            materialize,
            counts,
            count("*"),
            coalesce(F.sum("repeats"), lit(0)),
            F.min("value"),
        )
    )


def split_runs_into_blocks(runs: DataFrame, block_size: int) -> DataFrame:
    """Split runs, which begin at ``run_start``, at every multiple of ``block_size``.

    Each output row gives the ``value`` of ranks ``first_rank`` to ``last_rank`` within a single ``block``.
    """
    blocks = f"explode(sequence(run_start DIV {block_size}, (run_start + repeats - 1) DIV {block_size})) AS block"
    return (
        runs.selectExpr("*", blocks)
        .withColumn("first_rank", expr(f"greatest(run_start, block * {block_size})"))
        .withColumn(
            "last_rank",
            expr(f"least(run_start + repeats, (block + 1) * {block_size}) - 1"),
        )
        .drop("repeats")
    )


def build_sorted_runs(value_counts: ValueCounts, block_size: int) -> DataFrame:
    """Convert value counts to ranked runs, split them into blocks and repartition by block.

    This mitigates skew: even a value that fills a third of the table is spread across tasks.
    """
    runs = with_running_totals(
        value_counts.counts,
        ["value"],
        {"run_start": col("repeats")},
        n_rows=value_counts.n_distinct,
    )
    n_tasks = choose_task_count(
        runs.sparkSession, value_counts.n_rows // block_size + 1
    )
    return split_runs_into_blocks(runs, block_size).repartition(n_tasks, "block")
