"""Exact best-split search for many nodes at once, without sorting their rows.

Each pass builds a histogram per node, feature and class with a bounded number of cells, which gives the
information gain of every threshold between two cells. Thresholds inside a cell get an upper bound: row
count times entropy never decreases when a row is added, so no split there scores better than excluding
the cell's rows from both sides. A cell is open if its bound can still match the best gain. Only rows in
open cells are rescanned, using finer cells, until no open cells remain.

N rows with class counts c have entropy ``(N ln N - sum of c ln c) / N``. Moving a cell to the left child
changes only the terms of the classes it contains, so absent classes need no computation.
"""

from __future__ import annotations

import math
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    inline,
    monotonically_increasing_id,
    when,
)

from tablewright.functions.columns import double_sql
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup
from tablewright.scratch import materialize, persist_with_metrics

# Gains within 1e-9 bits per row are treated as tied. Gains are computed in nats.
GAIN_TOLERANCE = 1e-9 * math.log(2)
BOUND_MARGIN = 1e-12

# A span is an open cell from the previous pass (initially the whole node). Base columns carry state from outside it.
_CELL_KEYS = ["node", "span", "place", "cell"]
_SPAN_BASE_COLUMNS = ["n_rows", "n_base", "change_base", "best"]
_CLASS_BASE_COLUMNS = ["class_rows", "class_base"]
_PARTITION_BY_FEATURE = "PARTITION BY node, span, place"
_PRECEDING_CELLS_FRAME = (
    "ORDER BY cell ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


class Split(NamedTuple):
    """A split on feature index ``place``, with ``n_lower`` rows at or below ``threshold`` and ``n_upper`` above it."""

    place: int
    threshold: float
    n_lower: int
    n_upper: int


def _n_log_n(count: str) -> str:
    return f"({count}) * ln(greatest({count}, 1L))"


def _with_sql_columns(df: DataFrame, **columns: str) -> DataFrame:
    return df.withColumns({name: expr(sql) for name, sql in columns.items()})


def _aggregate_cells(df: DataFrame) -> DataFrame:
    """Compute each cell's row count, range, class counts and deltas to the ``c ln c`` sum on leaving and entering a side."""
    counts_df = df.groupBy(
        *_CELL_KEYS, "label", *_SPAN_BASE_COLUMNS, *_CLASS_BASE_COLUMNS
    ).agg(*map(expr, ("count(*) AS n", "min(x) AS low", "max(x) AS high")))
    cumulative_df = _with_sql_columns(
        counts_df.repartition("node", "span"),
        class_rows=f"coalesce(class_rows, sum(n) OVER ({_PARTITION_BY_FEATURE}, label))",
        class_base=f"class_base + coalesce(sum(n) OVER ({_PARTITION_BY_FEATURE}, label {_PRECEDING_CELLS_FRAME}), 0L)",
    )
    agg_exprs = (
        "sum(n) AS n",
        "min(low) AS low",
        "max(high) AS high",
        "max(class_rows) AS largest_class",
        f"sum({_n_log_n('class_rows - class_base - n')} - {_n_log_n('class_rows - class_base')}) AS leaving",
        f"sum({_n_log_n('class_base + n')} - {_n_log_n('class_base')}) AS entering",
        f"collect_list(struct(label, class_rows, class_base, n AS {GROUP_COUNT_COL})) AS classes",
    )
    return cumulative_df.groupBy(*_CELL_KEYS, *_SPAN_BASE_COLUMNS).agg(
        *map(expr, agg_exprs)
    )


def _find_candidate_cells(df: DataFrame) -> DataFrame:
    """Return the cells where the best split may lie at the upper edge (``may_win``) or in the interior (``is_open``)."""
    cumulative_df = _with_sql_columns(
        _aggregate_cells(df),
        n_rows=f"coalesce(n_rows, sum(n) OVER ({_PARTITION_BY_FEATURE}))",
        n_base=f"n_base + coalesce(sum(n) OVER ({_PARTITION_BY_FEATURE} {_PRECEDING_CELLS_FRAME}), 0L)",
        change_base=f"change_base + coalesce(sum(leaving + entering) OVER ({_PARTITION_BY_FEATURE} {_PRECEDING_CELLS_FRAME}), 0D)",
        next_low=f"lead(low) OVER ({_PARTITION_BY_FEATURE} ORDER BY cell)",
    )
    common_terms = f"{_n_log_n('n_rows')} - {_n_log_n('n_rows - n_base - n')} + change_base + leaving"
    scored_df = _with_sql_columns(
        cumulative_df.where("largest_class < n_rows"),
        gain=f"IF(next_low IS NOT NULL, ({common_terms} - {_n_log_n('n_base + n')} + entering) / n_rows, NULL)",
        bound=f"IF(low < high, ({common_terms} - {_n_log_n('n_base')}) / n_rows, NULL)",
    )
    best_gain_df = _with_sql_columns(
        scored_df,
        best_before=f"coalesce(max(gain) OVER ({_PARTITION_BY_FEATURE} {_PRECEDING_CELLS_FRAME}), -1D)",
        best="greatest(best, max(gain) OVER (PARTITION BY node, span))",
    )
    # A threshold with no more gain than a lower threshold of the same feature can never win the tie-break.
    flagged_df = _with_sql_columns(
        best_gain_df,
        may_win=f"gain >= best - {double_sql(GAIN_TOLERANCE)} AND gain > best_before",
        is_open=f"bound >= best - {double_sql(GAIN_TOLERANCE + BOUND_MARGIN)}",
    )
    return flagged_df.where("may_win OR is_open").withColumn(
        "cell_id", monotonically_increasing_id()
    )


def _refine_open_cells(df: DataFrame, cells_df: DataFrame, max_cells: int) -> DataFrame:
    """Rebin the rows of open cells into finer cells: one per distinct value for small cells, equal-width otherwise."""
    open_cells_df = cells_df.where("is_open").select(
        *_CELL_KEYS,
        *_SPAN_BASE_COLUMNS,
        "cell_id",
        "n",
        "low",
        "high",
        inline("classes"),
    )
    bin_sql = f"floor(try_divide(x / 2 - low / 2, high / 2 - low / 2) * {max_cells})"
    refined_cols = {
        "span": col("cell_id"),
        "cell": expr(f"coalesce(IF(n > {max_cells}, double({bin_sql}), NULL), x)"),
    }
    return join_lookup(
        df, open_cells_df, [*_CELL_KEYS, "label"], "inner", null_matters=False
    ).withColumns(refined_cols)


def _select_best_split(candidates: list[Row]) -> Split:
    min_gain = max(candidate.gain for candidate in candidates) - GAIN_TOLERANCE
    feature_idx, lower, upper, n_lower, n_rows, _ = min(
        candidate for candidate in candidates if candidate.gain >= min_gain
    )
    midpoint = lower / 2 + upper / 2
    return Split(
        feature_idx,
        midpoint if lower <= midpoint < upper else lower,
        n_lower,
        n_rows - n_lower,
    )


def find_best_splits(values_df: DataFrame, max_cells: int) -> dict[int, Split]:
    """Find the best split for each ``node`` with at least two classes and two distinct values of a feature.

    Ties are broken by feature order, then by lowest threshold. ``values_df`` has one row per training row
    and feature: ``node``, ``label``, the feature index ``place``, its value ``x``, and an initial ``cell``
    that is non-decreasing in ``x``. Window partitions hold at most one row per cell and class of a node,
    and only thresholds that may be optimal are collected to the driver.
    """
    df = _with_sql_columns(
        values_df,
        n_rows="bigint(NULL)",
        class_rows="bigint(NULL)",
        n_base="0L",
        class_base="0L",
    )
    df = _with_sql_columns(df, span="node", change_base="0D", best="0D")
    candidate = expr(
        "struct(node, struct(place, high, next_low, n_base + n, n_rows, gain))"
    )
    metrics = collect_list(when(col("may_win"), candidate)), F.max("is_open")
    candidates = defaultdict(list)
    while True:
        cells_df, new_candidates, any_open = persist_with_metrics(
            materialize, _find_candidate_cells(df), *metrics
        )
        for node, threshold in new_candidates:
            candidates[node].append(threshold)
        if not any_open:
            return {
                node: _select_best_split(node_candidates)
                for node, node_candidates in candidates.items()
            }
        df = _refine_open_cells(df, cells_df, max_cells)
