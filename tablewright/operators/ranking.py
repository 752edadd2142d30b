"""Distributed ranks and running totals for tables and groups too large for a single task.

Rows are range-partitioned and each range is sorted by its own task. Range offsets come from one
small aggregate, so the rows are shuffled only once. Sort order is ascending, with nulls last.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    collect_list,
    count,
    get,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from tablewright.functions.columns import col, cols, literal_array, present
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup, join_on_groups
from tablewright.operators.ranges import RANGE_ID_COL, with_range_ids
from tablewright.scratch import materialize


def _range_window(order_by: Sequence[str], by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(RANGE_ID_COL, *cols(by)).orderBy(
        *(col(name).asc_nulls_last() for name in order_by)
    )


def _exclusive_prefix_sum(weight: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(weight).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _with_global_offsets(
    df: DataFrame, range_sums_df: DataFrame, weight_cols: Sequence[str]
) -> DataFrame:
    """Add each weight's offset (sum over preceding ranges) and grand total. ``range_sums_df`` has one row per range."""
    sums = {row[RANGE_ID_COL]: row for row in range_sums_df.collect()}
    new_cols = {}
    for name in weight_cols:
        data_type = range_sums_df.schema[name].dataType.simpleString()
        range_totals = [
            (sums[i][name] or 0) if i in sums else 0
            for i in range(max(sums, default=0) + 1)
        ]
        *offsets, total = accumulate(range_totals, initial=0)
        new_cols[f"_carried_{name}"] = get(
            literal_array(offsets, data_type), RANGE_ID_COL
        )
        new_cols[f"_total_{name}"] = lit(total).cast(data_type)
    return df.withColumns(new_cols)


def _with_group_offsets(
    df: DataFrame,
    range_sums_df: DataFrame,
    weight_cols: Sequence[str],
    by: Sequence[str],
) -> DataFrame:
    """Add each weight's offset and total per group; both are null for groups contained in one range.

    Only a range's first and last groups can span multiple ranges, which bounds the broadcast table
    at two rows per range regardless of the number of groups.
    """
    window = Window.partitionBy(cols(by))
    offsets_df = range_sums_df.select(
        RANGE_ID_COL,
        *cols(by),
        count("*").over(window).alias("_n_ranges"),
        *(
            _exclusive_prefix_sum(col(name), window.orderBy(RANGE_ID_COL)).alias(
                f"_carried_{name}"
            )
            for name in weight_cols
        ),
        *(
            F.sum(col(name)).over(window).alias(f"_total_{name}")
            for name in weight_cols
        ),
    )
    multi_range_df = offsets_df.where("_n_ranges > 1").drop("_n_ranges")
    return join_on_groups(df, broadcast(multi_range_df), [RANGE_ID_COL, *by], "left")


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str],
    weights: Mapping[str, Column],
    *,
    by: Sequence[str] = (),
    totals: Mapping[str, str] | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a per-group running total, excluding the current row, under each name in ``weights``.

    Weights must be integers or doubles, and ``order_by`` must be unique within a group. ``totals`` maps
    a weight's name to an additional output column for its group total.
    """
    ranged_df, n_ranges = with_range_ids(df, [*by, *order_by], n_rows)
    sums_df = ranged_df.groupBy(RANGE_ID_COL, *cols(by)).agg(
        *(F.sum(weight).alias(name) for name, weight in weights.items())
    )
    totals, names = totals or {}, list(weights)

    window = _range_window(order_by, by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    local_sums = {
        f"_local_{name}": _exclusive_prefix_sum(weight, window)
        for name, weight in weights.items()
    }
    local_sums |= {
        f"_slice_{name}": F.sum(weights[name]).over(unbounded_window) for name in totals
    }
    result_df = ranged_df.repartitionById(n_ranges, RANGE_ID_COL).withColumns(
        local_sums
    )
    result_df = (
        _with_group_offsets(result_df, sums_df, names, by)
        if by
        else _with_global_offsets(result_df, sums_df, names)
    )

    return result_df.select(
        *cols(name for name in df.columns if name not in (*names, *totals.values())),
        *(
            (col(f"_local_{name}") + coalesce(col(f"_carried_{name}"), lit(0))).alias(
                name
            )
            for name in names
        ),
        *(
            coalesce(col(f"_total_{name}"), col(f"_slice_{name}")).alias(total_col)
            for name, total_col in totals.items()
        ),
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    output_col: str = "rank_no",
    *,
    by: Sequence[str] = (),
    size: str | None = None,
    n_rows: int | None = None,
) -> DataFrame:
    """Add a consecutive 0-based rank within each group. ``size`` optionally names a column for the group size."""
    totals = {output_col: size} if size else None
    return with_running_totals(
        df, order_by, {output_col: lit(1)}, by=by, totals=totals, n_rows=n_rows
    )


def values_at_ranks(
    df: DataFrame,
    column: str,
    ranks_fn: Callable[[Column], Column],
    *,
    key: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the exact values at the requested ranks in each group, ignoring missing values.

    ``ranks_fn`` maps a group's value count to an array of 0-based ranks. Only ranges containing a
    requested rank are shuffled and sorted; the unique ``key`` lets a skewed value span several ranges.
    Returns ``by``, ``n_values``, ``request_no`` (the index in that array), ``rank_no`` and ``ranked_value``.
    """
    order_by = ["ranked_value", key]
    values_df = df.select(
        *cols(by), col(key), present(df, column).alias("ranked_value")
    ).dropna(subset="ranked_value")
    ranged_df, _ = with_range_ids(values_df, [*by, *order_by])

    window = Window.partitionBy(cols(by))
    size = F.col(GROUP_COUNT_COL)
    start = F.col("_start")
    target_ranges_df = (
        ranged_df.groupBy(RANGE_ID_COL, *cols(by))
        .agg(count("*").alias(GROUP_COUNT_COL))
        .withColumns(
            {
                "_start": _exclusive_prefix_sum(size, window.orderBy(RANGE_ID_COL)),
                "n_values": F.sum(size).over(window),
            }
        )
        .withColumn(
            "_wanted",
            F.filter(
                ranks_fn(F.col("n_values")),
                lambda rank: (rank >= start) & (rank < start + size),
            ),
        )
        .where(F.size("_wanted") > 0)
    )
    return (
        join_lookup(ranged_df, target_ranges_df, [RANGE_ID_COL, *by], "inner")
        .withColumn(
            "rank_no", start + row_number().over(_range_window(order_by, by)) - 1
        )
        .where(array_contains("_wanted", F.col("rank_no")))
        .select(
            "*",
            posexplode(ranks_fn(F.col("n_values"))).alias("request_no", "_requested"),
        )
        .where("_requested = rank_no")
        .select(*cols(by), "n_values", "request_no", "rank_no", "ranked_value")
    )


def get_first_rows(
    df: DataFrame, key: str, n: int = 10, output_col: str = "row_no"
) -> DataFrame:
    """Return a preview of the first ``n`` rows ordered by the unique ``key``, numbered from 0."""
    row_struct = struct(col(key), *cols(name for name in df.columns if name != key))
    preview_df = (
        df.orderBy(col(key))
        .limit(n)
        .agg(sort_array(collect_list(row_struct)).alias("_rows"))
    )
    return preview_df.select(posexplode("_rows").alias(output_col, "_row")).select(
        col(output_col), "_row.*"
    )


def distinct_in_order(df: DataFrame, column: str, key: str) -> DataFrame:
    """Return each distinct value, including null, with its minimum ``key`` and that key's 0-based rank, ``seen_no``."""
    first_key_col = f"first_{key}"
    return with_rank(
        materialize(df.groupBy(col(column)).agg(F.min(col(key)).alias(first_key_col))),
        [first_key_col],
        "seen_no",
    )
