"""Binned counts for histograms and scatter plots, small enough to plot regardless of table size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, floor, inline, lit, struct, when

from tablewright.frames import create_small_df
from tablewright.functions.binning import bin_number, equal_width_bin_index
from tablewright.functions.columns import (
    all_finite,
    col,
    cols,
    finite,
    is_integral,
    present,
)

CELL_COLUMNS = ("x_cell", "y_cell", "z_cell")


def bucket_frequencies(
    df: DataFrame, column: str, width: int, *, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``frequency`` of each non-empty ``bucket``, defined as ``floor(value / width)``."""
    bucket = (
        bin_number(col(column), width)
        if is_integral(df, column)
        else floor(finite(column) / width)
    )
    valid_df = df.where(present(df, column).isNotNull())
    return valid_df.groupBy(*cols(by), bucket.alias("bucket")).agg(
        count("*").alias("frequency")
    )


def equal_width_histogram(
    df: DataFrame, column: str, n_bins: int | None = None
) -> DataFrame:
    """Count values in ``n_bins`` equal-width bins between the minimum and maximum, including empty bins.

    ``n_bins`` defaults to the number of values. Each bin includes its lower edge, and the last bin
    includes both edges. If all values are equal, the range is first widened by 0.5 on each side.
    """
    values_df = df.select(present(df, column).alias("value")).dropna()
    n_values, low, high = values_df.agg(
        count("*"), F.min("value"), F.max("value")
    ).first()
    n_bins = (n_bins or n_values) if n_values else 0
    if low == high:
        bin_no, low, high = (
            lit(n_bins // 2),
            float(low or 0) - 0.5,
            float(high or 0) + 0.5,
        )
    else:
        bin_no = equal_width_bin_index(F.col("value"), low, high, n_bins)
    counts = values_df.groupBy(bin_no.cast("long").alias("bin_no")).agg(
        count("*").alias("n_values")
    )
    empty_bins = df.sparkSession.range(n_bins).select(
        F.col("id").alias("bin_no"), lit(0).alias("n_values")
    )
    edges = [
        (F.col("bin_no") + offset) * float(high - low) / max(n_bins, 1) + float(low)
        for offset in (0, 1)
    ]
    return (
        counts.unionByName(empty_bins)
        .groupBy("bin_no")
        .agg(F.sum("n_values").alias("n_values"))
        .select(
            "bin_no",
            edges[0].alias("low_edge"),
            edges[1].alias("high_edge"),
            "n_values",
        )
    )


def scatter_density(
    df: DataFrame, plots: Sequence[Sequence[str]], cells_per_axis: int
) -> DataFrame:
    """Count rows per non-empty grid cell for scatter plots of up to three axes, in two passes overall.

    Each plot uses the rows with finite values in all its columns, and each axis splits their range
    into ``cells_per_axis`` equal-width cells. Returns ``plot_no`` (1-based), ``x_cell``, ``y_cell``,
    ``z_cell`` (0 for an unused axis) and ``n_rows``.
    """
    if not all(0 < len(axes) <= len(CELL_COLUMNS) for axes in plots):
        raise ValueError("a plot has one to three axes")
    if not plots:
        return create_small_df(
            df.sparkSession,
            [],
            "plot_no int, x_cell int, y_cell int, z_cell int, n_rows long",
        )
    range_aggs = []
    for axes in plots:
        values = [when(all_finite(axes), col(name)) for name in axes]
        range_aggs.append(
            struct(*(struct(F.min(value), F.max(value)) for value in values))
        )

    points = []
    for plot_no, (axes, ranges) in enumerate(
        zip(plots, df.agg(*range_aggs).first()), start=1
    ):
        cell_indices = [
            equal_width_bin_index(col(name), low, high, cells_per_axis)
            for name, (low, high) in zip(axes, ranges)
        ]
        cell_indices += [lit(0)] * (len(CELL_COLUMNS) - len(axes))
        point = struct(
            lit(plot_no).alias("plot_no"),
            *(cell.alias(name) for cell, name in zip(cell_indices, CELL_COLUMNS)),
        )
        points.append(when(all_finite(axes), point))
    binned_df = df.select(inline(array(*points))).dropna(subset="plot_no")
    return binned_df.groupBy("plot_no", *CELL_COLUMNS).agg(count("*").alias("n_rows"))
