"""Pearson correlation and simple linear regression, with pairwise deletion of missing values."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from tablewright.frames import append_null_row
from tablewright.functions.columns import col, cols, finite, is_integral, lookup_name
from tablewright.functions.moments import PairMoments

_MASK_BITS = 62


def unpivot_pairs(
    df: DataFrame, pairs: Sequence[tuple[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot column pairs into ``by``, a 0-based ``pair_no``, ``x`` and ``y``, with missing values as nulls.

    Without ``by``, every pair appears in the output even if ``df`` is empty.
    """
    structs = [
        struct(
            lit(pair_no).alias("pair_no"), finite(x).alias("x"), finite(y).alias("y")
        )
        for pair_no, (x, y) in enumerate(pairs)
    ]
    return (df if by else append_null_row(df)).select(
        *cols(by), inline(array(*structs))
    )


def pair_moments(
    df: DataFrame, pairs: Sequence[tuple[str, str]], *, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``PairMoments`` columns for each group and ``pair_no`` in a single pass."""
    moments = PairMoments.aggregate(F.col("x"), F.col("y"))
    return (
        unpivot_pairs(df, pairs, by)
        .groupBy(*cols(by), "pair_no")
        .agg(*moments.columns())
    )


def linear_regressions(
    df: DataFrame, pairs: Sequence[tuple[str, str]], *, by: Sequence[str] = ()
) -> DataFrame:
    """Fit a least-squares regression of y on x and test its significance for each group and ``(x, y)`` pair.

    Returns ``by``, ``pair_no``, ``n_rows``, ``slope``, ``intercept``, ``r``, ``std_err`` and
    ``p_value``. Undefined statistics are null.
    """
    moments = PairMoments.stored()
    stats = [
        getattr(moments, name).alias(name)
        for name in ("slope", "intercept", "r", "std_err", "p_value")
    ]
    return pair_moments(df, pairs, by=by).select(*cols(by), "pair_no", "n_rows", *stats)


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Return each pair's 2x2 correlation matrix as ``pair_no``, ``column_a``, ``column_b``, ``n_rows`` and ``r``."""
    moments = PairMoments.stored()
    x, y = (lookup_name(names, "pair_no") for names in zip(*pairs))
    cells = [
        (x, x, when(moments.x_varies, 1.0)),
        (x, y, moments.r),
        (y, x, moments.r),
        (y, y, when(moments.y_varies, 1.0)),
    ]
    structs = [
        struct(a.alias("column_a"), b.alias("column_b"), "n_rows", r.alias("r"))
        for a, b, r in cells
    ]
    return pair_moments(df, pairs).select("pair_no", inline(array(*structs)))


def _centre_columns(
    df: DataFrame, columns: Sequence[str]
) -> tuple[DataFrame, list[float]]:
    """Centre each column near its mean so that sums of products are numerically stable.

    Returns the centred columns as ``v0``, ``v1``, ... and the offsets that were subtracted.
    """
    means = df.agg(*(avg(finite(name)) for name in columns)).first()
    offsets, centred_cols = [], []
    for name, mean in zip(columns, means):
        if is_integral(df, name) and abs(mean or 0) < 2**62:
            offsets.append(round(mean or 0))
            centred_cols.append((col(name).cast("long") - offsets[-1]).cast("double"))
        else:
            offsets.append(mean or 0.0)
            centred_cols.append(finite(name) - offsets[-1])
    return (
        df.select(
            *(column.alias(f"v{idx}") for idx, column in enumerate(centred_cols))
        ),
        offsets,
    )


def matrix_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the ``PairMoments`` columns for every ordered column pair, keyed by column indices ``a`` and ``b``.

    Rows are pre-aggregated by null pattern, then each pair sums the patterns where both columns are present.
    This costs one product per row and pair, and avoids exploding the input into one row per pair. The min
    and max refer to the centred values and are only used to detect constant columns.
    """
    centred_df, offsets = _centre_columns(df, columns)
    value_cols = centred_df.columns
    n_cols = len(columns)
    null_masks = [
        " + ".join(
            f"nvl2({c}, 0L, {2**bit}L)"
            for bit, c in enumerate(value_cols[start : start + _MASK_BITS])
        )
        for start in range(0, n_cols, _MASK_BITS)
    ]
    aggs = {
        name: [f"{name}({c})" for c in value_cols] for name in ("sum", "min", "max")
    }
    aggs["product"] = [
        f"sum({min(a, b)} * {max(a, b)})" for a, b in product(value_cols, repeat=2)
    ]
    patterns_df = (
        append_null_row(centred_df)
        .groupBy(*map(expr, null_masks))
        .agg(
            count("*").alias("n"),
            *(
                expr(f"array({', '.join(sql)}) AS {name}s")
                for name, sql in aggs.items()
            ),
        )
    )
    cells_df = patterns_df.select(
        "*", posexplode("products").alias("cell", "xy")
    ).selectExpr("*", f"int(cell DIV {n_cols}) AS a", f"cell % {n_cols} AS b")
    pair_aggs = {
        "n_rows": "sum(n)",
        "x": "sum(sums[a])",
        "y": "sum(sums[b])",
        "xx": f"sum(products[a * {n_cols + 1}])",
        "yy": f"sum(products[b * {n_cols + 1}])",
        "xy": "sum(xy)",
        "min_x": "min(mins[a])",
        "max_x": "max(maxs[a])",
        "min_y": "min(mins[b])",
        "max_y": "max(maxs[b])",
    }
    pairs_df = cells_df.groupBy("a", "b").agg(
        *(
            expr(f"{sql} FILTER (WHERE xy IS NOT NULL) AS {name}")
            for name, sql in pair_aggs.items()
        )
    )
    offset_x, offset_y = (
        get(lit([float(offset) for offset in offsets]), index_col)
        for index_col in ("a", "b")
    )
    moments = PairMoments(
        n_rows=expr("coalesce(n_rows, 0)"),
        mean_x=expr("x / n_rows") + offset_x,
        mean_y=expr("y / n_rows") + offset_y,
        sxx=expr("greatest(xx - x * x / n_rows, 0D)"),
        syy=expr("greatest(yy - y * y / n_rows, 0D)"),
        sxy=expr("xy - x * y / n_rows"),
        min_x=F.col("min_x"),
        max_x=F.col("max_x"),
        min_y=F.col("min_y"),
        max_y=F.col("max_y"),
    )
    return pairs_df.select("a", "b", *moments.columns())


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``n_rows`` and Pearson's ``r`` for every ordered pair of columns."""
    moments = PairMoments.stored()
    r = when(expr("a = b"), when(moments.x_varies, 1.0)).otherwise(moments.r)
    return matrix_moments(df, columns).select(
        lookup_name(columns, "a").alias("column_a"),
        lookup_name(columns, "b").alias("column_b"),
        "n_rows",
        r.alias("r"),
    )
