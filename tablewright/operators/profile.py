"""Column profiling: counts, moments, distinct values, quantiles and entropy."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_if,
    expr,
    greatest,
    lit,
    posexplode,
    when,
)

from tablewright.frames import create_small_df
from tablewright.functions.columns import col, cols, is_integral, lookup_name, present
from tablewright.functions.numbers import entropy_from_sums, x_log_x


def _aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Aggregate all columns in a single pass, returning one row per column.

    Each value in ``agg_exprs`` is a SQL aggregate with ``{v}`` as the column placeholder.
    """
    value_cols = {f"_v{i}": present(df, name) for i, name in enumerate(columns)}
    template = (
        "struct("
        + ", ".join(f"{sql} AS {name}" for name, sql in agg_exprs.items())
        + ")"
    )
    return (
        df.withColumns(value_cols)
        .agg(
            array(
                *(expr(template.format(v=value_col)) for value_col in value_cols)
            ).alias("summaries")
        )
        .select(posexplode("summaries").alias("column_no", "summary"))
        .select(lookup_name(columns, "column_no").alias("column_name"), "summary.*")
    )


def column_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, mean and population standard deviation of each column's non-missing values."""
    return _aggregate_per_column(
        df,
        columns,
        n_values="count({v})",
        mean_value="avg(double({v}))",
        std_value="stddev_pop({v})",
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact ``n_distinct`` of each column with non-missing values. The columns must share a type."""
    values_df = df.select(
        posexplode(array(*(present(df, name) for name in columns))).alias(
            "column_no", "value"
        )
    )
    counts_df = (
        values_df.dropna()
        .distinct()
        .groupBy("column_no")
        .agg(count("*").alias("n_distinct"))
    )
    return counts_df.select(
        lookup_name(columns, "column_no").alias("column_name"), "n_distinct"
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return row, null and exact distinct counts, sum, min, max, mean and standard deviation per column.

    The columns must share a numeric type.
    """
    stats_df = _aggregate_per_column(
        df,
        columns,
        n_rows="count(*)",
        n_null="count(*) - count({v})",
        sum_value="sum({v})",
        min_value="min({v})",
        max_value="max({v})",
        mean_value="avg(double({v}))",
        std_value="stddev_pop({v})",
    )
    return stats_df.join(distinct_counts(df, columns), "column_name", "left").select(
        *stats_df.columns[:3],
        coalesce("n_distinct", lit(0)).alias("n_distinct"),
        *stats_df.columns[3:],
    )


def approx_distinct_counts(
    df: DataFrame, columns: Sequence[str], *, precision: int = 15
) -> DataFrame:
    """Return each column's exact ``n_values`` and a HyperLogLog estimate of its ``n_distinct``.

    The standard error is about ``2 ** (-precision / 2)``. Values are hashed first because the
    sketch supports few data types and ignores empty strings.
    """
    sketch = f"hll_sketch_agg(nvl2({{v}}, xxhash64({{v}}), NULL), {int(precision)})"
    return _aggregate_per_column(
        df,
        columns,
        n_values="count({v})",
        n_distinct=f"least(hll_sketch_estimate({sketch}), count({{v}}))",
    )


def approx_quantile_cuts(
    df: DataFrame, columns: Sequence[str], n_bins: int, *, rank_error: float = 0.0001
) -> DataFrame:
    """Compute approximate quantiles that split each column into ``n_bins`` equal-frequency bins, in one pass.

    The sketch stores doubles. If an integer column's cut point is too large for a double to represent
    exactly, a second pass replaces it with the smallest column value that rounds to the same double.
    """
    probabilities = ", ".join(f"{cut_no}D / {n_bins}" for cut_no in range(1, n_bins))
    sketch = (
        f"percentile_approx({{v}}, array({probabilities}), {round(1 / rank_error)})"
    )
    cuts_df = (
        _aggregate_per_column(df, columns, n_values="count({v})", cuts=sketch)
        .select(
            "column_name", "n_values", posexplode("cuts").alias("place", "cut_value")
        )
        .select(
            "column_name", (F.col("place") + 1).alias("cut_no"), "n_values", "cut_value"
        )
    )
    cuts = cuts_df.collect()
    inexact_cuts = sorted(
        {
            (name, cut)
            for name, _, _, cut in cuts
            if is_integral(df, name) and abs(cut) >= 2**53
        }
    )
    min_exprs = [
        F.min(when(col(name).cast("double") == float(cut), col(name)))
        for name, cut in inexact_cuts
    ]
    exact_cuts = (
        dict(zip(inexact_cuts, df.agg(*min_exprs).first())) if inexact_cuts else {}
    )
    rows = [
        (name, cut_no, n_values, exact_cuts.get((name, cut), cut))
        for name, cut_no, n_values, cut in cuts
    ]
    return create_small_df(df.sparkSession, rows, cuts_df.schema.toDDL())


def value_entropy(df: DataFrame, column: str, *, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's entropy in nats, using row values as weights. Only non-negative values are included."""
    value = F.col("_value")
    weights_df = df.select(*cols(by), present(df, column).alias("_value")).where(
        value >= 0
    )
    entropy = greatest(entropy_from_sums(F.sum(value), F.sum(x_log_x(value))), lit(0.0))
    return weights_df.groupBy(cols(by)).agg(
        count("*").alias("n_rows"),
        F.sum(value).alias("weight"),
        when(count_if(value > 0) > 1, entropy).otherwise(0.0).alias("entropy"),
    )
