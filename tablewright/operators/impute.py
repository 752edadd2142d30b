"""Missing value handling. Non-missing values are preserved, and values that cannot be imputed become null."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    concat,
    count,
    expr,
    inline,
    lit,
    nvl2,
    posexplode,
    regexp_count,
    struct,
    when,
)

from tablewright.frames import append_null_row
from tablewright.functions.columns import (
    all_finite,
    col,
    finite,
    lookup_name,
    numeric_columns,
    present,
    quote,
)
from tablewright.functions.moments import PairMoments
from tablewright.operators.joins import with_group_stats
from tablewright.schema import ROW_ID
from tablewright.scratch import materialize


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinity with null in every column."""
    return df.select(*(present(df, name).alias(name) for name in df.columns))


def count_missing(df: DataFrame, columns: Sequence[str]) -> Column:
    """Count the missing values in ``columns`` for each row."""
    return sum((present(df, name).isNull().cast("int") for name in columns), lit(0))


def drop_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a missing value in any of ``columns`` (all columns by default)."""
    return nullify_non_finite(df).dropna(
        subset=[quote(name) for name in columns or df.columns]
    )


def fill_constant(df: DataFrame, constants: Mapping[str, object]) -> DataFrame:
    """Fill missing values with the constant given for each column."""
    return df.withColumns(
        {
            name: coalesce(present(df, name), lit(value))
            for name, value in constants.items()
        }
    )


class FillStrategy(NamedTuple):
    """An imputation strategy: the required aggregates and the per-column fill expressions that use them."""

    stats: Mapping[str, Column]
    values: Mapping[str, Column]

    def apply(
        self, df: DataFrame, by: Sequence[str] = (), suffix: str = ""
    ) -> DataFrame:
        """Impute missing values using global aggregates, or per-group aggregates if ``by`` is given."""
        fill_exprs = {name + suffix: value for name, value in self.values.items()}
        return (
            with_group_stats(df, self.stats, by)
            .withColumns(fill_exprs)
            .drop(*self.stats)
            if fill_exprs
            else df
        )


def mean_fill_strategy(columns: Sequence[str], prefix: str = "mean") -> FillStrategy:
    """Build the strategy for ``fill_mean``. Strategies combined on one DataFrame need distinct prefixes."""
    means = {f"_{prefix}_{i}": avg(finite(column)) for i, column in enumerate(columns)}
    return FillStrategy(
        means,
        {
            column: coalesce(finite(column), mean)
            for column, mean in zip(columns, means)
        },
    )


def regression_fill_strategy(first: str, second: str) -> FillStrategy:
    """Build the strategy for ``fill_regression``."""
    x, y = finite(first), finite(second)
    y_on_x = PairMoments.aggregate(x, y)
    x_on_y = y_on_x.swapped()
    coefficients = {
        "_first_slope": x_on_y.slope,
        "_first_intercept": x_on_y.intercept,
        "_second_slope": y_on_x.slope,
        "_second_intercept": y_on_x.intercept,
    }
    fill_exprs = {
        first: coalesce(x, y * F.col("_first_slope") + F.col("_first_intercept")),
        second: coalesce(y, x * F.col("_second_slope") + F.col("_second_intercept")),
    }
    return FillStrategy(coefficients, fill_exprs)


def fill_mean(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    by: Sequence[str] = (),
    suffix: str = "",
) -> DataFrame:
    """Impute each column, as a double, with the global or per-group mean of its non-missing values.

    ``columns`` defaults to all numeric columns except ``row_id`` and ``by``. A row with a null in ``by``
    belongs to no group. If ``suffix`` is set, the imputed columns are added alongside the originals.
    """
    if columns is None:
        columns = [name for name in numeric_columns(df) if name not in (ROW_ID, *by)]
    return mean_fill_strategy(columns).apply(df, by, suffix)


def fill_regression(
    df: DataFrame, first: str, second: str, *, by: Sequence[str] = ()
) -> DataFrame:
    """Impute two columns from each other using two separate least-squares regressions.

    Both are fitted, globally or per group, on rows that have both values, so imputed values never
    affect a fit. If a predictor is constant on those rows, nothing is imputed from it.
    """
    return regression_fill_strategy(first, second).apply(df, by)


def sentinel_to_null(
    df: DataFrame, columns: Sequence[str], sentinel: int = -1
) -> DataFrame:
    """Replace the "not reported" sentinel value with null."""
    return df.withColumns(
        {name: when(col(name) != sentinel, col(name)) for name in columns}
    )


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per missingness pattern; ``gap_pattern`` has a ``1`` for each missing column."""
    pattern = concat(*(nvl2(present(df, name), lit("0"), lit("1")) for name in columns))
    return (
        df.groupBy(pattern.alias("gap_pattern"))
        .agg(count("*").alias("n_rows"))
        .select(
            "gap_pattern",
            regexp_count("gap_pattern", lit("1")).alias("n_missing"),
            "n_rows",
            (F.col("n_rows") / max(df.count(), 1)).alias("row_share"),
        )
    )


def _summarize_by_class(df: DataFrame, columns: Sequence[str], by: str) -> DataFrame:
    """Return, per column and class, the missing count and the count, mean and variance of non-missing and complete rows."""
    flagged_df = append_null_row(df.withColumn("_is_complete", all_finite(columns)))
    values = posexplode(array(*map(finite, columns))).alias("column_no", "x")
    summary_template = (
        "struct(count({0}) AS n, avg({0}) AS mean, var_pop({0}) AS variance)"
    )
    return (
        flagged_df.select(col(by).alias("class"), "_is_complete", values)
        .groupBy("column_no", "class")
        .agg(
            expr("count(_is_complete) - count(x)").alias("gaps"),
            expr(summary_template.format("x")).alias("present"),
            expr(summary_template.format("IF(_is_complete, x, NULL)")).alias(
                "complete"
            ),
        )
    )


def compare_imputation_methods(
    df: DataFrame, columns: Sequence[str], *, by: str, constant: float = 0.0
) -> DataFrame:
    """Return each column's count, mean and standard deviation per ``technique``: drop, constant, mean and class mean.

    The imputed tables are never built. Each fill adds identical values within a class, so all
    techniques can be evaluated by pooling per-class summary statistics from a single pass.
    """

    def summarize_imputed(value: Column) -> Column:
        n_filled = when(value.isNotNull(), F.col("gaps")).otherwise(0)
        return struct(
            n_filled.alias("n"), value.alias("mean"), lit(0.0).alias("variance")
        )

    stats_by_technique = {
        "drop": array("complete"),
        "constant": array("present", summarize_imputed(lit(float(constant)))),
        "mean": array("present", summarize_imputed(F.col("column_mean"))),
        "class_mean": array(
            "present",
            summarize_imputed(when(F.col("class").isNotNull(), F.col("present.mean"))),
        ),
    }
    column_mean = expr("try_divide(sum(present.n * present.mean), sum(present.n))")
    partial_stats = (
        with_group_stats(
            materialize(_summarize_by_class(df, columns, by)),
            {"column_mean": column_mean},
            ["column_no"],
        )
        .withColumns(stats_by_technique)
        .unpivot("column_no", list(stats_by_technique), "technique", "parts")
        .select("technique", "column_no", inline("parts"))
    )
    keys = ["technique", "column_no"]
    stddev = expr(
        "sqrt(try_divide(sum(n * (variance + pow(mean - mean_value, 2))), sum(n)))"
    )
    return (
        with_group_stats(
            partial_stats,
            {"mean_value": expr("try_divide(sum(n * mean), sum(n))")},
            keys,
        )
        .groupBy(keys)
        .agg(
            F.sum("n").alias("n_values"),
            F.max("mean_value").alias("mean_value"),
            stddev.alias("std_value"),
        )
        .withColumn("column_no", lookup_name(columns, "column_no"))
        .withColumnRenamed("column_no", "column_name")
    )
