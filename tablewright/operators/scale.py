"""Column normalization by min-max, z-score or decimal scaling.

Z-scores use the population standard deviation. A column that was constant during fitting is divided
by 1, so its training values scale to 0 under both min-max and z-score.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    greatest,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from tablewright.frames import create_small_df
from tablewright.functions.columns import col, finite, present
from tablewright.functions.numbers import digit_count
from tablewright.operators.joins import with_group_stats

SCALING_TECHNIQUES = ("min_max", "z_score", "decimal")


def _validate_technique(technique: str) -> str:
    if technique not in SCALING_TECHNIQUES:
        raise ValueError(
            f"technique must be one of {SCALING_TECHNIQUES}, not {technique!r}"
        )
    return technique


@dataclass(frozen=True)
class ColumnStats:
    """Statistics used to scale a column. If all values are missing, every field except the counts is None."""

    n_rows: int
    n_values: int
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None
    digits: int | None = None

    @classmethod
    def from_summary(
        cls,
        n_rows: int,
        n_values: int,
        mean: float,
        std: float,
        low: float,
        high: float,
    ) -> ColumnStats:
        if not n_values:
            return cls(n_rows, 0)
        if low == high:
            mean, std = low, 0.0
        digits = len(str(int(max(abs(low), abs(high)))))
        return cls(
            n_rows, n_values, float(mean), float(std), float(low), float(high), digits
        )

    def scale(self, value: Column, technique: str) -> Column:
        """Scale ``value`` using these statistics. Returns null if the fitted column had no values."""
        if not self.n_values:
            return lit(None).cast("double")
        offset, divisor = {
            "min_max": (self.low, self.high - self.low),
            "z_score": (self.mean, self.std),
            "decimal": (0.0, float(f"1e{self.digits}")),
        }[_validate_technique(technique)]
        return (value - offset) / (divisor or 1.0)


@dataclass(frozen=True)
class Scaler:
    """Fitted scaling statistics that can be applied to any batch or streaming DataFrame with the same columns."""

    stats: Mapping[str, ColumnStats]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Compute statistics for all columns and scaling techniques in a single pass, ignoring missing values."""
        values_df = df.select(
            *(present(df, name).alias(f"v{i}") for i, name in enumerate(columns))
        )
        template = (
            "struct(count({v}), avg(double({v})), stddev_pop({v}), min({v}), max({v}))"
        )
        agg_exprs = [template.format(v=value_col) for value_col in values_df.columns]
        n_rows, *summaries = values_df.selectExpr("count(*)", *agg_exprs).first()
        return cls(
            {
                name: ColumnStats.from_summary(n_rows, *summary)
                for name, summary in zip(columns, summaries)
            }
        )

    def after_mean_fill(self) -> Scaler:
        """Return a scaler equivalent to refitting after mean imputation, which only reduces the standard deviation."""
        return Scaler(
            {
                name: (
                    replace(
                        stats, std=stats.std * math.sqrt(stats.n_values / stats.n_rows)
                    )
                    if stats.std
                    else stats
                )
                for name, stats in self.stats.items()
            }
        )

    def scaled(
        self, technique: str = "z_score", *, fill: bool = False
    ) -> dict[str, Column]:
        """Return a scaling expression for each fitted column.

        Missing values become null, unless ``fill`` is set to impute the fitted mean before scaling.
        """
        return {
            name: stats.scale(
                coalesce(finite(name), lit(stats.mean)) if fill else finite(name),
                technique,
            )
            for name, stats in self.stats.items()
        }

    def apply(
        self,
        df: DataFrame,
        technique: str = "z_score",
        *,
        fill: bool = False,
        suffix: str = "",
    ) -> DataFrame:
        """Replace the fitted columns with their ``scaled`` values, or add new columns if ``suffix`` is given."""
        return df.withColumns(
            {
                name + suffix: value
                for name, value in self.scaled(technique, fill=fill).items()
            }
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Serialize the statistics to a DataFrame with one row per column."""
        return create_small_df(
            spark,
            [(name, *astuple(stats)) for name, stats in self.stats.items()],
            "column_name string, n_rows long, n_values long, "
            "mean double, std double, low double, high double, digits int",
        )

    @classmethod
    def from_frame(cls, stats_df: DataFrame) -> Scaler:
        """Load a scaler from a DataFrame produced by ``to_frame``."""
        return cls({name: ColumnStats(*stats) for name, *stats in stats_df.collect()})


def scale_within_groups(
    df: DataFrame, column: str, by: Sequence[str], outputs: Mapping[str, str]
) -> DataFrame:
    """Scale a column using per-group statistics. ``outputs`` maps techniques to output column names."""
    value = present(df, column)
    low, high = F.min(value), F.max(value)
    offsets = {
        "min_max": low.cast("double"),
        "z_score": when(high > low, avg(finite(column))).otherwise(low.cast("double")),
        "decimal": lit(0.0),
    }
    divisors = {
        "min_max": when(high > low, high.cast("double") - low).otherwise(1.0),
        "z_score": when(high > low, stddev_pop(value)).otherwise(1.0),
        "decimal": F.pow(10.0, greatest(digit_count(low), digit_count(high))),
    }
    stats, scaled_cols = {}, {}
    for technique, output_col in outputs.items():
        offset_col = f"_origin_{_validate_technique(technique)}"
        divisor_col = f"_unit_{technique}"
        stats |= {offset_col: offsets[technique], divisor_col: divisors[technique]}
        scaled_cols[output_col] = try_divide(
            finite(column) - col(offset_col), col(divisor_col)
        )
    return with_group_stats(df, stats, by).withColumns(scaled_cols).drop(*stats)
