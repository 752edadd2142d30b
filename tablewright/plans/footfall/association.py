"""Correlation, regression and independence tests for foot traffic counts, overall and per site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.binning import bin_number
from tablewright.operators import histogram
from tablewright.operators.correlation import (
    correlation_matrix,
    linear_regressions,
    pair_correlations,
)
from tablewright.operators.independence import ContingencyTable
from tablewright.plans.footfall.tables import (
    BUCKET_WIDTH,
    TWENTIES_COLUMNS,
    read_footfall,
)
from tablewright.plans.job import JobResult
from tablewright.scratch import materialize
from tablewright.sources.datasets import FOOTFALL, FOOTFALL_COUNT_COLUMNS
from tablewright.sources.readers import read_source, table_path

COLUMN_PAIRS = (TWENTIES_COLUMNS, ("male_10", "female_50"))
GRID_CELLS = 50


def _scatter_plots(footfall: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    return (
        histogram.scatter_density(footfall, pairs, GRID_CELLS)
        .withColumnRenamed("plot_no", "pair_no")
        .drop("z_cell")
    )


def run_footfall_correlation(
    spark: SparkSession, path: str, *, pairs: Sequence[tuple[str, str]] = COLUMN_PAIRS
) -> JobResult:
    """Compute the correlation matrix for each pair of count columns.

    The default pairs are men vs. women in their twenties, and teenage boys vs. women in their fifties.
    The side output ``scatter`` holds each pair's scatter plot as a 2D histogram.
    """
    footfall, bad_lines = read_source(
        spark, path, FOOTFALL.select(*(name for pair in pairs for name in pair))
    )
    matrices = pair_correlations(footfall, pairs).withColumn(
        "pair_no", col("pair_no") + 1
    )
    return JobResult(
        matrices,
        {"scatter": lambda: _scatter_plots(footfall, pairs)},
        bad_lines=bad_lines,
    )


def footfall_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x2 correlation matrix for each of the two default column pairs."""
    return run_footfall_correlation(spark, table_path(data_dir, FOOTFALL)).table


def scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return scatter plot data for the two default column pairs as counts on a 50x50 grid."""
    return _scatter_plots(read_footfall(spark, data_dir), COLUMN_PAIRS)


def pearson_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full correlation matrix of the ten count columns using pairwise-complete rows."""
    return correlation_matrix(read_footfall(spark, data_dir), FOOTFALL_COUNT_COLUMNS)


def site_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress counts of women on men in their twenties per site, dropping sites with an undefined p-value."""
    rows_with_site = read_footfall(spark, data_dir).where("site_id IS NOT NULL")
    return (
        linear_regressions(rows_with_site, [TWENTIES_COLUMNS], by=["site_id"])
        .dropna(subset="p_value")
        .drop("pair_no")
    )


def site_bucket_independence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test site and traffic bucket for independence and return each site's contribution to the chi-square statistic."""
    bucketed = read_footfall(spark, data_dir).withColumn(
        "bucket", bin_number(col("total"), BUCKET_WIDTH)
    )
    contingency = ContingencyTable("site_id", "bucket")
    return contingency.contributions(materialize(contingency.count(bucketed)))
