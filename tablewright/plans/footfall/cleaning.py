"""Imputation, smoothing and scaling of foot traffic data, which is heavily skewed towards one site and one bin."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.functions.binning import bin_number
from tablewright.operators import smooth
from tablewright.operators.impute import fill_mean
from tablewright.operators.scale import scale_within_groups
from tablewright.plans.footfall.tables import read_footfall
from tablewright.schema import ROW_ID
from tablewright.sources.datasets import FOOTFALL_COUNT_COLUMNS

CANDIDATE_WIDTHS = (100, 500)


def fill_site_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing counts with per-site means."""
    footfall = read_footfall(spark, data_dir).select(
        ROW_ID, "site_id", *FOOTFALL_COUNT_COLUMNS
    )
    return fill_mean(footfall, FOOTFALL_COUNT_COLUMNS, by=["site_id"])


def scale_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply min-max, z-score and decimal scaling to totals per site, so low- and high-traffic sites are comparable."""
    totals = read_footfall(spark, data_dir).select(ROW_ID, "site_id", "total")
    output_cols = {
        "min_max": "min_max",
        "z_score": "z_score",
        "decimal": "decimal_scaled",
    }
    return scale_within_groups(totals, "total", ["site_id"], output_cols)


def bin_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each total's bin, the bin's row count and mean, and the row's position within the bin."""
    binned = smooth.with_bin_positions(
        read_footfall(spark, data_dir).select(ROW_ID, "total"), "total", key=ROW_ID
    )
    return binned.select(
        ROW_ID, "total", "bin_no", "bin_rows", "bin_mean", "place_no", "is_middle"
    )


def approx_median_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each total using the approximate median of its bin."""
    bin_no = bin_number(col("total"), smooth.DEFAULT_WIDTH).alias("bin_no")
    totals = read_footfall(spark, data_dir).select(ROW_ID, "total", bin_no)
    return smooth.smooth_approx_bin_median(totals, "total", "smoothed")


def smoothing_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each smoothing method's error on the totals at two bin widths, to help choose a configuration."""
    return smooth.smoothing_errors(
        read_footfall(spark, data_dir), "total", CANDIDATE_WIDTHS
    )
