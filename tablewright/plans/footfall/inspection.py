"""Exploratory analysis of foot traffic: previews, profiles, lookups, rankings and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.functions.columns import get_column_range
from tablewright.operators.histogram import bucket_frequencies, equal_width_histogram
from tablewright.operators.joins import lookup_rows, find_unmatched_keys
from tablewright.operators.profile import profile_columns, value_entropy
from tablewright.operators.ranking import get_first_rows, with_rank
from tablewright.operators.sampling import proportional_quota
from tablewright.plans.footfall.tables import BUCKET_WIDTH, SAMPLE_SIZE, read_footfall
from tablewright.plans.job import JobResult
from tablewright.schema import ROW_ID, Field, TableSchema
from tablewright.scratch import materialize
from tablewright.sources.datasets import FOOTFALL_COUNT_COLUMNS, FOOTFALL_PICKS
from tablewright.sources.declared_table import DeclaredTable
from tablewright.sources.readers import read_table
from tablewright.sources.warehouse import Warehouse

RANKED_COLUMNS = (ROW_ID, "site_id", "total", "rank_no")
RANKED_SCHEMA = TableSchema(
    "footfall_ranked", tuple(Field(name, "bigint") for name in RANKED_COLUMNS)
)


def lookup_picked_rows(footfall: DataFrame, requested_ids: DataFrame) -> JobResult:
    """Look up foot traffic rows by ID, once per request. IDs with no match go to the ``unmatched`` side output."""
    rows = footfall.select(ROW_ID, "site_id", *FOOTFALL_COUNT_COLUMNS)

    def find_unmatched_ids() -> DataFrame:
        return find_unmatched_keys(rows, requested_ids, ROW_ID)

    return JobResult(
        lookup_rows(rows, requested_ids, ROW_ID),
        {"unmatched": find_unmatched_ids},
        lambda: [
            f"{find_unmatched_ids().agg(F.sum('n_requests')).first()[0] or 0} picks match no row"
        ],
    )


def store_ranked(footfall: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the ranked table with all rows and their 0-based rank by total (nulls last, ties in source order)."""
    table = DeclaredTable(warehouse, RANKED_SCHEMA)
    table.reload(
        with_rank(footfall.select(ROW_ID, "site_id", "total"), ["total", ROW_ID])
    )
    return table.read()


def head_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows in source order, with the count columns and their total."""
    footfall = read_footfall(spark, data_dir)
    preview_cols = [*get_column_range(footfall, "male_10", "female_50"), "total"]
    return get_first_rows(footfall.select(ROW_ID, *preview_cols), ROW_ID).select(
        ROW_ID, "row_no", *preview_cols
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each count column: row, null and exact distinct counts, sum, range, mean and dispersion."""
    return profile_columns(read_footfall(spark, data_dir), FOOTFALL_COUNT_COLUMNS)


def take_rows_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows requested for review; duplicate IDs produce duplicate rows."""
    return lookup_picked_rows(
        read_footfall(spark, data_dir), read_table(spark, data_dir, FOOTFALL_PICKS)
    ).table


def unmatched_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested IDs that match no foot traffic row, with their request counts."""
    return find_unmatched_keys(
        read_footfall(spark, data_dir),
        read_table(spark, data_dir, FOOTFALL_PICKS),
        ROW_ID,
    )


def ranked_table_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return each row's global rank by total."""
    return store_ranked(read_footfall(spark, data_dir), Warehouse.scratch(spark))


def total_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ``total`` bucket and compute each bucket's proportional sampling quota."""
    buckets = materialize(
        bucket_frequencies(read_footfall(spark, data_dir), "total", BUCKET_WIDTH)
    )
    n_rows = buckets.agg(F.sum("frequency")).first()[0] or 0
    return buckets.withColumn(
        "quota", proportional_quota(col("frequency"), SAMPLE_SIZE, n_rows)
    )


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an equal-width histogram of bucket frequencies, with as many bins as there are buckets."""
    buckets = materialize(
        bucket_frequencies(read_footfall(spark, data_dir), "total", BUCKET_WIDTH)
    )
    return equal_width_histogram(buckets, "frequency").withColumnRenamed(
        "n_values", "n_buckets"
    )


def value_entropy_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the entropy of each site's totals, a measure of how evenly traffic is distributed across its rows."""
    return value_entropy(
        read_footfall(spark, data_dir).where("site_id IS NOT NULL"),
        "total",
        by=["site_id"],
    )
