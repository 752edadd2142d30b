"""Read foot traffic data and derive the row total that most of its queries use."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import row_total
from tablewright.sources.datasets import FOOTFALL, FOOTFALL_COUNT_COLUMNS
from tablewright.sources.readers import read_table

BUCKET_WIDTH = 100
SAMPLE_SIZE = 2000
TWENTIES_COLUMNS = ("male_20", "female_20")


def with_total(footfall: DataFrame) -> DataFrame:
    """Add ``total``, the sum of the ten count columns, or null if any count is null."""
    return footfall.withColumn("total", row_total(FOOTFALL_COUNT_COLUMNS))


def read_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read foot traffic with a ``total`` column, which Spark prunes if it is unused."""
    return with_total(read_table(spark, data_dir, FOOTFALL))
