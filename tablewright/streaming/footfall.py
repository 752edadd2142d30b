"""Streaming daily histograms, per-site correlations and random sampling of foot traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.functions.columns import all_finite, finite
from tablewright.functions.moments import PairMoments
from tablewright.functions.tickets import ticket
from tablewright.operators.histogram import bucket_frequencies
from tablewright.plans.footfall.tables import (
    BUCKET_WIDTH,
    SAMPLE_SIZE,
    TWENTIES_COLUMNS,
    with_total,
)
from tablewright.schema import ROW_ID
from tablewright.sources.datasets import FOOTFALL, FOOTFALL_COUNT_COLUMNS
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.runner import (
    write_aggregate_stream,
    maintain_state_table,
    maintain_summary_table,
    stream_table,
)

DAILY_HISTOGRAM_TABLE = "daily_histogram"
SITE_CORRELATION_TABLE = "site_correlation"
RUNNING_SAMPLE_TABLE = "running_sample"


def keep_daily_histogram(
    footfall: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain a histogram of totals per event date. Late-arriving rows are always included."""

    def compute_histogram(batch_df: DataFrame) -> DataFrame:
        return bucket_frequencies(batch_df, "total", BUCKET_WIDTH, by=["count_date"])

    def merge_histograms(state_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            state_df.unionByName(updates_df)
            .groupBy("count_date", "bucket")
            .agg(F.sum("frequency").alias("frequency"))
        )

    totals_df = (
        with_total(footfall)
        .where("counted_at IS NOT NULL")
        .selectExpr("date(counted_at) AS count_date", "total")
    )
    return maintain_summary_table(
        totals_df,
        warehouse,
        DAILY_HISTOGRAM_TABLE,
        compute_histogram,
        merge_histograms,
        every=every,
    )


def keep_site_correlation(
    footfall: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain per-site means and correlation for counts of men and women in their twenties. State never expires."""
    valid_df = footfall.select("site_id", *TWENTIES_COLUMNS).where(
        all_finite(["site_id", *TWENTIES_COLUMNS])
    )
    moments_df = valid_df.groupBy("site_id").agg(
        *PairMoments.aggregate(*map(finite, TWENTIES_COLUMNS)).columns()
    )
    moments = PairMoments.stored()
    stat_columns = (
        moments.mean_x.alias("male_mean"),
        moments.mean_y.alias("female_mean"),
        moments.r.alias("r"),
    )
    return write_aggregate_stream(
        moments_df.select("site_id", "n_rows", *stat_columns),
        warehouse,
        SITE_CORRELATION_TABLE,
        every=every,
    )


def keep_random_sample(
    footfall: DataFrame,
    warehouse: Warehouse,
    *,
    size: int = SAMPLE_SIZE,
    seed: int = 0,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a uniform sample of exactly ``size`` of the rows seen so far, with the total count in ``n_seen``.

    Bottom-k sampling on a seeded hash makes the result independent of batch boundaries and arrival order.
    """

    def sample_bottom_k(df: DataFrame, n_seen: int) -> DataFrame:
        sample_df = df.orderBy(ticket(df, ROW_ID, f"running-{seed}")).limit(size)
        return sample_df.withColumn("n_seen", lit(n_seen).cast("long"))

    def merge_batch(state_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        if state_df is None:
            return sample_bottom_k(batch_df, batch_df.count())
        n_seen = state_df.agg(F.max("n_seen")).first()[0] or 0
        return sample_bottom_k(
            batch_df.unionByName(state_df.drop("n_seen")), n_seen + batch_df.count()
        )

    counts_df = footfall.select(ROW_ID, "site_id", *FOOTFALL_COUNT_COLUMNS)
    return maintain_state_table(
        counts_df, warehouse, RUNNING_SAMPLE_TABLE, merge_batch, every=every
    )


def stream_daily_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all foot traffic and return the daily histograms."""
    warehouse = Warehouse.scratch(spark)
    keep_daily_histogram(
        stream_table(spark, data_dir, FOOTFALL), warehouse
    ).awaitTermination()
    return warehouse.read(DAILY_HISTOGRAM_TABLE)


def stream_site_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all foot traffic and return each site's means and correlation."""
    warehouse = Warehouse.scratch(spark)
    keep_site_correlation(
        stream_table(spark, data_dir, FOOTFALL), warehouse
    ).awaitTermination()
    return warehouse.read(SITE_CORRELATION_TABLE)


def stream_random_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all foot traffic and return the final sample."""
    warehouse = Warehouse.scratch(spark)
    keep_random_sample(
        stream_table(spark, data_dir, FOOTFALL), warehouse
    ).awaitTermination()
    return warehouse.read(RUNNING_SAMPLE_TABLE)
