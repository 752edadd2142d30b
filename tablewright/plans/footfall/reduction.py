"""Data reduction for foot traffic: sampling, train/test splits, k-means clustering and PCA."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.functions.binning import bin_number
from tablewright.functions.columns import cols, row_total
from tablewright.operators import sampling
from tablewright.operators.histogram import bucket_frequencies, equal_width_histogram
from tablewright.operators.kmeans import Clustering
from tablewright.operators.pca import PrincipalComponents
from tablewright.operators.profile import column_moments
from tablewright.plans.footfall.tables import (
    BUCKET_WIDTH,
    SAMPLE_SIZE,
    read_footfall,
    with_total,
)
from tablewright.plans.job import JobResult, union_with_tag
from tablewright.schema import ROW_ID
from tablewright.scratch import materialize
from tablewright.session import run_concurrently
from tablewright.sources.datasets import FOOTFALL, FOOTFALL_COUNT_COLUMNS
from tablewright.sources.readers import read_source, read_table, table_path

N_CLUSTERS = 10


def _sample_uniform(
    footfall: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    n_rows = footfall.count()
    sample_df = sampling.sample_random(
        footfall, size, key=ROW_ID, seed=seed, n_rows=n_rows
    )
    return sample_df.withColumns({"stratum": lit(0), "stratum_rows": lit(n_rows)})


def _sample_by_bucket(
    footfall: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    bucket = bin_number(row_total(FOOTFALL_COUNT_COLUMNS), BUCKET_WIDTH)
    bucketed_df = footfall.dropna(subset=FOOTFALL_COUNT_COLUMNS).withColumn(
        "stratum", bucket
    )
    return sampling.sample_stratified(
        bucketed_df, ["stratum"], size, key=ROW_ID, seed=f"histogram-{seed}"
    )


def _sample_by_cluster(
    footfall: DataFrame, clustering: Clustering, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Stratify by cluster, reusing the fitted cluster sizes so that only candidate rows need cluster assignment."""
    assigned_df = clustering.assign(footfall).withColumnRenamed("cluster_no", "stratum")
    clusters_df = clustering.summary(footfall.sparkSession)
    strata_df = clusters_df.selectExpr(
        "cluster_no AS stratum", "cluster_rows AS stratum_rows"
    )
    return sampling.sample_stratified(
        assigned_df,
        ["stratum"],
        size,
        key=ROW_ID,
        seed=f"cluster-{seed}",
        strata=strata_df,
    )


def _fit_clusters(
    footfall: DataFrame, n_clusters: int = N_CLUSTERS, seed: int = 0
) -> Clustering:
    return Clustering.fit(
        footfall, FOOTFALL_COUNT_COLUMNS, n_clusters, key=ROW_ID, seed=seed
    )


def _restore_source_layout(drawn: DataFrame, footfall: DataFrame) -> DataFrame:
    return drawn.select(cols(footfall.columns)).orderBy(ROW_ID)


def run_footfall_sampling(
    spark: SparkSession,
    path: str,
    *,
    size: int = SAMPLE_SIZE,
    n_clusters: int = N_CLUSTERS,
    seed: int = 0,
) -> JobResult:
    """Sample foot traffic three ways: simple random, stratified by histogram bucket, and stratified by cluster.

    Each sample is also a side output, with all source columns and in source order. The other side outputs
    are the ``buckets`` and ``clusters`` used as strata, and a ``chart`` of the bucket frequencies.
    """
    footfall, bad_lines = read_source(
        spark, path, FOOTFALL.select("site_id", *FOOTFALL_COUNT_COLUMNS)
    )
    random_sample_df, bucket_sample_df, clustering = run_concurrently(
        spark,
        lambda: _sample_uniform(footfall, size, seed),
        lambda: _sample_by_bucket(footfall, size, seed),
        lambda: _fit_clusters(footfall, n_clusters, seed),
    )
    cluster_sample_df = _sample_by_cluster(footfall, clustering, size, seed)
    samples = {
        "random": random_sample_df,
        "histogram": bucket_sample_df,
        "cluster": cluster_sample_df,
    }
    output_columns = [
        name for name in (ROW_ID, "site_id") if name in footfall.columns
    ] + ["total", "stratum", "stratum_rows"]
    buckets_df = bucket_frequencies(with_total(footfall), "total", BUCKET_WIDTH)
    return JobResult(
        union_with_tag(
            {
                technique: with_total(df).select(output_columns)
                for technique, df in samples.items()
            }
        ),
        {
            **{
                technique: partial(_restore_source_layout, df, footfall)
                for technique, df in samples.items()
            },
            "buckets": lambda: buckets_df,
            "clusters": lambda: clustering.summary(spark),
            "chart": lambda: equal_width_histogram(
                materialize(buckets_df), "frequency"
            ),
        },
        lambda: [
            f"{technique} sample: {df.count()} rows"
            for technique, df in samples.items()
        ],
        bad_lines,
    )


def footfall_sampling_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows sampled by each of the three techniques, with their strata."""
    return run_footfall_sampling(spark, table_path(data_dir, FOOTFALL)).table


def sample_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a simple random sample of exactly 2,000 rows, with all columns and in source order."""
    footfall = read_table(spark, data_dir, FOOTFALL)
    return _restore_source_layout(_sample_uniform(footfall), footfall)


def sample_by_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return about 2,000 rows, proportionally stratified by row-total bucket, with all columns and in source order."""
    footfall = read_table(spark, data_dir, FOOTFALL)
    return _restore_source_layout(_sample_by_bucket(footfall), footfall)


def sample_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return about 2,000 rows, proportionally stratified across ten clusters, with all columns and in source order."""
    footfall = read_table(spark, data_dir, FOOTFALL)
    return _restore_source_layout(
        _sample_by_cluster(footfall, _fit_clusters(footfall)), footfall
    )


def sample_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 10% stratified sample with an exact proportional quota for each site."""
    footfall = read_footfall(spark, data_dir)
    sample_df = sampling.sample_stratified(
        footfall, ["site_id"], lambda n_rows: n_rows // 10, key=ROW_ID
    )
    return sample_df.select(
        ROW_ID, "site_id", "stratum_rows", "quota", *FOOTFALL_COUNT_COLUMNS
    )


def sample_mean_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each count column's sample mean with its population mean and standard deviation, using complete rows."""
    complete_df = read_footfall(spark, data_dir).where("total IS NOT NULL")
    full_stats = materialize(
        column_moments(complete_df, FOOTFALL_COUNT_COLUMNS).toDF(
            "column_name", "n_rows", "full_mean", "full_std"
        )
    )
    sample_df = sampling.sample_random(
        complete_df, SAMPLE_SIZE, key=ROW_ID, n_rows=full_stats.first()["n_rows"]
    )
    sample_stats = column_moments(sample_df, FOOTFALL_COUNT_COLUMNS).toDF(
        "column_name", "n_sample", "sample_mean", "sample_std"
    )
    joined_df = full_stats.join(sample_stats, "column_name").where("n_rows > 0")
    return joined_df.select(
        "column_name", "n_sample", "full_mean", "full_std", "sample_mean"
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each row to the training or test set in an exact 70/30 split."""
    return sampling.split_train_test(
        read_footfall(spark, data_dir).select(ROW_ID, "site_id"), key=ROW_ID
    )


def kmeans_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit k-means (k=10) on the unscaled counts and return each complete row's cluster and cluster size."""
    footfall = read_footfall(spark, data_dir)
    return (
        _fit_clusters(footfall)
        .assign(footfall)
        .select(ROW_ID, "cluster_no", "cluster_rows")
    )


def kmeans_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and centroid (typical foot traffic profile) of each of the ten k-means clusters."""
    return _fit_clusters(read_footfall(spark, data_dir)).summary(spark)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PCA on the ten counts and return each component's explained variance ratio and which are needed to reach 95%."""
    return PrincipalComponents.fit(
        read_footfall(spark, data_dir), FOOTFALL_COUNT_COLUMNS
    ).variance(spark)
