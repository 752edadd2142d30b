"""Outlier detection and removal for foot traffic using k-means clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.functions.columns import cols
from tablewright.operators.kmeans import Clustering
from tablewright.plans.footfall.reduction import N_CLUSTERS
from tablewright.plans.job import JobResult
from tablewright.schema import ROW_ID
from tablewright.sources.datasets import FOOTFALL, FOOTFALL_COUNT_COLUMNS
from tablewright.sources.readers import read_source, table_path
from tablewright.sources.warehouse import Warehouse

CLEANED_TABLE = "footfall_cleaned"
OUTLIERS_TABLE = "footfall_outliers"


def run_footfall_outlier_cleaning(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    *,
    n_clusters: int = N_CLUSTERS,
    factor: float = 3.0,
    seed: int = 0,
) -> JobResult:
    """Run k-means on foot traffic to convergence and remove outliers by distance to their cluster centroid.

    A row is an outlier if its distance exceeds ``factor`` times the cluster's root mean square distance.
    Outliers are written to ``footfall_outliers`` with their cluster and distance. All other rows, including
    incomplete ones, are written unchanged to ``footfall_cleaned``. A rerun overwrites both tables.
    """
    footfall, bad_lines = read_source(
        spark, path, FOOTFALL.select("site_id", *FOOTFALL_COUNT_COLUMNS)
    )
    clustering = Clustering.fit(
        footfall, FOOTFALL_COUNT_COLUMNS, n_clusters, key=ROW_ID, seed=seed
    )
    flagged = clustering.mark_outliers(footfall, factor)
    cleaned, outliers = warehouse.replace_all(
        {
            CLEANED_TABLE: flagged.where("is_outlier IS NOT TRUE").select(
                cols(footfall.columns)
            ),
            OUTLIERS_TABLE: flagged.where("is_outlier").drop("is_outlier"),
        }
    )
    return JobResult(
        flagged.select(ROW_ID, "cluster_no", "centre_distance", "is_outlier"),
        {"clusters": lambda: clustering.summary(spark)},
        lambda: [f"kept {cleaned.count()} rows, set aside {outliers.count()} outliers"],
        bad_lines,
    )


def footfall_outlier_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each foot traffic row's cluster, distance to the centroid and outlier flag."""
    return run_footfall_outlier_cleaning(
        spark, table_path(data_dir, FOOTFALL), Warehouse.scratch(spark)
    ).table
