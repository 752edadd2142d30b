"""Brokerage statements: PCA, clustering and order statistics for five financial ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    get,
    lit,
    posexplode,
    sequence,
    transform,
    when,
)

from tablewright.functions.columns import finite, literal_array, lookup_name
from tablewright.functions.numbers import int_div
from tablewright.operators import ranking
from tablewright.operators.discretize.natural import compute_natural_edges
from tablewright.operators.histogram import CELL_COLUMNS, scatter_density
from tablewright.operators.kmeans import Clustering
from tablewright.operators.pca import PrincipalComponents
from tablewright.operators.reshape import pivot_min
from tablewright.operators.smooth import with_bin_median
from tablewright.plans.job import JobResult
from tablewright.schema import ROW_ID
from tablewright.sources.datasets import BROKER_RATIOS, RATIO_COLUMNS
from tablewright.sources.readers import read_source, read_table, table_path

VARIANCE_TARGET = 0.95
GRID_CELLS = 20
N_CLUSTERS = 10
RECENT_YEARS = range(2020, 2025)
IMPLAUSIBLE_RATIO = 1e15


def _component_grid(statements_df: DataFrame, pca: PrincipalComponents) -> DataFrame:
    """Count rows per grid cell for a 3D scatter plot of the leading principal components."""
    plots = [pca.kept[: len(CELL_COLUMNS)]] if pca.n_kept else []
    grid_df = scatter_density(pca.project(statements_df), plots, GRID_CELLS)
    return grid_df.drop("plot_no").toDF("pc1_cell", "pc2_cell", "pc3_cell", "n_rows")


def run_broker_pca(
    spark: SparkSession, path: str, *, variance_target: float = VARIANCE_TARGET
) -> JobResult:
    """Standardize five financial ratios and project the statements onto the fewest components that meet ``variance_target``.

    Side outputs are the ``scores`` with one column per component, each component's explained ``variance``,
    the ratios' ``loadings`` and the ``scatter`` grid.
    """
    statements_df, bad_lines = read_source(
        spark, path, BROKER_RATIOS.select(*RATIO_COLUMNS)
    )
    pca = PrincipalComponents.fit(statements_df, RATIO_COLUMNS, variance_target)
    variance_ratios = pca.variance_ratios
    scores = posexplode(array(*pca.kept).cast("array<double>")).alias("place", "score")
    scores_df = pca.project(statements_df).select(ROW_ID, scores)
    return JobResult(
        scores_df.select(
            ROW_ID,
            lookup_name(pca.kept, "place").alias("component"),
            "score",
            get(literal_array(variance_ratios.tolist(), "double"), "place").alias(
                "variance_ratio"
            ),
        ),
        {
            "scores": lambda: pca.project(statements_df).select(ROW_ID, *pca.kept),
            "variance": lambda: pca.variance(spark),
            "loadings": lambda: pca.loadings(spark),
            "scatter": lambda: _component_grid(statements_df, pca),
        },
        lambda: [
            f"{name}: share of variance {variance_ratio:.4f}, cumulative {cumulative:.4f}"
            for name, variance_ratio, cumulative in zip(
                pca.kept, variance_ratios, variance_ratios.cumsum()
            )
        ],
        bad_lines,
    )


def broker_pca_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PCA scores in long format: one row per complete statement and retained component."""
    return run_broker_pca(spark, table_path(data_dir, BROKER_RATIOS)).table


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return PCA scores in wide format: one row per complete statement and one column per retained component."""
    return run_broker_pca(spark, table_path(data_dir, BROKER_RATIOS)).side("scores")


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loading of each ratio on each retained component."""
    return run_broker_pca(spark, table_path(data_dir, BROKER_RATIOS)).side("loadings")


def pca_scatter_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statements per grid cell over the first three principal components."""
    return run_broker_pca(spark, table_path(data_dir, BROKER_RATIOS)).side("scatter")


def kmeans_on_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means (k = 10) on the retained components and return each statement's cluster and distance to its centroid."""
    statements_df = read_table(spark, data_dir, BROKER_RATIOS)
    pca = PrincipalComponents.fit(statements_df, RATIO_COLUMNS, VARIANCE_TARGET)
    scores_df = pca.project(statements_df)
    clustered_df = Clustering.fit(scores_df, pca.kept, N_CLUSTERS, key=ROW_ID).assign(
        scores_df
    )
    return clustered_df.select(
        ROW_ID, lit(pca.n_kept).alias("n_components"), "cluster_no", "centre_distance"
    )


def values_at_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact value of each ratio at every integer percentile from 0 to 100."""
    ratios = posexplode(array(*RATIO_COLUMNS)).alias("column_no", "value")
    percentiles_df = ranking.values_at_ranks(
        read_table(spark, data_dir, BROKER_RATIOS).select(ROW_ID, ratios),
        "value",
        lambda n_values: transform(
            sequence(lit(0), lit(100)), lambda pct: int_div(pct * (n_values - 1), 100)
        ),
        key=ROW_ID,
        by=["column_no"],
    )
    column_name = lookup_name(RATIO_COLUMNS, "column_no").alias("column_name")
    return percentiles_df.select(
        column_name, col("request_no").alias("pct"), "rank_no", "ranked_value"
    )


def smooth_continuous_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the debt ratio using exact bin medians. The data is skewed: one bin holds most statements."""
    debt_df = read_table(spark, data_dir, BROKER_RATIOS).select(
        ROW_ID, finite("debt_ratio").alias("debt_ratio")
    )
    return with_bin_median(debt_df, "debt_ratio", "bin_median", key=ROW_ID).withColumn(
        "smoothed", F.round("bin_median")
    )


def pivot_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per brokerage, with its minimum debt ratio for each recent year."""
    output_cols = {year: f"debt_{year}" for year in RECENT_YEARS}
    return pivot_min(
        read_table(spark, data_dir, BROKER_RATIOS),
        ["broker_name"],
        "fiscal_year",
        "debt_ratio",
        output_cols,
    )


def discretize_345_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 3-4-5 rule bin edges per ratio and fiscal year, treating magnitudes of 1e15 or more as missing."""
    statements_df = read_table(spark, data_dir, BROKER_RATIOS).where(
        "fiscal_year IS NOT NULL"
    )
    cleaned_cols = {
        name: when(F.abs(name) < IMPLAUSIBLE_RATIO, col(name)) for name in RATIO_COLUMNS
    }
    return compute_natural_edges(
        statements_df.withColumns(cleaned_cols), RATIO_COLUMNS, by=["fiscal_year"]
    )
