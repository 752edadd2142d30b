"""Discretization of school enrolment. Null and negative values are treated as unreported."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.operators.discretize import chimerge, entropy, equal_depth
from tablewright.operators.discretize.labels import LABEL_COLUMNS, label_intervals
from tablewright.operators.discretize.natural import compute_natural_edges
from tablewright.plans.job import JobResult, union_with_tag
from tablewright.schema import ROW_ID
from tablewright.scratch import materialize
from tablewright.session import run_concurrently
from tablewright.sources.datasets import UNIVERSITIES
from tablewright.sources.readers import Source, read_source, read_table, table_path
from tablewright.sources.warehouse import Warehouse

ENROLMENT_TABLE = "enrolment"
RANKED_TABLE = "enrolment_ranked"
CUTS_TABLE = "enrolment_cuts"


def _reported(schools: DataFrame) -> DataFrame:
    return schools.where(col("enrolled") >= 0)


def _load(spark: SparkSession, path: str, warehouse: Warehouse) -> Source:
    schema = UNIVERSITIES.select("province", "enrolled")
    rows, bad_lines = read_source(spark, path, schema)
    return Source(
        warehouse.replace(ENROLMENT_TABLE, rows.select(ROW_ID, *schema.names)),
        bad_lines,
    )


def _rank_by_enrolment(schools: DataFrame) -> DataFrame:
    return chimerge.rank_labelled_rows(
        _reported(schools), "enrolled", "province", key=ROW_ID
    )


def _compute_chimerge_cuts(
    schools: DataFrame, warehouse: Warehouse, size: int, significance: float
) -> DataFrame:
    ranked = warehouse.replace(RANKED_TABLE, _rank_by_enrolment(schools))
    return chimerge.chimerge_cuts(
        ranked, "enrolled", "province", size=size, significance=significance
    )


def _compute_enrolment_edges(schools: DataFrame) -> DataFrame:
    return compute_natural_edges(_reported(schools), ["enrolled"]).select(
        "edge_no", "edge"
    )


def run_entropy_discretization(
    spark: SparkSession, path: str, *, threshold: float = entropy.DEFAULT_THRESHOLD
) -> JobResult:
    """Find enrolment cut points by splitting the sorted values to minimize weighted entropy."""
    schools, bad_lines = read_source(spark, path, UNIVERSITIES.select("enrolled"))
    return JobResult(
        entropy.entropy_cuts(_reported(schools), "enrolled", threshold=threshold),
        bad_lines=bad_lines,
    )


def run_chimerge_discretization(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    *,
    size: int = equal_depth.DEFAULT_SIZE,
    significance: float = chimerge.DEFAULT_SIGNIFICANCE,
) -> JobResult:
    """Load and rank enrolment, then merge adjacent intervals whose province distributions do not differ significantly."""
    schools, bad_lines = _load(spark, path, warehouse)
    return JobResult(
        _compute_chimerge_cuts(schools, warehouse, size, significance),
        bad_lines=bad_lines,
    )


def run_natural_discretization(spark: SparkSession, path: str) -> JobResult:
    """Split the enrolment range using the 3-4-5 rule, two levels deep."""
    schools, bad_lines = read_source(spark, path, UNIVERSITIES.select("enrolled"))
    return JobResult(_compute_enrolment_edges(schools), bad_lines=bad_lines)


def run_enrolment_discretization(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    *,
    threshold: float = entropy.DEFAULT_THRESHOLD,
    size: int = equal_depth.DEFAULT_SIZE,
    significance: float = chimerge.DEFAULT_SIGNIFICANCE,
) -> JobResult:
    """Compute enrolment cut points using entropy, ChiMerge and the 3-4-5 rule, reading the source once.

    The result has columns ``technique``, ``cut_rank`` and ``cut_value``. The 3-4-5 rule splits the value
    range rather than the rows, so its ``cut_rank`` is null. Each technique also has its own side output.
    """
    schools, bad_lines = _load(spark, path, warehouse)
    entropy_cuts, chimerge_cuts, natural_edges = run_concurrently(
        spark,
        lambda: materialize(
            entropy.entropy_cuts(_reported(schools), "enrolled", threshold=threshold)
        ),
        lambda: _compute_chimerge_cuts(schools, warehouse, size, significance),
        lambda: materialize(_compute_enrolment_edges(schools)),
    )
    cuts = {
        "entropy": entropy_cuts,
        "chimerge": chimerge_cuts,
        "rule_345": natural_edges.selectExpr(
            "bigint(NULL) AS cut_rank", "edge AS cut_value"
        ),
    }
    return JobResult(
        union_with_tag(cuts),
        {name: partial(cuts.get, name) for name in cuts},
        bad_lines=bad_lines,
    )


def label_enrolment(schools: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Label each school with its enrolment interval using the stored cut points."""
    reported = schools.withColumn(
        "_reported", when(col("enrolled") >= 0, col("enrolled"))
    )
    return label_intervals(reported, "_reported", warehouse.read(CUTS_TABLE)).drop(
        "_reported"
    )


def enrolment_discretization_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment cut points from all three techniques."""
    return run_enrolment_discretization(
        spark, table_path(data_dir, UNIVERSITIES), Warehouse.scratch(spark)
    ).table


def discretize_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank and value of each entropy-based cut point."""
    return run_entropy_discretization(spark, table_path(data_dir, UNIVERSITIES)).table


def discretize_chimerge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last rank and value of each interval produced by ChiMerge."""
    return run_chimerge_discretization(
        spark, table_path(data_dir, UNIVERSITIES), Warehouse.scratch(spark)
    ).table


def discretize_345(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enrolment bin edges produced by the 3-4-5 rule."""
    return run_natural_discretization(spark, table_path(data_dir, UNIVERSITIES)).table


def discretize_equal_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin enrolment into equal-depth intervals of exactly 30 schools."""
    return equal_depth.build_equal_depth_intervals(
        _reported(read_table(spark, data_dir, UNIVERSITIES)), "enrolled"
    )


def adjacent_interval_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a chi-square test against province for each disjoint pair of adjacent intervals and flag mergeable pairs."""
    return chimerge.adjacent_interval_tests(
        _rank_by_enrolment(read_table(spark, data_dir, UNIVERSITIES)), "province"
    )


def entropy_interval_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the entropy-based cut points for reuse and label each school with its enrolment interval."""
    schools = read_table(spark, data_dir, UNIVERSITIES)
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(CUTS_TABLE, entropy.entropy_cuts(_reported(schools), "enrolled"))
    return label_enrolment(schools, warehouse).select(
        ROW_ID, "enrolled", *LABEL_COLUMNS
    )
