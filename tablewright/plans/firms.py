"""Independence tests between attributes in the promising small businesses dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators import profile
from tablewright.operators.independence import ContingencyTable, pairwise_independence
from tablewright.plans.job import JobResult, figure, load_table
from tablewright.scratch import materialize
from tablewright.session import run_concurrently
from tablewright.sources.datasets import FIRMS
from tablewright.sources.readers import read_source, read_table, table_path
from tablewright.sources.warehouse import Warehouse

CATEGORICAL_COLUMNS = ("city", "designation", "industry", "listed_year")


def run_firm_independence(
    spark: SparkSession, path: str, warehouse: Warehouse
) -> JobResult:
    """Load the firms' cities and designations, tabulate observed and expected counts, and test their independence."""
    contingency = ContingencyTable("city", "designation")
    schema = FIRMS.select(*contingency.keys)
    rows, bad_lines = read_source(spark, path, schema)
    firms, rejected = load_table(warehouse, rows.select(schema.names), schema)
    counts = materialize(contingency.count(firms))
    table, test = run_concurrently(
        spark,
        lambda: contingency.table(counts),
        lambda: contingency.test(contingency.row_sums(counts)),
    )
    return JobResult(
        table.withColumns(test.columns()),
        {"rejected": lambda: rejected},
        lambda: [
            f"statistic = {figure(test.statistic, 3)}, p-value = {figure(test.p_value, 5)}"
        ],
        bad_lines,
    )


def firm_independence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed and expected firm counts by city and designation, with the chi-square test result."""
    return run_firm_independence(
        spark, table_path(data_dir, FIRMS), Warehouse.scratch(spark)
    ).table


def chi_square_all_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of the four categorical columns for independence, to find redundant columns."""
    return pairwise_independence(
        read_table(spark, data_dir, FIRMS), CATEGORICAL_COLUMNS
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality, to find categorical columns suitable for a contingency table."""
    return profile.approx_distinct_counts(
        read_table(spark, data_dir, FIRMS), FIRMS.names
    )
