"""Streaming tests of independence between city and designation for each listing year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.independence import ContingencyTable
from tablewright.sources.datasets import FIRMS
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.runner import (
    maintain_summary_table,
    stream_table,
    make_table_overwriter,
)

YEARLY_CONTINGENCY = ContingencyTable("city", "designation", by=("listed_year",))
OBSERVED_TABLE = "yearly_firm_counts"
TESTS_TABLE = "yearly_firm_tests"


def keep_yearly_independence(
    firms: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Maintain observed counts per listing year and recompute the tests from them after each micro-batch."""
    overwrite_tests = make_table_overwriter(warehouse, TESTS_TABLE)

    def recompute_tests(counts_df: DataFrame, batch_id: int) -> None:
        overwrite_tests(
            YEARLY_CONTINGENCY.tests(YEARLY_CONTINGENCY.row_sums(counts_df)), batch_id
        )

    keys_df = firms.select(YEARLY_CONTINGENCY.keys)
    return maintain_summary_table(
        keys_df,
        warehouse,
        OBSERVED_TABLE,
        YEARLY_CONTINGENCY.count,
        YEARLY_CONTINGENCY.merge,
        then=recompute_tests,
        every=every,
    )


def stream_independence_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all firms and return the independence test results for each year."""
    warehouse = Warehouse.scratch(spark)
    keep_yearly_independence(
        stream_table(spark, data_dir, FIRMS), warehouse
    ).awaitTermination()
    return warehouse.read(TESTS_TABLE)
