"""Tests for joining aggregates back to materialized rows without shuffling those rows."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import array_repeat, count, explode, length, lit

from tablewright.llm.settled_rows import (
    REQUIRE_ALL_CLUSTER_KEYS_CONF,
    ROW_ID_COLUMNS,
    MaterializedRows,
)
from tablewright.scratch import stage
from tests.llm.support import assert_same_rows
from tests.support import get_physical_plan, rows_of


def count_letters(spark, n_tasks):
    """Check the letter count of each row and return the physical plan.

    Each text occurs 25 times, and the empty text has no derived rows. Staging discards the derived rows' bucketing.
    """
    materialized = MaterializedRows(
        spark.range(0, 100, 1, n_tasks).selectExpr("repeat('x', int(id % 4)) AS text")
    )
    letters_df = stage(
        materialized.rows.select(
            *ROW_ID_COLUMNS, explode(array_repeat(lit("x"), length("text")))
        )
    )
    counts_df = materialized.with_aggregates(letters_df, count("*").alias("n_letters"))
    plan = get_physical_plan(counts_df)
    assert_same_rows(
        rows_of(counts_df), [("", None), ("x", 1), ("xx", 2), ("xxx", 3)] * 25
    )
    return plan


@pytest.mark.parametrize("n_tasks", [1, 20])
def test_only_derived_rows_are_shuffled(spark, n_tasks):
    tables_before = rows_of(spark.sql("SHOW TABLES"))
    plan = count_letters(spark, n_tasks)
    assert plan.count("Exchange") == 1 and "Sort" not in plan
    assert rows_of(spark.sql("SHOW TABLES")) == tables_before


def test_requiring_all_cluster_keys_preserves_config_and_results(spark):
    strict_session = spark.newSession()
    strict_session.conf.set(REQUIRE_ALL_CLUSTER_KEYS_CONF, "true")
    count_letters(strict_session, 3)
    assert strict_session.conf.get(REQUIRE_ALL_CLUSTER_KEYS_CONF) == "true"
