"""Firm register: a table with a declared schema, loaded by inserts, and a persistent view aggregating it by city."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from tablewright.operators.constraints import validate_rows
from tablewright.plans.job import JobResult, union_with_tag
from tablewright.scratch import materialize
from tablewright.sources.datasets import FIRMS
from tablewright.sources.declared_table import DeclaredTable
from tablewright.sources.readers import read_source, table_path, align_to_schema
from tablewright.sources.warehouse import Warehouse

REGISTER_SCHEMA = replace(FIRMS, name="registered_firms")
CITY_VIEW = "registered_firms_by_city"
REJECTED_TABLE = "registered_firms_rejected"
CITY_SUMMARY_SQL = """
    SELECT city, count(*) AS n_rows, count(DISTINCT firm_name) AS n_firms, max(listed_year) AS last_year
    FROM {register}
    GROUP BY city
"""


def reset_register(warehouse: Warehouse) -> DeclaredTable:
    """Create or truncate the register table, and create its city summary view."""
    register = DeclaredTable(warehouse, REGISTER_SCHEMA)
    register.empty()
    warehouse.create_view(CITY_VIEW, CITY_SUMMARY_SQL.format(register=register.name))
    return register


def run_firm_register(
    spark: SparkSession, path: str, warehouse: Warehouse
) -> JobResult:
    """Run the firm register's annual load cycle and snapshot the city summary view after each stage.

    ``history`` inserts firms whose listing year is null or before the latest year, ``appended`` adds the
    latest year's firms, and ``reloaded`` overwrites the table with only that year's firms. Any session can
    then read the warehouse's ``registered_firms`` and ``registered_firms_by_city``.
    """
    rows, bad_lines = read_source(spark, path, FIRMS)
    firms = align_to_schema(rows, FIRMS)
    accepted, rejected = validate_rows(firms, REGISTER_SCHEMA)
    rejected, register = warehouse.replace(REJECTED_TABLE, rejected), reset_register(
        warehouse
    )
    is_latest = coalesce(
        col("listed_year") == lit(firms.agg(F.max("listed_year")).first()[0]),
        lit(False),
    )
    stages = {
        "history": (register.insert, ~is_latest),
        "appended": (register.insert, is_latest),
        "reloaded": (register.reload, is_latest),
    }
    snapshots = {}
    for name, (write, predicate) in stages.items():
        write(accepted.where(predicate))
        snapshots[name] = materialize(spark.table(warehouse.table(CITY_VIEW)))
    return JobResult(
        union_with_tag(snapshots, "stage"),
        {"rejected": lambda: rejected},
        lambda: [
            f"{register.name} holds {register.read().count()} rows, rejected {rejected.count()}"
        ],
        bad_lines,
    )


def firm_register_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, distinct firm count and latest listing year per city after each load stage."""
    return run_firm_register(
        spark, table_path(data_dir, FIRMS), Warehouse.scratch(spark)
    ).table
