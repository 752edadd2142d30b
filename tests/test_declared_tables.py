"""Tests that declared tables enforce their schema and persistent views reflect writes. All firms are synthetic."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException

from tablewright.frames import create_small_df
from tablewright.plans import firm_register
from tablewright.sources.datasets import FIRMS, PORT_TRAFFIC
from tablewright.sources.declared_table import DeclaredTable
from tablewright.sources.readers import table_path
from tablewright.sources.warehouse import Warehouse
from tests.support import assert_rows, records, rows_of

PORTS = PORT_TRAFFIC.select("port", "in_ships")


def describe_columns(spark, table):
    return [row[:2] for row in rows_of(spark.sql(f"DESCRIBE {table.name}"))]


def test_writes_resolve_columns_by_name_or_header_and_preserve_schema(spark, warehouse):
    table = DeclaredTable(warehouse, PORTS)
    table.insert(spark.sql("SELECT 7Y AS IN_SHIPS, '똠' AS port"))
    table.insert(spark.sql("SELECT '나 ' AS `항만`, -99999 AS `입항선박수`"))
    assert_rows(table.read(), [("똠", 7), ("나 ", -99_999)])
    table.reload(table.read().where("in_ships > 0"))
    assert_rows(
        DeclaredTable(
            Warehouse(spark, warehouse.folder, "declared_later"), PORTS
        ).read(),
        [("똠", 7)],
    )
    table.empty()
    assert table.read().isEmpty()
    assert describe_columns(spark, table) == [
        ("port", "varchar(20)"),
        ("in_ships", "decimal(5,0)"),
    ]


@pytest.mark.parametrize(
    "misfit",
    [
        "repeat('긴', 12 + id) AS port, 1 AS in_ships",
        "rpad('a', int(12 + id), ' ') AS port, 1 AS in_ships",
        "'a' AS port, 99991 + id AS in_ships",
        "'a' AS port, 'many' AS in_ships",
        "'a' AS port",
        "'a' AS port, 1 AS in_ships, 2 AS unknown",
    ],
)
def test_schema_violation_raises_and_leaves_table_unchanged(spark, warehouse, misfit):
    table = DeclaredTable(warehouse, PORTS)
    table.insert(spark.sql("SELECT 'kept' AS port, 1 AS in_ships"))
    for write in (table.insert, table.reload):
        with pytest.raises((PySparkException, ValueError)):
            write(spark.sql(f"SELECT {misfit} FROM range(0, 10, 1, 2)"))
    assert_rows(table.read(), [("kept", 1)])


def test_length_limit_is_enforced_on_sql_insert_from_another_session(spark, warehouse):
    table = DeclaredTable(warehouse, PORTS)
    table.empty()
    with pytest.raises(PySparkException, match="EXCEED_LIMIT_LENGTH"):
        spark.newSession().sql(f"INSERT INTO {table.name} VALUES (repeat('a', 21), 1)")


def test_view_reflects_appends_and_reloads_in_another_session(spark, warehouse):
    register = firm_register.reset_register(warehouse)
    other_session = spark.newSession()
    ddl = "designation string, city string, firm_name string"
    view = warehouse.table(firm_register.CITY_VIEW)
    assert_rows(other_session.table(view), [])
    for n_inserts in (1, 2):
        register.insert(
            create_small_df(spark, [("new", "가", "one"), ("new", None, None)], ddl)
        )
        assert_rows(
            other_session.table(view),
            [("가", n_inserts, 1, None), (None, n_inserts, 0, None)],
        )
    register.reload(create_small_df(spark, [("new", "나", "two")], ddl))
    assert_rows(other_session.table(view), [("나", 1, 1, None)])


def test_register_job_is_idempotent_and_stores_or_rejects_every_firm(
    spark, sample_dir, warehouse
):
    first_run, second_run = (
        firm_register.run_firm_register(spark, table_path(sample_dir, FIRMS), warehouse)
        for _ in range(2)
    )
    assert_rows(second_run.table, rows_of(first_run.table))
    reasons = [row[-1] for row in rows_of(second_run.side("rejected"))]
    n_stored = sum(
        n_rows
        for stage, _, n_rows, *_ in rows_of(second_run.table)
        if stage == "appended"
    )
    assert reasons and all("too_long" in reason for reason in reasons)
    assert n_stored + len(reasons) == len(records(sample_dir, "firms"))
