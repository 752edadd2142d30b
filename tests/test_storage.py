"""Tests for warehouse tables, the shared scratch directory and JDBC reads and writes."""

from __future__ import annotations

import subprocess
import sys
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import col, lit, spark_partition_id

from tablewright.frames import create_small_df
from tablewright.plans import deliveries
from tablewright.plans.footfall import inspection
from tablewright.plans.footfall.tables import read_footfall
from tablewright.schema import Field, TableSchema
from tablewright.scratch import (
    CHECKPOINT_DIR_KEY,
    WAREHOUSE_DIR_KEY,
    materialize,
    get_run_dir,
    scratch_scope,
    get_shared_dir,
    stage,
)
from tablewright.sources.datasets import PORT_TRAFFIC
from tablewright.sources.jdbc import PART, Database
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.readers import read_table
from tablewright.sources.warehouse import Warehouse
from tests.support import assert_rows, records, rows_of


def make_stub_session(master, conf):
    """Return a SparkSession stub with the given master and configuration."""
    return SimpleNamespace(sparkContext=SimpleNamespace(master=master), conf=conf)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_paths = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert (
        set(checkpoint_dir.glob("*/rdd-*")) - existing_paths
        and materialized_df.count() == 5
    )
    assert (
        Path(Warehouse.scratch(spark).folder.removeprefix("file:")).parents[1]
        == checkpoint_dir
    )


def test_scratch_scope_deletes_only_paths_created_in_scope(spark):
    outer_df = stage(spark.range(3))
    existing_paths = set(Path(get_run_dir(spark)).parent.glob("*/*"))
    with scratch_scope(spark):
        assert stage(materialize(outer_df)).count() == 3
        new_paths = set(Path(get_run_dir(spark)).parent.glob("*/*")) - existing_paths
    assert (
        len(new_paths) == 2
        and not any(path.exists() for path in new_paths)
        and outer_df.count() == 3
    )


def test_cluster_does_not_fall_back_to_local_dir_or_embedded_database():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert (
        get_shared_dir(make_stub_session("yarn", {WAREHOUSE_DIR_KEY: "hdfs:///tables"}))
        == "hdfs:///tables"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(
            make_stub_session(
                "yarn", {WAREHOUSE_DIR_KEY: f"file:{Path.cwd()}/spark-warehouse"}
            )
        )
    with pytest.raises(RuntimeError, match="jdbc.url"):
        Database.from_session(make_stub_session("yarn", {}))


def test_replace_overwrites_table_and_is_visible_to_later_runs(spark, warehouse):
    assert not warehouse.exists("harbours")
    warehouse.replace("harbours", spark.range(5))
    warehouse.replace("harbours", spark.range(3))
    assert_rows(
        Warehouse(spark, warehouse.folder, "a_later_catalog").read("harbours"),
        zip(range(3)),
    )
    assert_rows(spark.sql("SELECT * FROM harbours"), zip(range(3)))
    assert_rows(spark.newSession().table(warehouse.table("harbours")), zip(range(3)))


def test_failed_update_preserves_existing_rows(spark, warehouse):
    warehouse.replace("counts", spark.range(100))
    with pytest.raises(Exception, match="stopped"):
        warehouse.update(
            "counts",
            lambda df: df.selectExpr("IF(id = 99, raise_error('stopped'), -id) AS id"),
        )
    assert_rows(
        Warehouse(spark, warehouse.folder, "after_the_stop").read("counts"),
        zip(range(100)),
    )
    assert_rows(warehouse.read("counts"), zip(range(100)))
    assert_rows(
        warehouse.update("counts", lambda df: df.where("id < 2")), zip(range(2))
    )


def test_superseded_table_versions_are_retained_and_listed(spark, warehouse):
    versions = [warehouse.replace("t", spark.range(n_rows)) for n_rows in (1, 2, 3)]
    assert [df.count() for df in versions] == [1, 2, 3]
    assert [spark.read.parquet(path).count() for path in warehouse.superseded("t")] == [
        1,
        2,
    ]


def make_range_df(spark, start, end, version):
    return spark.range(start, end).withColumn("step", lit(version))


def test_small_merge_rewrites_only_affected_partitions(spark, warehouse):
    table = KeyedTable(warehouse, "t", "id", "step", n_parts=20)
    existing_files = set(table.merge(make_range_df(spark, 0, 10_000, 0)).inputFiles())
    updates_df = make_range_df(spark, 9999, 10_001, 1).selectExpr("step", "int(id)")
    merged_df = KeyedTable(warehouse, "t", "id", "step").merge(updates_df)
    assert (
        spark.read.parquet(*set(merged_df.inputFiles()) - existing_files).count() < 1200
    )
    assert_rows(merged_df, [(key, int(key >= 9999)) for key in range(10_001)])


def test_merge_interrupted_between_partitions_completes_on_retry(
    spark, warehouse, monkeypatch
):
    table = KeyedTable(warehouse, "t", "id", "step", n_parts=4)
    commit_partition = KeyedTable._point
    table.merge(make_range_df(spark, 0, 100, 0))

    def commit_partition_then_fail(*args):
        commit_partition(*args)
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(KeyedTable, "_point", commit_partition_then_fail)
        table.merge(make_range_df(spark, 0, 100, 1))
    assert_rows(table.read().select("id"), zip(range(100)))
    assert_rows(
        table.merge(make_range_df(spark, 0, 100, 1)), [(key, 1) for key in range(100)]
    )


def test_merge_raises_when_existing_keyed_table_is_missing_from_catalog(
    spark, warehouse
):
    KeyedTable(warehouse, "t", "id", "step").merge(make_range_df(spark, 0, 3, 0))
    with pytest.raises(LookupError, match="metastore"):
        KeyedTable(
            Warehouse(spark, warehouse.folder, "forgetful"), "t", "id", "step"
        ).merge(make_range_df(spark, 0, 1, 1))


APPLICATION_SCRIPT = """
import sys
from tablewright.schema import Field, TableSchema
from tablewright.session import METASTORE, build_session
from tablewright.sources.declared_table import DeclaredTable
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.warehouse import Warehouse

spark, run = build_session("local[1]", {**METASTORE, "spark.sql.shuffle.partitions": "2"}), int(sys.argv[1])
warehouse, rows = Warehouse(spark, "tables", "kept"), spark.range(run, run + 2).selectExpr("id", f"{run} AS run")
declared = DeclaredTable(warehouse, TableSchema("log", (Field("id", "bigint", size=3), Field("run", size=1))))
if run == 0:
    warehouse.create_view("n_logged", f"SELECT count(*) AS n FROM {declared.name}")
declared.insert(rows)
print(warehouse.read("n_logged").first().n, KeyedTable(warehouse, "latest", "id", "run").merge(rows).count())
"""


def test_metastore_persists_views_and_tables_across_applications(tmp_path, monkeypatch):
    monkeypatch.setenv("PYTHONPATH", str(Path(__file__).parents[1]), prepend=":")
    for run, expected_stdout in enumerate(["2 2", "4 3"]):
        command = [sys.executable, "-c", APPLICATION_SCRIPT, str(run)]
        result = subprocess.run(command, cwd=tmp_path, capture_output=True, text=True)
        assert result.stdout.strip() == expected_stdout, result.stderr[-3000:]


def test_warehouse_rejects_path_traversal_and_unknown_tables(warehouse):
    with pytest.raises(ValueError):
        warehouse.path("../elsewhere")
    with pytest.raises(LookupError):
        warehouse.read("absent")


def test_catalog_tables_reflect_data_and_schema_changes(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "통계 자료"), database="stats")
    for df in (
        spark.range(2),
        spark.range(3),
        spark.range(1).withColumn("항만", lit("똠")),
    ):
        warehouse.replace("ports", df)
        assert_rows(spark.table("stats.ports"), df.collect())


def test_replace_does_not_overwrite_managed_table_with_same_name(spark, tmp_path):
    spark.sql("CREATE DATABASE owned")
    spark.range(4).write.saveAsTable("owned.ports")
    with pytest.raises(ValueError, match="does not belong"):
        Warehouse(spark, str(tmp_path), database="owned").replace(
            "ports", spark.range(1).selectExpr("'x' AS name")
        )
    assert spark.table("owned.ports").count() == 4


def test_store_ranked_is_idempotent(spark, sample_dir, warehouse):
    footfall_df = read_footfall(spark, sample_dir)
    first_run_rows = inspection.store_ranked(footfall_df, warehouse).collect()
    assert_rows(
        inspection.store_ranked(footfall_df.repartition(3), warehouse), first_run_rows
    )


def test_port_merge_handles_out_of_order_batches_and_reports_rejected_rows(
    spark, warehouse
):
    ddl = "port string, row_id long, in_ships long, in_tons long, out_ships long, out_tons long"
    older_df = create_small_df(
        spark, [("가", 1, 1, 1, 1, 1), ("나", 2, 2, 2, 2, 2)], ddl
    )
    newer_df = create_small_df(
        spark,
        [("가", 3, None, 3, 3, 3), ("나", 4, 100_000, 4, 4, 4), (None, 5, 5, 5, 5, 5)],
        ddl,
    )
    for batch_df in (newer_df, older_df, newer_df):
        current_df, rejected_df = deliveries.merge_port_delivery(batch_df, warehouse)
    assert_rows(current_df, [("가", 3, None, 3, 3, 3), ("나", 2, 2, 2, 2, 2)])
    assert_rows(
        rejected_df.select("row_id", "reason"),
        [(4, "in_ships: too_many_digits"), (5, "port: null_key")],
    )


def test_port_merge_retains_rejected_rows_from_all_batches_after_replay(
    spark, sample_dir, warehouse
):
    ports_df = read_table(spark, sample_dir, PORT_TRAFFIC)
    full_load_dfs = deliveries.merge_port_delivery(ports_df, Warehouse.scratch(spark))
    for remainder in (0, 1, 0):
        incremental_dfs = deliveries.merge_port_delivery(
            ports_df.where(col("row_id") % 2 == remainder), warehouse
        )
    for actual_df, expected_df in zip(incremental_dfs, full_load_dfs):
        assert_rows(actual_df, rows_of(expected_df))


def test_jdbc_credentials_are_read_from_session_and_hidden_from_repr():
    # The URL and credentials are dummy test values.
    credentials = {"user": "loader", "password": "not-a-real-secret"}
    conf = {
        f"spark.tablewright.jdbc.{name}": value for name, value in credentials.items()
    }
    conf["spark.tablewright.jdbc.url"] = "jdbc:example:stats"
    database = Database.from_session(make_stub_session("yarn", conf))
    assert (database.url, database.options) == ("jdbc:example:stats", credentials)
    assert "secret" not in repr(database)


def test_jdbc_load_deduplicates_task_attempts_and_retries_only_incomplete_partition(
    spark, monkeypatch
):
    original_append = Database._append
    sent_partitions = []

    def append_with_duplicate_and_partial_writes(database, table, df):
        if table.startswith("incoming") and (
            partitions := {partition for partition, in rows_of(df.select(PART))}
        ):
            sent_partitions.append(partitions)
            if len(sent_partitions) == 1:
                original_append(database, table, df.where(f"{PART} = 0"))
                original_append(
                    database, table, df.where(f"{PART} <> 1 OR `번호` % 2 = 0")
                )
                df = df.where("raise_error('executor lost') IS NULL")
        original_append(database, table, df)

    monkeypatch.setattr(Database, "_append", append_with_duplicate_and_partial_writes)
    database = Database.from_session(spark)
    rows = [*((n, "똠 ") for n in range(60)), (None, None), (2**40, "😀")]
    assert (
        database.replace_table(
            "retried", create_small_df(spark, rows, "`번호` long, name string")
        )
        == 62
    )
    assert sent_partitions == [{0, 1, 2, 3}, {1}]
    assert_rows(database.read_table(spark, "retried", split_by="번호"), rows)


def test_long_text_is_stored_without_truncation_or_rejected(spark):
    database = Database.from_session(spark)
    schema = TableSchema("notes", (Field("free"), Field("sized", size=4500)))
    for rows in ([("a", "b")], [("😀" * 5000, "긴" * 4500)]):
        database.load_declared(
            schema, create_small_df(spark, rows, "free string, sized string")
        )
    with pytest.raises(Py4JJavaError):
        database.load_declared(
            schema,
            create_small_df(spark, [("a", "긴" * 5000)], "free string, sized string"),
        )
    assert_rows(database.read_table(spark, "notes"), rows)


@pytest.mark.parametrize(
    "ids",
    [
        [*range(2000), 2**62],
        [
            -(2**63),
            2**63 - 1,
            *(2**power + n for power in range(6, 60) for n in range(30)),
        ],
        [],
    ],
    ids=["one remote", "ever sparser", "none"],
)
def test_jdbc_read_balances_partitions_for_skewed_ids(spark, ids):
    database = Database.from_session(spark)
    rows = [*zip(ids), (None,)]
    database.replace_table("uneven", create_small_df(spark, rows, "id long"))
    result_df = database.read_table(spark, "uneven", split_by="id")
    assert_rows(result_df, rows)
    max_partition_rows = max(
        n_rows for _, n_rows in rows_of(result_df.groupBy(spark_partition_id()).count())
    )
    assert max_partition_rows <= 1.5 * len(rows) / database.connections + 1
