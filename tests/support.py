"""Test helpers for comparing DataFrames and reading test data without Spark."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import BROADCAST_BYTES_KEY
from tests.odd_tables import TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def session_with_broadcast_limit(spark: SparkSession, max_bytes: int) -> SparkSession:
    """Create a separate session that only broadcasts lookup tables of up to ``max_bytes``."""
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_KEY, str(max_bytes))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def rows_of(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples."""
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def records(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, without Spark."""
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pylist()


def read_complete_rows(
    data_dir: str, table_name: str, columns: Sequence[str]
) -> pd.DataFrame:
    """Read the rows where all ``columns`` are finite, indexed and sorted by ``row_id``."""
    pdf = (
        pq.read_table(Path(data_dir) / f"{table_name}.parquet")
        .to_pandas()
        .set_index("row_id")
        .sort_index()
    )
    return pdf[np.isfinite(pdf[list(columns)].astype(float)).all(axis=1)]


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    return (
        exact_values,
        [round(value, 6) for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(left: object, right: object, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` contains exactly the expected rows, in any order. Doubles may differ by ``tolerance``."""
    actual = sorted(rows_of(df), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}: {actual[:20]}"
    for left, right in zip(actual, expected):
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(left, right, strict=True)
        ), f"{left} instead of {right}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame | str) -> None:
    """Assert that the plan has no keyless join, row-at-a-time Python UDF, or single-partition window or grouped map."""
    plan = df if isinstance(df, str) else get_physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    assert not re.search(
        r"(Window|FlatMapGroupsIn\w+) \[.*\n(.*Sort \[.*\n)?.*Exchange SinglePartition",
        plan,
    ), plan


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the schema and rows that DuckDB returns for ``sql`` over the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(sql)
        types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(
            zip(expected.columns, types)
        ), f"{df.dtypes} instead of {expected.columns}, {types}"
        assert_rows(df, expected.fetchall())
