"""Compare corpus queries that have a SQL equivalent against DuckDB."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from tablewright.llm import queries
from tests.llm.support import assert_same_rows
from tests.support import assert_scalable_plan, rows_of


@pytest.mark.parametrize(
    "file",
    sorted(Path(queries.__file__).parent.glob("sql/*.sql")),
    ids=lambda file: file.stem,
)
def test_query_matches_reference_sql(spark, sample_dir, file):
    result_df = getattr(queries, file.stem)(spark, sample_dir)
    assert_scalable_plan(result_df)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(file.read_text(encoding="utf-8"))
        assert result_df.columns == expected.columns
        assert_same_rows(rows_of(result_df), expected.fetchall())
