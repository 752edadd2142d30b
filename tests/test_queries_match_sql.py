"""Test that each query with a reference SQL file matches its results and has a scalable plan."""

from __future__ import annotations

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tablewright import plans, streaming
from tests.support import assert_matches_sql, assert_scalable_plan


def queries_with_sql() -> list:
    cases = []
    for package in (plans, streaming):
        module_infos = pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
        modules = [importlib.import_module(module.name) for module in module_infos]
        for sql_file in sorted(Path(package.__file__).parent.glob("sql/*.sql")):
            (query,) = [
                function
                for module in modules
                if (function := getattr(module, sql_file.stem, None))
                and function.__module__ == module.__name__
            ]
            cases.append(pytest.param(query, sql_file, id=sql_file.stem))
    return cases


def compare(spark, data_dir, query, sql_file):
    result_df = query(spark, data_dir)
    assert_scalable_plan(result_df)
    assert_matches_sql(result_df, sql_file.read_text(encoding="utf-8"), data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons for one data directory concurrently, since each mostly waits on query planning."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    selected = {case["query"]: case["sql_file"] for case in cases}
    with ThreadPoolExecutor(6) as pool:
        yield {
            (query, file): pool.submit(compare, spark, data_dir, query, file)
            for query, file in selected.items()
        }


@pytest.mark.parametrize(("query", "sql_file"), queries_with_sql())
def test_query_matches_reference_sql(comparisons, query, sql_file):
    comparisons[query, sql_file].result()
