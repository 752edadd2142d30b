"""Load the university table and build the OLAP cube of attending students."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.cube import Cube
from tablewright.operators.impute import sentinel_to_null
from tablewright.plans.job import JobResult, load_table, loaded_table_name
from tablewright.sources.datasets import UNIVERSITIES, UNIVERSITY_COUNT_COLUMNS
from tablewright.sources.readers import read_source, read_table, table_path
from tablewright.sources.warehouse import Warehouse

# "총계" is Korean for "total".
STUDENT_CUBE = Cube(
    ("province", "school_type", "founder"),
    ("attending",),
    count="n_schools",
    total_label="총계",
)
CUBE_VIEW = "student_cube"
CUBE_TABLE = "student_cuboids"
RAW_TABLE = "universities_unchecked"


def clear_unreported(universities: DataFrame) -> DataFrame:
    """Replace the -1 sentinel for unreported counts with null."""
    return sentinel_to_null(universities, UNIVERSITY_COUNT_COLUMNS)


def store_cube(universities: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write all eight cuboids, sorted by cuboid to enable row group skipping on read."""
    return warehouse.replace(
        CUBE_TABLE, STUDENT_CUBE.build(universities).sortWithinPartitions("cuboid")
    )


def read_cuboid(warehouse: Warehouse, kept: Collection[str]) -> DataFrame:
    """Read attending student totals, grouped by the dimensions in ``kept``, from the materialized cube."""
    return STUDENT_CUBE.slice(warehouse.read(CUBE_TABLE), kept).drop(STUDENT_CUBE.count)


def run_university_cube(
    spark: SparkSession, path: str, warehouse: Warehouse
) -> JobResult:
    """Load the universities and sum attending students for all eight cuboids of province, school type and founder.

    The ``student_cube`` view is defined by the cube query, so it reflects later loads. Each cuboid is a side
    output named after its dimensions and read from the materialized ``student_cuboids`` table.
    """
    raw_df, bad_lines = read_source(spark, path, UNIVERSITIES)
    universities, rejected = load_table(
        warehouse, clear_unreported(raw_df), UNIVERSITIES
    )
    cube_df = store_cube(universities, warehouse)
    warehouse.create_view(
        CUBE_VIEW, STUDENT_CUBE.query(warehouse.table(loaded_table_name(UNIVERSITIES)))
    )
    warehouse.publish(CUBE_VIEW)
    cuboids = {
        "by_" + "_".join(dimensions) if dimensions else "grand_total": partial(
            read_cuboid, warehouse, dimensions
        )
        for dimensions in STUDENT_CUBE.cuboids()
    }
    return JobResult(
        cube_df.drop(STUDENT_CUBE.count),
        {"rejected": lambda: rejected, **cuboids},
        lambda: [
            f"loaded {universities.count()} schools, rejected {rejected.count()} rows"
        ],
        bad_lines,
    )


def university_cube_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cube of attending students for the university rows that satisfy the declared column sizes."""
    return run_university_cube(
        spark, table_path(data_dir, UNIVERSITIES), Warehouse.scratch(spark)
    ).table


def cuboid_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the cube for all universities and read back attending students by province and founder."""
    warehouse = Warehouse.scratch(spark)
    store_cube(clear_unreported(read_table(spark, data_dir, UNIVERSITIES)), warehouse)
    return read_cuboid(warehouse, ["province", "founder"])


def sentinel_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw university table, update its -1 sentinels to null, and return the updated table."""
    warehouse = Warehouse.scratch(spark)
    warehouse.replace(RAW_TABLE, read_table(spark, data_dir, UNIVERSITIES))
    return warehouse.update(RAW_TABLE, clear_unreported)
