"""Incremental refresh of the cube of attending students."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.plans.universities import CUBE_TABLE, STUDENT_CUBE, clear_unreported
from tablewright.sources.datasets import UNIVERSITIES
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.runner import maintain_summary_table, stream_table


def keep_student_cube(
    universities: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Merge incoming schools into all eight cuboids of the stored cube, which the batch job may have initialized."""
    schools_df = clear_unreported(universities).select(
        *STUDENT_CUBE.dimensions, *STUDENT_CUBE.measures
    )
    return maintain_summary_table(
        schools_df,
        warehouse,
        CUBE_TABLE,
        STUDENT_CUBE.build,
        STUDENT_CUBE.merge,
        every=every,
    )


def stream_cube_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all universities and return the resulting cube."""
    warehouse = Warehouse.scratch(spark)
    keep_student_cube(
        stream_table(spark, data_dir, UNIVERSITIES), warehouse
    ).awaitTermination()
    return warehouse.read(CUBE_TABLE)
