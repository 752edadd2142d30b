"""Streaming ingestion of spring-test CSV lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.constraints import REASON_COLUMN
from tablewright.sources.csv_lines import (
    STRICT_NUMBER_PATTERNS,
    validate_lines,
    split_valid_and_rejected,
    clear_valid_line_bytes,
)
from tablewright.sources.datasets import CSV_LINES, SPRING_TESTS
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.runner import write_append_stream, stream_table

LINES_TABLE = "spring_lines"
TESTS_TABLE = "spring_tests_received"
BAD_LINES_TABLE = "spring_tests_bad_lines"


def ingest_spring_tests(
    lines: DataFrame, warehouse: Warehouse, *, every: str | None = None
) -> StreamingQuery:
    """Append each spring-test line exactly once, with typed values if valid or a rejection reason if not.

    Both are committed together to one table partitioned by ``outcome``, with a view for each outcome.
    """
    springs_df = lines.where(col("dataset") == "springs").select(
        "line_id", "file_name", "line_bytes"
    )
    validated_df = clear_valid_line_bytes(
        validate_lines(
            springs_df, SPRING_TESTS.fields, spellings=STRICT_NUMBER_PATTERNS
        )
    )
    labeled_df = validated_df.withColumn(
        "outcome", when(col(REASON_COLUMN).isNull(), "good").otherwise("bad")
    )
    query = write_append_stream(
        labeled_df, warehouse, LINES_TABLE, partition_by=["outcome"], every=every
    )
    valid_df, rejected_df = split_valid_and_rejected(validated_df, SPRING_TESTS.fields)
    for view_name, outcome, view_df in (
        (TESTS_TABLE, "good", valid_df),
        (BAD_LINES_TABLE, "bad", rejected_df),
    ):
        columns = ", ".join(view_df.columns)
        warehouse.create_view(
            view_name,
            f"SELECT {columns} FROM {warehouse.table(LINES_TABLE)} WHERE outcome = '{outcome}'",
        )
    return query


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all CSV lines and return the valid, typed spring-test records."""
    warehouse = Warehouse.scratch(spark)
    ingest_spring_tests(
        stream_table(spark, data_dir, CSV_LINES), warehouse
    ).awaitTermination()
    return warehouse.read(TESTS_TABLE)
