"""Shared readers for all jobs: load a table with a declared schema from Parquet or CP949 CSV files."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.functions.columns import cols
from tablewright.schema import TableSchema
from tablewright.sources import filesystem
from tablewright.sources.csv_files import read_csv

CSV_SUFFIXES = (".csv", ".CSV", ".csv.gz")


class Source(NamedTuple):
    """A table's rows and, for CSV sources, the lines that could not be parsed."""

    rows: DataFrame
    bad_lines: DataFrame | None = None


def is_csv(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a CSV file or a directory containing CSV files."""
    csv_glob = f"{filesystem.escape_glob(path)}/*{{{','.join(CSV_SUFFIXES)}}}"
    return path.endswith(CSV_SUFFIXES) or (
        not path.endswith(".parquet") and filesystem.has_glob_match(spark, csv_glob)
    )


def read_source(spark: SparkSession, path: str, schema: TableSchema) -> Source:
    """Read a Parquet table or CSV files with a header. CSV rows are assigned a ``row_id`` in source order."""
    df, bad_lines_df = (
        read_csv(spark, path, schema)
        if is_csv(spark, path)
        else (spark.read.parquet(path), None)
    )
    missing_columns = {field.name for field in schema.fields if field.required} - set(
        df.columns
    )
    if missing_columns:
        raise ValueError(
            f"{path} lacks the columns {sorted(missing_columns)} of {schema.name}"
        )
    return Source(df, bad_lines_df)


def align_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select only the schema's columns, filling missing optional columns with nulls."""
    null_columns = {
        field.name: lit(None).cast(field.type)
        for field in schema.fields
        if field.name not in df.columns
    }
    return df.withColumns(null_columns).select(cols(schema.names))


def table_path(data_dir: str, schema: TableSchema) -> str:
    """Return the table's Parquet path under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{schema.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read one table from a directory of Parquet tables."""
    return read_source(spark, table_path(data_dir, schema), schema).rows
