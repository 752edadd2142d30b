"""Numeric type inference and mean imputation for CSV inputs without a declared schema."""

from __future__ import annotations

from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct

from tablewright.functions.columns import col, numeric_columns
from tablewright.operators.constraints import ValidationResult
from tablewright.operators.impute import fill_mean
from tablewright.plans.job import JobResult, union_with_tag
from tablewright.schema import ROW_ID, Field
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.sources.csv_files import read_csv
from tablewright.sources.csv_lines import (
    validate_lines,
    split_valid_and_rejected,
    with_inferred_types,
    clear_valid_line_bytes,
)
from tablewright.sources.datasets import CSV_LINES, CSV_DATASET_SCHEMAS
from tablewright.sources.readers import is_csv, table_path

_FILLED = "_as_filled"


def _infer_delivery_types(lines: DataFrame, dataset: str) -> ValidationResult:
    column_names = CSV_DATASET_SCHEMAS[dataset].titles
    row_id = F.col("line_id").alias(ROW_ID)
    dataset_lines = lines.where(F.col("dataset") == dataset).select(
        row_id, "file_name", "line_bytes"
    )
    fields = [Field(name) for name in column_names]
    rows, bad_lines = split_valid_and_rejected(
        stage(clear_valid_line_bytes(validate_lines(dataset_lines, fields))), fields
    )
    return ValidationResult(
        with_inferred_types(rows.drop("file_name"), column_names, finite_only=True),
        bad_lines,
    )


def _impute_and_unpivot(rows: DataFrame) -> DataFrame:
    """Impute means and unpivot to one row per line and column, with its numeric or text value and a ``filled`` flag."""
    column_names = [name for name in rows.columns if name != ROW_ID]
    numeric_names = [name for name in numeric_columns(rows) if name != ROW_ID]
    structs = []
    for column_name in column_names:
        number_value = (
            col(column_name + _FILLED)
            if column_name in numeric_names
            else lit(None).cast("double")
        )
        text_value = (
            lit(None).cast("string")
            if column_name in numeric_names
            else col(column_name)
        )
        exprs = {
            "column_name": lit(column_name),
            "number_value": number_value,
            "text_value": text_value,
        }
        exprs["filled"] = col(column_name).isNull() & number_value.isNotNull()
        structs.append(struct(*(expr.alias(name) for name, expr in exprs.items())))
    return fill_mean(rows, numeric_names, suffix=_FILLED).select(
        F.col(ROW_ID).alias("line_id"), inline(array(*structs))
    )


def _impute_table(rows: DataFrame) -> DataFrame:
    return fill_mean(rows).orderBy(ROW_ID)


def run_csv_mean_fill(spark: SparkSession, path: str) -> JobResult:
    """Read CSV without a schema, infer the numeric columns, and impute their missing values with the column mean.

    ``path`` points to CSV files with any header, or to a table of raw lines from several datasets. A
    column is numeric if all its values are finite numbers. The main table has one row per field. Each dataset
    is also a side output, typed and in source order; for CSV files that output is named ``filled``.
    """
    if is_csv(spark, path):
        datasets, output_names = {
            PurePosixPath(path).stem: read_csv(spark, path, finite_only=True)
        }, ["filled"]
    else:
        steps = [
            partial(_infer_delivery_types, spark.read.parquet(path), dataset)
            for dataset in CSV_DATASET_SCHEMAS
        ]
        datasets, output_names = dict(
            zip(CSV_DATASET_SCHEMAS, run_concurrently(spark, *steps))
        ), list(CSV_DATASET_SCHEMAS)
    return JobResult(
        union_with_tag(
            {name: _impute_and_unpivot(rows) for name, (rows, _) in datasets.items()},
            "dataset",
        ),
        {
            name: partial(_impute_table, rows)
            for name, (rows, _) in zip(output_names, datasets.values())
        },
        bad_lines=union_with_tag(
            {name: bad_lines for name, (_, bad_lines) in datasets.items()}, "dataset"
        ),
    )


def csv_mean_fill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three CSV datasets in long format, with missing numeric values imputed with the column mean."""
    return run_csv_mean_fill(spark, table_path(data_dir, CSV_LINES)).table
