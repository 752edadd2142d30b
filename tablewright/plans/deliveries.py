"""Delivery ingestion: CSV parsing, schema validation, full reloads and upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg

from tablewright.functions.columns import col
from tablewright.operators.constraints import (
    REASON_COLUMN,
    ValidationResult,
    validate_rows,
    find_violations,
)
from tablewright.plans.job import JobResult, union_with_tag
from tablewright.schema import ROW_ID
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.sources.csv_lines import (
    STRICT_NUMBER_PATTERNS,
    validate_lines,
    infer_types,
    split_valid_and_rejected,
    clear_valid_line_bytes,
)
from tablewright.sources.datasets import (
    CSV_LINES,
    CSV_DATASET_SCHEMAS,
    PORT_MEASURE_COLUMNS,
    PORT_TRAFFIC,
    UNIVERSITIES,
)
from tablewright.sources.keyed_table import KeyedTable
from tablewright.sources.readers import read_source, read_table
from tablewright.sources.warehouse import Warehouse

RELOADED_PORTS_TABLE = "ports"
CURRENT_PORTS_TABLE = "ports_current"
IGNORED_PORTS_TABLE = "ports_ignored"


def _validate_delivery(lines: DataFrame, dataset: str) -> DataFrame:
    dataset_lines = lines.where(F.col("dataset") == dataset).drop("dataset")
    return validate_lines(
        dataset_lines,
        CSV_DATASET_SCHEMAS[dataset].fields,
        spellings=STRICT_NUMBER_PATTERNS,
    )


def _parse_delivery(lines: DataFrame, dataset: str) -> ValidationResult:
    """Parse a dataset's lines once and split them into typed rows and malformed lines."""
    return split_valid_and_rejected(
        stage(clear_valid_line_bytes(_validate_delivery(lines, dataset))),
        CSV_DATASET_SCHEMAS[dataset].fields,
    )


def scan_delivery(lines: DataFrame, dataset: str, warehouse: Warehouse) -> DataFrame:
    """Return a dataset's valid lines as typed rows and write the rest to ``<dataset>_bad_lines`` with reasons."""
    rows, bad_lines = _parse_delivery(lines, dataset)
    warehouse.replace(f"{dataset}_bad_lines", bad_lines)
    return rows.select(CSV_DATASET_SCHEMAS[dataset].names)


def _replace_ports(
    rows: DataFrame, bad_lines: DataFrame | None, warehouse: Warehouse
) -> ValidationResult:
    """Write valid rows to the port table using the Hangul header names, and the rest to ``ports_rejected``.

    Each table is replaced atomically, so an interrupted load is safe to retry.
    """
    accepted, rejected = validate_rows(rows, PORT_TRAFFIC)
    if bad_lines is not None:
        rejected = rejected.unionByName(bad_lines, allowMissingColumns=True)
    renamed = accepted.select(
        *(col(field.name).alias(field.title) for field in PORT_TRAFFIC.fields)
    )
    return ValidationResult(
        *warehouse.replace_all(
            {
                RELOADED_PORTS_TABLE: renamed,
                f"{RELOADED_PORTS_TABLE}_rejected": rejected,
            }
        )
    )


def reload_ports(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the port table with the lines that parse and satisfy its key and size constraints."""
    return _replace_ports(*_parse_delivery(lines, "ports"), warehouse).accepted


def run_port_reload(spark: SparkSession, path: str, warehouse: Warehouse) -> JobResult:
    """Overwrite the keyed port table with a delivery, matching columns by name."""
    rows, bad_lines = read_source(spark, path, PORT_TRAFFIC)
    ports, rejected = _replace_ports(rows, bad_lines, warehouse)
    return JobResult(
        ports,
        {"rejected": lambda: rejected},
        lambda: [f"loaded {ports.count()} ports, rejected {rejected.count()} rows"],
        bad_lines,
    )


def merge_port_delivery(delivery: DataFrame, warehouse: Warehouse) -> ValidationResult:
    """Upsert a delivery into ``ports_current``, keeping the valid row with the highest ``row_id`` per port.

    Returns that table and ``ports_ignored``, which holds invalid rows from all deliveries with their reasons.
    The merge is order-independent and idempotent, including after an interrupted run.
    """
    valid, invalid = validate_rows(delivery, PORT_TRAFFIC, unique_key=False)
    updates = valid.select("port", ROW_ID, *PORT_MEASURE_COLUMNS)
    merged_tables = run_concurrently(
        warehouse.spark,
        lambda: KeyedTable(warehouse, CURRENT_PORTS_TABLE, "port", ROW_ID).merge(
            updates
        ),
        lambda: KeyedTable(warehouse, IGNORED_PORTS_TABLE, ROW_ID, ROW_ID).merge(
            invalid
        ),
    )
    return ValidationResult(*merged_tables)


def csv_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the university CSV lines into typed rows."""
    return scan_delivery(
        read_table(spark, data_dir, CSV_LINES), "universities", Warehouse.scratch(spark)
    )


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type and count the missing values of each column in the three CSV datasets."""
    headers = {
        dataset: schema.titles for dataset, schema in CSV_DATASET_SCHEMAS.items()
    }
    return infer_types(read_table(spark, data_dir, CSV_LINES), headers, by="dataset")


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List malformed CSV lines with their rejection reasons, to report back to the data provider."""
    lines = read_table(spark, data_dir, CSV_LINES)
    validated = {
        name: _validate_delivery(lines, name).select(
            "file_name", "line_id", REASON_COLUMN
        )
        for name in CSV_DATASET_SCHEMAS
    }
    return union_with_tag(validated, "dataset").dropna(subset=REASON_COLUMN)


def port_csv_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and then reload the port CSV lines, and return the resulting table."""
    lines = read_table(spark, data_dir, CSV_LINES)
    warehouse = Warehouse.scratch(spark)
    reload_ports(lines, warehouse)
    return reload_ports(lines, warehouse).withColumnsRenamed(
        {field.title: field.name for field in PORT_TRAFFIC.fields}
    )


def port_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the port rows in two batches, split at the mean row ID, and return the resulting table."""
    rows = read_table(spark, data_dir, PORT_TRAFFIC)
    warehouse = Warehouse.scratch(spark)
    is_first_batch = F.col(ROW_ID) <= int(rows.agg(avg(ROW_ID)).first()[0] or 0)
    merge_port_delivery(rows.where(is_first_batch), warehouse)
    return merge_port_delivery(rows.where(~is_first_batch), warehouse).accepted


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all key, length and precision constraint violations in the port and university tables."""
    violations = {
        schema.name: find_violations(
            read_table(spark, data_dir, schema), schema, ROW_ID
        )
        for schema in (PORT_TRAFFIC, UNIVERSITIES)
    }
    return union_with_tag(violations, "table_name")
