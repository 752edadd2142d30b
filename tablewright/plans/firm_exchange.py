"""Exchange of firm data with other offices as multiline CP949 CSV files, with one product per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_count, replace

from tablewright.operators.constraints import ValidationResult
from tablewright.plans.job import JobResult
from tablewright.sources.csv_export import write_csv
from tablewright.sources.csv_files import read_csv
from tablewright.sources.datasets import FIRMS
from tablewright.sources.readers import read_source, table_path, align_to_schema
from tablewright.sources.warehouse import Warehouse

DELIVERIES_DIR = "firm_deliveries"
UNENCODABLE_TABLE = "firms_undelivered"


def export_firms(firms: DataFrame, warehouse: Warehouse) -> str:
    """Export firms to a new directory, so reruns never append to an earlier export, and return its path.

    Firms that cannot be encoded in CP949 are written to ``firms_undelivered`` with their rejection reasons.
    """
    export_rows = align_to_schema(firms, FIRMS).withColumn(
        "products", replace("products", lit(", "), lit(",\n"))
    )
    export_dir = warehouse.new_folder(DELIVERIES_DIR)
    warehouse.replace(UNENCODABLE_TABLE, write_csv(export_rows, export_dir, FIRMS))
    return export_dir


def import_firms(spark: SparkSession, path: str) -> ValidationResult:
    """Read a CSV delivery and return its firms, with a product line count in ``n_lines``, and its malformed records."""
    firms, bad_lines = read_csv(spark, path, FIRMS)
    n_lines = regexp_count("products", lit("\n")) + 1
    return ValidationResult(
        align_to_schema(firms, FIRMS).withColumn("n_lines", n_lines), bad_lines
    )


def run_firm_csv_exchange(
    spark: SparkSession, path: str, warehouse: Warehouse
) -> JobResult:
    """Export firms as CP949 CSV with one product per line, then read the files back as a consumer would."""
    firms, bad_lines = read_source(spark, path, FIRMS)
    export_dir = export_firms(firms, warehouse)
    (imported, malformed), rejected = import_firms(spark, export_dir), warehouse.read(
        UNENCODABLE_TABLE
    )
    return JobResult(
        imported,
        {"rejected": lambda: rejected, "unreadable": lambda: malformed},
        lambda: [
            f"delivered {imported.count()} firms to {export_dir}, rejected {rejected.count()} rows"
        ],
        bad_lines,
    )


def firm_csv_exchange_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all CP949-encodable firms after a CSV round trip."""
    return run_firm_csv_exchange(
        spark, table_path(data_dir, FIRMS), Warehouse.scratch(spark)
    ).table
