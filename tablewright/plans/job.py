"""Shared job utilities, including the result type and schema-validated table loading."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from tablewright.functions.columns import col, cols
from tablewright.operators.constraints import ValidationResult, validate_rows
from tablewright.schema import TableSchema
from tablewright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class JobResult:
    """A job's main table, plus its lazily evaluated side outputs and report.

    ``bad_lines`` holds the CSV input lines that could not be parsed.
    """

    table: DataFrame
    side_outputs: Mapping[str, Callable[[], DataFrame]] = field(default_factory=dict)
    report: Callable[[], list[str]] = list
    bad_lines: DataFrame | None = None

    def side(self, name: str) -> DataFrame:
        """Build and return the named side output."""
        return self.side_outputs[name]()

    def store(self, warehouse: Warehouse, name: str) -> list[str]:
        """Write the main table as ``name`` and every other output as ``name_<output>``, and return the table names."""
        builders = {name: lambda: self.table} | {
            f"{name}_{output}": build for output, build in self.side_outputs.items()
        }
        if self.bad_lines is not None:
            builders[f"{name}_bad_lines"] = lambda: self.bad_lines
        for table_name, build in builders.items():
            warehouse.replace(table_name, build())
        return list(builders)


def loaded_table_name(schema: TableSchema) -> str:
    """Return the name of the table that ``load_table`` writes valid rows to."""
    return f"{schema.name}_loaded"


def load_table(
    warehouse: Warehouse, df: DataFrame, schema: TableSchema
) -> ValidationResult:
    """Create or replace ``<table>_loaded`` with rows that pass schema validation and ``<table>_rejected`` with the rest."""
    accepted, rejected = validate_rows(df, schema)
    return ValidationResult(
        *warehouse.replace_all(
            {loaded_table_name(schema): accepted, f"{schema.name}_rejected": rejected}
        )
    )


def union_with_tag(
    tables: Mapping[str, DataFrame], tag_column: str = "technique"
) -> DataFrame:
    """Union the tables by column name, prepending a column with each row's source table name."""
    return reduce(
        DataFrame.unionByName,
        (df.select(lit(name).alias(tag_column), "*") for name, df in tables.items()),
    )


def explode_variants(
    df: DataFrame,
    variants: Mapping[str, Mapping[str, Column]],
    tag_column: str = "technique",
) -> DataFrame:
    """Emit each row once per entry in ``variants``, prepending the variant's name and applying its column overrides.

    Unlike a union of one DataFrame per variant, this scans ``df`` only once.
    """
    changed_columns = [
        name
        for name in df.columns
        if any(name in overrides for overrides in variants.values())
    ]
    variant_structs = [
        struct(
            lit(label).alias(tag_column),
            *(overrides.get(name, col(name)).alias(name) for name in changed_columns),
        )
        for label, overrides in variants.items()
    ]
    unchanged_columns = [name for name in df.columns if name not in changed_columns]
    return df.select(*cols(unchanged_columns), inline(array(*variant_structs))).select(
        cols([tag_column, *df.columns])
    )


def figure(value: float | None, decimals: int) -> str:
    """Format a number for a report, or return "undefined" for ``None``."""
    return "undefined" if value is None else f"{value:.{decimals}f}"
