"""Catalog tables created with explicit DDL and loaded with ``INSERT`` to preserve their column types and sizes."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import length, lit, raise_error, when

from tablewright.functions.columns import col, quote
from tablewright.schema import Field, TableSchema
from tablewright.session import temporary_settings
from tablewright.sources.warehouse import Warehouse

# The metadata key under which Spark stores the declared type of a column that queries see as a plain string.
DECLARED_TYPE_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def _sql_type(field: Field) -> str:
    if field.size is None:
        return field.type
    return (
        f"VARCHAR({field.size})"
        if field.type == "string"
        else f"DECIMAL({field.size}, 0)"
    )


def _enforce_max_length(text: Column, name: str, max_length: int) -> Column:
    """Raise on values over ``max_length``, even if the excess is trailing spaces that ``VARCHAR`` would silently trim."""
    length_error = raise_error(
        f"a value of {name} exceeds the declared length of {max_length}"
    )
    return when(length(text.cast("string")) > max_length, length_error).otherwise(text)


class DeclaredTable:
    """A warehouse table with the columns of ``schema``; sized strings are ``VARCHAR`` and sized integers ``DECIMAL``.

    An empty table is created if the catalog has none. After that, the catalog schema is authoritative and Spark
    enforces it on inserts from any writer. Spark does not enforce keys; ``constraints.validate_rows`` does.
    """

    def __init__(self, warehouse: Warehouse, schema: TableSchema) -> None:
        self.warehouse, self.schema = warehouse, schema
        self.name = warehouse.table(schema.name)
        if not warehouse.owns(schema.name):
            column_defs = ", ".join(
                f"{quote(field.name)} {_sql_type(field)}" for field in schema.fields
            )
            locations = warehouse.complete_folders(schema.name)
            statement = f"CREATE TABLE {self.name} ({column_defs}) USING parquet LOCATION :folder"
            warehouse.spark.sql(
                statement,
                {
                    "folder": (
                        locations[-1]
                        if locations
                        else warehouse.new_folder(schema.name)
                    )
                },
            )
            if not locations:
                self.insert(self._no_rows())
        if warehouse.publishes:
            warehouse.publish(schema.name)

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.warehouse.read(self.schema.name)

    def insert(self, df: DataFrame) -> None:
        """Append ``df``, matching columns by name or header. Optional columns may be omitted.

        If a column cannot be safely cast to its declared type, or any value does not fit, nothing is inserted.
        """
        self._aligned(df).write.insertInto(self.name)

    def reload(self, df: DataFrame) -> None:
        """Overwrite the table in one step, with the same checks as ``insert``. ``df`` may read from the table itself."""
        spark = self.warehouse.spark
        location = self.warehouse.new_folder(self.schema.name)
        staging_table = self.warehouse.table(f"incoming_{uuid.uuid4().hex}")
        spark.sql(
            f"CREATE TABLE {staging_table} LIKE {self.name} LOCATION :folder",
            {"folder": location},
        )
        try:
            self._aligned(df).write.insertInto(staging_table)
        finally:
            spark.sql(f"DROP TABLE {staging_table}")
        # Without this setting, Spark would report the table's VARCHAR columns as plain strings after relocation.
        with temporary_settings(
            spark, {"spark.sql.preserveCharVarcharTypeInfo": "true"}
        ):
            self.warehouse.relocate(self.schema.name, location)

    def empty(self) -> None:
        """Truncate the table, keeping its definition and dependent views."""
        self.reload(self._no_rows())

    def _no_rows(self) -> DataFrame:
        return self.warehouse.spark.range(0).select(
            *(lit(None).alias(name) for name in self.schema.names)
        )

    def _aligned(self, df: DataFrame) -> DataFrame:
        """Align ``df`` to the table's column order, since ``insertInto`` resolves columns by position."""
        table_schema = self.warehouse.spark.table(self.name).schema
        declared_types = {
            column.name: column.metadata.get(DECLARED_TYPE_METADATA_KEY, "")
            for column in table_schema
        }
        fields_by_name = {field.name: field for field in self.schema.fields}
        fields = [
            fields_by_name.get(name, Field(name, required=False))
            for name in declared_types
        ]
        if unknown_columns := [
            name
            for name in df.columns
            if not any(field.answers_to(name) for field in fields)
        ]:
            raise ValueError(f"{self.name} has no columns {unknown_columns}")
        values = []
        for field in fields:
            matching_columns = [name for name in df.columns if field.answers_to(name)]
            if len(matching_columns) > 1 or (field.required and not matching_columns):
                raise ValueError(
                    f"{self.name} needs one column for {field.name!r}, not {matching_columns}"
                )
            value = col(matching_columns[0]) if matching_columns else lit(None)
            if varchar_match := re.fullmatch(
                r"varchar\((\d+)\)", declared_types[field.name]
            ):
                value = _enforce_max_length(value, field.name, int(varchar_match[1]))
            values.append(value)
        return df.select(values).toDF(*declared_types)
