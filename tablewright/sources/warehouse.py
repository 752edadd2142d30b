"""A Spark catalog database whose tables are stored as Parquet under one directory.

Overwriting Parquet in place deletes the old data before the new data exists. A table is therefore replaced by
writing a new version directory and then updating its catalog location, so a failed write leaves it unchanged.
This module never deletes files. It assumes a single writer per table at a time.
"""

from __future__ import annotations

import atexit
import json
import re
from collections.abc import Callable, Mapping
from datetime import datetime, timezone
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright.scratch import new_scratch_path
from tablewright.session import run_concurrently
from tablewright.sources import filesystem

SUCCESS_MARKER = "/_SUCCESS"


def _validate_name(name: str) -> str:
    if not re.fullmatch(r"\w+", name, re.ASCII):
        raise ValueError(
            f"the catalog takes names of ASCII letters, digits and underscores, unlike {name!r}"
        )
    return name.lower()


def _drop_scratch_database(spark: SparkSession, database: str) -> None:
    if spark.sparkContext._jsc is not None:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


class Warehouse:
    """Manages the tables and views in ``database``, whose default name is derived from ``folder``.

    They are visible to every session in the application, and to other applications if Spark has a
    metastore. With ``publishes``, each is also exposed as a temporary view under its unqualified name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str | None = None,
        *,
        publishes: bool = True,
    ):
        self.spark = spark
        self.folder = filesystem.qualify_path(spark, folder)
        self.database = _validate_name(
            database or f"warehouse_{sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        self.publishes = publishes
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION :folder",
            {"folder": self.folder},
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse that publishes no temporary views and is dropped on application exit."""
        warehouse = cls(spark, new_scratch_path(spark), publishes=False)
        atexit.register(_drop_scratch_database, spark, warehouse.database)
        return warehouse

    def table(self, name: str) -> str:
        """Return the qualified name of a table or view, for use in SQL from any session."""
        return f"`{self.database}`.`{_validate_name(name)}`"

    def path(self, name: str) -> str:
        """Return the base directory of table ``name``."""
        return f"{self.folder}/{_validate_name(name)}"

    def new_folder(self, name: str, label: str = "") -> str:
        """Return a new timestamped version path under ``path`` without creating it."""
        return f"{self.path(name)}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}{label}"

    def exists(self, name: str) -> bool:
        """Return whether ``name`` exists in the catalog, recovering it from storage if possible.

        Without a metastore, catalog entries are lost when the application exits. A table fully
        written by an earlier application is then re-registered at its latest complete version.
        """
        if self.spark.catalog.tableExists(self.table(name)):
            return True
        if version_paths := self.complete_folders(name):
            self.register(
                name,
                self.spark.read.parquet(version_paths[-1]).schema,
                version_paths[-1],
            )
        return bool(version_paths)

    def describe(self, name: str) -> dict:
        """Return catalog metadata for a table or view, such as its ``type``, ``columns`` and ``location``."""
        return json.loads(
            self.spark.sql(
                f"DESCRIBE TABLE EXTENDED {self.table(name)} AS JSON"
            ).collect()[0][0]
        )

    def read(self, name: str) -> DataFrame:
        """Read a table or view, refreshing cached metadata to pick up writes from other sessions or streams."""
        if not self.exists(name):
            raise LookupError(f"there is no table {name!r} in {self.folder}")
        sources = [name]
        if self.describe(name)["type"] == "VIEW":
            catalog_entries = self.spark.sql(
                f"SHOW TABLES IN `{self.database}`"
            ).collect()
            sources = [
                entry.tableName for entry in catalog_entries if not entry.isTemporary
            ]
        for source in sources:
            if self.describe(source)["type"] != "VIEW":
                self.spark.catalog.refreshTable(self.table(source))
        return self.spark.table(self.table(name))

    def replace(self, name: str, df: DataFrame, folder: str | None = None) -> DataFrame:
        """Create or replace the table and return it. ``folder``, if given, must come from ``new_folder``."""
        folder = folder or self.new_folder(name)
        df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        self.register(name, df.schema, folder)
        return self.spark.table(self.table(name))

    def replace_all(self, tables: Mapping[str, DataFrame]) -> list[DataFrame]:
        """Replace several tables concurrently and return them in input order. Each commits independently."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace, name, df) for name, df in tables.items()),
        )

    def update(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Replace the table with the result of applying ``transform`` to its current rows."""
        return self.replace(name, transform(self.read(name)))

    def create_view(self, name: str, query: str) -> None:
        """Create or replace a view. Its query is re-evaluated on every read."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table(name)} AS {query}")
        if self.publishes:
            self.publish(name)

    def publish(self, name: str) -> None:
        """Expose a table or view to this session as a temporary view under its unqualified name."""
        self.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW `{name}` AS SELECT * FROM {self.table(name)}"
        )

    def register(self, name: str, schema: StructType, folder: str) -> None:
        """Register the Parquet files in ``folder`` as external table ``name``."""
        qualified_name = self.table(name)
        if (
            self.owns(name)
            and self.spark.table(qualified_name).schema.simpleString()
            == schema.simpleString()
        ):
            self.relocate(name, folder)
        else:
            # Dropping an external table removes its catalog entry but keeps its data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {qualified_name}")
            self.spark.catalog.createTable(qualified_name, folder, "parquet", schema)
        if self.publishes:
            self.publish(name)

    def relocate(self, name: str, folder: str) -> None:
        """Atomically set the table's location to ``folder``."""
        self.spark.sql(
            f"ALTER TABLE {self.table(name)} SET LOCATION :folder", {"folder": folder}
        )

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is an external table in this warehouse. Raise if another object has that name."""
        if not self.spark.catalog.tableExists(self.table(name)):
            return False
        metadata = self.describe(name)
        if metadata["type"] != "EXTERNAL" or not f"{metadata['location']}/".startswith(
            f"{self.path(name)}/"
        ):
            raise ValueError(
                f"{self.table(name)} exists and does not belong to this warehouse"
            )
        return True

    def superseded(self, name: str) -> list[str]:
        """List the paths of superseded table versions, which can be deleted once no reader is using them."""
        current_location = self.describe(name)["location"]
        return [
            folder
            for folder in self.complete_folders(name)
            if folder != current_location
        ]

    def complete_folders(self, name: str) -> list[str]:
        """List the version directories under ``path`` that have a ``_SUCCESS`` marker, oldest first."""
        pattern = f"{filesystem.escape_glob(self.path(name))}/*{SUCCESS_MARKER}"
        return [
            marker.removesuffix(SUCCESS_MARKER)
            for marker in filesystem.glob_paths(self.spark, pattern)
        ]
