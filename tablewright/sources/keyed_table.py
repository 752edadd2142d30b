"""A catalog table with one row per key, hash-partitioned by key so that a merge rewrites only affected partitions."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, lit, pmod, xxhash64

from tablewright.functions.columns import col, quote
from tablewright.operators.upsert import (
    get_upserted_rows,
    get_latest_rows,
    get_untouched_rows,
)
from tablewright.scratch import materialize, persist_with_metrics
from tablewright.session import get_shuffle_partitions
from tablewright.sources import filesystem
from tablewright.sources.warehouse import Warehouse

PARTITION_COLUMN = "key_part"
NUM_PARTITIONS_KEY = "tablewright.key_parts"


@dataclass(frozen=True)
class KeyedTable:
    """A table that keeps, for each ``key``, the row with the highest ``version`` merged so far.

    ``n_parts`` is fixed at table creation and defaults to the session's shuffle partition count. Partition
    locations are tracked only in the catalog, so the table needs a metastore to persist across applications.
    """

    warehouse: Warehouse
    name: str
    key: str
    version: str
    n_parts: int | None = None

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        return self.warehouse.read(self.name).drop(PARTITION_COLUMN)

    def merge(self, updates_df: DataFrame) -> DataFrame:
        """Upsert a batch of rows and return the updated table.

        Affected partitions are written to a new directory, then their catalog locations are updated one
        by one. Each partition is swapped atomically and the merge is idempotent, so an interrupted
        merge can be completed by rerunning the same batch.
        """
        spark = self.warehouse.spark
        table = self.warehouse.table(self.name)
        if not self.warehouse.owns(self.name):
            self._create(updates_df)
        n_partitions = int(
            self.warehouse.describe(self.name)["table_properties"][NUM_PARTITIONS_KEY]
        )
        latest_df = get_latest_rows(
            updates_df.to(self.read().schema), self.key, self.version
        )
        latest_df = latest_df.withColumn(
            PARTITION_COLUMN,
            pmod(xxhash64(col(self.key)), lit(n_partitions)).cast("int"),
        )
        latest_df, affected_partitions = persist_with_metrics(
            materialize, latest_df, collect_set(PARTITION_COLUMN)
        )
        if affected_partitions:
            current_df = spark.table(table).where(
                F.col(PARTITION_COLUMN).isin(affected_partitions)
            )
            location = self.warehouse.new_folder(self.name)
            upserted_df = get_upserted_rows(
                current_df, latest_df, self.key, self.version
            ).hint("rebalance", PARTITION_COLUMN)
            writer = (
                get_untouched_rows(current_df, latest_df, self.key)
                .unionByName(upserted_df)
                .write.partitionBy(PARTITION_COLUMN)
            )
            # Skip the _SUCCESS marker: this directory holds only some partitions and must not be mistaken for a full table.
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            ).parquet(location)
            existing_specs = {
                row[0] for row in spark.sql(f"SHOW PARTITIONS {table}").collect()
            }
            for partition_spec in (
                f"{PARTITION_COLUMN}={partition_id}"
                for partition_id in sorted(affected_partitions)
            ):
                self._point(
                    partition_spec,
                    f"{location}/{partition_spec}",
                    partition_spec in existing_specs,
                )
        if self.warehouse.publishes:
            self.warehouse.publish(self.name)
        return self.read()

    def _point(self, partition_spec: str, location: str, exists: bool) -> None:
        clause = (
            f"PARTITION ({partition_spec}) SET LOCATION"
            if exists
            else f"ADD PARTITION ({partition_spec}) LOCATION"
        )
        self.warehouse.spark.sql(
            f"ALTER TABLE {self.warehouse.table(self.name)} {clause} :folder",
            {"folder": location},
        )

    def _create(self, df: DataFrame) -> None:
        spark = self.warehouse.spark
        location = self.warehouse.path(self.name)
        if filesystem.has_glob_match(
            spark, f"{filesystem.escape_glob(location)}/*/{PARTITION_COLUMN}=*"
        ):
            raise LookupError(
                f"{location} holds a keyed table that this catalog does not list; use its metastore"
            )
        column_defs = ", ".join(f"{quote(name)} {dtype}" for name, dtype in df.dtypes)
        spark.sql(
            f"CREATE TABLE {self.warehouse.table(self.name)} ({column_defs}) USING parquet PARTITIONED BY ({PARTITION_COLUMN} int) "
            f"LOCATION :folder TBLPROPERTIES ('{NUM_PARTITIONS_KEY}' = '{self.n_parts or get_shuffle_partitions(spark)}')",
            {"folder": location},
        )
