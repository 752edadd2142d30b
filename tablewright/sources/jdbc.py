"""Bulk loads and parallel reads for relational databases over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace
from typing import NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, count, lit, spark_partition_id

from tablewright.functions.columns import col, cols
from tablewright.operators.constraints import utf16_length
from tablewright.schema import Field, TableSchema
from tablewright.scratch import materialize, persist_with_metrics, get_run_dir
from tablewright.session import is_single_node
from tablewright.sources.key_ranges import balanced_predicates

CONFIG_PREFIX = "spark.tablewright.jdbc"
MAX_LOAD_ATTEMPTS = 3
PART, ATTEMPT = "_load_part", "_load_attempt"

# The codes of CHAR, VARCHAR, LONGVARCHAR, NCHAR, NVARCHAR and CLOB in java.sql.Types.
TEXT_TYPES = (1, 12, -1, -15, -9, 2005)
# Default length for text columns with no declared size. They are widened when a load has longer values.
DEFAULT_TEXT_SIZE = 4000


class DeclaredColumn(NamedTuple):
    """Column metadata reported by the database. ``size`` is the character length or numeric precision."""

    name: str
    is_text: bool
    size: int
    is_key: bool


def _sql_type(column: Field) -> str:
    if column.type == "string":
        return f"VARCHAR({column.size})"
    return {"bigint": f"DECIMAL({column.size or 19}, 0)", "double": "DOUBLE PRECISION"}[
        column.type
    ]


def _fetch_records(result_set: JavaObject, *column_names: str) -> list[tuple[str, ...]]:
    with closing(result_set):
        return [
            tuple(map(result_set.getString, column_names))
            for _ in iter(result_set.next, False)
        ]


def _with_task_attempt_id(df: DataFrame) -> DataFrame:
    """Tag each row with the ID of the task attempt that writes it. The ID is unique within an application."""

    def get_attempt_ids(partition_ids: pa.Array) -> pa.Array:
        return pa.repeat(TaskContext.get().taskAttemptId(), len(partition_ids))

    return df.withColumn(
        ATTEMPT, arrow_udf(get_attempt_ids, "long").asNondeterministic()(PART)
    )


@dataclass(frozen=True)
class Database:
    """A JDBC connection. ``options`` holds the credentials and any other Spark JDBC source options.

    ``connections`` limits how many tasks access the database concurrently. ``identifier_quote`` is the
    character that the database uses to quote column names.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    batch_size: int = 10_000
    identifier_quote: str = '"'

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """The database named by ``spark.tablewright.jdbc.url``, ``.user`` and ``.password``.

        Without these a session on one machine gets the Derby library that ships with Spark. It runs
        inside the session's own process, so executors in other processes cannot reach it.
        """
        url = spark.conf.get(f"{CONFIG_PREFIX}.url", None)
        if url:
            credentials = {
                name: spark.conf.get(f"{CONFIG_PREFIX}.{name}", None)
                for name in ("user", "password")
            }
            return cls(
                url,
                {
                    name: value
                    for name, value in credentials.items()
                    if value is not None
                },
            )
        run_dir = urlparse(get_run_dir(spark)) if is_single_node(spark) else None
        if run_dir is None or run_dir.scheme not in ("", "file"):
            raise RuntimeError(
                f"set {CONFIG_PREFIX}.url to a database that every executor can reach"
            )
        derby_path = f"{run_dir.path}/derby-{spark.sparkContext.applicationId}"
        spark.sparkContext._jvm.System.getProperties().putIfAbsent(
            "derby.stream.error.file", f"{derby_path}.log"
        )
        return cls(f"jdbc:derby:{derby_path};create=true", connections=4)

    def quote(self, column: str) -> str:
        """Quote a column name for this database's SQL dialect."""
        quote_char = self.identifier_quote
        return quote_char + column.replace(quote_char, quote_char * 2) + quote_char

    def replace_table(self, table: str, df: DataFrame) -> int:
        """Create ``table`` with Spark's default types, or truncate it; insert ``df`` and return the row count."""
        self._append(table, df.limit(0))
        return self._load(
            table,
            materialize(self._in_parts(df)),
            {name: self.quote(name) for name in df.columns},
        )

    def load_declared(self, schema: TableSchema, df: DataFrame) -> int:
        """Create the table with the schema's sizes and primary key, or truncate it; insert ``df`` and return the row count.

        If the database rejects any row, the table keeps its existing rows. Strings are never truncated.
        """
        spark = df.sparkSession
        text_columns = [
            column.name for column in schema.fields if column.type == "string"
        ]
        length_aggs = (F.max(utf16_length(col(name))) for name in text_columns)
        partitioned_df = self._in_parts(df.select(cols(schema.names)))
        partitioned_df, _, *max_lengths = persist_with_metrics(
            materialize, partitioned_df, count("*"), *length_aggs
        )
        text_sizes = {
            name: max(length or 0, DEFAULT_TEXT_SIZE)
            for name, length in zip(text_columns, max_lengths)
        }
        sized_schema = replace(
            schema,
            fields=tuple(
                replace(c, size=c.size or text_sizes.get(c.name)) for c in schema.fields
            ),
        )
        self.execute(
            spark,
            self._declarations(sized_schema, self.declared_columns(spark, schema.name)),
        )
        casts = {
            name: f"CAST({self.quote(name)} AS VARCHAR({size}))"
            for name, size in text_sizes.items()
        }
        return self._load(
            schema.name,
            partitioned_df,
            {name: casts.get(name, self.quote(name)) for name in schema.names},
        )

    def _in_parts(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.connections).withColumn(PART, spark_partition_id())

    def _append(self, table: str, df: DataFrame) -> None:
        df.write.jdbc(
            self.url,
            table,
            "append",
            {**self.options, "batchsize": str(self.batch_size)},
        )

    def _load(
        self, table: str, partitioned_df: DataFrame, select_exprs: Mapping[str, str]
    ) -> int:
        """Write to a per-load staging table with no constraints, then move its rows to ``table`` in one transaction."""
        spark = partitioned_df.sparkSession
        staging_table = f"incoming_{uuid.uuid4().hex[:16]}"
        partition_sizes = dict(partitioned_df.groupBy(PART).count().collect())
        self._append(
            staging_table,
            partitioned_df.withColumn(ATTEMPT, lit(0).cast("long")).limit(0),
        )
        try:
            attempt_ids = ", ".join(
                map(
                    str,
                    self._complete_attempts(
                        staging_table, partitioned_df, partition_sizes
                    ),
                )
            )
            insert_sql = (
                f"INSERT INTO {table} ({', '.join(map(self.quote, select_exprs))}) "
                f"SELECT {', '.join(select_exprs.values())} FROM {staging_table} WHERE {self.quote(ATTEMPT)} IN ({attempt_ids})"
            )
            self.execute(
                spark,
                (
                    [f"TRUNCATE TABLE {table}", insert_sql]
                    if partition_sizes
                    else [f"TRUNCATE TABLE {table}"]
                ),
            )
        finally:
            self.execute(spark, [f"DROP TABLE {staging_table}"])
        return sum(partition_sizes.values())

    def _complete_attempts(
        self,
        staging_table: str,
        partitioned_df: DataFrame,
        partition_sizes: Mapping[int, int],
    ) -> list[int]:
        """Insert with retries until all partitions are fully written, and return one complete attempt's ID for each.

        Tasks commit independently, so a task lost after its commit inserts duplicates when retried. Attempt
        IDs distinguish the copies. If the whole job fails, only the missing partitions are retried.
        """
        group_columns = f"{self.quote(PART)}, {self.quote(ATTEMPT)}"
        completed = {}
        last_error = None
        for _ in range(MAX_LOAD_ATTEMPTS):
            try:
                self._append(
                    staging_table,
                    _with_task_attempt_id(
                        partitioned_df.where(~F.col(PART).isin(list(completed)))
                    ),
                )
            except (Py4JJavaError, PySparkException) as error:
                last_error = error
            query = f"SELECT {group_columns}, COUNT(*) AS n FROM {staging_table} GROUP BY {group_columns}"
            counts_df = self.read_query(partitioned_df.sparkSession, query)
            completed = {
                int(partition): int(attempt)
                for partition, attempt, n_rows in counts_df.collect()
                if n_rows == partition_sizes[partition]
            }
            if len(completed) == len(partition_sizes):
                return list(completed.values())
        raise RuntimeError(
            f"{len(partition_sizes) - len(completed)} parts of the load could not be inserted"
        ) from last_error

    def _declarations(
        self, schema: TableSchema, existing_columns: Sequence[DeclaredColumn]
    ) -> list[str]:
        """Return DDL that creates the table, or widens text columns that are narrower than the schema requires."""
        if not existing_columns:
            constraints = {schema.primary_key: " NOT NULL PRIMARY KEY"}
            column_defs = [
                f"{self.quote(c.name)} {_sql_type(c)}{constraints.get(c.name, '')}"
                for c in schema.fields
            ]
            return [f"CREATE TABLE {schema.name} ({', '.join(column_defs)})"]
        current_sizes = {
            column.name: column.size for column in existing_columns if column.is_text
        }
        return [
            f"ALTER TABLE {schema.name} ALTER COLUMN {self.quote(column.name)} SET DATA TYPE {_sql_type(column)}"
            for column in schema.fields
            if column.size and column.size > current_sizes.get(column.name, column.size)
        ]

    def declared_columns(self, spark: SparkSession, table: str) -> list[DeclaredColumn]:
        """Return the ordered columns of ``table`` in the connection's current schema, or ``[]`` if it does not exist."""
        with self._connect(spark) as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            table_id = connection.getCatalog(), connection.getSchema(), stored_name
            primary_keys = _fetch_records(
                metadata.getPrimaryKeys(*table_id), "COLUMN_NAME"
            )
            column_rows = _fetch_records(
                metadata.getColumns(*table_id, "%"),
                "TABLE_NAME",
                "COLUMN_NAME",
                "DATA_TYPE",
                "COLUMN_SIZE",
            )
        return [
            DeclaredColumn(
                name, int(jdbc_type) in TEXT_TYPES, int(size), (name,) in primary_keys
            )
            for table_name, name, jdbc_type, size in column_rows
            if table_name == stored_name
        ]

    def execute(self, spark: SparkSession, statements: Sequence[str]) -> None:
        """Execute the statements in a single database transaction."""
        with self._connect(spark) as connection, closing(
            connection.createStatement()
        ) as statement:
            for sql in statements:
                statement.execute(sql)
            connection.commit()

    @contextmanager
    def _connect(self, spark: SparkSession) -> Iterator[JavaObject]:
        """Open a connection and roll back any uncommitted changes on exit."""
        jvm = spark.sparkContext._jvm
        if "driver" in self.options:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.options["driver"]
            )
        properties = jvm.java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            finally:
                connection.rollback()

    def read_query(
        self, spark: SparkSession, sql: str, split_by: str | None = None
    ) -> DataFrame:
        """Run ``sql`` in the database and return the result.

        For large results, pass an integer partition column as ``split_by``. The database first counts rows
        by range of that column, so that all tasks read a similar number of rows even if the values are skewed.
        """
        options = {"fetchsize": str(self.batch_size), **self.options}
        subquery = f"({sql}) answer"
        predicates = None
        if split_by:
            predicates = balanced_predicates(
                lambda query: self.read_query(spark, query).collect(),
                subquery,
                self.quote(split_by),
                self.connections,
            )
        return spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=options
        )

    def read_table(
        self, spark: SparkSession, table: str, split_by: str | None = None
    ) -> DataFrame:
        """Read all rows of ``table``."""
        return self.read_query(spark, f"SELECT * FROM {table}", split_by)
