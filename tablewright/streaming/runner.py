"""Streaming file sources and exactly-once warehouse sinks."""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tablewright.schema import TableSchema
from tablewright.sources import filesystem
from tablewright.sources.readers import table_path
from tablewright.sources.warehouse import Warehouse

# Cap the input per micro-batch so that an interruption while processing a backlog loses little work.
MAX_BATCH_BYTES = 64 * 2**30

# By default Spark ignores files whose modification time is more than a week older than the newest file's.
MAX_FILE_AGE = "36500d"

# Number of table versions a stream retains, since readers may still be using older ones.
RETAINED_TABLE_VERSIONS = 5


def read_stream(
    spark: SparkSession, path: str, *, batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Read a Parquet directory or single file as a stream. At least one file must exist for schema inference."""
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    reader = reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge=MAX_FILE_AGE)
    if not filesystem.is_file(spark, path):
        return reader.parquet(path)
    # The file source only accepts directories and globs, so use a glob that matches just this file.
    parent_dir, separator, file_name = path.rpartition("/")
    return reader.parquet(
        f"{parent_dir}{separator}{{{filesystem.escape_glob(file_name)}}}"
    )


def stream_table(spark: SparkSession, data_dir: str, schema: TableSchema) -> DataFrame:
    """Read one Parquet table from ``data_dir`` as a stream."""
    return read_stream(spark, table_path(data_dir, schema))


def _start(
    writer: DataStreamWriter, warehouse: Warehouse, name: str, every: str | None
) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", warehouse.path(f"{name}_progress")
    ).start()


def make_table_overwriter(
    warehouse: Warehouse, name: str
) -> Callable[[DataFrame, int], DataFrame]:
    """Return a function that overwrites a table per micro-batch and deletes its own versions beyond the retention limit."""
    version_paths: deque[str] = deque()

    def overwrite_table(df: DataFrame, batch_id: int) -> DataFrame:
        version_path = warehouse.new_folder(name, f"-batch{batch_id}")
        table_df = warehouse.replace(name, df, version_path)
        version_paths.append(version_path)
        if len(version_paths) > RETAINED_TABLE_VERSIONS:
            fs, oldest_path = filesystem.hadoop_path(
                warehouse.spark, version_paths.popleft()
            )
            fs.delete(oldest_path, True)
        return table_df

    return overwrite_table


def _is_batch_applied(warehouse: Warehouse, name: str, batch_id: int) -> bool:
    """Return whether the table already includes this batch, so a replay after a restart is not applied twice."""
    match = re.search(r"-batch(\d+)$", warehouse.describe(name)["location"])
    if match and int(match[1]) > batch_id:
        raise RuntimeError(
            f"{name} holds batch {match[1]}, but the stream's progress is only at {batch_id}"
        )
    return bool(match) and int(match[1]) == batch_id


def maintain_state_table(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    update_state: Callable[[DataFrame | None, DataFrame], DataFrame],
    *,
    then: Callable[[DataFrame, int], object] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Overwrite table ``name`` with ``update_state(state_df, batch_df)`` per micro-batch; the state is initially None.

    The table holds all state: earlier input is never reread and late data is never dropped. ``then`` is
    called with the table and batch ID after every batch, including replays, so it must be idempotent.
    """
    overwrite_table = make_table_overwriter(warehouse, name)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_df = warehouse.read(name) if warehouse.exists(name) else None
        if state_df is None or not _is_batch_applied(warehouse, name, batch_id):
            state_df = overwrite_table(update_state(state_df, batch_df), batch_id)
        if then:
            then(state_df, batch_id)

    return _start(
        stream_df.writeStream.foreachBatch(process_batch), warehouse, name, every
    )


def maintain_summary_table(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    *,
    then: Callable[[DataFrame, int], object] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Summarize each micro-batch and merge the result into the stored summary using ``maintain_state_table``."""

    def update_state(state_df: DataFrame | None, batch_df: DataFrame) -> DataFrame:
        return (
            summarize(batch_df)
            if state_df is None
            else merge(state_df, summarize(batch_df))
        )

    return maintain_state_table(
        stream_df, warehouse, name, update_state, then=then, every=every
    )


def write_aggregate_stream(
    aggregated_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Write a streaming aggregation to table ``name`` in complete mode, keeping its state in Spark's state store."""
    overwrite_table = make_table_overwriter(warehouse, name)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        overwrite_table(batch_df, batch_id)

    return _start(
        aggregated_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        warehouse,
        name,
        every,
    )


def write_append_stream(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    *,
    partition_by: Sequence[str] = (),
    every: str | None = None,
) -> StreamingQuery:
    """Append the stream to table ``name`` using Spark's file sink, so readers only see committed batches."""
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", warehouse.path(name))
        .partitionBy(*partition_by)
    )
    query = _start(writer, warehouse, name, every)
    warehouse.register(name, stream_df.schema, warehouse.path(name))
    return query
