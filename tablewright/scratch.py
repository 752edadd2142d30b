"""Checkpoint and stage intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from threading import Lock
from urllib.parse import unquote, urlparse
from weakref import WeakKeyDictionary

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tablewright.session import is_single_node
from tablewright.sources.filesystem import hadoop_path

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
# Spark's default warehouse location, relative to the working directory.
DEFAULT_WAREHOUSE_DIR = "spark-warehouse"

_run_dirs: WeakKeyDictionary[SparkContext, str] = WeakKeyDictionary()
_run_dir_lock = Lock()
_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; where that is unset, the warehouse, which executors share too.

    Spark's default warehouse lies on the submitting machine's own disk, so a cluster has to name one of the two.
    """
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR_KEY, None):
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get(WAREHOUSE_DIR_KEY)
    uri = urlparse(warehouse_dir)
    is_default = (
        uri.scheme in ("", "file")
        and Path(unquote(uri.path)) == Path(DEFAULT_WAREHOUSE_DIR).absolute()
    )
    if is_default and not is_single_node(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return warehouse_dir.rstrip("/")


def get_run_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory, created on first use and deleted on JVM exit."""
    sc = spark.sparkContext
    with _run_dir_lock:
        if sc not in _run_dirs:
            run_dir = f"{get_shared_dir(spark)}/tablewright-{uuid.uuid4().hex}"
            fs, jvm_path = hadoop_path(spark, run_dir)
            fs.mkdirs(jvm_path)
            fs.deleteOnExit(jvm_path)
            if not sc.getCheckpointDir():
                sc.setCheckpointDir(run_dir)
            _run_dirs[sc] = run_dir
        return _run_dirs[sc]


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    path = f"{get_run_dir(spark)}/tables-{uuid.uuid4().hex}"
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, truncating its lineage."""
    get_run_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (cleanup_paths := _scoped_paths.get()) is not None:
        cleanup_paths.append(
            checkpointed_df._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed_df


def stage(df: DataFrame) -> DataFrame:
    """Stage ``df`` as Parquet. Prefer this to ``materialize`` for large tables or when later passes read only a subset."""
    spark = df.sparkSession
    path = new_scratch_path(spark)
    df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def persist_with_metrics(
    persist_fn: Callable[[DataFrame], DataFrame], df: DataFrame, *metrics: Column
) -> tuple:
    """Persist ``df`` with ``materialize`` or ``stage`` and return it, followed by the metrics observed in the same pass."""
    observation = Observation()
    persisted_df = persist_fn(
        df.observe(
            observation,
            *(metric.alias(f"figure{i}") for i, metric in enumerate(metrics)),
        )
    )
    metric_values = observation.get
    return persisted_df, *(metric_values[f"figure{i}"] for i in range(len(metrics)))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the intermediate results that this thread creates inside the block and delete them on exit."""
    cleanup_paths: list[str] = []
    token = _scoped_paths.set(cleanup_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in cleanup_paths:
            fs, jvm_path = hadoop_path(spark, path)
            fs.delete(jvm_path, True)
