"""Materialize rows for a co-located join with derived results, so wide rows are neither shuffled nor sorted.

Each task writes its rows to one bucket of a bucketed table. Derived records carry the ID of their source
row and are repartitioned to match its bucket. The query plan is the same at any data size and needs
no broadcast.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import monotonically_increasing_id, spark_partition_id

from tablewright.scratch import new_scratch_path
from tablewright.session import get_shuffle_partitions

# The partition ID of the writing task and a unique row number. Both are stable once the table is written.
ROW_ID_COLUMNS = ["_task", "_row"]
MAX_BUCKETS_CONF = "spark.sql.sources.bucketing.maxBuckets"
REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


class MaterializedRows:
    """A DataFrame materialized once to shared scratch storage. ``rows`` has its columns plus ``ROW_ID_COLUMNS``.

    Enables bucketed joins on a subset of the join keys, unless the session sets that option explicitly.
    If the session disallows them, the results are the same, but the rows are shuffled.
    """

    def __init__(self, df: DataFrame) -> None:
        spark = df.sparkSession
        table_name = f"tablewright_{uuid.uuid4().hex}"
        spark.conf.set(
            REQUIRE_ALL_CLUSTER_KEYS_CONF,
            spark.conf.get(REQUIRE_ALL_CLUSTER_KEYS_CONF, "false"),
        )
        n_tasks = max(df.rdd.getNumPartitions(), get_shuffle_partitions(spark))
        self._n_buckets = min(n_tasks, int(spark.conf.get(MAX_BUCKETS_CONF)))
        with_ids = df.withColumns(
            {"_task": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
        writer = with_ids.write.bucketBy(self._n_buckets, "_task")
        writer.saveAsTable(
            table_name, "parquet", path=new_scratch_path(spark), compression="zstd"
        )
        self.rows = spark.table(table_name)
        # Dropping an external table keeps its files, and ``rows`` has already resolved the bucket spec.
        spark.sql(f"DROP TABLE {table_name}")

    def with_aggregates(self, derived: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate ``derived`` by ``ROW_ID_COLUMNS`` and left join the results; unmatched rows get nulls."""
        aggregated = (
            derived.repartition(self._n_buckets, "_task")
            .groupBy(ROW_ID_COLUMNS)
            .agg(*aggregates)
        )
        return self.rows.join(
            aggregated.hint("shuffle_hash"), ROW_ID_COLUMNS, "left"
        ).drop(*ROW_ID_COLUMNS)
