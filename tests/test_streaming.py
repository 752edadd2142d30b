"""Tests that streaming output matches the full-table result regardless of batching and after worst-case failures."""

from __future__ import annotations

import os
import random
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tablewright.plans import deliveries
from tablewright.plans.universities import CUBE_TABLE
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming import air, firms, footfall, springs, universities
from tablewright.streaming.runner import (
    RETAINED_TABLE_VERSIONS,
    read_stream,
    make_table_overwriter,
)
from tests.support import assert_rows, rows_of

SUMMARY_STREAM_CASES = {
    "histogram": (
        "footfall",
        footfall.keep_daily_histogram,
        footfall.DAILY_HISTOGRAM_TABLE,
        footfall.stream_daily_histogram,
    ),
    "sites": (
        "footfall",
        footfall.keep_site_correlation,
        footfall.SITE_CORRELATION_TABLE,
        footfall.stream_site_correlation,
    ),
    "sample": (
        "footfall",
        footfall.keep_random_sample,
        footfall.RUNNING_SAMPLE_TABLE,
        footfall.stream_random_sample,
    ),
    "cube": (
        "universities",
        universities.keep_student_cube,
        CUBE_TABLE,
        universities.stream_cube_refresh,
    ),
    "tests": (
        "firms",
        firms.keep_yearly_independence,
        firms.TESTS_TABLE,
        firms.stream_independence_by_year,
    ),
}


class FileStreamFeeder:
    """Writes a table's rows to a streaming source directory in random order, split into unevenly sized files."""

    def __init__(self, spark, data_dir, table_name, folder):
        arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        arrow_table = arrow_table.take(
            random.Random(4).sample(range(len(arrow_table)), len(arrow_table))
        )
        self.parts = [
            arrow_table.slice(0, 3),
            arrow_table.slice(3, 1000),
            arrow_table.slice(0, 0),
            arrow_table.slice(1003),
        ]
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def deliver(self, n_files):
        """Write the next `n_files` files and return a stream that reads one file per micro-batch."""
        for _ in range(n_files):
            pq.write_table(self.parts.pop(0), self.folder / ".in-transit")
            # Give each file an older modification time than the previous one, as can happen with copied files.
            os.utime(self.folder / ".in-transit", (0, 10**9 + 10**7 * len(self.parts)))
            (self.folder / ".in-transit").rename(
                self.folder / f"part-{len(self.parts)}.parquet"
            )
        return read_stream(self.spark, str(self.folder), batch_bytes=1)


class CrashAfterWriteWarehouse(Warehouse):
    """Fails the streaming query after a table is written but before Spark commits the micro-batch."""

    def replace(self, *args):
        super().replace(*args)
        raise InterruptedError("stopped")


@pytest.mark.parametrize(
    ("table", "keep", "stored", "at_once"),
    SUMMARY_STREAM_CASES.values(),
    ids=SUMMARY_STREAM_CASES,
)
def test_streaming_merge_is_idempotent_on_batch_replay(
    spark, sample_dir, tmp_path, warehouse, table, keep, stored, at_once
):
    feeder = FileStreamFeeder(spark, sample_dir, table, tmp_path / "arrivals")
    keep(feeder.deliver(1), warehouse).awaitTermination()
    with pytest.raises(StreamingQueryException, match="stopped"):
        keep(
            feeder.deliver(1), CrashAfterWriteWarehouse(spark, warehouse.folder)
        ).awaitTermination()
    keep(
        feeder.deliver(2),
        Warehouse(spark, warehouse.folder, f"a_later_catalog_of_{stored}"),
    ).awaitTermination()
    actual_df = spark.table(stored)
    expected_df = at_once(spark, sample_dir)
    assert_rows(actual_df.select(expected_df.columns), rows_of(expected_df))


def clear_log_files(folder, log_name):
    for file in Path(urlparse(folder).path, log_name).iterdir():
        file.unlink()


def simulate_uncommitted_first_batch(warehouse, table_name):
    """Clear the checkpoint's commit log to simulate a crash between writing and committing the first micro-batch."""
    clear_log_files(warehouse.path(f"{table_name}_progress"), "commits")


def test_spring_lines_are_appended_exactly_once(spark, sample_dir, tmp_path, warehouse):
    feeder = FileStreamFeeder(spark, sample_dir, "csv_lines", tmp_path / "arrivals")
    feeder.parts.reverse()
    springs.ingest_spring_tests(feeder.deliver(1), warehouse).awaitTermination()
    # Simulate an even earlier crash: the data files are written but also missing from the sink's metadata log.
    simulate_uncommitted_first_batch(warehouse, springs.LINES_TABLE)
    clear_log_files(warehouse.path(springs.LINES_TABLE), "_spark_metadata")
    assert warehouse.read(springs.TESTS_TABLE).isEmpty()
    springs.ingest_spring_tests(feeder.deliver(0), warehouse).awaitTermination()
    simulate_uncommitted_first_batch(warehouse, springs.LINES_TABLE)
    springs.ingest_spring_tests(feeder.deliver(3), warehouse).awaitTermination()
    valid_df = spark.table(springs.TESTS_TABLE)
    bad_lines_df = warehouse.read(springs.BAD_LINES_TABLE)
    assert_rows(valid_df, rows_of(springs.stream_csv_ingest(spark, sample_dir)))
    expected_bad_lines_df = deliveries.csv_bad_lines(spark, sample_dir).where(
        "dataset = 'springs'"
    )
    assert_rows(
        bad_lines_df.select("line_id", "reason"),
        rows_of(expected_bad_lines_df.select("line_id", "reason")),
    )
    assert rows_of(bad_lines_df) and all(
        line_bytes and reason for *_, line_bytes, reason in rows_of(bad_lines_df)
    )


def test_air_readings_reuse_initial_statistics_after_restart(
    spark, sample_dir, tmp_path, warehouse
):
    feeder = FileStreamFeeder(spark, sample_dir, "air_readings", tmp_path / "arrivals")
    history_df = spark.read.parquet(f"{sample_dir}/air_readings.parquet")
    air.write_prepared_readings(
        feeder.deliver(1), warehouse, history_df
    ).awaitTermination()
    simulate_uncommitted_first_batch(warehouse, air.PREPARED_TABLE)
    air.write_prepared_readings(
        feeder.deliver(3), warehouse, history_df.where("pm10 > 90")
    ).awaitTermination()
    assert_rows(
        spark.table(air.PREPARED_TABLE),
        rows_of(air.stream_fill_and_scale(spark, sample_dir)),
    )


def test_running_stream_processes_new_files(spark, sample_dir, tmp_path, warehouse):
    feeder = FileStreamFeeder(spark, sample_dir, "footfall", tmp_path / "arrivals")
    query = footfall.keep_random_sample(
        feeder.deliver(1), warehouse, size=5, every="1 second"
    )
    try:
        query.processAllAvailable()
        assert_rows(
            warehouse.read(footfall.RUNNING_SAMPLE_TABLE).select("n_seen"), [(3,)] * 3
        )
        feeder.deliver(1)
        query.processAllAvailable()
        assert_rows(
            warehouse.read(footfall.RUNNING_SAMPLE_TABLE).select("n_seen"),
            [(1003,)] * 5,
        )
    finally:
        query.stop()


def test_stream_deletes_only_expired_table_versions_from_current_run(spark, warehouse):
    make_table_overwriter(warehouse, "t")(spark.range(100), 0)
    overwrite_table = make_table_overwriter(warehouse, "t")
    for batch_id in range(1, RETAINED_TABLE_VERSIONS + 3):
        overwrite_table(spark.range(batch_id).coalesce(1), batch_id)
    retained_batch_ids = [
        folder.rpartition("-batch")[2] for folder in warehouse.complete_folders("t")
    ]
    assert retained_batch_ids == ["0", *map(str, range(3, RETAINED_TABLE_VERSIONS + 3))]
