"""Utilities for running NumPy and Arrow code over texts in bounded-size chunks, plus shared array helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import cols

CHUNK_SIZE = 1 << 20
# Larger chunks amortize work that runs once per distinct word in a chunk.
LARGE_CHUNK_SIZE = 8 << 20
# Every row counts as at least this size, which caps the number of rows per chunk.
MIN_ROW_SIZE = 1 << 10

# Each Arrow batch is copied several times, off-heap and in Python, so stay below Spark's 64 MiB default.
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH = "4m"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def chunk_bounds(
    column: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` row bounds for chunks of about ``chunk_size`` string bytes or list elements."""
    lengths = (
        pc.list_value_length(column)
        if pa.types.is_list(column.type)
        else pc.binary_length(column)
    )
    row_starts = lengths_to_offsets(
        np.maximum(lengths.fill_null(0).to_numpy(), MIN_ROW_SIZE)
    )[:-1]
    return pairwise([*run_starts(row_starts // chunk_size).tolist(), len(column)])


def with_arrow_columns(
    df: DataFrame,
    func: Callable[..., Sequence],
    inputs: Sequence[Column],
    ddl: str,
    chunk_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Apply ``func`` to ``inputs`` as Arrow arrays and add its results as the columns declared in ``ddl``.

    Each call receives about ``chunk_size`` bytes or elements of the first input. Larger rows are never split.
    Sets the session's Arrow batch byte limit to ``DEFAULT_ARROW_BATCH`` unless it is already configured.
    """
    conf = df.sparkSession.conf
    conf.set(ARROW_BATCH_BYTES, conf.get(ARROW_BATCH_BYTES, DEFAULT_ARROW_BATCH))
    schema = StructType.fromDDL(ddl)
    fields = list(to_arrow_schema(schema))

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for start, end in chunk_bounds(columns[0], chunk_size):
                results = func(*(column[start:end] for column in columns))
                arrays = [
                    pa.array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Unlike a plain projection, ``inline`` prevents a downstream filter from re-evaluating the UDF.
    output_columns = inline(array(arrow_udf(evaluate, schema)(struct(*inputs))))
    return df.select(
        *cols(name for name in df.columns if name.lower() not in schema.names),
        output_columns,
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of UTF-8 byte strings."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow string array to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode("utf-8", "replace") for text in as_bytes(texts)]


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array whose i-th element is ``values[offsets[i]:offsets[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def unique_with_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts = run_starts(sorted_values)
    return sorted_values[starts], np.diff(starts, append=len(sorted_values))


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * MIX_MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash each full sliding window of ``window_size`` consecutive hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    acc = np.full(n_windows, window_size, np.uint64)
    for offset in range(window_size):
        acc *= GOLDEN_GAMMA
        acc += hashes[offset : offset + n_windows]
    return mix64(acc)
