"""Read multiline CSV records (quoted fields with line breaks) while keeping files splittable across tasks.

A line either starts a record or continues a quoted field, depending on the preceding lines. Each
line is therefore parsed both ways, giving a transition from the quote state before it to the state
after it. Transitions compose: an aggregation computes one per chunk of lines, and a prefix scan over
a file's chunks gives the entry state of each split. Each task then merges its own lines, so only
the few record fragments that cross a split or batch boundary are shuffled.

An unterminated quote does not consume the following lines: each becomes a separate record.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    contains,
    count,
    count_if,
    decode,
    encode,
    expr,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    sort_array,
    split,
    struct,
    when,
)

from tablewright.functions import csv_text
from tablewright.operators.joins import GROUP_COUNT_COL, fits_broadcast
from tablewright.scratch import materialize, persist_with_metrics, stage
from tablewright.session import register_pickle_by_value_module, temporary_settings

register_pickle_by_value_module(__name__)

SPLIT_KEYS = ["file_name", "_split"]
POSITION_KEYS = [*SPLIT_KEYS, "_place"]
STRETCH_LINES = 2**16
MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"
# Maps each byte to one character. In CP949 and UTF-8, multibyte characters never contain a quote or comma byte.
BYTE_PRESERVING_CHARSET = "ISO-8859-1"
_FRAGMENT_SCHEMA = "file_name string, _split long, _place long, line_bytes binary, _begins boolean, _closes boolean"


class Records(NamedTuple):
    """Non-empty records (``POSITION_KEYS`` and ``line_bytes``), plus each file's first record and record count."""

    records: DataFrame
    files: DataFrame


def _read_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    return spark.read.text(path, lineSep=line_end).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_place"),
        col("value").cast("binary").alias("line_bytes"),
    )


def _record_bytes() -> Column:
    """Return ``line_bytes`` without a trailing carriage return, or null if the result is empty."""
    return expr(
        "nullif(substring(line_bytes, 1, length(line_bytes) - int(endswith(line_bytes, X'0D'))), X'')"
    )


def _as_records(df: DataFrame) -> DataFrame:
    return df.select(*POSITION_KEYS, _record_bytes().alias("line_bytes")).dropna(
        subset="line_bytes"
    )


def _first_record(record: Column) -> Column:
    return min_by(record, when(record.isNotNull(), struct("_split", "_place"))).alias(
        "line_bytes"
    )


def _with_transitions(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (``_opens``) or inside them (``_stays_open``).

    A line that cannot continue a quoted field (``_continues`` is false) always starts a new record.
    """
    text = decode("line_bytes", BYTE_PRESERVING_CHARSET)
    has_quote = contains("line_bytes", lit(b'"'))
    continuation_text = concat(lit('"'), text)
    quote_flags = {
        "_opens": has_quote & csv_text.ends_inside_quotes(text),
        "_resumes_open": ~has_quote | csv_text.ends_inside_quotes(continuation_text),
        "_resumes_closed": has_quote & csv_text.is_well_formed_line(continuation_text),
    }
    transitions = {
        "_continues": expr("_resumes_open OR _resumes_closed"),
        "_stays_open": expr("_resumes_open OR (_opens AND NOT _resumes_closed)"),
    }
    return (
        lines_df.withColumns(quote_flags)
        .withColumns(transitions)
        .drop("_resumes_open", "_resumes_closed")
    )


def _aggregate_transitions(lines_df: DataFrame) -> DataFrame:
    """Compute each chunk's transition: reset the state to ``_sets`` (unless null), then toggle it ``_flips`` times."""
    reset_position = when(col("_opens") == col("_stays_open"), col("_place"))
    return (
        lines_df.groupBy(*SPLIT_KEYS, expr(f"_place DIV {STRETCH_LINES} AS _stretch"))
        .agg(
            max_by(col("_opens").cast("int"), reset_position).alias("_sets"),
            coalesce(F.max(reset_position), lit(-1)).alias("_set_at"),
            collect_list(expr("IF(_opens AND NOT _stays_open, _place, NULL)")).alias(
                "_flips"
            ),
            bool_or("_opens").alias("_opens"),
            F.min("_place").alias("_place"),
            count("*").alias(GROUP_COUNT_COL),
            _first_record(_record_bytes()),
        )
        .withColumn("_flips", expr("size(filter(_flips, place -> place > _set_at))"))
    )


def _compute_split_entry_states(chunks_df: DataFrame) -> DataFrame:
    """Compute ``_enters_quoted`` for each split with a prefix scan. Each file's window has one row per chunk."""
    running_window = Window.partitionBy("file_name").orderBy("_split", "_stretch")
    preceding_window = running_window.rowsBetween(Window.unboundedPreceding, -1)
    last_reset = coalesce(
        last(expr("_sets + _all_flips"), ignorenulls=True).over(preceding_window),
        lit(0),
    )
    return (
        chunks_df.withColumn("_all_flips", F.sum("_flips").over(running_window))
        .withColumn(
            "_enters_quoted", (last_reset + expr("_all_flips - _flips")) % 2 == 1
        )
        .groupBy(SPLIT_KEYS)
        .agg(min_by("_enters_quoted", "_stretch").alias("_enters_quoted"))
    )


def _scan_quote_states(opens: np.ndarray, stays_open: np.ndarray) -> np.ndarray:
    """Return the quote state after each line. The first line must reset the state."""
    flip_counts = np.cumsum(opens & ~stays_open)
    last_reset = np.maximum.accumulate(
        np.where(opens == stays_open, np.arange(len(opens)), 0)
    )
    return (opens[last_reset] + flip_counts - flip_counts[last_reset]) % 2 == 1


def _merge_lines_into_fragments(
    line_end: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge ordered lines into ``_FRAGMENT_SCHEMA`` rows. Those with ``_begins`` and ``_closes`` set are complete records."""
    last_split_id, in_quotes = None, False
    for batch in filter(len, batches):
        split_ids, entry_states, opens, continues, stays_open = (
            np.array(batch[name])
            for name in (
                "_split_id",
                "_enters_quoted",
                "_opens",
                "_continues",
                "_stays_open",
            )
        )
        is_boundary = np.diff(split_ids, prepend=-1) != 0
        if split_ids[0] == last_split_id:
            entry_states[0] = in_quotes
        seed_states = np.where(entry_states, stays_open, opens)
        exit_states = _scan_quote_states(
            np.where(is_boundary, seed_states, opens),
            np.where(is_boundary, seed_states, stays_open),
        )
        starts_record = ~(
            np.where(is_boundary, entry_states, np.roll(exit_states, 1)) & continues
        )
        offsets = np.append(np.flatnonzero(starts_record | is_boundary), len(batch))
        fragment_lines = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), batch["line_bytes"]
        )
        fragment_columns = [
            pc.binary_join(fragment_lines, line_end),
            starts_record[offsets[:-1]],
            ~exit_states[offsets[1:] - 1],
        ]
        names = [*POSITION_KEYS, "line_bytes", "_begins", "_closes"]
        yield pa.record_batch(
            [
                *batch.select(POSITION_KEYS).take(offsets[:-1]).columns,
                *fragment_columns,
            ],
            names,
        )
        last_split_id = split_ids[-1]
        in_quotes = exit_states[-1]


def _build_fragments(
    lines_df: DataFrame, chunks_df: DataFrame, line_end: str
) -> DataFrame:
    states_df = materialize(
        _compute_split_entry_states(chunks_df).withColumn(
            "_split_id", monotonically_increasing_id()
        )
    )
    if fits_broadcast(states_df):
        joined_df = lines_df.join(broadcast(states_df), SPLIT_KEYS, "left")
    else:
        joined_df = (
            lines_df.repartition(*SPLIT_KEYS)
            .join(states_df, SPLIT_KEYS, "left")
            .sortWithinPartitions(POSITION_KEYS)
        )
    validated_df = joined_df.withColumn(
        "_split_id",
        coalesce("_split_id", raise_error("a file changed while it was read")),
    )
    return stage(
        validated_df.mapInArrow(
            partial(_merge_lines_into_fragments, line_end.encode()), _FRAGMENT_SCHEMA
        )
    )


def _reassemble_records(fragments_df: DataFrame, line_end: str) -> DataFrame:
    """Reassemble records that span several fragments, and split unterminated records back into single lines."""
    record_no = count_if("_begins").over(
        Window.partitionBy("file_name").orderBy("_split", "_place")
    )
    is_closed = bool_or("_closes").over(Window.partitionBy("file_name", "_record_no"))
    status_df = fragments_df.withColumn("_record_no", record_no).select(
        *POSITION_KEYS, "_record_no", is_closed.alias("_is_closed")
    )
    decoded_df = fragments_df.join(status_df, POSITION_KEYS).withColumn(
        "_text", decode("line_bytes", BYTE_PRESERVING_CHARSET)
    )
    closed_df = (
        decoded_df.where("_is_closed")
        .groupBy("file_name", "_record_no")
        .agg(
            sort_array(collect_list(struct("_split", "_place", "_text"))).alias(
                "_parts"
            )
        )
        .withColumn("_text", array_join("_parts._text", line_end))
        .selectExpr(
            "file_name",
            "_parts[0]._split AS _split",
            "_parts[0]._place AS _place",
            "_text",
        )
    )
    unclosed_df = decoded_df.where("NOT _is_closed").select(
        "*", posexplode(split("_text", line_end))
    )
    unclosed_df = unclosed_df.selectExpr(*SPLIT_KEYS, "_place + pos", "col")
    return closed_df.union(unclosed_df).select(
        *POSITION_KEYS, encode("_text", BYTE_PRESERVING_CHARSET).alias("line_bytes")
    )


def read_records(spark: SparkSession, path: str, line_end: str = "\n") -> Records:
    """Read the records of a file or directory. A carriage return before a record's ``line_end`` is stripped.

    If the first pass finds no line that ends inside quotes, each line is a record and staging is skipped.
    """
    # Spark sizes splits by the available cores. Both passes need identical splits even if executors are added or lost.
    min_partitions = spark.conf.get(MIN_PARTITIONS_KEY, None) or str(
        spark.sparkContext.defaultParallelism
    )
    with temporary_settings(spark, {MIN_PARTITIONS_KEY: min_partitions}):
        lines_df = _with_transitions(_read_lines(spark, path, line_end))
        chunks_df, has_open_quotes = persist_with_metrics(
            materialize, _aggregate_transitions(lines_df), F.max("_opens")
        )
        if has_open_quotes:
            fragments_df = _build_fragments(lines_df, chunks_df, line_end)
            is_complete = expr("_begins AND _closes")
            reassembled_df = stage(
                _reassemble_records(fragments_df.where(~is_complete), line_end)
            )
            records_df = _as_records(
                fragments_df.where(is_complete)
                .select(reassembled_df.columns)
                .union(reassembled_df)
            )
            counts_df = records_df.withColumn(GROUP_COUNT_COL, lit(1))
        else:
            records_df, counts_df = _as_records(lines_df), chunks_df
    files_df = counts_df.groupBy("file_name").agg(
        _first_record(col("line_bytes")), F.sum(GROUP_COUNT_COL).alias(GROUP_COUNT_COL)
    )
    return Records(records_df, materialize(files_df.dropna(subset="line_bytes")))
