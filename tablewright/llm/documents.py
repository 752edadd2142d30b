"""Helpers that preserve a document's columns through joins and edit its text using built-in expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.functions.columns import cols

# The hash distinguishes rows with null or duplicate ids.
DOC_KEY = ("doc_id", "text_hash")


def text_or_empty(col_name: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and ``text``, packing the input columns into a ``row`` struct to avoid name collisions."""
    row = struct(*cols(docs.columns)).alias("row")
    return docs.select(row, "doc_id", xxhash64("text").alias("text_hash"), "text")


def unpack_rows(rows: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and append ``result_cols``, replacing any existing column of the same name."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            input_cols
            | {name: value.alias(name) for name, value in result_cols.items()}
        ).values()
    )


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the 0-based ``line_numbers``, leaving the text unchanged if there are none."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

    # The one-element array binds the split to a variable, so that it is not re-evaluated for every line.
    return when(line_numbers.isNull(), text).otherwise(
        transform(array(split(text, "\n")), join_remaining_lines)[0]
    )
