"""Validate rows against a schema's primary key, string length and integer precision constraints."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat_ws,
    count,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    rtrim,
    struct,
    when,
)

from tablewright.functions.columns import col, cols, quote
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup
from tablewright.schema import TableSchema

REASON_COLUMN = "reason"


class ValidationResult(NamedTuple):
    """The rows that passed validation, and the rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame


class _Rule(NamedTuple):
    column_name: str
    violation: str
    is_broken: Column


def utf16_length(text: Column) -> Column:
    """Return the length in UTF-16 code units, as some databases measure it: characters above U+FFFF count twice."""
    return length(text) + regexp_count(text, lit(r"[\x{10000}-\x{10FFFF}]"))


def _size_rules(
    schema: TableSchema, length_fn: Callable[[Column], Column]
) -> list[_Rule]:
    rules = []
    for field in schema.fields:
        if field.size is None:
            continue
        if field.type == "string":
            rules.append(
                _Rule(field.name, "too_long", length_fn(col(field.name)) > field.size)
            )
        else:
            max_value = "9" * field.size
            out_of_range = expr(
                f"{quote(field.name)} NOT BETWEEN -{max_value} AND {max_value}"
            )
            rules.append(_Rule(field.name, "too_many_digits", out_of_range))
    return rules


def _with_rules(
    df: DataFrame, schema: TableSchema, unique_key: bool, portable: bool = False
) -> tuple[DataFrame, list[_Rule]]:
    """Return ``df`` with any helper columns needed to detect duplicate keys, and the rules for ``schema``."""
    key, rules = schema.primary_key, []
    if key:
        rules.append(_Rule(key, "null_key", col(key).isNull()))
    if key and unique_key:
        df = df.withColumn("_key", rtrim(col(key)) if portable else col(key))
        duplicates_df = (
            df.groupBy("_key")
            .agg(count("*").alias(GROUP_COUNT_COL))
            .where(F.col(GROUP_COUNT_COL) > 1)
        )
        df = join_lookup(
            df,
            duplicates_df.withColumn("_key_repeats", F.col("_key").isNotNull()),
            ["_key"],
        )
        rules.append(_Rule(key, "duplicate_key", F.col("_key_repeats")))
    return df, rules + _size_rules(schema, utf16_length if portable else length)


def validate_rows(
    df: DataFrame,
    schema: TableSchema,
    *,
    unique_key: bool = True,
    portable: bool = False,
) -> ValidationResult:
    """Split ``df`` into accepted and rejected rows according to the constraints in ``schema``.

    All rows with a duplicate key are rejected unless ``unique_key`` is false. ``reason`` lists each failed
    rule as ``column: violation``. Nulls only violate the primary key constraint. ``portable`` accepts only
    rows that are valid in every database: keys that differ only in trailing spaces count as duplicates,
    and strings are measured with ``utf16_length``.
    """
    checked_df, rules = _with_rules(df, schema, unique_key, portable)
    reason = concat_ws(
        "; ",
        *(
            when(rule.is_broken, f"{rule.column_name}: {rule.violation}")
            for rule in rules
        ),
    )
    return ValidationResult(
        accepted=checked_df.where(reason == "").select(cols(df.columns)),
        rejected=checked_df.where(reason != "").select(
            *cols(df.columns), reason.alias(REASON_COLUMN)
        ),
    )


def find_violations(df: DataFrame, schema: TableSchema, row_key: str) -> DataFrame:
    """Return ``row_key``, ``column_name`` and ``violation`` for each constraint violation. Valid rows are omitted."""
    checked_df, rules = _with_rules(df, schema, unique_key=True)
    violations = [
        when(rule.is_broken, struct(lit(rule.column_name), lit(rule.violation)))
        for rule in rules
    ]
    violations_array = array(*violations).cast(
        "array<struct<column_name: string, violation: string>>"
    )
    return checked_df.select(col(row_key), inline(violations_array)).dropna(
        subset="violation"
    )
