"""Parse raw CSV lines into typed rows. Supports both batch and streaming DataFrames.

The input has a binary column ``line_bytes``; its other columns pass through. Every line is either
skipped (empty, or a repeated header), rejected with a reason, or returned as a row.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from math import inf
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    coalesce,
    contains,
    count,
    count_if,
    decode,
    get,
    lit,
    map_from_arrays,
    posexplode,
    size,
    try_element_at,
    when,
)

from tablewright.functions import csv_text
from tablewright.functions.columns import col, cols, optimization_barrier, literal_array
from tablewright.operators.constraints import REASON_COLUMN, ValidationResult
from tablewright.schema import Field
from tablewright.session import temporary_settings

DEFAULT_ENCODING = "CP949"

# The JVM's "CP949" and "EUC-KR" silently corrupt extended syllables such as 똠; "MS949" decodes them correctly.
JVM_CHARSETS = {"CP949": "MS949", "EUC-KR": "MS949", "UHC": "MS949"}

# UTF-8 markers of undecodable input. The JVM decodes invalid bytes to the replacement character or, for
# the unassigned ranges of MS949, to private-use characters, which all share the same leading byte.
REPLACEMENT_CHARACTER = b"\xef\xbf\xbd"
UNASSIGNED_BYTES = {"MS949": b"\xee"}

NUMBER_PATTERNS = {"bigint": csv_text.SIGNED_INTEGER, "double": csv_text.FLOATING_POINT}

# For sources that only use plain decimals, where an exponent or "inf" indicates a corrupt line.
STRICT_NUMBER_PATTERNS = {"bigint": csv_text.INTEGER, "double": csv_text.SHORT_DECIMAL}

_DECODER_SETTINGS = (
    "spark.sql.legacy.javaCharsets",
    "spark.sql.legacy.codingErrorAction",
)
_decoder_settings_lock = Lock()


@contextmanager
def any_charset(spark: SparkSession) -> Iterator[None]:
    """Allow any JVM charset and replace invalid bytes. Spark captures both settings when it analyses ``decode``."""
    with _decoder_settings_lock, temporary_settings(
        spark, dict.fromkeys(_DECODER_SETTINGS, "true")
    ):
        yield


def get_jvm_charset(encoding: str) -> str:
    """Return the name of the JVM charset that reads and writes ``encoding`` correctly."""
    return JVM_CHARSETS.get(encoding.upper(), encoding.upper())


def is_undecodable(text: Column, charset: str) -> Column:
    """Return whether ``text`` contains a character that the JVM substitutes for undecodable bytes."""
    has_replacement = contains(text.cast("binary"), lit(REPLACEMENT_CHARACTER))
    return (
        has_replacement | contains(text.cast("binary"), lit(UNASSIGNED_BYTES[charset]))
        if charset in UNASSIGNED_BYTES
        else has_replacement
    )


def split_lines(lines_df: DataFrame, encoding: str = DEFAULT_ENCODING) -> DataFrame:
    """Decode and split lines, adding ``_text``, ``_fields`` and ``_damage`` (the decoding or quoting error, or null)."""
    charset = get_jvm_charset(encoding)
    text = F.col("_text")
    parse_error = when(is_undecodable(text, charset), "undecodable").when(
        F.col("_fields").isNull(), "bad_quoting"
    )
    with any_charset(lines_df.sparkSession):
        decoded_df = lines_df.select(
            "*", optimization_barrier(decode("line_bytes", charset)).alias("_text")
        )
    split_df = decoded_df.select(
        "*", optimization_barrier(csv_text.split_fields(text)).alias("_fields")
    )
    return split_df.withColumn("_damage", parse_error)


def _is_malformed(text: Column, field: Field, spellings: Mapping[str, str]) -> Column:
    if field.type in spellings:
        return ~csv_text.is_full_match(text, spellings[field.type])
    return text.isNotNull() & text.try_cast(field.type).isNull()


def parse_fields(
    split_df: DataFrame,
    passthrough_columns: Sequence[str],
    field_positions: Mapping[Field, Column | int],
    n_fields: Column | int,
    spellings: Mapping[str, str] = NUMBER_PATTERNS,
) -> DataFrame:
    """Return ``passthrough_columns``, the typed fields extracted by position, and a ``reason`` for invalid lines."""
    raw_columns = {
        f"_field{i}": csv_text.field_value(get("_fields", pos))
        for i, pos in enumerate(field_positions.values())
    }
    column_field_pairs = list(zip(map(F.col, raw_columns), field_positions))
    reason = coalesce(
        "_damage",
        when(size("_fields") != n_fields, "wrong_field_count"),
        *(
            when(
                _is_malformed(text, field, spellings),
                f"{field.name}: not_a_{field.type}",
            )
            for text, field in column_field_pairs
            if field.type != "string"
        ),
    )
    typed_columns = [
        text.try_cast(field.type).alias(field.name)
        for text, field in column_field_pairs
    ]
    return split_df.withColumns(raw_columns).select(
        *cols(passthrough_columns), *typed_columns, reason.alias(REASON_COLUMN)
    )


def validate_lines(
    lines_df: DataFrame,
    fields: Sequence[Field],
    *,
    encoding: str = DEFAULT_ENCODING,
    spellings: Mapping[str, str] = NUMBER_PATTERNS,
) -> DataFrame:
    """Parse lines into typed ``fields`` and a ``reason`` (null if valid), skipping empty lines and headers.

    ``spellings`` maps each numeric type to the regex that its values must match.
    """
    header = ",".join(field.title for field in fields)
    split_df = split_lines(lines_df, encoding).where(~F.col("_text").isin("", header))
    field_positions = {field: pos for pos, field in enumerate(fields)}
    return parse_fields(
        split_df, lines_df.columns, field_positions, len(fields), spellings
    )


def clear_valid_line_bytes(validated_df: DataFrame) -> DataFrame:
    """Prepare the output of ``validate_lines`` for storage by keeping ``line_bytes`` only for rejected lines."""
    return validated_df.withColumn(
        "line_bytes", when(F.col(REASON_COLUMN).isNotNull(), F.col("line_bytes"))
    )


def split_valid_and_rejected(
    validated_df: DataFrame, fields: Sequence[Field]
) -> ValidationResult:
    """Split the output of ``validate_lines`` into typed rows and rejected lines, which keep their raw bytes."""
    return ValidationResult(
        accepted=validated_df.where(F.col(REASON_COLUMN).isNull()).drop(
            "line_bytes", REASON_COLUMN
        ),
        rejected=validated_df.where(F.col(REASON_COLUMN).isNotNull()).drop(
            *(field.name for field in fields)
        ),
    )


def with_inferred_types(
    df: DataFrame, columns: Sequence[str], *, finite_only: bool = False
) -> DataFrame:
    """Cast each string column to ``bigint`` if all its values are integers, else to ``double`` if all are numeric.

    Numbers may have a sign, a bare decimal point and an exponent. An all-null column becomes ``double``.
    With ``finite_only``, values such as ``inf`` or ``1e999`` are treated as non-numeric.
    """

    def infer_column_type(text: Column) -> Column:
        is_number = csv_text.is_full_match(text, csv_text.FLOATING_POINT)
        if finite_only:
            is_number = csv_text.is_full_match(text, csv_text.NUMBER) & (
                F.abs(text.try_cast("double")) < inf
            )
        all_integers = bool_and(csv_text.is_full_match(text, csv_text.SIGNED_INTEGER))
        return (
            when(all_integers, "bigint")
            .when(~bool_and(is_number), "string")
            .otherwise("double")
        )

    if not columns:
        return df
    inferred_types = df.agg(*map(infer_column_type, cols(columns))).first()
    return df.withColumns(
        {
            name: col(name).try_cast(dtype)
            for name, dtype in zip(columns, inferred_types)
        }
    )


def infer_types(
    lines_df: DataFrame,
    headers: Mapping[str, Sequence[str]],
    *,
    by: str,
    encoding: str = DEFAULT_ENCODING,
) -> DataFrame:
    """Infer column types from all well-formed lines of several datasets in a single pass.

    ``headers`` maps each value of column ``by`` to its header. A column is ``bigint`` if all non-null values
    are integers, else ``double`` if all are decimals or the column is entirely null, else ``string``.
    Returns ``by``, ``field_no`` (1-based), ``column_name``, ``inferred_type``, ``n_lines`` and ``n_missing``.
    """
    header_map = map_from_arrays(
        literal_array(headers, "string"),
        literal_array(headers.values(), "array<string>"),
    )
    header = try_element_at(header_map, col(by))
    valid_df = (
        split_lines(
            lines_df.where(col(by).isin(list(headers))).select(col(by), "line_bytes"),
            encoding,
        )
        .where(F.col("_damage").isNull() & (size("_fields") == size(header)))
        .where(~F.col("_text").isin(lit(""), array_join(header, ",")))
    )
    value = F.col("value")
    inferred_type = (
        when(bool_and(csv_text.is_full_match(value, csv_text.INTEGER)), "bigint")
        .when(~bool_and(csv_text.is_full_match(value, csv_text.DECIMAL)), "string")
        .otherwise("double")
    )
    return (
        valid_df.select(col(by), posexplode("_fields").alias("place", "raw"))
        .withColumn("value", csv_text.field_value(F.col("raw")))
        .groupBy(col(by), "place")
        .agg(
            inferred_type.alias("inferred_type"),
            count("*").alias("n_lines"),
            count_if(value.isNull()).alias("n_missing"),
        )
        .select(
            col(by),
            (F.col("place") + 1).alias("field_no"),
            get(header, "place").alias("column_name"),
            "inferred_type",
            "n_lines",
            "n_missing",
        )
    )
