"""Strict CSV line parsing that detects malformed lines.

Spark's built-in CSV reader repairs unclosed quotes, supports only one missing-value token and does not
report why a line failed, so these expressions are used when every line must be accounted for.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from tablewright.functions.columns import literal_array

# Field values that are read as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Regex patterns for numeric formats. Eighteen digits always fit in a bigint.
INTEGER = r"-?[0-9]{1,18}"
DECIMAL = r"-?[0-9]+(\.[0-9]+)?"
SHORT_DECIMAL = INTEGER + r"(\.[0-9]+)?"
SIGNED_INTEGER = r"[-+]?[0-9]{1,18}"
NUMBER = r"[-+]?([0-9]++\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?"
FLOATING_POINT = NUMBER + r"|[-+]?(?i:inf|infinity|nan)"

# A field is either quoted, with inner quotes escaped by doubling, or does not start with a quote.
_UNCLOSED_QUOTED_FIELD = r'"(?:[^"]++|"")*+'
_COMPLETE_FIELD = rf'{_UNCLOSED_QUOTED_FIELD}"|(?:[^",][^,]*+)?'
_FIELD = rf"\G({_COMPLETE_FIELD}),"
_PRECEDING_FIELDS = rf"(?:(?:{_COMPLETE_FIELD}),)*+"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether an otherwise well-formed line ends in an unclosed quoted field."""
    return is_full_match(line, _PRECEDING_FIELDS + _UNCLOSED_QUOTED_FIELD)


def is_well_formed_line(line: Column) -> Column:
    """Check whether every field in the line is well formed, allowing a trailing carriage return."""
    return is_full_match(line, rf"{_PRECEDING_FIELDS}(?:{_COMPLETE_FIELD})\r?")


def _unquote_field(raw: Column) -> Column:
    unquoted = replace(raw.substr(lit(2), length(raw) - 2), lit('""'), lit('"'))
    return when(raw.startswith('"'), unquoted).otherwise(raw)


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields without trimming them. Return null if its quoting is malformed."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    is_complete = array_join(raw_fields, ",") == line
    return when(~line.contains('"'), split(line, ",")).when(
        is_complete, transform(raw_fields, _unquote_field)
    )


def field_value(text: Column) -> Column:
    """Return the field's text, or null if it is a missing-value token."""
    return when(~array_contains(literal_array(MISSING_TOKENS, "string"), text), text)
