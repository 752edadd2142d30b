"""Helpers for referencing and selecting columns. Names are always quoted, so Hangul, dots and spaces are safe."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, from_json, get, lit
from pyspark.sql.types import DoubleType, FloatType, IntegralType, NumericType


def quote(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote(name))


def cols(names: Iterable[str]) -> list[Column]:
    """Reference columns by their literal names."""
    return [col(name) for name in names]


def get_column_range(df: DataFrame, first: str, last: str) -> list[str]:
    """Return the column names from ``first`` to ``last``, inclusive."""
    return df.columns[df.columns.index(first) : df.columns.index(last) + 1]


def resolve_columns(names: Sequence[str], selectors: Iterable[str | int]) -> list[str]:
    """Resolve each selector, either a column name or a 0-based index, against ``names``."""
    resolved = [
        names[selector] if isinstance(selector, int) else selector
        for selector in selectors
    ]
    unknown = [name for name in resolved if name not in names]
    if unknown:
        raise ValueError(f"{unknown} not among {list(names)}")
    return resolved


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def is_integral(df: DataFrame, name: str) -> bool:
    """Check whether the column has an integral type."""
    return isinstance(df.schema[name].dataType, IntegralType)


def _is_finite_sql(name: str) -> str:
    # Spark orders NaN above infinity, so one comparison rules out both.
    return f"abs(double({quote(name)})) < double('Infinity')"


def finite(name: str) -> Column:
    """Cast the column to double, replacing NaN and infinity with null."""
    return expr(f"CASE WHEN {_is_finite_sql(name)} THEN double({quote(name)}) END")


def all_finite(names: Iterable[str]) -> Column:
    """Return a predicate that is true when none of the columns is null, NaN or infinite."""
    return expr(
        " AND ".join(
            f"{quote(name)} IS NOT NULL AND {_is_finite_sql(name)}" for name in names
        )
        or "true"
    )


def present(df: DataFrame, name: str) -> Column:
    """Replace NaN and infinity with null, preserving the column's type."""
    if isinstance(df.schema[name].dataType, (FloatType, DoubleType)):
        return expr(f"CASE WHEN {_is_finite_sql(name)} THEN {quote(name)} END")
    return col(name)


def row_total(names: Iterable[str]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return expr(" + ".join(map(quote, names)))


def optimization_barrier(value: Column) -> Column:
    """Wrap a ``select`` expression so the optimizer does not inline it into downstream filters and joins."""
    return explode(array(value))


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def sql_string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literal_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of its length."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def lookup_name(names: Sequence[str], index: Column | str) -> Column:
    """Look up a name by 0-based index, so long-format tables can use the cheaper index until the final step."""
    return get(literal_array(names, "string"), index)
