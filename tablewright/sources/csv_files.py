"""Read a CSV file, or a directory of CSV files, into typed rows that preserve source order.

Files are split across tasks like any text file, so the encoding must use ASCII-compatible line terminators,
as CP949 and UTF-8 do. Quoted fields may contain line breaks; such a multiline record counts as one line here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, transform

from tablewright.frames import create_small_df
from tablewright.functions.csv_text import field_value
from tablewright.operators.constraints import REASON_COLUMN, ValidationResult
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup
from tablewright.operators.ranking import with_rank
from tablewright.schema import ROW_ID, Field, TableSchema
from tablewright.scratch import materialize, stage
from tablewright.sources.csv_lines import (
    DEFAULT_ENCODING,
    split_valid_and_rejected,
    split_lines,
    parse_fields,
    with_inferred_types,
    clear_valid_line_bytes,
)
from tablewright.sources.csv_records import Records, read_records

# monotonically_increasing_id() stores the row number within a partition in the lower 33 bits.
_ROW_IDS_PER_SPLIT = 2**33
_RESERVED_NAMES = (ROW_ID, REASON_COLUMN, "file_name", "line_bytes")


def _parse_headers(files_df: DataFrame, encoding: str) -> dict[bytes, list[str]]:
    """Map each distinct header line to its column names, in file name order."""
    headers_df = split_lines(
        files_df.groupBy("line_bytes").agg(F.min("file_name").alias("first_file")),
        encoding,
    )
    headers = sorted(
        headers_df.select(
            "first_file", "line_bytes", transform("_fields", field_value)
        ).collect()
    )
    if not headers or any(header_names is None for *_, header_names in headers):
        raise ValueError("the files must start with a readable header")
    return {
        bytes(header): [
            name or f"column_{position}"
            for position, name in enumerate(header_names, 1)
        ]
        for _, header, header_names in headers
    }


def _resolve_fields(
    header_names: Sequence[str], declared_fields: Sequence[Field]
) -> list[Field]:
    """Resolve each header name to its declared field, defaulting to a string field of that name."""
    missing = [
        field.title
        for field in declared_fields
        if field.required and not any(map(field.answers_to, header_names))
    ]
    if missing:
        raise ValueError(f"the header {list(header_names)} lacks the columns {missing}")
    resolved_fields = []
    used_names = set(_RESERVED_NAMES)
    for position, header_name in enumerate(header_names, 1):
        field = next(
            (field for field in declared_fields if field.answers_to(header_name)),
            Field(header_name),
        )
        if field.name.lower() in used_names:
            field = Field(f"{field.name}_{position}", field.type)
        used_names.add(field.name.lower())
        resolved_fields.append(field)
    return resolved_fields


def _with_row_ids(lines_df: DataFrame) -> DataFrame:
    """Add ``row_id`` from the file split's rank and the line's position within it, without shuffling the lines."""
    split_keys = ["file_name", "_split"]
    splits_df = with_rank(
        materialize(
            lines_df.groupBy(split_keys).agg(count("*").alias(GROUP_COUNT_COL))
        ),
        split_keys,
        "_split_no",
    )
    row_id = col("_split_no") * _ROW_IDS_PER_SPLIT + col("_place") % _ROW_IDS_PER_SPLIT
    return (
        join_lookup(lines_df, splits_df, split_keys)
        .select(row_id.alias(ROW_ID), "*")
        .drop("_split", "_split_no", "_place")
    )


def _with_layouts(
    source: Records, declared_fields: Sequence[Field], encoding: str
) -> tuple[DataFrame, list[Field]]:
    """Return the data lines joined to their file's column layout, and the fields merged across all files.

    ``_n_fields`` is the file's column count, and ``_places`` holds each merged field's position in that file.
    """
    lines_df, files_df = source
    fields, positions_by_header = {}, {}
    for header, header_names in _parse_headers(files_df, encoding).items():
        resolved_fields = {
            field.name.lower(): field
            for field in _resolve_fields(header_names, declared_fields)
        }
        positions_by_header[header] = {
            name: position for position, name in enumerate(resolved_fields)
        }
        fields |= {
            name: field for name, field in resolved_fields.items() if name not in fields
        }
    layouts_df = create_small_df(
        lines_df.sparkSession,
        [
            (header, len(positions), [positions.get(name) for name in fields])
            for header, positions in positions_by_header.items()
        ],
        "line_bytes binary, _n_fields int, _places array<int>",
    )
    file_layouts_df = files_df.join(layouts_df, "line_bytes").withColumnRenamed(
        "line_bytes", "_header"
    )
    return join_lookup(lines_df, file_layouts_df, ["file_name"], "inner").where(
        "line_bytes <> _header"
    ), list(fields.values())


def read_csv(
    spark: SparkSession,
    path: str,
    schema: TableSchema | None = None,
    *,
    encoding: str = DEFAULT_ENCODING,
    line_end: str = "\n",
    finite_only: bool = False,
) -> ValidationResult:
    """Read CSV files that each start with a header, matching their columns to ``schema`` by name.

    Undeclared columns never cause a line to be rejected; ``with_inferred_types`` infers their types from all
    values. Each row gets a unique ``row_id`` that increases with file name and line position. Regardless of the
    number of distinct headers, lines are parsed in a single scan and staged in the shared directory for later passes.
    Records end in LF or CRLF by default; for files that use a bare CR, pass it as ``line_end``.
    """
    source = read_records(spark, path, line_end)
    declared_fields = schema.fields if schema else ()
    lines_df, fields = _with_layouts(source, declared_fields, encoding)
    positions = {field: col("_places")[i] for i, field in enumerate(fields)}
    parsed_df = parse_fields(
        split_lines(lines_df, encoding),
        source.records.columns,
        positions,
        col("_n_fields"),
    )
    accepted, rejected = split_valid_and_rejected(
        _with_row_ids(stage(clear_valid_line_bytes(parsed_df))), fields
    )
    undeclared_columns = [
        field.name
        for field in fields
        if field.type == "string" and field not in declared_fields
    ]
    return ValidationResult(
        with_inferred_types(
            accepted.drop("file_name"), undeclared_columns, finite_only=finite_only
        ),
        rejected,
    )
