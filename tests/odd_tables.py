"""Generate small edge-case variants of the sample tables. All modified values are synthetic test data."""

from __future__ import annotations

import math
import random
import unicodedata
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.schema import TableSchema
from tablewright.sources import datasets

TABLES = [
    schema.name for schema in vars(datasets).values() if isinstance(schema, TableSchema)
]
KEY_COLUMNS = ("row_id", "line_id", "dataset", "file_name")
SKEWED_COLUMNS = (
    "site_id",
    "station_id",
    "port",
    "enrolled",
    "debt_ratio",
    "spring_name",
    "broker_name",
)
ALL_NULL_COLUMNS = ("o3", "sc9", "out_ships", "nitrate", "industry")
NFD_TOTAL_LABEL = unicodedata.normalize("NFD", "총계")

EDGE_CASE_VALUES = {
    pa.int64(): [
        None,
        None,
        0,
        -1,
        -250,
        -251,
        -500,
        250,
        499,
        500,
        99_999,
        100_000,
        -100_000,
        10**10,
    ],
    pa.float64(): [
        None,
        math.nan,
        math.inf,
        -math.inf,
        0.0,
        -0.0,
        -0.5,
        -499.5,
        500.0,
        1e4,
    ],
    pa.string(): [
        None,
        "",
        " ",
        "총계",
        NFD_TOTAL_LABEL,
        "-1",
        "0",
        "a",
        "A",
        "a ",
        "😀" * 10,
        "긴" * 101,
    ],
    pa.timestamp("us"): [None],
    # Synthetic malformed and edge-case CSV lines.
    pa.binary(): [
        b"",
        b"\xff,1,2,3,4",
        b"\xc9\xa1,1,2,3,4",
        b'"open,1,2,3,4',
        b'1,2,3,4,"5',
        b'in"side,1,2,3,4',
        b'7,"a ""b"", c",NA,"NULL",-0.50',
        b"7,a,b,1e3,2",
        b"7,a,b, 1,2",
        b"1234567890123456789,1,2,3,4",
        b",,,,",
        b",,,,,,,",
        b'a,b"c,"",N/A,-1,007,"3",NaN',
        "똠,1,2,3,-99999".encode("cp949"),
    ],
}


def _read_sample_tables(source: Path) -> Iterator[tuple[str, pa.Table]]:
    for name in TABLES:
        yield f"{name}.parquet", pq.read_table(source / f"{name}.parquet")


def _inject_edge_cases(field: pa.Field, values: list, rng: random.Random) -> list:
    if field.name in KEY_COLUMNS:
        return values
    if field.name in SKEWED_COLUMNS:
        values = [values[0] if rng.random() < 1 / 3 else value for value in values]
    return [
        rng.choice(EDGE_CASE_VALUES[field.type]) if rng.random() < 0.1 else value
        for value in values
    ]


def write_odd_tables(source: Path, folder: Path) -> None:
    """Write the sample tables in random row order, with key skew and edge-case values.

    About a third of the rows share a hot key, and about 10% of the values are extreme, missing or malformed.
    """
    for file_name, table in _read_sample_tables(source):
        rng = random.Random(file_name)
        columns = [
            _inject_edge_cases(field, table[field.name].to_pylist(), rng)
            for field in table.schema
        ]
        shuffled = pa.table(columns, schema=table.schema).take(
            rng.sample(range(len(table)), len(table))
        )
        pq.write_table(shuffled, folder / file_name)


def write_flat_tables(source: Path, folder: Path) -> None:
    """Write tables that repeat one row under different keys, so every non-key column is constant or all null."""
    for file_name, table in _read_sample_tables(source):
        table = table.slice(1, 70)
        columns = {
            name: table[name] if name in KEY_COLUMNS else table[name].take([0] * 70)
            for name in table.column_names
        }
        columns |= {
            name: pa.nulls(70, table[name].type)
            for name in columns
            if name in ALL_NULL_COLUMNS
        }
        pq.write_table(pa.table(columns), folder / file_name)


def write_empty_tables(source: Path, folder: Path) -> None:
    """Write empty tables with the same schemas as the sample tables."""
    for file_name, table in _read_sample_tables(source):
        pq.write_table(table.slice(0, 0), folder / file_name)
