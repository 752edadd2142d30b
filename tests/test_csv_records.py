"""Tests for writing multiline CSV records and reading them across file splits. All text values are synthetic."""

from __future__ import annotations

import csv
import gzip
import io
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tablewright.frames import create_small_df
from tablewright.plans import firm_exchange
from tablewright.schema import Field, TableSchema
from tablewright.session import temporary_settings
from tablewright.sources import csv_records
from tablewright.sources.csv_export import split_by_encodability, write_csv
from tablewright.sources.csv_files import read_csv
from tablewright.sources.datasets import FIRMS
from tests.brute_force import NULL_MARKERS
from tests.support import assert_rows, records, rows_of

NOTES = TableSchema("notes", (Field("first"), Field("no", "bigint"), Field("last")))
FIRM_DDL = ", ".join(f"{field.name} {field.type}" for field in FIRMS.fields)
EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    ",",
    "\n",
    "\r\n",
    "\r",
    "\\",
    " ",
    "똠",
    "x,7,y",
    "first,no,last",
    "#",
]


def read_in_splits(spark, path, n_splits, schema=NOTES):
    """Read CSV using small splits and Arrow batches; return valid rows and rejection reasons in source order."""
    settings = {
        csv_records.MIN_PARTITIONS_KEY: n_splits,
        "spark.sql.files.openCostInBytes": 1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    with temporary_settings(spark, settings):
        valid_df, bad_lines_df = read_csv(spark, str(path), schema)
    return rows_of(valid_df.orderBy("row_id").drop("row_id")), rows_of(
        bad_lines_df.orderBy("row_id").select("reason")
    )


def make_edge_case_rows(n_rows):
    rng = random.Random(n_rows)
    texts = (
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(6))) or None
        for _ in range(2 * n_rows)
    )
    return [(next(texts), i, next(texts)) for i in range(n_rows)]


def to_csv_bytes(rows, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end, quoting=csv.QUOTE_NONNUMERIC).writerows(
        [NOTES.names, *rows]
    )
    return buffer.getvalue().encode("cp949")


@pytest.mark.parametrize("n_splits", [12, 1])
def test_newline_in_quoted_field_does_not_start_a_record(spark, tmp_path, n_splits):
    (tmp_path / "a.csv").write_bytes(
        b'a,"b\nc",d\n1,"first\nsecond",5\n2,"x\n7,y,9\n\nz",6\n3,5" nail,7'
    )
    expected = [(1, "first\nsecond", 5), (2, "x\n7,y,9\n\nz", 6), (3, '5" nail', 7)]
    assert read_in_splits(spark, tmp_path, n_splits, None) == (expected, [])


def test_reads_files_written_by_stdlib_csv(spark, tmp_path, either_join, monkeypatch):
    monkeypatch.setattr(csv_records, "STRETCH_LINES", 5)
    rows = make_edge_case_rows(300)
    long_rows = [("line\n" * 1000, -1, "end")]
    (tmp_path / "1.csv").write_bytes(to_csv_bytes(rows + long_rows + rows, "\n"))
    (tmp_path / "2.csv").write_bytes(to_csv_bytes(rows, "\r\n"))
    (tmp_path / "3.csv.gz").write_bytes(
        gzip.compress(to_csv_bytes(long_rows + rows, "\r\n"))
    )
    assert read_in_splits(spark, tmp_path, 16) == (
        rows + long_rows + rows + rows + long_rows + rows,
        [],
    )


@pytest.mark.parametrize("n_splits", [9, 1])
def test_unclosed_quote_rejects_only_its_own_line(spark, tmp_path, n_splits):
    lines = [
        "first,no,last",
        'a,1,"cut off',
        "b,2,b",
        'c,3,"two',
        'lines"',
        '"too',
        'few",4',
        'e,5,"cut off',
        "f,6,f",
    ]
    (tmp_path / "1.csv").write_text("\r\n".join(lines), newline="")
    (tmp_path / "2.csv").write_text('first,no,last\ng,7,g"\n')
    valid_rows = [
        ("b", 2, "b"),
        ("c", 3, "two\r\nlines"),
        ("f", 6, "f"),
        ("g", 7, 'g"'),
    ]
    reasons = [("bad_quoting",), ("wrong_field_count",), ("bad_quoting",)]
    assert read_in_splits(spark, tmp_path, n_splits) == (valid_rows, reasons)


def test_supports_carriage_return_line_terminator(spark, tmp_path):
    (tmp_path / "old.csv").write_bytes(b'a,b\r1,"x\ry"\r2,z\r')
    assert_rows(
        read_csv(spark, str(tmp_path), line_end="\r").accepted.drop("row_id"),
        [(1, "x\ry"), (2, "z")],
    )


def is_cp949_encodable(text):
    return text.encode("cp949", "ignore").decode("cp949") == text


def test_rejects_exactly_the_characters_not_encodable_in_cp949(spark):
    characters = [
        chr(code_point) for code_point in (*range(0xD800), *range(0xE000, 0x10010))
    ]
    encodable_df, _ = split_by_encodability(
        create_small_df(spark, zip(characters), "text string")
    )
    assert set(rows_of(encodable_df)) == {
        (character,) for character in characters if is_cp949_encodable(character)
    }


def test_single_column_null_record_round_trips(spark, tmp_path):
    write_csv(
        create_small_df(spark, [("a",), (None,)], "first string"),
        f"{tmp_path}/out",
        NOTES.select("first"),
    )
    assert_rows(
        read_csv(spark, f"{tmp_path}/out").accepted.drop("row_id"), [("a",), (None,)]
    )


def test_export_is_idempotent_and_readable_by_stdlib_csv(spark, warehouse):
    firms = [
        (name, "시", None, " ", year, products)
        for name, year, products in make_edge_case_rows(200)
    ]
    firms_df = create_small_df(
        spark, [*firms, ("😀", "", None, None, 1, None)], FIRM_DDL
    ).repartition(3)
    _, export_dir = (firm_exchange.export_firms(firms_df, warehouse) for _ in range(2))
    expected = [
        (*firm[:-1], firm[-1] and firm[-1].replace(", ", ",\n")) for firm in firms
    ]
    actual = []
    for file in Path(urlparse(export_dir).path).glob("*.csv"):
        header, *rows = csv.reader(
            io.StringIO(file.read_bytes().decode("cp949"), newline=""), strict=True
        )
        assert header == FIRMS.titles
        actual += rows
    assert sorted(actual) == sorted(
        ["" if value is None else str(value) for value in firm] for firm in expected
    )
    assert_rows(
        firm_exchange.import_firms(spark, export_dir).accepted.drop("n_lines"), expected
    )
    reasons_df = warehouse.read(firm_exchange.UNENCODABLE_TABLE).select("reason")
    assert_rows(reasons_df, [("firm_name: not_in_cp949; city: not_in_cp949",)])


def test_all_cp949_encodable_firms_round_trip(spark, data_dir):
    expected = []
    for firm in records(data_dir, "firms"):
        firm["products"] = firm["products"] and firm["products"].replace(", ", ",\n")
        *other_fields, products = (
            None if value in NULL_MARKERS else value for value in firm.values()
        )
        if is_cp949_encodable("".join(map(str, firm.values()))):
            expected.append(
                (*other_fields, products, products and products.count("\n") + 1)
            )
    assert_rows(firm_exchange.firm_csv_exchange_job(spark, data_dir), expected)
