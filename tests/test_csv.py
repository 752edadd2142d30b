"""Tests for parsing CSV lines and reading CSV files."""

from __future__ import annotations

import gzip
import math
import re
import statistics
from collections import Counter

import pytest

from tablewright.frames import create_small_df
from tablewright.operators.impute import fill_mean
from tablewright.plans import air, deliveries, untyped
from tablewright.scratch import stage
from tablewright.sources import csv_files
from tablewright.sources.csv_files import read_csv
from tablewright.sources.csv_lines import (
    validate_lines,
    split_valid_and_rejected,
    split_lines,
)
from tablewright.sources.datasets import (
    CSV_DATASET_SCHEMAS,
    PORT_TRAFFIC,
    SPRING_TESTS,
    UNIVERSITIES,
)
from tablewright.sources.readers import read_source
from tablewright.streaming.springs import stream_csv_ingest
from tests import brute_force
from tests.support import assert_rows, get_physical_plan, records, rows_of

PORT_HEADER = ",".join(PORT_TRAFFIC.titles)


def delivered(data_dir, dataset):
    return [
        line for line in records(data_dir, "csv_lines") if line["dataset"] == dataset
    ]


def read_valid_rows(data_dir, dataset):
    parsed = (
        brute_force.parse_line(line["line_bytes"], CSV_DATASET_SCHEMAS[dataset])
        for line in delivered(data_dir, dataset)
    )
    return [row for row in parsed if row]


def make_port_lines_df(spark, *lines):
    encoded = [
        line if isinstance(line, bytes) else line.encode("cp949") for line in lines
    ]
    rows = [
        (line_id, "ports", "ports.csv", line) for line_id, line in enumerate(encoded)
    ]
    return create_small_df(
        spark, rows, "line_id long, dataset string, file_name string, line_bytes binary"
    )


def test_typed_scan_returns_exactly_the_valid_rows(spark, data_dir):
    assert_rows(
        deliveries.csv_typed_scan(spark, data_dir),
        read_valid_rows(data_dir, "universities"),
    )


def test_streaming_ingest_returns_exactly_the_valid_rows(spark, data_dir):
    lines = delivered(data_dir, "springs")
    parsed = [
        (line, brute_force.parse_line(line["line_bytes"], SPRING_TESTS))
        for line in lines
    ]
    expected = [
        (line["line_id"], line["file_name"], *row) for line, row in parsed if row
    ]
    assert_rows(stream_csv_ingest(spark, data_dir), expected)


def test_reports_all_invalid_lines_except_headers_and_blanks(spark, data_dir):
    expected = [
        (dataset, line["file_name"], line["line_id"])
        for dataset, schema in CSV_DATASET_SCHEMAS.items()
        for line in delivered(data_dir, dataset)
        if line["line_bytes"] not in (b"", ",".join(schema.titles).encode("cp949"))
        and not brute_force.parse_line(line["line_bytes"], schema)
    ]
    assert_rows(deliveries.csv_bad_lines(spark, data_dir).drop("reason"), expected)


def test_port_reload_keeps_rows_that_satisfy_table_constraints(spark, data_dir):
    rows = read_valid_rows(data_dir, "ports")
    key_counts = Counter(row[0] for row in rows)
    limits = (99_999, 9_999_999_999) * 2
    expected = [
        (port, *numbers)
        for port, *numbers in rows
        if port and len(port) <= 20 and key_counts[port] == 1
        if all(abs(number or 0) <= limit for number, limit in zip(numbers, limits))
    ]
    assert_rows(deliveries.port_csv_reload(spark, data_dir), expected)


def test_schema_inference_uses_all_parseable_lines(spark, data_dir):
    expected = []
    for dataset, schema in CSV_DATASET_SCHEMAS.items():
        split_rows = (
            brute_force.split_line(line["line_bytes"], schema)
            for line in delivered(data_dir, dataset)
        )
        lines = [fields for fields in split_rows if fields]
        for field_no, (title, texts) in enumerate(zip(schema.titles, zip(*lines)), 1):
            non_null = [text for text in texts if text is not None]
            if not all(re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) for text in non_null):
                dtype = "string"
            else:
                are_integers = non_null and all(
                    re.fullmatch(r"-?[0-9]{1,18}", text) for text in non_null
                )
                dtype = "bigint" if are_integers else "double"
            expected.append(
                (
                    dataset,
                    field_no,
                    title,
                    dtype,
                    len(texts),
                    len(texts) - len(non_null),
                )
            )
    assert_rows(deliveries.csv_schema_inference(spark, data_dir), expected)


def test_decoding_matches_cp949_for_one_and_two_byte_sequences(spark):
    sequences = [bytes([a]) for a in range(256)] + [
        bytes([a, b]) for a in range(128, 256) for b in range(256)
    ]
    split_df = split_lines(create_small_df(spark, zip(sequences), "line_bytes binary"))
    for sequence, text, error in rows_of(
        split_df.select("line_bytes", "_text", "_damage")
    ):
        expected = sequence.decode("cp949", "replace")
        assert (error == "undecodable") == ("\N{REPLACEMENT CHARACTER}" in expected)
        assert error == "undecodable" or text == expected


def test_decoding_preserves_session_config(spark):
    split_lines(make_port_lines_df(spark, "a"))
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"
    assert spark.conf.get("spark.sql.legacy.codingErrorAction") == "false"


def test_rejected_lines_include_reason(spark):
    # The malformed lines are synthetic.
    lines_df = make_port_lines_df(
        spark,
        PORT_HEADER,
        "",
        b"\xff,1,2,3,4",
        '"a,1,2,3,4',
        '"a"b,1,2,3,4',
        "a,1,2",
        'a,1,"2,000",3,4',
        "a,1,2,3,4\r",
    )
    valid_df, rejected_df = split_valid_and_rejected(
        validate_lines(lines_df, PORT_TRAFFIC.fields), PORT_TRAFFIC.fields
    )
    reasons = ["undecodable", "bad_quoting", "bad_quoting", "wrong_field_count"]
    reasons += ["in_tons: not_a_bigint", "out_tons: not_a_bigint"]
    assert valid_df.isEmpty()
    assert_rows(rejected_df.select("line_id", "reason"), enumerate(reasons, start=2))


def test_long_quoted_field_is_not_truncated(spark):
    name = '똠, "항" ' * 50_000
    lines_df = make_port_lines_df(spark, '"' + name.replace('"', '""') + '",1,NA,"",-4')
    assert_rows(
        validate_lines(lines_df, PORT_TRAFFIC.fields).select(PORT_TRAFFIC.names),
        [(name, 1, None, None, -4)],
    )


def test_reload_overwrites_table_with_hangul_columns_and_stores_rejected_rows(
    spark, warehouse
):
    deliveries.reload_ports(make_port_lines_df(spark, "옛항,9,9,9,9"), warehouse)
    lines_df = make_port_lines_df(
        spark,
        "똠항,1,2,3,4",
        "둘,1,1,1,1",
        "둘,100000,1,1,1",
        "똠항,x,2,3,4",
        "NA,1,1,1,1",
    )
    stored_df = deliveries.reload_ports(lines_df, warehouse)
    assert stored_df.columns == PORT_TRAFFIC.titles
    assert_rows(stored_df, [("똠항", 1, 2, 3, 4)])
    reasons = [
        "port: duplicate_key",
        "port: duplicate_key; in_ships: too_many_digits",
        "in_ships: not_a_bigint",
        "port: null_key",
    ]
    assert_rows(
        warehouse.read("ports_rejected").select("line_id", "reason"),
        enumerate(reasons, start=1),
    )


def test_directory_read_matches_line_parsing_and_preserves_source_order(
    spark, sample_dir, tmp_path, either_join
):
    lines = sorted(
        delivered(sample_dir, "universities"),
        key=lambda line: (line["file_name"], line["line_id"]),
    )
    for line in lines:
        with open(tmp_path / line["file_name"], "ab") as file:
            file.write(line["line_bytes"] + b"\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    try:
        valid_df, bad_lines_df = read_source(spark, str(tmp_path), UNIVERSITIES)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = [
        row
        for line in lines
        if (row := brute_force.parse_line(line["line_bytes"], UNIVERSITIES))
    ]
    assert rows_of(valid_df.orderBy("row_id").drop("row_id")) == expected
    assert valid_df.select("row_id").distinct().count() == len(expected)
    assert (
        bad_lines_df.columns == ["row_id", "file_name", "line_bytes", "reason"]
        and not bad_lines_df.isEmpty()
    )


def test_file_columns_are_matched_to_schema_by_name(spark, tmp_path):
    (tmp_path / "1.csv").write_bytes(f"{PORT_HEADER}\n가,1,2,3,4\n".encode("cp949"))
    reordered_csv = '출항선박톤수,"항만",비고.1,IN_SHIPS,입항선박톤수,출항선박수,row_id\n8,나,메모,5,6,7,77\n'
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(reordered_csv.encode("cp949")))
    df = (
        read_source(spark, str(tmp_path), PORT_TRAFFIC)
        .rows.orderBy("row_id")
        .drop("row_id")
    )
    assert df.columns == [*PORT_TRAFFIC.names, "비고.1", "row_id_7"]
    assert rows_of(df) == [
        ("가", 1, 2, 3, 4, None, None),
        ("나", 5, 6, 7, 8, "메모", 77),
    ]


def test_missing_required_column_raises(spark, tmp_path):
    (tmp_path / "ports.csv").write_bytes("항만,입항선박수\n가,1\n".encode("cp949"))
    with pytest.raises(ValueError, match="입항선박톤수"):
        read_source(spark, str(tmp_path / "ports.csv"), PORT_TRAFFIC)


def test_infers_types_when_no_schema_is_given(spark, tmp_path):
    (tmp_path / "any.csv").write_text(
        '"수",값,말,빈칸\n1,2,3,\n-4,0.5,없음,NA\n', encoding="utf-8-sig"
    )
    df = read_csv(spark, str(tmp_path), encoding="UTF-8").accepted.drop("row_id")
    assert df.dtypes == [
        ("수", "bigint"),
        ("값", "double"),
        ("말", "string"),
        ("빈칸", "double"),
    ]
    assert_rows(df, [(1, 2.0, "3", None), (-4, 0.5, "없음", None)])


def test_undeclared_columns_in_common_numeric_formats_are_inferred_and_imputed(
    spark, tmp_path
):
    (tmp_path / "any.csv").write_text(
        "port,rate,n\na,0.004,+7\nb,5e-05,NA\nc,.5,-1\nd,,3\ne,1E3,3\nf,5.,3\n"
    )
    df = read_csv(spark, str(tmp_path), PORT_TRAFFIC.select("port")).accepted
    assert df.dtypes[1:] == [("port", "string"), ("rate", "double"), ("n", "bigint")]
    imputed_df = fill_mean(df).where("port IN ('b', 'd')").drop("row_id")
    assert_rows(imputed_df, [("b", 5e-05, 3.0), ("d", 1005.50405 / 5, 3.0)])


def test_invalid_value_in_unused_column_does_not_reject_row(spark, tmp_path):
    lines = [
        "measured_at,SO2,NO2,CO,O3,PM10",
        "2024020101,1,1,1,1,1",
        "2024/02/01 02:00,1,1,1,1,1",
    ]
    (tmp_path / "air.csv").write_text("\n".join(lines))
    result = air.run_air_wavelet(spark, str(tmp_path))
    assert result.bad_lines.isEmpty() and result.side("signal").count() == 10


def test_files_with_different_headers_are_parsed_in_one_scan(
    spark, tmp_path, monkeypatch
):
    for i in range(65):
        (tmp_path / f"{i:02d}.csv").write_text(f"own{i},shared\n{-i},{i}\nshort\n")
    plans = []
    monkeypatch.setattr(
        csv_files,
        "stage",
        lambda parsed_df: plans.append(get_physical_plan(parsed_df))
        or stage(parsed_df),
    )
    valid_df, bad_lines_df = read_csv(spark, str(tmp_path))
    assert [plan.count("FileScan text") for plan in plans] == [1]
    non_null_fields = [
        {name: n for name, n in row.asDict().items() if n is not None}
        for row in valid_df.drop("row_id").collect()
    ]
    assert sorted(non_null_fields, key=lambda row: row["shared"]) == [
        {f"own{n}": -n, "shared": n} for n in range(65)
    ]
    assert_rows(bad_lines_df.select("reason"), [("wrong_field_count",)] * 65)


def is_finite_number(text):
    return bool(
        re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", text)
    ) and math.isfinite(float(text))


def test_mean_fill_imputes_numeric_columns_of_untyped_datasets(spark, data_dir):
    expected = []
    for dataset, schema in CSV_DATASET_SCHEMAS.items():
        raw_lines = {
            line["line_id"]: line["line_bytes"] for line in delivered(data_dir, dataset)
        }
        lines = {
            line_id: fields
            for line_id, line in raw_lines.items()
            if (fields := brute_force.split_line(line, schema))
        }
        for title, texts in zip(schema.titles, zip(*lines.values())):
            non_null = [text for text in texts if text is not None]
            if non_null and all(map(is_finite_number, non_null)):
                mean = statistics.fmean(map(float, non_null))
                values = [
                    (mean, None, True) if text is None else (float(text), None, False)
                    for text in texts
                ]
            else:
                values = [(None, text, False) for text in texts]
            expected += [
                (dataset, line_id, title, *value)
                for line_id, value in zip(lines, values)
            ]
    assert_rows(untyped.csv_mean_fill_job(spark, data_dir), expected)


def test_mean_fill_imputes_only_finite_numeric_columns_of_arbitrary_csv(
    spark, tmp_path
):
    (tmp_path / "자료.csv").write_bytes(
        "수.1,huge,word,none\n1e1,1e999,inf,\nNA,,,\nbad\n+2,1,1,\n".encode("cp949")
    )
    result = untyped.run_csv_mean_fill(spark, str(tmp_path / "자료.csv"))
    imputed_df = result.side("filled").drop("row_id")
    assert imputed_df.dtypes == [
        ("수.1", "double"),
        ("huge", "string"),
        ("word", "string"),
        ("none", "double"),
    ]
    assert rows_of(imputed_df) == [
        (10.0, "1e999", "inf", None),
        (6.0, None, None, None),
        (2.0, "1", "1", None),
    ]
    assert_rows(
        result.table.where("filled").select("dataset", "column_name", "number_value"),
        [("자료", "수.1", 6.0)],
    )
    assert_rows(result.bad_lines.select("reason"), [("wrong_field_count",)])
