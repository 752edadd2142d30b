"""Tests for text statistics, quality filters and per-host boilerplate line removal."""

from __future__ import annotations

import random
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.llm import queries
from tablewright.llm.quality_rules import (
    STATISTICS,
    apply_quality_rules,
    with_text_statistics,
)
from tablewright.llm.words import Words
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_corpus_df,
    random_text,
    check_and_collect,
)
from tests.support import rows_of

DDL = "doc_id long, text string, source string"
RESULT_COLUMNS = (
    "doc_id",
    "text",
    "n_removed_lines",
    "base_failed",
    "depleted",
    "kept",
)


def test_text_statistics_match_brute_force(spark):
    texts = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "A b c a b c",
        "a b\n\n \n \na b\na b \nc",
        "#<a>&&é|",
        *EDGE_CASE_TEXTS,
    ]
    actual = check_and_collect(
        with_text_statistics(make_corpus_df(spark, enumerate(texts * 2))),
        "doc_id",
        *STATISTICS,
    )
    assert_same_rows(
        actual,
        [
            (doc_id, *brute_force.text_statistics(text))
            for doc_id, text in enumerate(texts * 2)
        ],
    )


def test_repeated_ngram_detection_is_exact_when_codes_would_overflow():
    words = [f"w{i}" for i in range(5000)]
    assert (
        Words.split(pa.array([" ".join(words + words[100:110])]))
        .in_repeated_windows(9)
        .sum()
        == 20
    )


def test_removes_frequent_lines_per_host_and_rejects_depleted_documents(
    spark, either_join
):
    notice = random_text(99, 60)
    cases = [
        *(
            (
                n,
                f"Page {n}  of 12\n{random_text(n, 60)}\n\n{notice.upper()}",
                "a",
                f"{random_text(n, 60)}\n",
                2,
            )
            for n in range(4)
        ),
        *(
            (n, f"{notice}\n{random_text(n, 60)}", "b", None, 0)
            for n in (10, 11, 12, 12)
        ),
        *((n, f"{notice}\n{random_text(n, 60)}", None, None, 0) for n in range(20, 25)),
        *(
            (n, f"{notice}\n{random_text(n, 60)}", "large", random_text(n, 60), 1)
            for n in range(30, 34)
        ),
        *((n, f"\n{random_text(n, 60)}", "large", None, 0) for n in range(34, 60)),
    ]
    rows = [case[:3] for case in cases] + [
        (None, f"{notice}\nlittle else", "a"),
        (5, None, "a"),
        (6, "", "a"),
    ]
    expected = [
        (n, cleaned or text, n_removed, False, False, True)
        for n, text, _, cleaned, n_removed in cases
    ]
    expected += [
        (None, "little else", 1, False, True, False),
        (5, None, 0, True, False, False),
    ]
    expected += [(6, "", 0, True, False, False)]
    result_df = apply_quality_rules(
        make_corpus_df(spark, rows, DDL), max_line_documents=3
    )
    assert_same_rows(check_and_collect(result_df, *RESULT_COLUMNS), expected)


def test_repeated_line_threshold_is_independent_of_host_size(spark, tmp_path):
    duplicates = [(random_text(1, 60), (1, True, False))] * 11 + [
        (random_text(2, 60), (0, False, True))
    ] * 10
    cases = [
        (text, host, outcome)
        for host in ("small", "large")
        for text, outcome in duplicates
    ]
    cases += [(random_text(n, 5), "large", (0, False, False)) for n in range(12_000)]
    texts, hosts, outcomes = zip(*cases)
    documents = pa.table({"doc_id": range(len(cases)), "text": texts, "source": hosts})
    pq.write_table(documents, tmp_path / "documents.parquet")
    columns = ("doc_id", "n_removed_lines", "depleted", "kept")
    expected = [(n, *outcome) for n, outcome in enumerate(outcomes)]
    assert_same_rows(
        rows_of(queries.quality_rules(spark, str(tmp_path)).select(*columns)), expected
    )
    sql = (Path(queries.__file__).parent / "sql/quality_rules.sql").read_text(
        encoding="utf-8"
    )
    with duckdb.connect() as connection:
        assert_same_rows(
            connection.register("documents", documents)
            .sql(sql)
            .select(*columns)
            .fetchall(),
            expected,
        )


def test_base_rule_threshold_boundaries(spark):
    phrase = random_text(1, 15)
    texts = [
        random_text(0, 49),
        random_text(0, 50),
        f"{phrase} {random_text(2, 30)} {phrase}",
        f"{phrase} {random_text(2, 29)} {phrase}",
    ]
    result_df = apply_quality_rules(
        make_corpus_df(spark, [(n, text, "a") for n, text in enumerate(texts)], DDL)
    )
    assert sorted(check_and_collect(result_df, "doc_id", "kept")) == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        check_and_collect(
            apply_quality_rules(make_corpus_df(spark, [], DDL)), *RESULT_COLUMNS
        )
        == []
    )


def test_query_matches_brute_force_line_counts_per_host(spark, tmp_path, either_join):
    def normalize_line(line):
        return " ".join(re.sub("[0-9]+", "0", line.lower()).split())

    rng, rows = random.Random(0), []
    for n in range(200):
        lines = [
            f"{random_text(int(rng.expovariate(0.1)), 14)}  {rng.randrange(99)}"
            for _ in range(rng.randint(2, 7))
        ]
        rows.append(
            (
                n,
                rng.choice([str.upper, str])("\n".join(lines)),
                rng.choice(["a", "a", "b", None]),
            )
        )
    counts = Counter(
        (host, line_key)
        for _, text, host in rows
        for line_key in set(map(normalize_line, text.split("\n")))
    )
    expected = []
    for n, text, host in rows:
        removed = [
            line
            for line in text.split("\n")
            if host and counts[host, normalize_line(line)] > 10
        ]
        (n_words, *_, n_repeated), n_removed = brute_force.text_statistics(
            text
        ), 15 * len(removed)
        base_failed = n_words < 50 or 2 * n_repeated > n_words
        depleted = 10 * n_removed > 7 * n_words
        expected.append(
            (
                n,
                base_failed,
                not (base_failed or depleted),
                depleted,
                len(removed),
                n_removed,
            )
        )
    assert len({row[1:4] for row in expected}) == 4
    make_corpus_df(spark, rows, DDL).write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        rows_of(queries.quality_rules(spark, str(tmp_path)).drop(*STATISTICS)), expected
    )
