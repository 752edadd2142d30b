"""Tests that line deduplication matches a brute-force line count and that few unique lines become duplicate candidates."""

from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tablewright.llm.bloom import merge_filter_words
from tablewright.llm.line_dedup import (
    drop_repeated_lines,
    find_candidate_duplicate_lines,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_corpus_df,
    random_text,
    check_and_collect,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")
TEXTS = [
    "Home\nfirst\n\nHOME\néé\nCafé",
    " home \r\nsecond\n\néé\nCAFÉ",
    "\thOme\n\néé\ncafé\ntwice",
    "home",
    "twice\ntwice\ntwice\n home",
    "\n".join(["home", "own"] * 30_000),
    *EDGE_CASE_TEXTS,
]
ROWS = [
    *enumerate(TEXTS),
    *[(50, "one row\nthree times")] * 3,
    (None, "no id\néé"),
    (0, "same id\nother text"),
]


def test_drops_all_occurrences_of_lines_meeting_min_documents(spark, either_join):
    deduped_df = drop_repeated_lines(make_corpus_df(spark, ROWS), min_documents=3)
    assert_same_rows(
        check_and_collect(deduped_df, *RESULT_COLUMNS),
        brute_force.deduplicate_lines(ROWS, 3),
    )


def test_optionally_keeps_first_occurrences_and_short_lines(spark):
    docs_df = make_corpus_df(spark, ROWS).selectExpr("*", "'stale' AS N_LINES")
    actual = check_and_collect(
        drop_repeated_lines(docs_df, min_documents=2, min_chars=3, keep_first=True),
        *RESULT_COLUMNS,
    )
    assert_same_rows(
        actual, brute_force.deduplicate_lines(ROWS, 2, min_chars=3, keep_first=True)
    )
    assert (0, "Home\nfirst\n\néé\nCafé", 6, 1) in actual


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    rows = [
        (
            doc_id,
            "\n".join(
                [
                    random_text(doc_id % 200, 5),
                    *(f"line {doc_id} {k}" for k in range(100)),
                ]
            ),
        )
        for doc_id in range(400)
    ]
    candidate_counts = dict(
        find_candidate_duplicate_lines(make_corpus_df(spark, rows))
        .groupBy("line_no")
        .count()
        .collect()
    )
    assert candidate_counts.pop(0) == 400
    assert sum(candidate_counts.values()) < 0.01 * 40_000


@given(st.lists(st.tuples(st.integers(0, 3), st.integers(0, 255))))
def test_merged_bloom_filters_track_bits_set_at_least_twice(entries):
    word_indices, bits = np.array(entries, np.int64).reshape(-1, 2).T
    for word_index, seen_once, seen_twice in zip(
        *merge_filter_words(word_indices, bits, np.zeros_like(bits))
    ):
        counts = [
            np.count_nonzero(bits[word_indices == word_index] & (1 << bit))
            for bit in range(8)
        ]
        assert [seen_once, seen_twice] == [
            sum((n >= min_count) << bit for bit, n in enumerate(counts))
            for min_count in (1, 2)
        ]


def test_empty_table_returns_no_rows(spark):
    assert (
        check_and_collect(
            drop_repeated_lines(make_corpus_df(spark, [])), *RESULT_COLUMNS
        )
        == []
    )
