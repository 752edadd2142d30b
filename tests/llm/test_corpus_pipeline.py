"""Tests that each pipeline stage filters out the documents it targets and keeps the clean ones."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from tablewright.frames import create_small_df
from tablewright.llm.queries import load_piece_model
from tablewright.operators.joins import BLOOM_WORD_BYTES
from tablewright.scratch import get_run_dir, stage
from tablewright.session import DEFAULT_BROADCAST_BYTES
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_corpus_df,
    make_near_duplicate,
    random_text,
    check_and_collect,
)
from tests.support import session_with_broadcast_limit

DDL = "doc_id long, text string, lang string, n_chars long, score string, kept string, matches string"
FOOTER = random_text(100, 8)
QUESTION = random_text(101, 20)
TEXTS = {
    **{doc_id: f"{random_text(doc_id, 60)}\n{FOOTER}" for doc_id in range(10)},
    **{10: None, 11: "", 12: "12 34", 13: "완전히 다른 문자로 쓴 글"},
    20: FOOTER,
    **{30: random_text(1, 60), 31: random_text(2, 58)},
    40: f"{random_text(40, 30)} {QUESTION}",
    50: EDGE_CASE_TEXTS[-1],
    None: random_text(60, 60),
}


def write_tables(spark, data_dir, texts):
    rows = [
        (
            doc_id,
            text,
            "xx" if doc_id in range(8) else None,
            len(text) if text else None,
            *"skm",
        )
        for doc_id, text in texts
    ]
    make_corpus_df(spark, rows, DDL).write.parquet(f"{data_dir}/documents.parquet")
    create_small_df(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "limit", [DEFAULT_BROADCAST_BYTES, BLOOM_WORD_BYTES], ids=["broadcast", "filter"]
)
def test_each_stage_produces_expected_output(spark, tmp_path, limit):
    spark = session_with_broadcast_limit(spark, limit)
    data_dir = write_tables(spark, tmp_path, [*TEXTS.items(), (5, TEXTS[5])])
    docs_df, remaining_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), set(
        TEXTS
    )
    *filter_stages, (_, encode) = corpus_pipeline.STAGES
    for (_, apply_stage), removed_ids in zip(
        filter_stages, [{10, 11, 12, 13}, {20}, {30, 31}, {40}], strict=True
    ):
        filtered_df, remaining_ids = (
            stage(apply_stage(spark, docs_df, data_dir)),
            remaining_ids - removed_ids,
        )
        assert (
            filtered_df.dtypes == docs_df.dtypes
            and {doc_id for doc_id, in check_and_collect(filtered_df, "doc_id")}
            == remaining_ids
        )
        docs_df = filtered_df

    model = load_piece_model()
    actual = check_and_collect(
        encode(spark, docs_df, data_dir),
        "doc_id",
        "token_ids",
        "n_chars",
        "score",
        "kept",
        "matches",
    )
    expected_texts = {
        doc_id: (
            TEXTS[doc_id] if doc_id == 0 else TEXTS[doc_id].removesuffix(f"\n{FOOTER}")
        )
        for doc_id in remaining_ids
    }
    assert_same_rows(
        [
            (doc_id, model.normalizer.decode(token_ids), *rest)
            for doc_id, token_ids, *rest in actual
        ],
        [
            (doc_id, text, len(text), "s", "k", "m")
            for doc_id, text in expected_texts.items()
        ],
    )


@pytest.mark.parametrize(("name", "apply_stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_preserve_edge_case_rows(spark, tmp_path, name, apply_stage):
    rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, None)]
    data_dir = write_tables(spark, tmp_path, rows)
    result_df = apply_stage(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    if name == "sentencepiece_codec":
        assert_same_rows(
            check_and_collect(result_df, "doc_id", "round_trip"),
            [(doc_id, True) for doc_id, _ in rows],
        )
    else:
        assert_same_rows(check_and_collect(result_df, "doc_id", "text"), rows)


def test_language_filter_handles_edge_cases_and_keeps_duplicates(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS[:4], 20),
        (None, None),
        *[(1, EDGE_CASE_TEXTS[-1])] * 2,
    ]
    data_dir = write_tables(spark, tmp_path, rows)
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
    )
    assert_same_rows(check_and_collect(filtered_df, "doc_id", "text"), rows[-2:])


def test_keeps_one_near_duplicate_after_line_dedup_and_cleans_up_scratch_files(
    spark, tmp_path
):
    lines = [random_text(200 + i, 20) for i in range(12)]
    near_duplicates = [
        (
            10 + i,
            "\n".join(
                [*lines[:i], make_near_duplicate(lines[i], i, 1), *lines[i + 1 :]]
            ),
        )
        for i in range(12)
    ]
    data_dir = write_tables(
        spark, tmp_path, [(1, random_text(1, 300)), *near_duplicates]
    )
    paths_before = set(Path(get_run_dir(spark)).parent.glob("*/*"))
    result_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/tokens")
    assert_same_rows(
        check_and_collect(result_df, "doc_id", "n_chars"),
        [(1, len(random_text(1, 300))), (10, len(near_duplicates[0][1]))],
    )
    assert set(Path(get_run_dir(spark)).parent.glob("*/*")) <= paths_before


def test_unlabelled_corpus_raises_in_pipeline_and_passes_language_filter(
    spark, tmp_path
):
    data_dir = write_tables(spark, tmp_path, [(20, random_text(1, 50))])
    with pytest.raises(ValueError, match="no document has a lang"):
        corpus_pipeline.run(spark, data_dir)
    with pytest.warns(RuntimeWarning, match="no language"):
        filtered_df = corpus_pipeline.keep_known_languages(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        )
    assert check_and_collect(filtered_df, "doc_id") == [(20,)]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    with pytest.warns(RuntimeWarning, match="no language"):
        assert (
            check_and_collect(
                corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])),
                "doc_id",
                "token_ids",
            )
            == []
        )
