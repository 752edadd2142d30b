"""Tests that token IDs match the ``sentencepiece`` package, decode to the original text, and maximise the unigram score."""

from __future__ import annotations

import weakref
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import queries
from tablewright.llm.piece_codec import PieceCodec, decode_ids, encode_texts
from tablewright.llm.piece_viterbi import PrefixViterbi
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_corpus_df,
    check_and_collect,
)
from tests.support import records, rows_of


@pytest.fixture(scope="module")
def model():
    return queries.load_piece_model()


@pytest.fixture(scope="module")
def codec(model):
    return PieceCodec(model)


@settings(max_examples=40, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.text(" ▁\r\n=-.theaing", max_size=60), min_size=20, max_size=40
    )
)
def test_token_ids_match_sentencepiece_for_arbitrary_text(model, codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == model.normalizer.encode(texts)
    assert codec.decode(ids).to_pylist() == [text.replace("▁", " ") for text in texts]


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "<s> </s> <0x41>",
        *(" " * length + "a" for length in range(40)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (None, "no id")]
    encoded_df = encode_texts(make_corpus_df(spark, rows), model)
    actual = check_and_collect(
        decode_ids(encoded_df.drop("text"), model),
        "doc_id",
        "text",
        "n_tokens",
        "round_trip",
        "token_ids",
    )
    assert_same_rows(
        [row[:2] for row in actual], [(doc_id, text or "") for doc_id, text in rows]
    )
    assert all(
        ids == model.normalizer.encode(text) and n_tokens == len(ids) and round_trip
        for _, text, n_tokens, round_trip, ids in actual
    )


def test_viterbi_is_freed_without_garbage_collection(model):
    viterbi = PrefixViterbi(model)
    viterbi.encode_sorted([" made", " making"])
    viterbi_ref = weakref.ref(viterbi)
    del viterbi
    assert viterbi_ref() is None


def test_literal_whitespace_marker_fails_round_trip_check(spark, model):
    assert check_and_collect(
        encode_texts(make_corpus_df(spark, [(1, "a▁b")]), model), "round_trip"
    ) == [(False,)]


def test_decodes_null_special_and_invalid_token_ids(spark, model):
    word_id = model.ids[" the"]
    lead_byte_id = model.byte_ids[0xC3]
    rows = [
        (0, None),
        (1, []),
        (2, [1, word_id, 2]),
        (3, [word_id, lead_byte_id]),
        (4, [word_id, None]),
        (5, [word_id, 10**12]),
    ]
    decoded = check_and_collect(
        decode_ids(
            make_corpus_df(spark, rows, "doc_id long, token_ids array<long>"), model
        ),
        "doc_id",
        "text",
    )
    assert [text for _, text in sorted(decoded)] == [
        "",
        "",
        "the",
        "the�",
        "the ⁇ ",
        "the ⁇ ",
    ]


@settings(deadline=None)
@given(
    scores=st.dictionaries(st.text("ab", min_size=2, max_size=4), st.floats(-9, -1)),
    words=st.lists(st.text("ab", min_size=1, max_size=8), max_size=12),
)
def test_unigram_encoding_finds_highest_scoring_segmentation(model, scores, words):
    scores = {"a": -3.5, "b": -4.5, **scores}
    pieces, words = list(scores), sorted(words)
    unigram_model = replace(
        model,
        ids={piece: pieces.index(piece) for piece in pieces},
        scores=scores,
        merges=False,
    )
    ids, offsets = PrefixViterbi(unigram_model).encode_sorted(words)
    for word, start, end in zip(words, offsets, offsets[1:]):
        path = [pieces[piece_id] for piece_id in ids[start:end]]
        best_score = max(
            sum(map(scores.get, segmentation))
            for segmentation in brute_force.segmentations(word, pieces)
        )
        assert "".join(path) == word and sum(map(scores.get, path)) == pytest.approx(
            best_score
        )


def test_unigram_tie_break_prefers_longest_last_piece(model):
    scores = {"a": -1.0, "b": -1.0, "c": -1.0, "ab": -2.0, "bc": -2.0}
    unigram_model = replace(
        model,
        ids={piece: piece_id for piece_id, piece in enumerate(scores)},
        scores=scores,
        merges=False,
    )
    assert PrefixViterbi(unigram_model).encode_sorted(["abc"])[0] == [
        unigram_model.ids["a"],
        unigram_model.ids["bc"],
    ]


def test_consecutive_unknown_characters_become_one_token_without_byte_fallback(model):
    ids = PieceCodec(replace(model, byte_ids={})).encode(
        pa.array(["a\n\n\na", "", "\n"])
    )
    assert ids.to_pylist() == [
        [model.ids[" a"], 0, model.ids["a"]],
        [],
        [model.ids[" "], 0],
    ]


def test_empty_table_returns_no_rows(spark, model):
    assert (
        check_and_collect(
            decode_ids(encode_texts(make_corpus_df(spark, []), model), model), "text"
        )
        == []
    )


def test_token_ids_match_sentencepiece_for_sample_documents(spark, sample_dir, model):
    encoded_df = queries.sentencepiece_codec(spark, sample_dir)
    actual = dict(rows_of(encoded_df.where("round_trip").select("doc_id", "token_ids")))
    assert all(
        actual[doc["doc_id"]] == model.normalizer.encode(doc["text"])
        for doc in records(sample_dir, "documents")
    )
