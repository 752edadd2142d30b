"""Tests that the automaton's token counts match greedy longest-match tokenization."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tablewright.llm import queries
from tablewright.llm.token_counts import LongestMatchCounter, count_tokens
from tests.llm import brute_force
from tests.llm.support import assert_same_rows, make_corpus_df, check_and_collect
from tests.support import records, rows_of

RESULT_COLUMNS = ("doc_id", "n_words", "n_tokens", "n_unknown_words")
VOCABULARIES = st.sets(st.text("ab", min_size=1, max_size=5), max_size=14)


@given(
    VOCABULARIES,
    VOCABULARIES,
    st.lists(st.text("ab", min_size=1, max_size=14), min_size=10),
)
def test_token_counts_match_brute_force(initial_pieces, continuation_pieces, words):
    counter = LongestMatchCounter(initial_pieces, continuation_pieces)
    for word in words:
        assert counter.count(word) == brute_force.count_longest_match_tokens(
            word, initial_pieces, continuation_pieces
        )


def test_counts_tokens_in_edge_case_rows_with_vocabulary_file(spark, tmp_path):
    vocab_path = tmp_path / "vocab.txt"
    vocab_path.write_text("a\nabcdx\né\n##b\n##c\n##cdy\n##dz\n", encoding="utf-8")
    counter = LongestMatchCounter.from_vocabulary_file(vocab_path)
    cases = [
        (0, "abcdz\tabcdx é", 3, 6, 0),
        (1, "abcd abcz A", 3, 3, 3),
        (2, "a" + "b" * 200_000, 1, 200_001, 0),
        (3, "ab\n" * 400_000, 400_000, 800_000, 0),
        *[(None, "a", 1, 1, 0)] * 2,
        *((4, text, 0, 0, 0) for text in (None, "", " \r\n")),
    ]
    counts_df = count_tokens(
        make_corpus_df(spark, [case[:2] for case in cases]), counter
    )
    assert_same_rows(
        check_and_collect(counts_df, *RESULT_COLUMNS),
        [(doc_id, *counts) for doc_id, _, *counts in cases],
    )
    assert (
        check_and_collect(
            count_tokens(make_corpus_df(spark, []), counter), *RESULT_COLUMNS
        )
        == []
    )


def test_sample_token_counts_match_huggingface_wordpiece(spark, sample_dir):
    pieces = queries.load_piece_model().ids
    wordpiece_tokens = [
        piece[1:] if piece[0] == " " else f"\t{piece}" for piece in pieces
    ]
    wordpiece_tokens += [piece for piece in pieces if len(piece) == 1]
    vocabulary = {
        piece: token_id for token_id, piece in enumerate({"[UNK]", *wordpiece_tokens})
    }
    tokenizer = WordPiece(
        vocabulary, continuing_subword_prefix="\t", max_input_chars_per_word=10**6
    )
    actual = dict(
        rows_of(queries.token_counts(spark, sample_dir).select("doc_id", "n_tokens"))
    )
    for doc in records(sample_dir, "documents"):
        assert actual[doc["doc_id"]] == sum(
            len(tokenizer.tokenize(word))
            for word in brute_force.split_words(doc["text"])
        )
