"""Count greedy longest-match word pieces in linear time (LinMaxMatch; Song et al., 2021).

The vocabulary is stored as a trie. On a mismatch, a failure link points to the node where matching
resumes, and each node stores the number of pieces completed by following its link. No character is
read twice and no piece is ever materialized.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.llm.batches import LARGE_CHUNK_SIZE, as_strings, with_arrow_columns
from tablewright.llm.documents import text_or_empty
from tablewright.llm.piece_model import PieceModel
from tablewright.llm.words import Words

WORD_START, INSIDE_WORD = 0, 1
UNKNOWN = 0


class LongestMatchCounter:
    """A matching automaton built from word-initial and continuation pieces."""

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        self._edges: list[dict[str, int]] = [{}, {}]
        terminal_nodes = {self._insert(WORD_START, piece) for piece in initial_pieces}
        terminal_nodes |= {
            self._insert(INSIDE_WORD, piece) for piece in continuation_pieces
        }
        self._failure: list[int | None] = [None] * len(self._edges)
        self._popped = [0] * len(self._edges)
        queue = deque([WORD_START, INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for character, node in self._edges[parent].items():
                link = (
                    (INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fail(parent, character)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def from_vocabulary_file(
        cls, path: str, continuation_prefix: str = "##"
    ) -> LongestMatchCounter:
        """Load a WordPiece vocabulary with one piece per line, where a prefix marks continuation pieces."""
        pieces = Path(path).read_text(encoding="utf-8").split("\n")
        continuation_pieces = [
            piece for piece in pieces if piece.startswith(continuation_prefix)
        ]
        return cls(
            pieces,
            [piece.removeprefix(continuation_prefix) for piece in continuation_pieces],
        )

    @classmethod
    def from_piece_model(cls, model: PieceModel) -> LongestMatchCounter:
        """Build a counter from a SentencePiece vocabulary.

        Space-prefixed pieces and single characters can start a word; unprefixed pieces can continue one.
        """
        initial_pieces = [
            piece.removeprefix(" ")
            for piece in model.ids
            if piece.startswith(" ") or len(piece) == 1
        ]
        return cls(
            initial_pieces, [piece for piece in model.ids if not piece.startswith(" ")]
        )

    def _insert(self, node: int, piece: str) -> int:
        for character in piece:
            node = self._edges[node].setdefault(character, len(self._edges))
            if node == len(self._edges):
                self._edges.append({})
        return node

    def _fail(self, node: int, character: str) -> tuple[int | None, int]:
        """Follow failure links until ``character`` matches; return the next node and the number of pieces popped."""
        n_popped = 0
        while (next_node := self._failure[node]) is not None:
            node, n_popped = next_node, n_popped + self._popped[node]
            if character in self._edges[node]:
                return self._edges[node][character], n_popped
        return None, 0

    def count(self, word: str) -> int:
        """Return the number of pieces in a word, or ``UNKNOWN`` if it cannot be fully tokenized."""
        edges = self._edges
        failure_links = self._failure
        pop_counts = self._popped
        node, n_pieces = WORD_START, 0
        for character in word:
            while (next_node := edges[node].get(character)) is None:
                n_pieces += pop_counts[node]
                if (node := failure_links[node]) is None:
                    return UNKNOWN
            node = next_node
        while node != INSIDE_WORD:
            n_pieces += pop_counts[node]
            if (node := failure_links[node]) is None:
                return UNKNOWN
        return n_pieces


def count_tokens(docs: DataFrame, counter: LongestMatchCounter) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown_words`` for each full ``text``; all are 0 if it is null or blank.

    Words are split on ASCII whitespace, with no normalization or length limit. As in WordPiece, a word
    that cannot be tokenized counts as one unknown token. Duplicate rows get the same counts, other
    columns pass through regardless of name, and empty input gives empty output.
    """

    def count_chunk(texts: pa.Array) -> list:
        words = Words.split(texts)
        n_pieces = np.fromiter(
            map(counter.count, as_strings(words.distinct)), np.int32
        )[words.ids]
        n_unknown = words.totals(n_pieces == UNKNOWN)
        return [words.counts, words.totals(n_pieces) + n_unknown, n_unknown]

    schema = "n_words long, n_tokens long, n_unknown_words long"
    return with_arrow_columns(
        docs, count_chunk, [text_or_empty()], schema, LARGE_CHUNK_SIZE
    )
