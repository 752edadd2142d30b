"""Batch Viterbi segmentation that reuses computation across common word prefixes.

Iterating over sorted words is a depth-first traversal of their trie. The forward scores along the
current branch are kept on a stack, so only the characters after the common prefix with the previous
word need to be processed.

In a unigram model, the transition score is the score of the piece. A byte-pair encoding (BPE) model
has no such scores, but its output is the unique segmentation in which every pair of adjacent pieces
stays separate when encoded in isolation. BPE transitions therefore score 0 for such pairs and negative
infinity otherwise, so the same search gives exactly the result of applying the merges.
"""

from __future__ import annotations

from collections.abc import Callable, Container, Iterable, Mapping
from functools import partial
from math import inf
from sys import intern

from tablewright.llm.piece_model import PieceModel

# Subtracted from the lowest unigram piece score to score an out-of-vocabulary character.
UNKNOWN_PENALTY = 10
MAX_CACHE_SIZE = 500_000
IMPOSSIBLE_SCORE = -inf

# (first symbol, last symbol, next merge score) at each step of merging a piece's characters.
MergeHistory = list[tuple[str, str, float]]
# Maps (piece, previous piece) to a transition score.
StepScore = Callable[[str, str], float]


class _MemoDict(dict):
    """A dictionary that computes and caches values for missing keys."""

    def __init__(self, compute: Callable) -> None:
        self._compute = compute

    def __missing__(self, key: str) -> object:
        value = self[key] = self._compute(key)
        return value


def _merge_history(scores: Mapping[str, float], piece: str) -> MergeHistory:
    symbols, history = list(piece), []
    while True:
        merge_scores = [
            scores.get(left + right, IMPOSSIBLE_SCORE)
            for left, right in zip(symbols, symbols[1:])
        ]
        best_score = max(merge_scores, default=IMPOSSIBLE_SCORE)
        history.append((intern(symbols[0]), intern(symbols[-1]), best_score))
        if best_score == IMPOSSIBLE_SCORE:
            return history
        index = merge_scores.index(best_score)
        symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]


def _is_stable_boundary(
    scores: Mapping[str, float], left: MergeHistory, right: MergeHistory
) -> bool:
    """Return whether BPE never merges across the boundary of two pieces. Ties go to the leftmost merge."""
    left_steps, right_steps = iter(left), iter(right)
    (_, left_edge, left_score), (right_edge, _, right_score) = next(left_steps), next(
        right_steps
    )
    while True:
        boundary_score = scores.get(left_edge + right_edge, IMPOSSIBLE_SCORE)
        if boundary_score > left_score and boundary_score >= right_score:
            return False
        if left_score == right_score == IMPOSSIBLE_SCORE:
            return True
        if left_score >= right_score:
            _, left_edge, left_score = next(left_steps)
        else:
            right_edge, _, right_score = next(right_steps)


def _make_bpe_scorer(scores: Mapping[str, float]) -> StepScore:
    histories = _MemoDict(partial(_merge_history, scores))

    def score_step(piece: str, prev_piece: str) -> float:
        is_reachable = histories[piece][-1][0] == piece
        is_allowed = is_reachable and (
            not prev_piece
            or _is_stable_boundary(scores, histories[prev_piece], histories[piece])
        )
        return 0.0 if is_allowed else IMPOSSIBLE_SCORE

    return score_step


def _make_unigram_scorer(scores: Mapping[str, float]) -> StepScore:
    unknown_score = min(scores.values(), default=0) - UNKNOWN_PENALTY
    return lambda piece, _: scores.get(piece, unknown_score)


def _compute_transition(
    pieces: Container[str], prefixes: Container[str], endings: _MemoDict, text: str
) -> tuple[str, list[tuple]]:
    """Return the longest suffix of ``text`` that is a piece prefix, and the pieces that ``text`` ends with.

    Pieces are listed longest first, each with its negative start offset and its transition scores keyed
    by previous piece.
    """
    suffixes = [intern(text[start:]) for start in range(len(text))]
    active_suffix = next((suffix for suffix in suffixes if suffix in prefixes), "")
    return active_suffix, [
        endings[suffix] for suffix in suffixes if suffix in pieces or len(suffix) == 1
    ]


class PrefixViterbi:
    """Viterbi search for one model. Transition scores are cached until the cache exceeds ``MAX_CACHE_SIZE``.

    The caches hold no reference to this instance, so they are freed with it. With a reference cycle, a
    Python worker would retain the caches of several finished tasks until its next full garbage collection.
    """

    def __init__(self, model: PieceModel) -> None:
        score_step = (
            _make_bpe_scorer(model.scores)
            if model.merges
            else _make_unigram_scorer(model.scores)
        )
        prefixes = {
            piece[:length] for piece in model.ids for length in range(1, len(piece) + 1)
        }
        self._model = model
        self._endings = _MemoDict(
            lambda piece: (-len(piece), piece, _MemoDict(partial(score_step, piece)))
        )
        self._moves = _MemoDict(
            partial(_compute_transition, model.ids, prefixes, self._endings)
        )
        self._reversed_ids = _MemoDict(lambda piece: model.ids_of(piece)[::-1])

    def encode_sorted(self, words: Iterable[str]) -> tuple[list[int], list[int]]:
        """Return the flattened token ids and per-word offsets. Unsorted input is correct but slower."""
        if (
            len(self._moves)
            + sum(len(step_scores) for *_, step_scores in self._endings.values())
            > MAX_CACHE_SIZE
        ):
            self._moves.clear()
            self._endings.clear()
        transitions = self._moves
        reversed_ids = self._reversed_ids
        is_bpe = self._model.merges
        ids, offsets, prev_word = [], [0], ""
        # One entry per prefix of the current word: (best score, last piece on that path, active suffix).
        stack = [(0.0, "", "")]
        for word in words:
            common_prefix_len = 0
            for word_char, prev_word_char in zip(word, prev_word):
                if word_char != prev_word_char:
                    break
                common_prefix_len += 1
            del stack[common_prefix_len + 1 :]
            suffix = stack[-1][2]
            for char in word[common_prefix_len:]:
                suffix, candidates = transitions[suffix + char]
                best_score, last_piece = IMPOSSIBLE_SCORE, char
                for start_offset, piece, step_scores in candidates:
                    score, prev_piece, _ = stack[start_offset]
                    score += step_scores[prev_piece]
                    if score > best_score:
                        best_score, last_piece = score, piece
                        if is_bpe:
                            break
                stack.append((best_score, last_piece, suffix))
            path, end = [], len(word)
            while end:
                last_piece = stack[end][1]
                path += reversed_ids[last_piece]
                end -= len(last_piece)
            ids += path[::-1]
            offsets.append(len(ids))
            prev_word = word
        return ids, offsets
