"""Hashed token windows: extracts every window of a benchmark item, and candidate matches from documents."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import (
    GOLDEN_GAMMA,
    list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    offsets_to_segment_ids,
    window_hashes,
)
from tablewright.llm.templates import (
    NAME,
    WORD,
    MembershipTest,
    Tokens,
    to_formula,
    to_lines,
    to_template,
    tokenize,
)

# Tokenization modes (the ``reading`` field), strictest first. ``TEMPLATE`` and later modes have slots.
LITERAL, LINES, TEMPLATE, FORMULA = range(4)

# A template window with fewer plain words is too generic to identify a question.
MIN_PLAIN_WORDS = 3
HEAD_TOKENS = 3
_FIELDS = """hash: long, reading: int, position: int, n_tokens: int, start: int, end: int,
    types: array<tinyint>, values: array<long>, continues: array<boolean>"""
WINDOWS_SCHEMA = f"windows array<struct<{_FIELDS}>>"
# Items share a ``form`` if they differ only in their slot values and those values repeat at the same positions.
# A whole-item window of any length is looked up by ``head``, the hash of its token prefix.
ITEM_WINDOWS_SCHEMA = f"windows array<struct<{_FIELDS}, form: long, head: long>>"
# ``cases`` is 1 for a lowercase word and 2 for a capitalised one.
SPELLINGS_SCHEMA = "spellings array<struct<hash: long, cases: int>>"

# Returns a mask given the window length, the window hashes and the token count of each window's text.
WindowFilter = Callable[[int, np.ndarray, np.ndarray], np.ndarray]
# Start token indices, lengths and hashes of a set of windows.
Spans = tuple[np.ndarray, np.ndarray, np.ndarray]
# The source text index of each window, and the window structs.
ExtractedWindows = tuple[np.ndarray, pa.Array]


class _Tokenization:
    """The tokens of a batch of texts in one tokenization mode."""

    def __init__(self, tokens: Tokens, reading: int) -> None:
        self.tokens = tokens
        self.reading = reading
        self.counts = np.diff(tokens.offsets)
        self.types = (
            tokens.types if reading >= TEMPLATE else np.zeros_like(tokens.types)
        )
        self._keys = (
            np.where(self.types == WORD, tokens.values, self.types.astype(np.uint64))
            + reading
        )

    def n_plain_words(self) -> np.ndarray:
        return np.diff(lengths_to_offsets(self.types == WORD)[self.tokens.offsets])

    def text_of(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.tokens.offsets, starts, "right") - 1

    def windows(self, length: int, window_filter: WindowFilter) -> Spans:
        """Return the windows of ``length`` tokens that pass ``window_filter`` and have enough plain words."""
        hashes = window_hashes(self._keys, length)
        text_ids = offsets_to_segment_ids(self.tokens.offsets)[: len(hashes)]
        starts = np.flatnonzero(window_filter(length, hashes, self.counts[text_ids]))
        n_plain = (self.types[starts[:, None] + np.arange(length)] == WORD).sum(axis=1)
        in_bounds = starts + length <= self.tokens.offsets[text_ids[starts] + 1]
        starts = starts[in_bounds & (n_plain >= min(MIN_PLAIN_WORDS, length))]
        return starts, np.full(len(starts), length), hashes[starts]

    def span_hasher(self) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
        """Return a function that hashes spans by start index and length, in constant time per span."""
        keys = mix64(self._keys)
        prefix_sums = np.insert(
            np.cumsum(keys * np.cumprod(np.full(len(keys), GOLDEN_GAMMA))), 0, 0
        )
        inverses = np.cumprod(
            np.full(len(keys), np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64)))
        )
        return lambda starts, lengths: mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts]) * inverses[starts]
        )

    def known_spans(self, lengths: Sequence[int], is_known: MembershipTest) -> Spans:
        """Find spans matching whole items. Lengths are only tried at prefix matches, so extra lengths are cheap."""
        hash_spans = self.span_hasher()
        head_starts = np.flatnonzero(
            is_known(
                hash_spans(np.arange(len(self.types) - HEAD_TOKENS + 1), HEAD_TOKENS)
            )
        )
        remaining = self.tokens.offsets[self.text_of(head_starts) + 1] - head_starts
        matches = []
        for length in lengths:
            candidates = head_starts[remaining >= length]
            matches.append(candidates[is_known(hash_spans(candidates, length))])
        starts = np.concatenate(matches)
        sizes = np.repeat(lengths, list(map(len, matches)))
        return starts, sizes, hash_spans(starts, sizes)

    def forms(self) -> np.ndarray:
        """Hash each text's tokens, encoding each slot as the position where its value first occurs."""
        text_ids = offsets_to_segment_ids(self.tokens.offsets)
        pos = (np.arange(len(text_ids)) - self.tokens.offsets[text_ids]).astype(
            np.uint64
        )
        _, first_idx, inverse = np.unique(
            self.tokens.values + mix64(text_ids.astype(np.uint64)), True, True
        )
        forms = np.zeros(len(self.counts), np.uint64)
        np.add.at(
            forms,
            text_ids,
            mix64(
                mix64(self._keys + pos) + pos[first_idx][inverse] * (self.types != WORD)
            ),
        )
        return forms.view(np.int64)

    def described(
        self,
        starts: np.ndarray,
        lengths: np.ndarray,
        hashes: np.ndarray,
        **extra_columns: pa.Array,
    ) -> ExtractedWindows:
        """Build window structs for the given spans, including their slot values."""
        token_idx = ranges(starts, lengths)
        offsets = lengths_to_offsets(lengths)
        tokens = self.tokens
        text_ids = self.text_of(starts)
        types = self.types[token_idx]
        columns = {
            "hash": hashes.view(np.int64),
            "reading": np.full(len(starts), self.reading),
            "position": starts - tokens.offsets[text_ids],
            "n_tokens": self.counts[text_ids],
            "start": tokens.starts[starts],
            "end": tokens.ends[starts + lengths - 1],
            "types": list_array(offsets, types),
            "values": list_array(
                offsets, (tokens.values[token_idx] * (types != WORD)).view(np.int64)
            ),
            "continues": list_array(offsets, tokens.continues[token_idx]),
            **extra_columns,
        }
        return text_ids, pa.StructArray.from_arrays(
            list(columns.values()), list(columns)
        )

    def of_items(self, lengths: range, window: int) -> ExtractedWindows:
        """Extract all ``window``-token windows. A shorter item forms one window if its length is in ``lengths``."""
        spans = (
            self.windows(
                length, lambda size, _, counts: np.minimum(counts, window) == size
            )
            for length in lengths
        )
        starts, sizes, hashes = map(np.concatenate, zip(*spans))
        head_hashes = pa.nulls(len(starts), pa.int64())
        return self.described(
            starts,
            sizes,
            hashes,
            form=self.forms()[self.text_of(starts)],
            head=head_hashes,
        )

    def whole_items(self, item_mask: np.ndarray) -> ExtractedWindows:
        """Extract one whole-item window for each item in ``item_mask`` that has enough plain words."""
        item_mask = item_mask & (self.n_plain_words() >= MIN_PLAIN_WORDS)
        hash_spans = self.span_hasher()
        starts = self.tokens.offsets[:-1][item_mask]
        sizes = self.counts[item_mask]
        head_hashes = hash_spans(starts, HEAD_TOKENS).view(np.int64)
        return self.described(
            starts,
            sizes,
            hash_spans(starts, sizes),
            form=self.forms()[item_mask],
            head=head_hashes,
        )


def _group_windows_by_text(
    extracted: Sequence[ExtractedWindows], n_texts: int
) -> pa.Array:
    text_ids = np.concatenate([ids for ids, _ in extracted])
    windows = pa.concat_arrays([windows for _, windows in extracted]).take(
        np.argsort(text_ids, kind="stable")
    )
    return list_array(
        lengths_to_offsets(np.bincount(text_ids, minlength=n_texts)), windows
    )


def _count_words_and_chars(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and its character count from first token to last."""
    counts = np.diff(tokens.offsets)
    n_chars = np.zeros(len(counts), np.int64)
    non_empty = np.flatnonzero(counts)
    n_chars[non_empty] = (
        tokens.ends[tokens.offsets[non_empty + 1] - 1]
        - tokens.starts[tokens.offsets[non_empty]]
    )
    return (
        counts - np.diff(lengths_to_offsets(tokens.continues)[tokens.offsets]) / 2,
        n_chars,
    )


def spellings(texts: pa.Array) -> list:
    """Return the hash and casing of every token as a ``SPELLINGS_SCHEMA`` column."""
    tokens = tokenize(texts)
    columns = [
        tokens.values.view(np.int64),
        (tokens.types == WORD) + 2 * (tokens.types == NAME),
    ]
    return [
        list_array(
            tokens.offsets, pa.StructArray.from_arrays(columns, ["hash", "cases"])
        )
    ]


def item_windows(
    window: int,
    min_tokens: int,
    min_chars: int,
    is_ordinary: MembershipTest,
    texts: pa.Array,
) -> list:
    """Return each benchmark item's windows as an ``ITEM_WINDOWS_SCHEMA`` column.

    Items below both ``min_tokens`` and ``min_chars`` are tokenized in ``LINES`` mode.
    """
    n_words, n_chars = _count_words_and_chars(tokenize(texts))
    is_long = pa.array((n_words >= min_tokens) | (n_chars >= min_chars))
    texts, lines = pc.if_else(is_long, texts, ""), _Tokenization(
        to_lines(pc.if_else(is_long, "", texts)), LINES
    )
    literal = _Tokenization(tokenize(texts), LITERAL)
    formula = _Tokenization(to_formula(texts), FORMULA)
    template = _Tokenization(to_template(literal.tokens, is_ordinary), TEMPLATE)

    extracted = [template.of_items(range(min_tokens, window + 1), window)]
    lacks_windows = np.bincount(extracted[0][0], minlength=len(texts)) < np.maximum(
        template.counts - window + 1, 1
    )
    extracted += [
        tokenized.of_items(range(1, window + 1), window)
        for tokenized in (literal, lines)
    ]
    extracted += [
        tokenized.whole_items(tokenized.counts > window)
        for tokenized in (literal, template)
    ]
    has_slots = formula.n_plain_words() < formula.counts
    return [
        _group_windows_by_text(
            [
                *extracted,
                formula.whole_items(lacks_windows & (n_chars >= min_chars) & has_slots),
            ],
            len(texts),
        )
    ]


def text_windows(
    shapes: Sequence[tuple[int, bool, int]],
    is_ordinary: MembershipTest,
    is_known: MembershipTest,
    texts: pa.Array,
) -> list:
    """Return each text's windows whose hash passes ``is_known``, as a ``WINDOWS_SCHEMA`` column.

    ``shapes`` is a sorted list of the ``(mode, has_head, length)`` combinations to search for.
    """
    literal, extracted = tokenize(texts), []
    tokenizers = {
        LITERAL: lambda: literal,
        LINES: lambda: to_lines(texts),
        TEMPLATE: lambda: to_template(literal, is_ordinary),
        FORMULA: lambda: to_formula(texts),
    }
    for mode, group in groupby(shapes or [(LITERAL, False, 1)], lambda shape: shape[0]):
        tokenized, group = _Tokenization(tokenizers[mode](), mode), list(group)
        spans = [
            tokenized.windows(length, lambda _, hashes, __: is_known(hashes))
            for _, has_head, length in group
            if not has_head
        ]
        if lengths := [length for _, has_head, length in group if has_head]:
            spans.append(tokenized.known_spans(lengths, is_known))
        extracted += [tokenized.described(*span) for span in spans]
    return [_group_windows_by_text(extracted, len(texts))]
