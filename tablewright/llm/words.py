"""Word-level and character-level array representations of a batch of texts."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tablewright.llm.batches import (
    as_bytes,
    as_strings,
    lengths_to_offsets,
    ranges,
    offsets_to_segment_ids,
)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` is ``distinct[ids[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Split texts on ASCII whitespace. ``texts`` must not contain nulls."""
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        counts = pc.list_value_length(word_lists).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary, encoded.indices.to_numpy(), lengths_to_offsets(counts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return np.fromiter(
            map(xxh3_64_intdigest, as_bytes(self.distinct)),
            np.uint64,
            len(self.distinct),
        )[self.ids]

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values by text."""
        return np.diff(lengths_to_offsets(word_values)[self.offsets])

    def in_repeated_windows(self, length: int) -> np.ndarray:
        """Return a mask of the words covered by an n-gram of ``length`` words that repeats within its text."""
        n_windows = np.maximum(self.counts - length + 1, 0)
        starts = ranges(self.offsets[:-1], n_windows)
        # Pack the text index and word ids into a collision-free code, remapping to dense ids to avoid overflow.
        codes = offsets_to_segment_ids(lengths_to_offsets(n_windows))
        n_codes = len(n_windows)
        base = len(self.distinct)
        for offset in range(length):
            if n_codes * base >= 2**63:
                codes, n_codes = to_dense_ids(codes), len(codes)
            codes = codes * base + self.ids[starts + offset]
            n_codes = n_codes * base
        codes = to_dense_ids(codes)
        duplicate_starts = starts[np.bincount(codes)[codes] > 1]
        is_covered = np.zeros(len(self.ids), bool)
        for offset in range(length):
            is_covered[duplicate_starts + offset] = True
        return is_covered


def to_dense_ids(codes: np.ndarray) -> np.ndarray:
    """Map codes to consecutive ids starting at 0, giving equal codes the same id."""
    return pa.array(codes).dictionary_encode().indices.to_numpy().astype(np.int64)


@dataclass(frozen=True)
class Characters:
    """Texts as code points. Text ``i``, padded with a space on each side, is ``points[offsets[i]:offsets[i + 1]]``."""

    points: np.ndarray
    offsets: np.ndarray
    alphabet: list[int]

    @classmethod
    def split(cls, texts: pa.Array) -> Characters:
        """Decode texts into code points. ``texts`` must not contain nulls."""
        strings = as_strings(texts)
        code_points = np.frombuffer(
            f" {'  '.join(strings)} ".encode("utf-32-le"), "<u4"
        ).astype(np.intp)
        offsets = lengths_to_offsets([len(string) + 2 for string in strings])
        return cls(
            code_points, offsets, np.flatnonzero(np.bincount(code_points)).tolist()
        )

    def table(self, value_fn: Callable[[str], int], dtype: type) -> np.ndarray:
        """Build a lookup table, indexed by code point, by applying ``value_fn`` to each distinct character."""
        lookup = np.zeros(self.alphabet[-1] + 1, dtype)
        lookup[self.alphabet] = [
            value_fn(chr(code_point)) for code_point in self.alphabet
        ]
        return lookup
