"""Convert texts to sets of shingles (ASCII-lowercased word n-grams). A text under n words forms one shingle.

Each function returns every text's sorted, distinct shingles in one flat array, plus per-text offsets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import lengths_to_offsets, ranges, window_hashes
from tablewright.llm.words import Words, to_dense_ids

ShingleSets = tuple[np.ndarray, np.ndarray]


def _pad_for_shingling(
    words: Words, values: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Zero-pad each text to at least one shingle; return the padded values, shingle starts and per-text offsets."""
    counts = words.counts
    starts = lengths_to_offsets(np.maximum(counts, length))
    padded = np.zeros(starts[-1], values.dtype)
    padded[ranges(starts[:-1], counts)] = values
    n_shingles = np.maximum(counts - length + 1, counts > 0)
    return padded, ranges(starts[:-1], n_shingles), lengths_to_offsets(n_shingles)


def _deduplicate_shingles(shingles: np.ndarray, offsets: np.ndarray) -> ShingleSets:
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def hash_shingles(texts: pa.Array, length: int) -> ShingleSets:
    """Return shingles as 64-bit hashes that are consistent across tasks."""
    words = Words.split(pc.ascii_lower(texts))
    padded, starts, offsets = _pad_for_shingling(words, words.hashes(), length)
    return _deduplicate_shingles(window_hashes(padded, length)[starts], offsets)


def factorize_shingles(texts: pa.Array, length: int) -> ShingleSets:
    """Return shingles as dense zero-based IDs that are collision-free but only valid within this batch."""
    words = Words.split(pc.ascii_lower(texts))
    padded, starts, offsets = _pad_for_shingling(words, words.ids + 1, length)
    shingle_ids = np.zeros(len(starts), np.int64)
    for position in range(length):
        shingle_ids = to_dense_ids(
            shingle_ids * (len(words.distinct) + 1) + padded[starts + position]
        )
    return _deduplicate_shingles(shingle_ids, offsets)
