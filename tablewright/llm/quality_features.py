"""Convert texts to sparse feature vectors of structural statistics, hashed metadata and hashed words."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    ranges,
    offsets_to_segment_ids,
    unique_with_counts,
)
from tablewright.llm.quality_rules import REPEAT_WINDOW, SYMBOLS, count_duplicate_lines
from tablewright.llm.words import Words

# Each group of ASCII characters yields one statistic, based on its fraction of the text.
CHARACTER_GROUPS = (
    string.ascii_uppercase,
    string.digits,
    SYMBOLS.decode(),
    ".,;:",
    "!?",
    "\n",
)
N_STATISTICS = len(CHARACTER_GROUPS) + 7
SHORT_WORD, LONG_WORD, LONG_TEXT = 3, 16, 100_000

# Each statistic is linearly interpolated between its two nearest knots, so its effect can be nonlinear.
KNOTS = 9
METADATA_BUCKETS, WORD_BUCKETS = 1 << 10, 1 << 15
METADATA_START = N_STATISTICS * KNOTS
WORDS_START = METADATA_START + METADATA_BUCKETS
N_FEATURES = WORDS_START + WORD_BUCKETS


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with no empty rows. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``indices`` and ``values``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.indices[entry_indices],
            self.values[entry_indices],
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum the entries of each row along the last axis."""
        return np.add.reduceat(entry_values, self.offsets[:-1], axis=-1)


def _compute_text_statistics(
    texts: pa.Array, words: Words, text_indices: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Return ``N_STATISTICS`` values in [0, 1] for each text. Square roots spread out small ratios."""
    raw_texts = as_bytes(texts)
    n_words = np.maximum(words.counts, 1)
    byte_counts = np.array(
        [
            np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            for text in raw_texts
        ]
    )
    n_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    lengths = pc.utf8_length(words.distinct).to_numpy()[words.ids]
    max_word_counts = np.zeros(len(raw_texts), np.int64)
    np.maximum.at(max_word_counts, text_indices, word_counts)
    columns = [
        *(
            np.sqrt(byte_counts[:, list(group.encode())].sum(axis=1) / n_bytes)
            for group in CHARACTER_GROUPS
        ),
        np.log1p(words.counts) / np.log(LONG_TEXT),
        words.totals(lengths) / n_words / LONG_WORD,
        words.totals(lengths <= SHORT_WORD) / n_words,
        np.bincount(text_indices, minlength=len(raw_texts)) / n_words,
        np.sqrt(max_word_counts / n_words),
        words.totals(words.in_repeated_windows(REPEAT_WINDOW)) / n_words,
        np.array([count_duplicate_lines(text) for text in raw_texts])
        / (byte_counts[:, ord("\n")] + 1),
    ]
    return np.column_stack(columns).clip(0, 1)


def featurize(texts: pa.Array, metadata: pa.ListArray) -> SparseRows:
    """Build a sparse feature vector for each text. All texts must have the same number of metadata hashes.

    Words are ASCII-lowercased, and the word features have unit L2 norm regardless of text length.
    """
    words = Words.split(pc.ascii_lower(texts))
    buckets = (words.hashes() % WORD_BUCKETS).astype(np.int64)
    text_bucket_keys, counts = unique_with_counts(
        offsets_to_segment_ids(words.offsets) * WORD_BUCKETS + buckets
    )
    text_indices, buckets = np.divmod(text_bucket_keys, WORD_BUCKETS)

    scaled_stats = _compute_text_statistics(texts, words, text_indices, counts) * (
        KNOTS - 1
    )
    lower_knots = np.minimum(scaled_stats.astype(np.int64), KNOTS - 2)
    lower_indices = lower_knots + np.arange(N_STATISTICS) * KNOTS
    metadata_indices = (
        METADATA_START
        + metadata.flatten().to_numpy().reshape(len(texts), -1) % METADATA_BUCKETS
    )
    fixed_indices = np.hstack([lower_indices, lower_indices + 1, metadata_indices])
    fixed_values = np.hstack(
        [
            lower_knots + 1 - scaled_stats,
            scaled_stats - lower_knots,
            np.ones(metadata_indices.shape),
        ]
    )

    n_fixed = fixed_indices.shape[1]
    word_offsets = lengths_to_offsets(np.bincount(text_indices, minlength=len(texts)))
    insert_positions = np.repeat(word_offsets[:-1], n_fixed)
    return SparseRows(
        word_offsets + n_fixed * np.arange(len(texts) + 1),
        np.insert(WORDS_START + buckets, insert_positions, fixed_indices.ravel()),
        np.insert(
            np.sqrt(counts / words.counts[text_indices]),
            insert_positions,
            fixed_values.ravel(),
        ).astype(np.float32),
    )
