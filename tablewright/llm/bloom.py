"""Blocked Bloom filters over 64-bit hashes, where each hash sets a few bits in a single 64-bit word.

The high bits of a hash select the word and the low bits select the mask. The NumPy implementation must match
``bloom_word_and_mask``, because a filter is built on one side of the Arrow boundary and probed on the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, floor, get

from tablewright.llm.batches import list_array, run_starts, unique_with_counts
from tablewright.operators.joins import (
    BLOOM_BIT_SHIFTS,
    BLOOM_WORD_SHIFT,
    GROUP_COUNT_COL,
    GroupLookup,
    bloom_word_and_mask,
)

WORD_BITS = 64
SLICE_WORDS = 4096

FilterWords = tuple[np.ndarray, np.ndarray, np.ndarray]


def _get_word_indices_and_masks(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = hashes.view(np.uint64)
    masks = np.bitwise_or.reduce(
        [np.uint64(1) << ((hashes >> shift) & 63) for shift in BLOOM_BIT_SHIFTS]
    )
    return ((hashes >> BLOOM_WORD_SHIFT) % n_words).view(np.int64), masks.view(np.int64)


def build_bloom_filter(df: DataFrame, hash_col: str, n_words: int) -> np.ndarray:
    """Build a Bloom filter of ``n_words`` words from the hashes in ``hash_col``."""
    index, mask = bloom_word_and_mask(col(hash_col), n_words)
    nonzero_words = (
        df.groupBy(index.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Test each hash for membership in the filter. False positives are possible, but false negatives are not."""
    indices, masks = _get_word_indices_and_masks(hashes, len(words))
    return words[indices] & masks == masks


def merge_filter_words(
    indices: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> FilterWords:
    """Sort and merge entries by word index. A bit set in ``once`` by two entries is also set in ``twice``."""
    order = np.argsort(indices)
    indices = indices[order]
    once = once[order]
    twice = twice[order]
    while len(starts := run_starts(indices)) < len(indices):
        is_second = (
            np.arange(len(indices))
            - np.repeat(starts, np.diff(starts, append=len(indices)))
        ) % 2 == 1
        second_pos = np.flatnonzero(is_second)
        twice[second_pos - 1] |= twice[second_pos] | (
            once[second_pos - 1] & once[second_pos]
        )
        once[second_pos - 1] |= once[second_pos]
        indices = indices[~is_second]
        once = once[~is_second]
        twice = twice[~is_second]
    return indices, once, twice


def _build_partial_slices(
    n_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices, masks = _get_word_indices_and_masks(
            batch.column(0).flatten().to_numpy(), n_words
        )
        slice_ids, n_hashes = unique_with_counts(indices // SLICE_WORDS)
        indices, once, twice = merge_filter_words(indices, masks, np.zeros_like(masks))
        offsets = np.append(run_starts(indices // SLICE_WORDS), len(indices))
        flat_columns = {
            "word": (indices % SLICE_WORDS).astype(np.int16),
            "once": once,
            "twice": twice,
        }
        list_columns = {
            name: list_array(offsets, values) for name, values in flat_columns.items()
        }
        yield pa.record_batch(
            {"slice": slice_ids, "n_hashes": n_hashes, **list_columns}
        )


def _merge_partial_slices(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    merged = (
        np.arange(SLICE_WORDS),
        np.zeros(SLICE_WORDS, np.int64),
        np.zeros(SLICE_WORDS, np.int64),
    )
    n_hashes = 0
    for batch in batches:
        batch_words = (
            batch[name].flatten().to_numpy() for name in ("word", "once", "twice")
        )
        merged = merge_filter_words(*map(np.concatenate, zip(merged, batch_words)))
        n_hashes += int(batch["n_hashes"].to_numpy().sum())
    yield pa.record_batch(
        {"slice": [key[0].as_py()], "twice": [merged[2]], GROUP_COUNT_COL: [n_hashes]}
    )


class DuplicateBloomFilter:
    """Detects candidate duplicate hashes using a seen-once and a seen-twice Bloom filter.

    Both filters are partitioned into slices and scale with the input. Each task builds partial filters,
    Spark merges them by slice, and only the seen-twice filter is retained.
    """

    def __init__(self, df: DataFrame, hashes: Column, n_bits: int) -> None:
        """Build filters of at least ``n_bits`` bits from the array column ``hashes``."""
        self._n_words = (n_bits // (WORD_BITS * SLICE_WORDS) + 1) * SLICE_WORDS
        partials_df = df.select(hashes).mapInArrow(
            partial(_build_partial_slices, self._n_words),
            "slice long, n_hashes long, word array<short>, once array<long>, twice array<long>",
        )
        slices_df = partials_df.groupBy("slice").applyInArrow(
            _merge_partial_slices,
            f"slice long, twice array<long>, {GROUP_COUNT_COL} long",
        )
        self._slices = GroupLookup(slices_df, ["slice"])

    def suspects(self, df: DataFrame, hash_col: str) -> DataFrame:
        """Return the rows whose ``hash_col`` value was inserted more than once, plus any false positives."""
        index, mask = bloom_word_and_mask(col(hash_col), self._n_words)
        joined_df = self._slices.join(
            df.withColumn("slice", floor(index / SLICE_WORDS)),
            "inner",
            null_matters=False,
        )
        seen_twice = get("twice", (index % SLICE_WORDS).cast("int"))
        return joined_df.where(seen_twice.bitwiseAND(mask) == mask).select(df.columns)
