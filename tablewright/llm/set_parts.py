"""Lossless pigeonhole filter that prunes the many texts with no near duplicate (Arasu et al., 2006).

Two similar sets differ in at most d shingles. If the shingles are hash-partitioned into m parts, at
least m - d parts are identical in both sets. A part holds several shingles, so it rarely matches by
chance, even when each individual shingle is common. A set with too few parts that occur elsewhere
cannot have a match, and its shingles never need to be shuffled.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from xxhash import xxh3_128_digest

from tablewright.llm.batches import (
    list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    offsets_to_segment_ids,
)
from tablewright.llm.shingles import hash_shingles

SKETCH_SCHEMA = "n_shingles long, digest binary, parts array<long>, least_shared long"

# Two sets must use the same m, so it is limited to a few values. A set is partitioned for every m a match could use.
PART_COUNTS = np.unique(np.ceil(2 ** np.arange(0, 32, 0.5)).astype(np.int64))
# Minimum absolute and relative margins of m over d, so that a few chance matches are not enough to pass the filter.
SPARE_PARTS, SPARE_SHARE = 3, 0.05


def sketch_sets(threshold: Fraction, shingle_words: int, texts: pa.Array) -> list:
    """Return the ``SKETCH_SCHEMA`` columns: set size, digest, part hashes and minimum shared parts for a match."""
    hashes, offsets = hash_shingles(texts, shingle_words)
    sizes, (numerator, denominator) = np.diff(offsets), threshold.as_integer_ratio()

    def max_distance(smaller_size: np.ndarray) -> np.ndarray:
        return smaller_size * (denominator - numerator) // numerator

    distance_limits = ((PART_COUNTS - SPARE_PARTS) // (1 + SPARE_SHARE)).astype(
        np.int64
    )
    first = np.searchsorted(
        distance_limits, max_distance(-(-sizes * numerator // denominator))
    )
    last = np.searchsorted(distance_limits, max_distance(sizes))
    part_offsets = lengths_to_offsets(PART_COUNTS)
    n_parts = (part_offsets[last + 1] - part_offsets[first]) * (sizes > 0)
    starts = lengths_to_offsets(n_parts)
    min_shared = n_parts

    # Seed each part with a hash of its global index, so parts match only at the same position for the same m.
    parts = mix64(ranges(part_offsets[first], n_parts).astype(np.uint64))
    set_ids = offsets_to_segment_ids(offsets)
    high_bits = (hashes >> 33).astype(np.int64)
    for step in range(int((last - first).max()) + 1):
        level = np.minimum(first + step, last)
        is_active = (first + step <= last)[set_ids]
        bases = starts[:-1] + part_offsets[level] - part_offsets[first]
        ids = set_ids[is_active]
        np.add.at(
            parts,
            bases[ids] + (high_bits[is_active] * PART_COUNTS[level][ids] >> 31),
            hashes[is_active],
        )
        max_differing = np.minimum(distance_limits[level], max_distance(sizes))
        min_shared = np.minimum(min_shared, PART_COUNTS[level] - max_differing)
    digests = [
        xxh3_128_digest(set_hashes) for set_hashes in np.split(hashes, offsets[1:-1])
    ]
    return [sizes, digests, list_array(starts, mix64(parts).view(np.int64)), min_shared]
