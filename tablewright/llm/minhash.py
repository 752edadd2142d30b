"""MinHash signatures of word shingles and two-stage verification of candidate pairs.

A signature stores one byte per minimum hash (Li and König, 2010). The first stage is BayesLSH-Lite
(Satuluri and Parthasarathy, 2012): signatures are compared batch by batch, and a pair is pruned as
soon as the posterior probability that it meets the threshold is negligible. The second stage
compares the full shingle sets.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from hashlib import sha256
from itertools import accumulate
from math import ceil, comb, log, log1p

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import GOLDEN_GAMMA, as_bytes, mix64
from tablewright.llm.group_links import Test
from tablewright.llm.shingles import hash_shingles

N_HASHES = 256
BATCH_HASHES = 64
COLLISION_PROBABILITY = 1 / 256


def choose_bands(threshold: float, miss_probability: float) -> tuple[int, int]:
    """Return the count and width of the widest LSH bands that satisfy ``miss_probability`` at the threshold."""
    for width in range(N_HASHES, 0, -1):
        collision_prob = threshold**width
        if (1 - collision_prob) ** (N_HASHES // width) <= miss_probability:
            return (
                1
                if collision_prob == 1
                else ceil(log(miss_probability) / log1p(-collision_prob))
            ), width
    raise ValueError(
        f"{N_HASHES} hashes cannot find pairs of similarity {threshold} that reliably"
    )


def min_matches_per_batch(threshold: float, miss_probability: float) -> list[int]:
    """Return the minimum cumulative match count a pair needs after each batch to remain a candidate.

    Under a uniform prior, ``m`` matches in ``n`` hashes give a Beta(m + 1, n - m + 1) posterior for the
    match rate, which is at least ``rate`` with probability P(Binomial(n + 1, rate) <= m). A pair at that
    rate has ``m`` or fewer matches with at most ``1 / (1 - rate)`` times that probability. Pruning below
    the bound used here therefore limits the false negative rate to ``miss_probability`` over all batches.
    """
    hash_counts = range(BATCH_HASHES, N_HASHES + 1, BATCH_HASHES)
    rate = threshold + (1 - threshold) * COLLISION_PROBABILITY
    bound = miss_probability * (1 - rate) / len(hash_counts)

    def compute_posteriors(n: int) -> list[float]:
        return list(
            accumulate(
                comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)
                for m in range(n + 1)
            )
        )

    return [bisect_left(compute_posteriors(n), bound) for n in hash_counts]


def shingle_set(text: bytes, shingle_words: int) -> set[bytes]:
    """Return the distinct ASCII-lowercased shingles of ``shingle_words`` words. A shorter text forms one shingle."""
    words = text.lower().split()
    return set(
        map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
    )


class ShingleSimilarity:
    """Builds sketches and tests whether word shingle sets have a Jaccard similarity of at least ``threshold``.

    The combined false negative rate of banding and pruning is at most ``miss_probability`` for a pair
    exactly at the threshold, and far lower for more similar pairs.
    """

    def __init__(
        self, threshold: float, shingle_words: int, miss_probability: float
    ) -> None:
        if not (0 < threshold <= 1 and 0 < miss_probability < 1 and shingle_words >= 1):
            raise ValueError(
                "threshold and miss probability must lie between 0 and 1, and a shingle needs a word"
            )
        self.threshold = Fraction(str(threshold))
        self.shingle_words = shingle_words
        self.n_bands, self.band_width = choose_bands(threshold, miss_probability / 2)
        self._least_matches = min_matches_per_batch(threshold, miss_probability / 2)

    def sketch(self, texts: pa.Array) -> list:
        """Return each text's shingle count, digest for exact deduplication, and MinHash signature."""
        texts = pc.ascii_lower(texts)
        hashes, offsets = hash_shingles(texts, self.shingle_words)
        n_shingles = np.diff(offsets)
        has_words = np.diff(offsets) > 0
        # Multiplying by an odd number permutes the 32-bit values, which are already pseudorandom.
        multipliers = (
            mix64(np.arange(1, N_HASHES + 1, dtype=np.uint64) * GOLDEN_GAMMA).astype(
                np.uint32
            )
            | 1
        )
        values = hashes.astype(np.uint32)
        starts = offsets[:-1][has_words]
        permuted = np.empty_like(values)
        min_hashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in multipliers
        ]
        signatures = np.zeros((len(texts), N_HASHES), np.uint8)
        signatures[has_words] = mix64(np.array(min_hashes, np.uint64).T) >> 56
        return [
            n_shingles,
            [sha256(text).digest() for text in as_bytes(texts)],
            list(map(bytes, signatures)),
        ]

    def posterior_test(self, signatures: Sequence[bytes]) -> Test:
        """Build a filter that keeps the candidates whose signatures indicate they may meet the threshold."""
        hashes = np.frombuffer(b"".join(signatures), np.uint8)
        batches = hashes.reshape(len(signatures), -1, BATCH_HASHES).swapaxes(0, 1)

        def prune_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            matches = 0
            for batch, min_matches in zip(batches, self._least_matches):
                matches = matches + (batch[candidates] == batch[query]).sum(axis=1)
                keep_mask = matches >= min_matches
                candidates = candidates[keep_mask]
                matches = matches[keep_mask]
                if not len(candidates):
                    break
            return candidates

        return prune_candidates

    def exact_test(self, signatures: Sequence[bytes], texts: Sequence[bytes]) -> Test:
        """Build a filter that applies ``posterior_test``, then verifies exact Jaccard similarity on the full sets."""
        prune_candidates = self.posterior_test(signatures)
        # A ^ B == (A ^ base) ^ (B ^ base), so store only each set's delta from the base, which is small here.
        base = shingle_set(texts[0], self.shingle_words)
        sizes = []
        deltas = []
        for text in texts:
            shingles = shingle_set(text, self.shingle_words) if deltas else base
            sizes.append(len(shingles))
            deltas.append(shingles ^ base)
        numerator, denominator = self.threshold.as_integer_ratio()

        def is_similar(a: int, b: int) -> bool:
            total_size = sizes[a] + sizes[b]
            diff_size = len(deltas[a]) + len(deltas[b]) - 2 * len(deltas[a] & deltas[b])
            return denominator * (total_size - diff_size) >= numerator * (
                total_size + diff_size
            )

        def verify_candidates(query: int, candidates: np.ndarray) -> np.ndarray:
            return np.array(
                [
                    other
                    for other in prune_candidates(query, candidates).tolist()
                    if is_similar(query, other)
                ],
                int,
            )

        return verify_candidates
