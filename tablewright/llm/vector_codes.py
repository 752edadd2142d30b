"""Product quantisation (Jégou et al., 2011): compresses vectors to one byte per subvector.

Components are converted to integers first, so sums are exact and codes are unaffected by partitioning
or task retries. Each task builds tries from its subvectors, and these are materialized once. Each
k-means iteration traverses all tries and shuffles only a count and a sum per centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    asc_nulls_last,
    concat,
    conv,
    desc,
    get,
    size,
    substring,
)

from tablewright.functions.columns import col, literal_array
from tablewright.llm.batches import chunk_bounds, list_array, with_arrow_columns
from tablewright.llm.part_trie import PartTrie
from tablewright.scratch import materialize

MAX_CENTROIDS = 256
TRIES_SCHEMA = "part_no int, leaves binary, weights binary, shared binary"
CENTROID_TOTALS_SCHEMA = "part_no long, entry long, n_parts long, sums array<long>"


def _is_finite(vector: Column) -> Column:
    # A null component makes ``array_contains`` return null, and Spark orders NaN above infinity.
    return ~array_contains(vector, -np.inf) & (array_max(vector) < np.inf)


def _to_integer_subvectors(vectors: pa.Array, n_parts: int, scale: int) -> np.ndarray:
    """Scale and floor the components into an array of shape ``(n_parts, n_vectors, subvector_dim)``."""
    scaled = np.floor(vectors.flatten().to_numpy().astype(np.float64) * scale)
    max_abs = np.abs(scaled).max()
    if len(scaled) // len(vectors) * (2 * max_abs) ** 2 >= 2**63:
        raise OverflowError(
            f"distances between components of up to {max_abs / scale:g} need a scale below {scale}"
        )
    # NumPy uses radix sort for 16-bit keys, which is several times faster than sorting wider types.
    integers = scaled.astype(np.int16 if max_abs < 2**15 else np.int32)
    return integers.reshape(len(vectors), n_parts, -1).swapaxes(0, 1)


def _build_tries(
    n_parts: int, scale: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for vectors in (batch.column(0) for batch in batches):
        for start, end in chunk_bounds(vectors):
            tries = [
                PartTrie.build(subvectors)[0]
                for subvectors in _to_integer_subvectors(
                    vectors[start:end], n_parts, scale
                )
            ]
            arrays = {
                name: [getattr(trie, name).astype("<i4").tobytes() for trie in tries]
                for name in vars(tries[0])
            }
            yield pa.record_batch(
                {"part_no": pa.array(range(n_parts), pa.int32()), **arrays}
            )


def _compute_centroid_totals(
    codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the count and sum of the subvectors assigned to each centroid within one partition."""
    n_parts, n_centroids, subvector_dim = codebooks.shape
    counts = np.zeros((n_parts, n_centroids), np.int64)
    sums = np.zeros_like(codebooks)
    for batch in batches:
        for part, *arrays in zip(*batch.columns):
            leaves, weights, shared = (
                np.frombuffer(array.as_buffer(), "<i4") for array in arrays
            )
            trie = PartTrie(
                leaves.reshape(-1, subvector_dim), weights.astype(np.int64), shared
            )
            part_no = part.as_py()
            trie_counts, trie_sums = trie.weighted_sums(codebooks[part_no])
            counts[part_no] += trie_counts
            sums[part_no] += trie_sums
    part_nos, centroid_ids = np.nonzero(counts)
    sum_lists = list_array(
        np.arange(len(centroid_ids) + 1) * subvector_dim,
        sums[part_nos, centroid_ids].ravel(),
    )
    yield pa.record_batch(
        {
            "part_no": part_nos,
            "entry": centroid_ids,
            "n_parts": counts[part_nos, centroid_ids],
            "sums": sum_lists,
        }
    )


def _update_codebooks(tries_df: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration, setting each non-empty cluster's centroid to its mean, rounded down."""
    totals_df = (
        tries_df.mapInArrow(
            partial(_compute_centroid_totals, codebooks), CENTROID_TOTALS_SCHEMA
        )
        .selectExpr("part_no", "entry", "n_parts", "posexplode(sums) AS (place, total)")
        .groupBy("part_no", "entry", "place")
        .sum("total", "n_parts")
    )
    part_nos, centroid_ids, positions, sums, counts = (
        column.to_numpy() for column in totals_df.toArrow().columns
    )
    updated = codebooks.copy()
    updated[part_nos, centroid_ids, positions] = sums // counts
    return updated


def _encode(codebooks: np.ndarray, scale: int, vectors: pa.Array) -> list:
    codes = np.empty((len(vectors), len(codebooks)), np.uint8)
    errors = np.zeros(len(vectors), np.int64)
    for part_no, subvectors in enumerate(
        _to_integer_subvectors(vectors, len(codebooks), scale)
    ):
        trie, leaf_ids = PartTrie.build(subvectors)
        centroid_ids, distances = trie.nearest(codebooks[part_no])
        codes[:, part_no] = centroid_ids[leaf_ids]
        errors += distances[leaf_ids]
    return [list(map(bytes, codes)), errors]


@dataclass(frozen=True, eq=False)
class ProductQuantizer:
    """Fitted integer ``codebooks`` of shape ``(n_parts, n_centroids, subvector_dim)``, in units of ``1 / scale``."""

    codebooks: np.ndarray
    scale: int

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        column: str = "embedding",
        *,
        key: str = "vec_id",
        n_parts: int = 8,
        n_entries: int = 16,
        rounds: int = 6,
        scale: int = 4096,
    ) -> ProductQuantizer:
        """Train a codebook for each of ``n_parts`` equal-length, contiguous subvectors, using all valid vectors.

        A vector is valid if all its components are finite and it has the table's dimension: the most
        common length divisible by ``n_parts``, with ties going to the shorter. Null vectors, empty
        vectors and vectors with a null component are skipped. Rows are not deduplicated.

        Centroids are initialised from the first ``n_entries`` rows ordered by ``key`` (nulls last), then
        by vector. Fewer rows give fewer centroids, and an empty table gives none. A centroid with no
        assigned subvectors is left unchanged. Raises an error if components are large enough for a
        distance to overflow 64 bits.
        """
        if min(n_parts, scale) < 1 or rounds < 0 or not 1 <= n_entries <= MAX_CENTROIDS:
            raise ValueError(
                f"needs a part, a positive scale and from 1 to {MAX_CENTROIDS} entries"
            )
        df = vectors.select(
            col(key).alias("key"), col(column).alias("vector")
        ).withColumn("length", size("vector"))
        df = df.where(_is_finite(F.col("vector")) & (F.col("length") % n_parts == 0))
        most_common = (
            df.groupBy("length").count().orderBy(desc("count"), "length").first()
        )
        if most_common is None:
            return cls(np.zeros((n_parts, 0, 0), np.int64), scale)

        df = df.where(F.col("length") == most_common["length"])
        seed_vectors = (
            df.orderBy(asc_nulls_last("key"), "vector")
            .limit(n_entries)
            .toArrow()["vector"]
        )
        codebooks = _to_integer_subvectors(
            seed_vectors.combine_chunks(), n_parts, scale
        ).astype(np.int64)
        tries_df = materialize(
            df.select("vector").mapInArrow(
                partial(_build_tries, n_parts, scale), TRIES_SCHEMA
            )
        )
        for _ in range(rounds):
            codebooks = _update_codebooks(tries_df, codebooks)
        return cls(codebooks, scale)

    @property
    def dimension(self) -> int:
        """The length of the vectors that the codebooks were fitted on."""
        return self.codebooks.shape[0] * self.codebooks.shape[2]

    def encode(self, vectors: DataFrame, column: str = "embedding") -> DataFrame:
        """Filter to rows with a valid vector and add ``code`` and ``error`` columns, without a shuffle.

        The code has one byte per subvector: the index of the nearest centroid, or the lowest on a tie.
        The error is the sum of squared distances to those centroids, in scaled integer units. Equal
        vectors get equal results, other columns pass through unchanged, and empty input gives empty output.
        """
        valid_df = vectors.where(
            _is_finite(col(column)) & (size(col(column)) == self.dimension)
        )
        encode = partial(_encode, self.codebooks, self.scale)
        return with_arrow_columns(
            valid_df, encode, [col(column)], "code binary, error long"
        )

    def decode(self, code: Column) -> Column:
        """Reconstruct the approximate vector for ``code`` as an array of doubles, or null if the code is null."""
        # Components were floored, so add 0.5 to get the midpoint of the quantisation step.
        codebooks = literal_array(
            ((self.codebooks + 0.5) / self.scale).tolist(), "array<array<double>>"
        )
        part_nos = range(len(self.codebooks))
        centroid_ids = (
            conv(F.hex(substring(code, part_no + 1, 1)), 16, 10).cast("int")
            for part_no in part_nos
        )
        return concat(
            *(
                get(codebooks[part_no], idx)
                for part_no, idx in zip(part_nos, centroid_ids)
            )
        )
