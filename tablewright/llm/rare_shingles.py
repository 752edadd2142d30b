"""Prefix filtering (Xiao et al., 2008): find similarity join candidates from each text's rarest shingles.

Shingles are globally ordered by ascending frequency. Two sets with Jaccard similarity t share at least
a fraction t of each set, so their first common shingle is within the first 1 - t of both. Boilerplate
shared by many texts sorts last, so it only produces candidates among texts that contain little else.

Shingle counts are pre-aggregated per chunk of texts, packed into six bytes each and shuffled to hash
buckets, which sum them and return the totals to each chunk. A key collision within a bucket only
slightly overestimates the frequencies of the shingles involved.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tablewright.llm.batches import (
    as_bytes,
    lengths_to_offsets,
    run_starts,
    offsets_to_segment_ids,
    unique_with_counts,
    with_arrow_columns,
)
from tablewright.llm.shingles import hash_shingles
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup
from tablewright.scratch import stage

CHUNK_BYTES = 2 << 20
BUCKET_SHINGLES = 1 << 19
# "key" identifies a shingle within its bucket. "figure" is its partial count, or its scaled log total after aggregation.
ENTRY = np.dtype([("key", "<u4"), ("figure", "<u2")])
STEPS_PER_DOUBLING = 1024
PACKETS_SCHEMA = "chunk long, bucket long, entries binary"
POSTINGS_SCHEMA = "shingle long, member long, size long, reach long"


def _assign_chunk_id(_: pa.Array, members: pa.Array) -> list:
    return [pa.repeat(members[0], len(members))]


def with_member_and_chunk_ids(texts: DataFrame) -> DataFrame:
    """Add a unique ``member`` id and a ``chunk`` id shared by adjacent rows. Persist the result to keep both stable."""
    texts_with_ids = texts.withColumn("member", monotonically_increasing_id())
    return with_arrow_columns(
        texts_with_ids,
        _assign_chunk_id,
        [col("text"), col("member")],
        "chunk long",
        CHUNK_BYTES,
    )


def _pack_entries(
    keys: np.ndarray, values: np.ndarray, group_starts: np.ndarray
) -> pa.Array:
    entries = np.empty(len(keys), ENTRY)
    entries["key"], entries["figure"] = keys, values
    return pa.array(
        [group.tobytes() for group in np.split(entries, group_starts)[1:]], pa.binary()
    )


def _unpack_entries(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the deserialized entries of all packets and the packet index of each entry."""
    blobs = as_bytes(packets["entries"].combine_chunks())
    return np.frombuffer(b"".join(blobs), ENTRY), offsets_to_segment_ids(
        lengths_to_offsets(list(map(len, blobs))) // ENTRY.itemsize
    )


def _count_shingle_frequencies(packets: pa.Table) -> pa.Table:
    """Sum one bucket's partial counts and return, per chunk, the log frequencies of shingles with a total above 1."""
    entries, packet_indices = _unpack_entries(packets)
    _, inverse_indices = np.unique(entries["key"], return_inverse=True)
    totals = np.bincount(inverse_indices, entries["figure"])[inverse_indices]
    keys = entries["key"][totals > 1]
    packet_indices = packet_indices[totals > 1]
    totals = totals[totals > 1]
    packet_starts = run_starts(packet_indices)
    packed_frequencies = _pack_entries(
        keys, np.log2(totals) * STEPS_PER_DOUBLING, packet_starts
    )
    return (
        packets.drop_columns("entries")
        .take(packet_indices[packet_starts])
        .append_column("entries", packed_frequencies)
    )


@dataclass(frozen=True)
class _PrefixFilter:
    threshold: Fraction
    shingle_words: int
    n_buckets: int

    def _addresses(self, hashes: np.ndarray) -> np.ndarray:
        """Pack each shingle's bucket into the high 32 bits and its key into the low 32 bits."""
        return ((hashes >> 32) % self.n_buckets << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def counts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial shingle counts for each chunk and bucket, as ``PACKETS_SCHEMA`` rows."""
        for batch in batches:
            chunk_ids = batch["chunk"].to_numpy()
            for start, end in pairwise([*run_starts(chunk_ids), len(batch)]):
                hashes, _ = hash_shingles(batch["text"][start:end], self.shingle_words)
                addresses, counts = unique_with_counts(self._addresses(hashes))
                bucket_starts = run_starts(addresses >> 32)
                columns = [
                    np.full(len(bucket_starts), chunk_ids[start]),
                    addresses[bucket_starts] >> 32,
                    _pack_entries(addresses, counts, bucket_starts),
                ]
                yield pa.record_batch(columns, ["chunk", "bucket", "entries"])

    def postings(self, texts: pa.Table, frequencies: pa.Table) -> pa.Table:
        """Return one chunk's ``POSTINGS_SCHEMA`` rows: the shingles in each text's prefix that also occur elsewhere."""
        hashes, offsets = hash_shingles(
            texts["text"].combine_chunks(), self.shingle_words
        )
        entries, packet_indices = _unpack_entries(frequencies)
        shared_addresses = pa.array(
            frequencies["bucket"].to_numpy()[packet_indices] << 32 | entries["key"],
            pa.int64(),
        )
        entry_indices = (
            pc.index_in(self._addresses(hashes), shared_addresses)
            .fill_null(-1)
            .to_numpy()
        )
        log_frequencies = np.append(entries["figure"], 0)[entry_indices]
        text_indices = offsets_to_segment_ids(offsets)

        frequency_order = np.argsort(
            text_indices << 16 | log_frequencies, kind="stable"
        )
        sizes = np.diff(offsets)[text_indices]
        max_overlap = offsets[text_indices + 1] - np.arange(len(hashes))
        numerator, denominator = self.threshold.as_integer_ratio()
        prefix_indices = np.flatnonzero(
            (log_frequencies[frequency_order] > 0)
            & (max_overlap * denominator >= sizes * numerator)
        )
        max_match_sizes = (
            max_overlap[prefix_indices] * (numerator + denominator) // numerator
            - sizes[prefix_indices]
        )
        members = texts["member"].take(text_indices[prefix_indices])
        shingles = hashes[frequency_order[prefix_indices]].view(np.int64)
        return pa.table(
            {
                "shingle": shingles,
                "member": members,
                "size": sizes[prefix_indices],
                "reach": max_match_sizes,
            }
        )


def find_shared_rare_shingles(
    texts: DataFrame, threshold: Fraction, shingle_words: int, n_shingles: int
) -> DataFrame:
    """Return postings for each ``shingle`` that is among the rarest in more than one text.

    ``texts`` must be the persisted output of ``with_member_and_chunk_ids``. A shingle has one row for each
    of its ``n_holders`` texts, with the ``member`` id, the set ``size`` and ``reach``: the size of the
    largest set that can still meet the threshold if this is their first common shingle. Two sets that
    meet the threshold always share a shingle for which each size is at most the other's ``reach``.
    ``n_shingles``, the sum of all set sizes, determines the number of buckets.
    """
    prefix_filter = _PrefixFilter(
        threshold, shingle_words, n_shingles // BUCKET_SHINGLES + 1
    )

    def build_chunk_postings(
        chunk_texts: pa.Table, chunk_frequencies: pa.Table
    ) -> pa.Table:
        return prefix_filter.postings(chunk_texts, chunk_frequencies)

    texts = texts.select("chunk", "member", "text")
    frequencies = (
        texts.mapInArrow(prefix_filter.counts, PACKETS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_count_shingle_frequencies, PACKETS_SCHEMA)
    )
    postings = stage(
        texts.groupBy("chunk")
        .cogroup(frequencies.groupBy("chunk"))
        .applyInArrow(build_chunk_postings, POSTINGS_SCHEMA)
    )
    posting_counts = postings.groupBy("shingle").agg(
        count("*").alias("n_holders"), count("*").alias(GROUP_COUNT_COL)
    )
    return join_lookup(
        postings,
        posting_counts.where("n_holders > 1"),
        ["shingle"],
        "inner",
        null_matters=False,
    )
