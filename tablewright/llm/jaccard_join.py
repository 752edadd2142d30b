"""Exact similarity self-join of documents on the Jaccard similarity of their word shingles.

Matches are found by a T-occurrence search (``divide_skip``) over an inverted index of full shingle sets.
Texts that cannot match any other are filtered out before the shuffle (``set_parts``), and identical sets
are deduplicated. The index of the remaining texts is sharded, and each text probes only the few shards
that can contain a match (``text_shards``). A search skips texts already in the query's component, so a
large cluster of near-duplicates takes linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, size, struct

from tablewright.llm.batches import with_arrow_columns
from tablewright.llm.bloom import DuplicateBloomFilter
from tablewright.llm.divide_skip import InvertedIndex
from tablewright.llm.documents import DOC_KEY, pack_rows, text_or_empty
from tablewright.llm.set_parts import SKETCH_SCHEMA, sketch_sets
from tablewright.llm.shingles import factorize_shingles
from tablewright.llm.text_shards import SHINGLES_PER_SHARD, TextShards
from tablewright.operators.joins import GROUP_COUNT_COL, GroupLookup
from tablewright.scratch import materialize, persist_with_metrics, stage

FILTER_BITS_PER_PART = 16
LINKABLE_CONDITION = "n_shingles > 0 AND doc_id IS NOT NULL"


def search_shard(
    threshold: Fraction, shingle_words: int, _: tuple, rows: list[tuple]
) -> Iterator[tuple]:
    """Index a shard's build-side texts and query the index with each probe text.

    Build-side rows must come first. If there are no probe rows, the build side is joined with itself.
    Yields edges between the component roots of the texts that the searches connect.
    """
    is_probe, roots, texts = zip(*rows)
    n_indexed, (numerator, denominator) = (
        is_probe.count(False),
        threshold.as_integer_ratio(),
    )
    shingles, offsets = factorize_shingles(
        pa.array(texts, pa.binary()).view(pa.string()), shingle_words
    )
    doc_freqs = np.bincount(shingles)
    sizes = np.diff(offsets)
    max_overlap = np.add.reduceat(doc_freqs[shingles] > 1, offsets[:-1], dtype=np.int64)
    index = InvertedIndex(
        shingles[: offsets[n_indexed]], offsets[: n_indexed + 1], len(doc_freqs)
    )
    labels = np.array(roots)
    for query in range(n_indexed, len(rows)) or range(n_indexed):
        min_overlap = -(
            -numerator * (sizes[:n_indexed] + sizes[query]) // (numerator + denominator)
        )
        is_candidate = (labels[:n_indexed] != labels[query]) & (
            np.minimum(max_overlap[:n_indexed], max_overlap[query]) >= min_overlap
        )
        is_candidate[query:] = False
        for match in index.search(
            shingles[offsets[query] : offsets[query + 1]], min_overlap, is_candidate
        ):
            low, high = sorted((labels[query], labels[match]))
            labels[labels == high] = low
            is_candidate &= labels[:n_indexed] != low
    yield from {
        (root, label) for root, label in zip(roots, labels.tolist()) if root != label
    }


def jaccard_components(
    docs: DataFrame,
    *,
    threshold: float = 0.9,
    shingle_words: int = 3,
    shard_shingles: int = SHINGLES_PER_SHARD,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the lowest id in the component) for each row.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive words
    is greater than or equal to ``threshold``. Texts are ASCII-lowercased and split on ASCII whitespace,
    and a text with fewer than ``shingle_words`` words forms one shingle. Texts are never truncated.
    ``shard_shingles`` limits the index size per search and does not affect the result.

    Rows with a null or empty text, no words or a null id are never linked. Duplicate rows get the same
    result, and different texts with the same lowest id belong to the same component. Other columns are
    ignored, and empty input returns no rows.
    """
    if not 0 < threshold <= 1 or min(shingle_words, shard_shingles) < 1:
        raise ValueError(
            "the threshold must lie between 0 and 1, and shingles and shards must not be empty"
        )
    exact_threshold = Fraction(str(threshold))
    rows = pack_rows(docs.select("doc_id", "text")).drop("row")
    sketched = with_arrow_columns(
        rows,
        partial(sketch_sets, exact_threshold, shingle_words),
        [text_or_empty()],
        SKETCH_SCHEMA,
    )
    sketches, n_parts = persist_with_metrics(
        stage, sketched.drop("text"), F.sum(size("parts"))
    )

    linkable = sketches.where(LINKABLE_CONDITION)
    parts = linkable.select(
        *DOC_KEY, "digest", "n_shingles", "least_shared", explode("parts").alias("part")
    )
    candidates = materialize(
        DuplicateBloomFilter(
            linkable, col("parts"), FILTER_BITS_PER_PART * (n_parts or 0)
        )
        .suspects(parts, "part")
        .groupBy(*DOC_KEY, "digest", "n_shingles", "least_shared")
        .count()
        .where("count >= least_shared")
        .groupBy("digest", "n_shingles")
        .agg(F.min(struct(*DOC_KEY)).alias("first"), count("*").alias(GROUP_COUNT_COL))
        .selectExpr(
            "digest",
            "n_shingles",
            GROUP_COUNT_COL,
            "first.*",
            "bigint(first.doc_id) AS node",
        )
    )
    candidate_texts = GroupLookup(
        candidates.drop("digest", GROUP_COUNT_COL), DOC_KEY
    ).join_sparse(rows, "inner", null_matters=False)
    search = partial(search_shard, exact_threshold, shingle_words)
    index = TextShards(
        candidate_texts,
        ["text"],
        search,
        exact_threshold,
        shingle_words,
        shard_shingles,
    )
    components = candidates.join(index.components(), "node", "left")
    components = components.select(
        "digest", GROUP_COUNT_COL, coalesce("component", "node").alias("component")
    )
    linked = GroupLookup(components, ["digest"]).join_sparse(
        linkable.drop("parts"), null_matters=False
    )
    all_docs = linked.unionByName(
        sketches.where(f"NOT ({LINKABLE_CONDITION})"), allowMissingColumns=True
    )
    return all_docs.select(
        "doc_id", "n_shingles", coalesce("component", "doc_id").alias("component_id")
    )
