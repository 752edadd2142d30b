"""Line-level deduplication across documents.

Two Bloom filters, for lines seen once and lines seen twice, eliminate nearly all unique lines map-side.
Only candidate duplicates are shuffled, to compute their exact document frequency and first occurrence.
Lines are shuffled as the SHA-256 digest of their key, so the cost is independent of line length.
"""

from __future__ import annotations

from functools import partial
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    octet_length,
    posexplode,
    replace,
    size,
    struct,
    transform,
    xxhash64,
)

from tablewright.llm.batches import as_bytes, with_arrow_columns
from tablewright.llm.bloom import DuplicateBloomFilter
from tablewright.llm.documents import (
    DOC_KEY,
    pack_rows,
    text_or_empty,
    unpack_rows,
    remove_lines,
)
from tablewright.operators.joins import GROUP_COUNT_COL, GroupLookup, join_lookup
from tablewright.scratch import stage

# Gives a false positive rate of about 1 in 200 unique lines.
FILTER_BITS_PER_LINE = 16
MAX_BYTES_PER_CHARACTER = 4


def _line_digests(min_chars: int, texts: pa.Array) -> list:
    def hash_line(line: bytes) -> bytes | None:
        key = line.strip()
        meets_min_length = (
            len(key) >= MAX_BYTES_PER_CHARACTER * min_chars
            or len(key.decode(errors="replace")) >= min_chars
        )
        return sha256(key).digest() if meets_min_length else None

    return [
        [
            [hash_line(line) for line in text.lower().split(b"\n")]
            for text in as_bytes(texts)
        ]
    ]


def find_candidate_duplicate_lines(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return ``DOC_KEY``, ``line_no`` and ``digest`` for all lines with a duplicate key, plus a few false positives."""
    hash_lines = partial(_line_digests, min_chars)
    hashed_docs = with_arrow_columns(
        pack_rows(docs), hash_lines, [text_or_empty()], "digests array<binary>"
    )
    hashed_docs = stage(
        hashed_docs.select(*DOC_KEY, "digests", size("digests").alias("n_lines"))
    )
    n_lines = hashed_docs.agg(F.sum("n_lines")).first()[0] or 0
    hashes = transform(array_compact("digests"), lambda digest: xxhash64(digest))
    bloom_filter = DuplicateBloomFilter(
        hashed_docs, hashes, FILTER_BITS_PER_LINE * n_lines
    )
    lines = hashed_docs.select(
        *DOC_KEY, posexplode("digests").alias("line_no", "digest")
    ).where("digest IS NOT NULL")
    return bloom_filter.suspects(
        lines.withColumn("hash", xxhash64("digest")), "hash"
    ).drop("hash")


def drop_repeated_lines(
    docs: DataFrame,
    *,
    min_documents: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """Remove from ``text`` every line whose key occurs in at least ``min_documents`` documents.

    Texts are split on line feeds. A line's key is the line trimmed of ASCII whitespace and
    ASCII-lowercased. Lines whose key has fewer than ``min_chars`` code points are always kept. With
    ``keep_first``, each key's first occurrence in the document with the lowest id is also kept.

    Adds ``n_lines``, counted before removal, and ``n_dropped``. A null or empty text counts as one empty
    line and is left unchanged, and a text with all lines removed becomes empty. Duplicate rows count as
    one document, and null ids sort first. Texts are never truncated, other columns are preserved
    regardless of name, and empty input returns no rows.
    """
    if min_documents < 2:
        raise ValueError(f"a repeat needs at least two documents, not {min_documents}")
    candidates = find_candidate_duplicate_lines(docs, min_chars)
    position = struct(*DOC_KEY, "line_no")
    frequent_lines = (
        candidates.groupBy("digest", *DOC_KEY)
        .agg(F.min("line_no").alias("line_no"), count("*").alias("n_lines"))
        .groupBy("digest")
        .agg(
            count("*").alias("n_documents"),
            F.min(position).alias("first_place"),
            F.sum("n_lines").alias(GROUP_COUNT_COL),
        )
        .where(col("n_documents") >= min_documents)
    )
    lines_to_drop = join_lookup(
        candidates,
        frequent_lines.drop("n_documents"),
        ["digest"],
        "inner",
        null_matters=False,
    )
    if keep_first:
        lines_to_drop = lines_to_drop.where(position != col("first_place"))
    drops_by_doc = lines_to_drop.groupBy(*DOC_KEY).agg(
        collect_set("line_no").alias("dropped")
    )
    rows = GroupLookup(drops_by_doc, DOC_KEY).join_sparse(pack_rows(docs))
    n_newlines = octet_length(text_or_empty()) - octet_length(
        replace(text_or_empty(), lit("\n"))
    )
    output_columns = {
        "text": remove_lines(col("text"), col("dropped")),
        "n_lines": n_newlines.cast("long") + 1,
        "n_dropped": coalesce(array_size("dropped"), lit(0)).cast("long"),
    }
    return unpack_rows(rows, output_columns)
