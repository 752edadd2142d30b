"""Rule-based quality filtering using text statistics and per-host boilerplate removal.

A line that appears in many documents from the same host is treated as boilerplate. These lines are
removed, and documents with too little remaining content are rejected.
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    col,
    collect_set,
    inline,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tablewright.llm.batches import as_bytes, with_arrow_columns
from tablewright.llm.documents import (
    DOC_KEY,
    pack_rows,
    text_or_empty,
    unpack_rows,
    remove_lines,
)
from tablewright.llm.host_counts import count_documents_by_host_hash
from tablewright.llm.words import Words
from tablewright.operators.joins import GroupLookup, join_lookup
from tablewright.scratch import stage

SYMBOLS = b"#*$%&|<>"
DIGITS = re.compile(rb"[0-9]+")
REPEAT_WINDOW = 3
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def count_duplicate_lines(text: bytes) -> int:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_text_statistics(texts: pa.Array) -> list:
    words = Words.split(texts)
    raw_texts = as_bytes(texts)
    return [
        words.counts,
        words.totals(pc.utf8_length(words.distinct).to_numpy()[words.ids]),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in raw_texts],
        [count_duplicate_lines(text) for text in raw_texts],
        words.totals(words.in_repeated_windows(REPEAT_WINDOW)),
    ]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add five count columns for ``text``, all 0 if it is null. Words are split on ASCII whitespace.

    The columns are ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters
    found in ``SYMBOLS``; ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and
    ``n_repeat_words``, the words in trigrams that occur more than once in the text.
    """
    return with_arrow_columns(
        docs,
        _compute_text_statistics,
        [text_or_empty()],
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def _hash_lines(texts: pa.Array) -> list:
    def build_line_records(text: bytes) -> list[tuple[int, int, int]]:
        lines = enumerate(
            line.split() for line in DIGITS.sub(b"0", text.lower()).split(b"\n")
        )
        return [
            (line_no, len(words), xxh3_64_intdigest(b" ".join(words)) - 2**63)
            for line_no, words in lines
            if words
        ]

    return [[build_line_records(text) for text in as_bytes(texts)]]


def _find_lines_to_remove(docs: DataFrame, max_documents: int) -> DataFrame:
    schema = "lines array<struct<line_no: int, n_words: int, hash: long>>"
    hashed = stage(
        with_arrow_columns(docs, _hash_lines, [text_or_empty()], schema).select(
            "host", *DOC_KEY, "lines"
        )
    )
    lines = hashed.select("host", *DOC_KEY, inline("lines"))
    boilerplate_hashes = count_documents_by_host_hash(
        lines, xxhash64(*DOC_KEY), max_documents + 1
    ).drop("n_documents")
    boilerplate_lines = join_lookup(
        lines, boilerplate_hashes, ["host", "hash"], "inner"
    )
    removed_lines = collect_set(struct("line_no", "n_words")).alias("removed")
    n_words = aggregate(
        "removed.n_words", lit(0).cast("long"), lambda total, n: total + n
    )
    return (
        boilerplate_lines.groupBy("host", *DOC_KEY)
        .agg(removed_lines)
        .select(
            "host",
            *DOC_KEY,
            col("removed.line_no").alias("line_numbers"),
            n_words.alias("n_removed_words"),
        )
    )


def apply_quality_rules(
    docs: DataFrame,
    host: str = "source",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_line_documents: int = 10,
    max_removed_percent: int = 70,
) -> DataFrame:
    """Remove each ``host``'s boilerplate lines from ``text`` and flag low-quality documents.

    Lines are compared after ASCII-lowercasing, replacing every number with 0 and collapsing whitespace.
    A line is removed if it appears in more than ``max_line_documents`` of the host's documents. The
    threshold is an absolute count, so unrelated documents never change a document's flags.

    Adds the counts from ``with_text_statistics`` for the original text, ``n_removed_lines``,
    ``n_removed_words`` and three flags. ``base_failed``: fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated trigrams. ``depleted``: more than ``max_removed_percent``
    of the words were removed. ``kept``: neither flag is set.

    A null or empty text is left unchanged and fails. No lines are removed from documents with a null
    host. Duplicate rows count as one document. Texts are never truncated, other columns are preserved
    regardless of name, and empty input gives empty output.
    """
    packed_docs = pack_rows(docs).withColumn("host", col("row")[host])
    removals = _find_lines_to_remove(
        packed_docs.where("host IS NOT NULL"), max_line_documents
    )
    packed_docs = with_text_statistics(
        GroupLookup(removals, ["host", *DOC_KEY]).join_sparse(packed_docs)
    )
    n_words = col("n_words")
    n_removed = coalesce("n_removed_words", lit(0))
    fails_base_rules = (n_words < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * n_words
    )
    exceeds_removal_limit = 100 * n_removed > max_removed_percent * n_words
    output_columns = {
        "text": remove_lines(col("text"), col("line_numbers")),
        **{name: col(name) for name in STATISTICS},
        "n_removed_lines": coalesce(array_size("line_numbers"), lit(0)).cast("long"),
        "n_removed_words": n_removed,
        "base_failed": fails_base_rules,
        "depleted": exceeds_removal_limit,
        "kept": ~(fails_base_rules | exceeds_removal_limit),
    }
    return unpack_rows(packed_docs, output_columns)
