"""Find document parts, such as lines or element subtrees, that repeat across documents from the same host."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_distinct

from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup


def count_documents_by_host_hash(
    parts: DataFrame, doc_key: Column, min_documents: int
) -> DataFrame:
    """Build a lookup table of ``n_documents`` per ``host`` and ``hash``, keeping counts of at least ``min_documents``.

    ``doc_key`` identifies a document. Rows are aggregated per document first, so a heavily skewed
    host or part is still distributed across all tasks.
    """
    return (
        parts.groupBy("host", "hash")
        .agg(
            count_distinct(doc_key).alias("n_documents"),
            count("*").alias(GROUP_COUNT_COL),
        )
        .where(col("n_documents") >= min_documents)
    )


def filter_frequent_by_host(
    documents: DataFrame,
    parts: DataFrame,
    doc_key: Column,
    min_documents: int,
    is_frequent: Column,
) -> DataFrame:
    """Keep ``parts`` whose ``hash`` occurs in at least ``min_documents`` on their ``host`` and meets ``is_frequent``.

    ``doc_key`` identifies a document in both tables. The document count is added as ``n_documents`` and its
    fraction of the host's documents as ``host_share``; ``is_frequent`` is a predicate on these two columns.
    """
    n_documents = count_distinct(doc_key)
    host_totals = documents.groupBy("host").agg(
        n_documents.alias("host_documents"), count("*").alias(GROUP_COUNT_COL)
    )
    counts = count_documents_by_host_hash(
        parts, doc_key, min_documents
    ).withColumnRenamed(GROUP_COUNT_COL, "n_parts")
    host_share = (col("n_documents") / col("host_documents")).alias("host_share")
    frequent_hashes = (
        join_lookup(counts, host_totals, ["host"], "inner")
        .select(
            "host",
            "hash",
            "n_documents",
            host_share,
            col("n_parts").alias(GROUP_COUNT_COL),
        )
        .where(is_frequent)
    )
    return join_lookup(parts, frequent_hashes, ["host", "hash"], "inner")
