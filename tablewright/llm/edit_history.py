"""Look up the original text of documents that have had lines removed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    octet_length,
    split,
    substring_index,
    xxhash64,
)

from tablewright.operators.joins import GROUP_COUNT_COL, GroupLookup
from tablewright.scratch import stage


def get_original_texts(
    docs: DataFrame, originals: DataFrame, max_size_ratio: float
) -> DataFrame:
    """Return ``doc_id`` and original ``text`` for documents below ``max_size_ratio`` of their original byte size.

    An original matches if it has the same id and contains the document's current first line.
    Only sizes and hashes are shuffled to find the matches. Null ids and texts never match.
    """

    def with_byte_size(df: DataFrame) -> DataFrame:
        return df.where("doc_id IS NOT NULL").select(
            "doc_id", "text", octet_length("text").alias("n_bytes")
        )

    first_line_hash = xxhash64(substring_index("text", "\n", 1))
    current = (
        with_byte_size(docs)
        .groupBy("doc_id")
        .agg(
            F.max("n_bytes").alias("n_left"), F.max(first_line_hash).alias("first_line")
        )
    )
    previous = (
        with_byte_size(originals)
        .groupBy("doc_id")
        .agg(F.max("n_bytes").alias("n_before"), count("*").alias(GROUP_COUNT_COL))
    )
    is_shortened = col("n_left") < max_size_ratio * col("n_before")
    shortened = GroupLookup(
        current.join(previous, "doc_id").where(is_shortened).drop("n_before"),
        ["doc_id"],
    )
    candidates = shortened.join_sparse(
        with_byte_size(originals), "inner", null_matters=False
    ).where("n_left < n_bytes")
    contains_first_line = exists(
        split("text", "\n"), lambda line: xxhash64(line) == col("first_line")
    )
    return stage(candidates.where(contains_first_line).select("doc_id", "text"))
