"""Near-duplicate document clustering with MinHash LSH, Bayesian pruning and exact verification.

1. Exact duplicates are reduced to one representative text.
2. Texts that share an LSH band become candidate pairs, which are pruned by comparing signatures.
3. The remaining pairs connect texts into candidate components. Only these texts are shuffled, once,
   and the pairs within each component are verified on their full shingle sets.
4. The verified edges define the final connected components.

Steps 2 and 3 emit spanning edges rather than all pairs, and split large groups into chunks.

Texts with long shared boilerplate, such as a licence, share bands without being near-duplicates.
Candidates in an oversized bucket are therefore paired only if they also share one of their rarest
shingles, which adds no false negatives. These pairs are then pruned and verified in the same way.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    struct,
)

from tablewright.llm.batches import with_arrow_columns
from tablewright.llm.components import connected_components
from tablewright.llm.documents import DOC_KEY, pack_rows, text_or_empty, unpack_rows
from tablewright.llm.group_links import link_visitors, find_spanning_links
from tablewright.llm.minhash import ShingleSimilarity
from tablewright.llm.text_shards import TextShards
from tablewright.operators.joins import GROUP_COUNT_COL, GroupLookup, join_lookup
from tablewright.scratch import persist_with_metrics, stage

# During verification, a text counts once towards the chunk size per this many shingles.
SHINGLES_PER_PLACE = 250
CROWDED_BUCKET = 200
CAN_LINK = "n_shingles > 0 AND doc_id IS NOT NULL"
TEXT_KEY = ("node", "text_hash")


def _build_lsh_buckets(texts: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return the members of each LSH bucket, a ``group`` of texts that share a band."""
    n_bands = similarity.n_bands
    width = similarity.band_width
    band_keys = (
        f"xxhash64({band}, substring(signature, {band * width + 1}, {width}))"
        for band in range(n_bands)
    )
    bands = texts.selectExpr(
        "node", "text_hash", f"explode(array({', '.join(band_keys)})) AS group"
    )
    # Near-duplicates collide in many bands, so deduplicate buckets with identical members. Skip buckets with
    # just two versions of one document: their node hashes XOR to zero in the upper 32 bits of `roster`.
    member_hash = expr(
        "shiftleft(xxhash64(node), 32) | shiftrightunsigned(text_hash, 32)"
    )
    buckets = (
        bands.groupBy("group")
        .agg(count("*").alias("group_size"), bit_xor(member_hash).alias("roster"))
        .where("group_size > 2 OR (group_size = 2 AND shiftright(roster, 32) <> 0)")
        .groupBy("roster", "group_size")
        .agg(collect_list("group").alias("groups"))
        .select(
            explode("groups").alias("group"),
            array_min("groups").alias("chosen"),
            "group_size",
        )
        .withColumn(GROUP_COUNT_COL, col("group_size"))
    )
    members = GroupLookup(buckets, ["group"]).join_sparse(
        bands, "inner", null_matters=False
    )
    return members.where("group = chosen").drop("chosen")


def _with_signatures(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``n_shingles`` and ``signature`` onto bucket members without shuffling the other texts' sketches."""
    sketches = texts.select(*TEXT_KEY, "n_shingles", "signature")
    return GroupLookup(members, TEXT_KEY).join_sparse(
        sketches, "inner", null_matters=False
    )


def _link_oversized_buckets(
    rows: DataFrame, members: DataFrame, similarity: ShingleSimilarity, chunk_size: int
) -> DataFrame:
    """Return spanning edges between near-duplicate texts in oversized buckets."""
    lookup = members.selectExpr(
        "node AS doc_id", "text_hash", "node", "n_shingles", "signature"
    )
    texts = GroupLookup(lookup, DOC_KEY).join_sparse(rows, "inner", null_matters=False)
    search = partial(link_visitors, similarity.exact_test)
    shard_shingles = chunk_size * SHINGLES_PER_PLACE
    return TextShards(
        texts,
        ["signature", "text"],
        search,
        similarity.threshold,
        similarity.shingle_words,
        shard_shingles,
    ).components()


def _link_buckets(
    rows: DataFrame,
    texts: DataFrame,
    buckets: DataFrame,
    similarity: ShingleSimilarity,
    chunk_size: int,
) -> DataFrame:
    """Return spanning edges for the pairs in each bucket that pass Bayesian pruning and exact verification."""
    candidates = _with_signatures(buckets, texts).withColumn(
        "n_chunks", ceil(col("group_size") / chunk_size)
    )
    candidate_components = connected_components(
        find_spanning_links(candidates, ["signature"], similarity.posterior_test)
    )
    component_texts = join_lookup(
        texts, candidate_components, ["node"], "inner", null_matters=False
    )
    weighted_size = F.sum(ceil(col("n_shingles") / SHINGLES_PER_PLACE))
    groups = component_texts.groupBy("component").agg(
        count("*").alias("group_size"),
        count("*").alias(GROUP_COUNT_COL),
        ceil(weighted_size / chunk_size).alias("n_chunks"),
    )
    lookup = join_lookup(
        component_texts, groups, ["component"], "inner", null_matters=False
    ).selectExpr(
        "node AS doc_id",
        "text_hash",
        "component AS group",
        "group_size",
        "n_chunks",
        "signature",
    )
    members = (
        GroupLookup(lookup, DOC_KEY)
        .join_sparse(rows, "inner", null_matters=False)
        .withColumns(
            {"node": col("doc_id").cast("long"), "text": col("text").cast("binary")}
        )
    )
    return find_spanning_links(members, ["signature", "text"], similarity.exact_test)


def _find_components(
    rows: DataFrame, texts: DataFrame, similarity: ShingleSimilarity, chunk_size: int
) -> DataFrame:
    is_oversized = col("group_size") > CROWDED_BUCKET
    buckets, has_oversized = persist_with_metrics(
        stage, _build_lsh_buckets(texts, similarity), F.max(is_oversized)
    )
    edges = _link_buckets(
        rows, texts, buckets.where(~is_oversized), similarity, chunk_size
    )
    if has_oversized:
        oversized_members = _with_signatures(
            buckets.where(is_oversized).select(*TEXT_KEY).distinct(), texts
        )
        edges = edges.union(
            _link_oversized_buckets(rows, oversized_members, similarity, chunk_size)
        )
    return connected_components(edges)


def _compute_dedup_decisions(
    rows: DataFrame, similarity: ShingleSimilarity, chunk_size: int
) -> DataFrame:
    schema = "n_shingles long, digest binary, signature binary"
    flagged = rows.select(*DOC_KEY, "text", col("row").isNull().alias("is_earlier"))
    sketches = stage(
        with_arrow_columns(flagged, similarity.sketch, [text_or_empty()], schema).drop(
            "text"
        )
    )
    representative = F.min(
        struct(
            col("doc_id").cast("long").alias("node"),
            "text_hash",
            "n_shingles",
            "signature",
        )
    )
    texts = stage(
        sketches.where(CAN_LINK)
        .groupBy("digest")
        .agg(representative.alias("first"), count("*").alias("n_copies"))
        .select("digest", "n_copies", "first.*")
    )
    components = (
        join_lookup(
            texts,
            _find_components(rows, texts, similarity, chunk_size),
            ["node"],
            null_matters=False,
        )
        .where("n_copies > 1 OR component < node")
        .select(
            "digest",
            coalesce("component", "node").alias("component"),
            col("n_copies").alias(GROUP_COUNT_COL),
        )
    )
    linked = join_lookup(
        sketches.where(CAN_LINK), components, ["digest"], null_matters=False
    )
    component_id = coalesce("component", "doc_id")
    decision_columns = component_id.alias("component_id"), component_id.eqNullSafe(
        col("doc_id")
    ).alias("kept")
    all_docs = linked.unionByName(
        sketches.where(f"NOT ({CAN_LINK})"), allowMissingColumns=True
    )
    return all_docs.select(*DOC_KEY, "is_earlier", "n_shingles", *decision_columns)


def near_duplicate_components(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-5,
    chunk_size: int = 1000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    Documents are linked if the Jaccard similarity of their sets of ``shingle_words`` consecutive words
    is at least ``threshold``. Texts are ASCII-lowercased and split on ASCII whitespace, and a text with
    fewer than ``shingle_words`` words forms one shingle. ``component_id`` is the lowest id in the
    connected component, and that document is marked ``kept``. There are no false positives, and a true
    match is missed with probability at most ``miss_probability``. ``chunk_size`` limits the number of
    texts per task and does not affect the result.

    Rows with no words or a null id are never linked and always kept. Duplicate rows get the same result.
    Different texts with the same lowest id belong to the same component. Texts are never truncated,
    other columns are ignored, and empty input returns no rows.
    """
    similarity = ShingleSimilarity(threshold, shingle_words, miss_probability)
    return _compute_dedup_decisions(pack_rows(docs), similarity, chunk_size).drop(
        "text_hash", "is_earlier"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_probability: float = 1e-5,
    chunk_size: int = 1000,
    earlier_texts: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``near_duplicate_components`` keeps, deduplicating repeated rows that contain words.

    Cleaning can make near-duplicates look dissimilar. ``earlier_texts`` provides the previous ``text``
    of edited documents by ``doc_id``. A document is also dropped if its previous text would be.
    """
    rows = versions = pack_rows(docs)
    if earlier_texts is not None:
        versions = rows.unionByName(
            pack_rows(earlier_texts).drop("row"), allowMissingColumns=True
        )
    decisions = _compute_dedup_decisions(
        versions,
        ShingleSimilarity(threshold, shingle_words, miss_probability),
        chunk_size,
    )
    if earlier_texts is not None:
        earlier_duplicates = (
            decisions.where("is_earlier AND NOT kept")
            .selectExpr("doc_id", "true AS was_copy")
            .distinct()
        )
        decisions = join_lookup(
            decisions.where("NOT is_earlier"),
            earlier_duplicates,
            ["doc_id"],
            null_matters=False,
        )
        decisions = decisions.withColumn("kept", expr("kept AND was_copy IS NULL"))
    duplicate_keys = stage(
        decisions.where(CAN_LINK)
        .groupBy(*DOC_KEY, "kept")
        .count()
        .where("NOT kept OR count > 1")
    )
    duplicate_keys = duplicate_keys.withColumnRenamed("count", GROUP_COUNT_COL)
    unique_rows = (
        GroupLookup(duplicate_keys, DOC_KEY).join_sparse(rows).where("kept IS NULL")
    )
    deduped_rows = (
        GroupLookup(duplicate_keys.where("kept"), DOC_KEY)
        .join_sparse(rows, "inner")
        .dropDuplicates(list(DOC_KEY))
    )
    return unpack_rows(unique_rows.unionByName(deduped_rows), {})
