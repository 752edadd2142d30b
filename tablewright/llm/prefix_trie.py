"""Build a prefix trie of conversations to find shared prefixes and measure the savings from caching them.

Each turn is reduced to an id and a word count on the map side, so no text is shuffled. Conversations
are range-partitioned by their turn ids and then by conversation id, which spreads even a heavily
duplicated one over many shards. Each task computes its shard's trie from matrices. The few nodes on
shard boundaries are emitted as fragments, at most two per shard and depth, and merged in Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    desc,
    explode,
    lit,
    octet_length,
    regexp_count,
    row_number,
    sha2,
    size,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    unhex,
    when,
)

from tablewright.llm.documents import text_or_empty
from tablewright.llm.turn_matrix import SHARD_NODES_SCHEMA, TURN_ID_BYTES, shard_nodes
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup
from tablewright.scratch import materialize, persist_with_metrics, stage
from tablewright.session import get_shuffle_partitions

TURNS_PER_SHARD = 500_000
WORD = r"[^\x20\x09-\x0D]+"
NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)
DIGEST_BATCH_ROWS = 1024


def _build_conversation_paths(
    turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return one row per ``conv_id`` with its concatenated turn ids (``path``) and per-turn word counts (``words``)."""
    role = text_or_empty("role")
    text = text_or_empty()
    digest = unhex(sha2(concat_ws(":", octet_length(role), role, text), 256))
    turn_id = substring(digest, 1, TURN_ID_BYTES).alias("id")
    n_words = regexp_count(text, lit(WORD))
    steps = turns.select(
        "conv_id", struct("turn", turn_id, n_words.alias("n_words")).alias("step")
    )
    if conversations is not None:
        steps = steps.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    return (
        steps.where("conv_id IS NOT NULL")
        .groupBy(col("conv_id").cast("long").alias("conv_id"))
        .agg(sort_array(collect_list("step")).alias("steps"))
        .selectExpr(
            "conv_id",
            "unhex(array_join(transform(steps.id, id -> hex(id)), '')) AS path",
            "steps.n_words AS words",
        )
    )


def _merge_boundary_fragments(fragments: DataFrame) -> DataFrame:
    """Return one row per boundary node with its ``node_key``, ``parent_key`` and metrics across all shards.

    A fragment that continues a node from an earlier shard was computed as if the node were new. It omits
    one member's saved tokens and double-counts the node as a child of its parent. If the node had no
    children in earlier shards, the leaf count is also one too high. These fragments lie on their shard's
    first path, so the corrections for a subtree are a bottom-up running total along that path.
    """
    node_window = Window.partitionBy("node_key")
    is_continuation = col("shard") > F.min("shard").over(node_window)
    first_shard_with_children = F.min(when(col("n_children") > 0, col("shard"))).over(
        node_window
    )
    was_leaf = coalesce(col("shard") <= first_shard_with_children, lit(True))
    bottom_up_window = Window.partitionBy("shard", "continues").orderBy(desc("depth"))

    def get_correction(amount: Column) -> Column:
        return when(col("continues"), amount).otherwise(0)

    corrected_metrics = {
        "n_children": col("n_children")
        - get_correction((row_number().over(bottom_up_window) > 1).cast("int")),
        "n_leaves": col("n_leaves")
        - get_correction(count_if("was_leaf").over(bottom_up_window)),
        "saved_tokens": col("saved_tokens")
        + get_correction(F.sum("n_words").over(bottom_up_window)),
    }
    return (
        fragments.withColumns({"continues": is_continuation, "was_leaf": was_leaf})
        .withColumns(corrected_metrics)
        .groupBy("node_key", "parent_key", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in ("n_convs", *corrected_metrics)),
        )
    )


def _hash_sorted_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute the SHA-256 of each key's sorted, comma-joined pieces, streaming one piece at a time."""

    def iter_digests() -> Iterator[dict]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["node_key"].to_pylist(), batch["piece"])
        )
        for key, pieces in groupby(rows, lambda row: row[0]):
            digest = sha256()
            for index, (_, piece) in enumerate(pieces):
                digest.update(b"," if index else b"")
                digest.update(piece.as_buffer())
            yield {"node_key": key, "ends_sha256": digest.hexdigest()}

    digests = iter_digests()
    while batch_rows := list(islice(digests, DIGEST_BATCH_ROWS)):
        yield pa.RecordBatch.from_pylist(batch_rows)


@dataclass(frozen=True, eq=False)
class PrefixTrie:
    """A trie with one node per distinct prefix of turns. A node's members are the conversations with that prefix.

    A node is identified by its smallest member id, ``conv_id``, and its ``depth``. The root has depth 0.
    """

    inner: DataFrame
    fragments: DataFrame
    boundary: DataFrame

    @classmethod
    def build(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        *,
        shard_turns: int = TURNS_PER_SHARD,
    ) -> PrefixTrie:
        """Build the trie from ``turns``, with columns ``conv_id`` (integer), ``turn`` (sort key), ``role`` and ``text``.

        Two turns are equal if their roles and full texts match, with null treated as empty. A null
        ``turn`` sorts first, ties are broken deterministically by content, and a duplicate row counts as
        another turn. Rows with a null ``conv_id`` and all other columns are ignored. Ids that appear only
        in ``conversations`` have no turns and end at the root. Empty input produces no nodes.

        ``shard_turns`` is the approximate maximum number of turns per task and does not affect the
        result. Each conversation is one matrix row, using 20 bytes per turn.
        """
        paths, n_cells = persist_with_metrics(
            stage,
            _build_conversation_paths(turns, conversations),
            F.sum(size("words") + 1),
        )
        n_shards = max(
            get_shuffle_partitions(turns.sparkSession),
            (n_cells or 0) // shard_turns + 1,
        )
        shards = paths.repartitionByRange(n_shards, "path", "conv_id").mapInArrow(
            shard_nodes, SHARD_NODES_SCHEMA
        )
        nodes = stage(shards.withColumn("shard", spark_partition_id()))
        fragments = nodes.where("node_key IS NOT NULL")
        return cls(
            nodes.where("node_key IS NULL"),
            fragments,
            materialize(_merge_boundary_fragments(fragments)),
        )

    def nodes(self, *, with_digests: bool = False) -> DataFrame:
        """Return one row per node, with the columns in ``NODE_COLUMNS``.

        ``parent_conv_id`` identifies the parent, ``n_convs`` counts the members and ``n_leaves`` counts the
        leaves of the subtree. ``saved_tokens`` is the number of words saved by processing each node of
        the subtree only once. ``with_digests`` adds ``ends_sha256``, a fingerprint of the node's
        ``endings``: the SHA-256 of their ids, sorted ascending and joined by commas.
        """
        inner = self.inner
        boundary = self.boundary
        end_ids_csv = array_join(col("ends").cast("array<string>"), ",")
        if with_digests:
            pieces = self.fragments.where(size("ends") > 0).select(
                "node_key", "shard", end_ids_csv.alias("piece")
            )
            sorted_pieces = pieces.repartition("node_key").sortWithinPartitions(
                "node_key", "shard"
            )
            digests = sorted_pieces.mapInArrow(
                _hash_sorted_pieces, "node_key binary, ends_sha256 string"
            )
            boundary = boundary.join(digests, "node_key", "left").fillna(
                {"ends_sha256": sha256().hexdigest()}
            )
            inner = inner.withColumn("ends_sha256", sha2(end_ids_csv, 256))
        parents = self.boundary.select("node_key", "conv_id", "n_children")
        parents = parents.toDF("parent_key", "parent_conv_id", GROUP_COUNT_COL)
        children = inner.where("parent_key IS NOT NULL").unionByName(
            boundary, allowMissingColumns=True
        )
        columns = [*NODE_COLUMNS, "ends_sha256"] if with_digests else list(NODE_COLUMNS)
        children_with_parents = join_lookup(
            children, parents, ["parent_key"], null_matters=False
        )
        return (
            inner.where("parent_key IS NULL")
            .select(columns)
            .union(children_with_parents.select(columns))
        )

    def endings(self) -> DataFrame:
        """Return each conversation id as ``member_id``, with the ``conv_id`` and ``depth`` of its terminal node.

        Conversations that end at the same node are exact duplicates.
        """
        resolved_fragments = self.fragments.drop("conv_id").join(
            self.boundary.select("node_key", "conv_id"), "node_key"
        )
        return self.inner.unionByName(resolved_fragments).select(
            explode("ends").alias("member_id"), "conv_id", "depth"
        )
