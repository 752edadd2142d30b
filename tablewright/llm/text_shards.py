"""Co-locate similar texts in bounded-size shards, shuffling each text only to shards with candidate matches.

1. Each text is assigned to one home shard, with texts that share a rare shingle, and is matched within it.
2. A rare shingle is unresolved if its texts still span several components. Texts outside its largest
   component (the leader) probe every other shard containing that shingle. If two similar texts are in
   different components, one is always such a non-leader text (see ``rare_shingles``), so no edge is missed.

Searches return spanning edges, so a large cluster of near duplicates is never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright.llm.components import connected_components
from tablewright.llm.group_links import map_groups
from tablewright.llm.rare_shingles import (
    find_shared_rare_shingles,
    with_member_and_chunk_ids,
)
from tablewright.operators.joins import (
    GROUP_COUNT_COL,
    GroupLookup,
    join_lookup,
    with_group_stats,
)
from tablewright.scratch import materialize, persist_with_metrics, stage

SHINGLES_PER_SHARD = 200_000
# Even the shortest text counts as this fraction of a shard, which bounds the number of texts per shard.
MIN_SHARD_FRACTION = 1 / 1000
# Groups of at least this many connected non-leader texts first probe with one representative; a match covers them all.
SCOUTING_STRAYS = 32
STRAYS_PER_SALT = 1024
PROBE_GROUP_COLUMNS = ("shard", "party", "is_visitor", "root")

# Takes a shard key and rows of (``is_visitor``, root, payload as bytes), local texts first. Matches each probe
# against the local texts, or self-joins the local texts if there are no probes, and returns edges between roots.
SearchFunction = Callable[[tuple, list[tuple]], Iterator[tuple]]


class TextShards:
    """Sharded similarity search over rows with ``node``, ``n_shingles`` > 0 and a ``payload`` including ``text``."""

    def __init__(
        self,
        texts: DataFrame,
        payload: Sequence[str],
        search: SearchFunction,
        threshold: Fraction,
        shingle_words: int,
        shard_shingles: int = SHINGLES_PER_SHARD,
    ) -> None:
        self._payload, self._search = payload, search
        load = greatest(
            col("n_shingles") / shard_shingles, lit(MIN_SHARD_FRACTION)
        ).alias("load")
        members = with_member_and_chunk_ids(
            texts.select("node", "n_shingles", load, *payload)
        )
        self._sets, n_shingles = persist_with_metrics(
            stage, members, F.sum("n_shingles")
        )
        self._postings = stage(
            find_shared_rare_shingles(
                self._sets, threshold, shingle_words, n_shingles or 0
            )
        )
        keyed = self._postings.groupBy("member").agg(
            F.max(struct("n_holders", "shingle"))["shingle"].alias("home")
        )
        keyed = materialize(
            keyed.join(self._sets.select("member", "node", "load"), "member")
        )
        shard = xxhash64("home", pmod(xxhash64("member"), col("n_shards"))).alias(
            "shard"
        )
        with_shard_counts = with_group_stats(
            keyed, {"n_shards": ceil(F.sum("load"))}, ["home"]
        )
        self._members = with_shard_counts.select("member", "node", "load", shard)

    def components(self) -> DataFrame:
        """Return the ``node`` and ``component`` of every text that is connected to another."""
        local_groups = self._members.selectExpr(
            "shard", "0L AS party", "false AS is_visitor", "node AS root", "member"
        )
        components = connected_components(self._links(local_groups))
        members, unresolved = self._contested(components)
        samples, n_samples = persist_with_metrics(
            materialize, _select_representative_probes(unresolved), count("*")
        )
        if n_samples:
            components = connected_components(
                components.union(self._links(_build_probe_groups(members, samples)))
            )
            members, unresolved = self._contested(components)
        probes, n_probes = persist_with_metrics(
            materialize, _find_cross_shard_probes(unresolved), count("*")
        )
        if n_probes:
            components = connected_components(
                components.union(self._links(_build_probe_groups(members, probes)))
            )
        return components

    def _links(self, assignments: DataFrame) -> DataFrame:
        """Search each group for edges. Assignments are joined as a lookup, so unassigned texts are never shuffled."""
        texts = self._sets.select(
            "member", *(col(name).cast("binary") for name in self._payload)
        )
        lookup = GroupLookup(
            assignments.select(*PROBE_GROUP_COLUMNS, "member"), ["member"]
        )
        assigned = lookup.join_sparse(texts, "inner", null_matters=False).select(
            *PROBE_GROUP_COLUMNS, *self._payload
        )
        return materialize(
            map_groups(
                assigned, 2, self._search, StructType.fromDDL("node long, root long")
            )
        )

    def _contested(self, components: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return members with their current ``root``, and postings of unresolved shingles with their ``leader``."""
        joined = self._members.join(components, "node", "left")
        members = materialize(
            joined.select(
                "member", "load", "shard", coalesce("component", "node").alias("root")
            )
        )
        postings = self._postings.join(members.drop("load"), "member")
        leaders = (
            postings.groupBy("shingle", "root")
            .agg(count("*").alias("n_members"), F.min("shard").alias("shard"))
            .groupBy("shingle")
            .agg(
                F.max(struct("n_members", "root", "shard")).alias("leader"),
                F.sum("n_members").alias(GROUP_COUNT_COL),
            )
            .where(col("leader.n_members") < col(GROUP_COUNT_COL))
        )
        return members, stage(
            join_lookup(postings, leaders, ["shingle"], "inner", null_matters=False)
        )


def _select_representative_probes(unresolved: DataFrame) -> DataFrame:
    """For each large non-leader component, select the ``member`` most likely to match and a leader ``shard``."""
    return (
        unresolved.where("root <> leader.root")
        .groupBy("shingle", "root", col("leader.shard").alias("shard"))
        .agg(
            max_by("member", col("reach") / col("size")).alias("member"),
            count("*").alias("n_strays"),
        )
        .where(col("n_strays") >= SCOUTING_STRAYS)
        .select("member", "shard")
        .distinct()
    )


def _find_cross_shard_probes(unresolved: DataFrame) -> DataFrame:
    """Pair each non-leader ``member`` with every other ``shard`` with a size-compatible text in another component."""
    salted = unresolved.withColumn(
        "n_salts", ceil((col("n_holders") - col("leader.n_members")) / STRAYS_PER_SALT)
    )
    shard_index = (
        salted.groupBy("shingle", "shard", "n_salts")
        .agg(
            F.min("size").alias("least_size"),
            F.max("reach").alias("most_reach"),
            expr("bool_or(root = leader.root) AS has_leader"),
            expr("IF(min(root) = max(root), min(root), NULL) AS only_root"),
        )
        .withColumn("salt", expr("explode(sequence(0L, n_salts - 1))"))
    )
    non_leaders = salted.where("root <> leader.root").withColumn(
        "salt", pmod(xxhash64("member"), col("n_salts"))
    )
    return (
        non_leaders.withColumnRenamed("shard", "home")
        .join(shard_index, ["shingle", "salt"])
        .where("size <= most_reach AND least_size <= reach AND NOT root <=> only_root")
        # A pair of non-leader texts only needs to be probed in one direction.
        .where("shard < home OR (shard > home AND has_leader)")
        .select("member", "shard")
        .distinct()
    )


def _build_probe_groups(members: DataFrame, probes: DataFrame) -> DataFrame:
    """Split each shard's probes into roughly shard-sized groups and replicate its local texts to every group."""
    queries = probes.join(members.drop("shard"), "member")
    sizes = queries.groupBy("shard").agg(
        ceil(F.sum("load")).alias("n_parties"), count("*").alias(GROUP_COUNT_COL)
    )
    rows = members.withColumn("is_visitor", lit(False)).unionByName(
        queries.withColumn("is_visitor", lit(True))
    )
    groups = "IF(is_visitor, array(pmod(xxhash64(shard, member), n_parties)), sequence(0L, n_parties - 1))"
    return join_lookup(rows, sizes, ["shard"], "inner", null_matters=False).withColumn(
        "party", explode(expr(groups))
    )
