"""Find connected components within each group under a pairwise predicate, without materializing all pairs.

Each task links the members of one chunk and returns a spanning forest: at most one link per member.
Members that are already connected are never compared, so a chunk of near-duplicates takes linear time.

A group too large for one task is split into chunks, and a small sample of pivots is replicated to each.
Members connected to the largest pivot component in their own chunk are thereby connected across all chunks.
Only the remaining, unmatched members (``is_stray``) are then compared with the other chunks. No link is
lost, and the work beyond the first pass is proportional to the number of unmatched members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup
from tablewright.scratch import stage

NUM_PIVOTS = 16
OUTPUT_BATCH_ROWS = 1024

# Takes a member's index and an array of candidate indices, and returns the candidates that match the member.
Test = Callable[[int, np.ndarray], np.ndarray]
# Builds the pairwise test from the members' payload columns.
TestMaker = Callable[..., Test]


def _connect(labels: np.ndarray, test: Test, member: int, start: int, end: int) -> None:
    """Merge, in place, the component labels of ``member`` and its matches in the index range ``[start, end)``."""
    candidates = start + np.flatnonzero(labels[start:end] != labels[member])
    if len(candidates) and len(matches := test(member, candidates)):
        is_merged = np.zeros(len(labels), bool)
        is_merged[labels[matches]] = is_merged[labels[member]] = True
        labels[is_merged[labels]] = is_merged.argmax()


def _min_node_per_component(labels: np.ndarray, nodes: Sequence[int]) -> list[int]:
    min_nodes = np.array(nodes)
    np.minimum.at(min_nodes, labels, nodes)
    return min_nodes[labels].tolist()


def _link_chunk(make_test: TestMaker, key: tuple, rows: list[tuple]) -> Iterator[tuple]:
    """Link one chunk, sorted with pivots first. Members of a split group keep their payload for the second pass."""
    (group, chunk), (is_non_pivot, nodes, home_chunks, n_chunks, *payload) = key, zip(
        *rows
    )
    test = make_test(*payload)
    labels = np.arange(len(rows))
    n_pivots = is_non_pivot.count(False)
    for member in range(n_pivots - 1):
        _connect(labels, test, member, member + 1, n_pivots)
    main_pivot = np.bincount(labels[:n_pivots]).argmax() if n_pivots else None
    for member in range(len(rows) - 1):
        _connect(labels, test, member, max(member + 1, n_pivots), len(rows))
    for node, root, label, home_chunk, *values in zip(
        nodes, _min_node_per_component(labels, nodes), labels, home_chunks, *payload
    ):
        if n_chunks[0] > 1 and home_chunk == chunk:
            yield node, root, group, chunk, n_chunks[0], bool(
                main_pivot is None or label != labels[main_pivot]
            ), *values
        elif node != root:
            yield node, root, *[None] * (4 + len(values))


def link_visitors(make_test: TestMaker, _: tuple, rows: list[tuple]) -> Iterator[tuple]:
    """Link rows from other chunks (visitors) to local rows, which come first. With no visitors, link the local rows."""
    is_visitor, roots, *payload = zip(*rows)
    n_local = is_visitor.count(False)
    _, first_indices, inverse_indices = np.unique(
        roots, return_index=True, return_inverse=True
    )
    test = make_test(*payload)
    labels = first_indices[inverse_indices]
    for member in range(n_local, len(rows)) or range(n_local):
        _connect(labels, test, member, member + 1 if member < n_local else 0, n_local)
    yield from {
        (root, min_root)
        for root, min_root in zip(roots, _min_node_per_component(labels, roots))
        if root != min_root
    }


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )


def map_groups(
    df: DataFrame, n_keys: int, func: Callable[..., Iterator[tuple]], schema: StructType
) -> DataFrame:
    """Group by the first ``n_keys`` columns and apply ``func`` to each group's rows, sorted by the next two columns.

    Most groups have only two or three rows, so many groups share one Arrow batch.
    """
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        groups = groupby(_iter_rows(batches), lambda row: row[:n_keys])
        results = (
            result
            for key, members in groups
            for result in func(key, [row[n_keys:] for row in members])
        )
        while batch_rows := list(islice(results, OUTPUT_BATCH_ROWS)):
            yield pa.record_batch(list(zip(*batch_rows)), schema=arrow_schema)

    return (
        df.repartition(*df.columns[:n_keys])
        .sortWithinPartitions(df.columns[: n_keys + 2])
        .mapInArrow(process_partition, schema)
    )


def _seeded_random_int(seed: str, bound_col: str) -> Column:
    """Return a deterministic pseudorandom integer in ``[0, bound_col)`` for each member."""
    return pmod(xxhash64(lit(seed), "group", "node"), col(bound_col))


def _index_sequence(bound_col: str) -> Column:
    return sequence(lit(0).cast("long"), col(bound_col) - 1)


def _link_unmatched_members(
    members: DataFrame, payload_cols: Sequence[str], make_test: TestMaker
) -> DataFrame:
    """Compare unmatched members, in roughly chunk-sized buckets (``party``), with the other chunks of their group."""
    n_buckets = ceil(count_if("is_stray") / count("*") * F.max("n_chunks")).alias(
        "n_parties"
    )
    groups = members.groupBy("group").agg(n_buckets, count("*").alias(GROUP_COUNT_COL))
    members = join_lookup(
        members, groups, ["group"], "inner", null_matters=False
    ).where("n_parties > 0")
    local_members = members.withColumns(
        {"party": explode(_index_sequence("n_parties")), "is_visitor": lit(False)}
    )
    unmatched_members = (
        members.where("is_stray")
        .withColumns(
            {
                "home": col("chunk"),
                "party": _seeded_random_int("party", "n_parties"),
                "is_visitor": lit(True),
            }
        )
        .withColumn(
            "chunk", explode(array_remove(_index_sequence("n_chunks"), col("home")))
        )
    )
    columns = ["group", "chunk", "party", "is_visitor", "root", *payload_cols]
    combined = local_members.select(columns).union(unmatched_members.select(columns))
    return map_groups(
        combined,
        3,
        partial(link_visitors, make_test),
        StructType.fromDDL("node long, root long"),
    )


def find_spanning_links(
    members: DataFrame, payload_cols: Sequence[str], make_test: TestMaker
) -> DataFrame:
    """Return ``(node, root)`` links with the same connected components as an all-pairs comparison within each group.

    ``members`` has the long columns ``group``, ``node``, ``group_size`` and ``n_chunks`` (the number of
    tasks its group needs), plus the ``payload_cols``, from which ``make_test`` builds a symmetric test.
    """
    is_pivot = (col("n_chunks") > 1) & (
        _seeded_random_int("panel", "group_size") < NUM_PIVOTS
    )
    home_chunk = _seeded_random_int("chunk", "n_chunks")
    chunks = explode(
        when(is_pivot, _index_sequence("n_chunks")).otherwise(array(home_chunk))
    ).alias("chunk")
    is_non_pivot = (~is_pivot).alias("off_panel")
    chunked = members.select(
        "group",
        chunks,
        is_non_pivot,
        "node",
        home_chunk.alias("home"),
        "n_chunks",
        *payload_cols,
    )
    schema = StructType.fromDDL(
        "node long, root long, group long, chunk long, n_chunks long, is_stray boolean"
    )
    for name in payload_cols:
        schema.add(name, members.schema[name].dataType)
    linked = stage(map_groups(chunked, 2, partial(_link_chunk, make_test), schema))
    links = linked.select("node", "root").where("node <> root")
    if linked.where("is_stray").isEmpty():
        return links
    return links.union(
        stage(
            _link_unmatched_members(
                linked.where("n_chunks > 1"), payload_cols, make_test
            )
        )
    )
