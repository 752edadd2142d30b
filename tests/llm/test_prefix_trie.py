"""Tests that the trie matches brute-force prefix enumeration, regardless of shard boundaries. All chat turns are synthetic."""

from __future__ import annotations

import random

import pytest

from tablewright.llm.prefix_trie import NODE_COLUMNS, PrefixTrie
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, assert_same_rows, make_corpus_df
from tests.support import assert_scalable_plan, rows_of

DDL = "conv_id long, turn long, role string, text string"
TURNS = [
    ("user", "hello there"),
    ("assistant", "hello there"),
    ("user", "a b\tc"),
    ("", ""),
]


def make_conversations_df(spark, conversations):
    rows = [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    return make_corpus_df(spark, random.Random(0).sample(rows, len(rows)), DDL)


def make_branching_conversations():
    """Build branching conversations, some empty. About a third are duplicates of one conversation that is a prefix of others."""
    rng = random.Random(1)
    conversations = {
        7 * i - 300: rng.choices(TURNS, k=rng.randrange(6)) for i in range(400)
    }
    conversations |= {2**40 + i: TURNS[:2] for i in range(200)}
    return conversations | {
        1_000_000 + i: TURNS * 9 + rng.choices(TURNS, k=i) for i in range(8)
    }


@pytest.mark.parametrize("shard_turns", [100_000, 60])
def test_nodes_match_brute_force(spark, either_join, shard_turns):
    conversations = make_branching_conversations()
    conv_ids_df = make_corpus_df(spark, zip(conversations), "conv_id long")
    trie = PrefixTrie.build(
        make_conversations_df(spark, conversations),
        conv_ids_df,
        shard_turns=shard_turns,
    )
    nodes_df = trie.nodes(with_digests=True)
    assert_scalable_plan(nodes_df)
    assert_same_rows(rows_of(nodes_df), brute_force.build_prefix_trie(conversations))

    def find_min_conv_id(prefix):
        return min(
            conv_id
            for conv_id, turns in conversations.items()
            if turns[: len(prefix)] == prefix
        )

    expected = [
        (conv_id, find_min_conv_id(turns), len(turns))
        for conv_id, turns in conversations.items()
    ]
    assert_same_rows(rows_of(trie.endings()), expected)


def test_heavily_duplicated_conversation_is_distributed_across_shards(spark):
    trie = PrefixTrie.build(
        make_conversations_df(spark, dict.fromkeys(range(2000), TURNS[:2]))
    )
    assert max(n_convs for n_convs, in rows_of(trie.fragments.select("n_convs"))) < 500
    expected = [
        (0, 0, None, 2000, 1, 1, 7996),
        (0, 1, 0, 2000, 1, 1, 7996),
        (0, 2, 0, 2000, 0, 1, 3998),
    ]
    assert_same_rows(rows_of(trie.nodes()), expected)


def test_handles_nulls_ties_duplicates_and_edge_case_texts(spark):
    rows = [
        (1, None, None, "first"),
        (1, -5, "user", None),
        (2, 0, "", "first"),
        (2, 1, "user", ""),
        (None, 0, "", ""),
    ]
    rows += [(3, 0, "user", "again")] * 2 + [(4, 0, "a:", "b"), (5, 0, "a", ":b")]
    rows += [
        (conv_id, turn, "user", text)
        for conv_id in (6, 7)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    conversations = dict.fromkeys((1, 2), [("", "first"), ("user", "")]) | {
        3: [("user", "again")] * 2
    }
    conversations |= {4: [("a:", "b")], 5: [("a", ":b")]}
    conversations |= dict.fromkeys(
        (6, 7), [("user", text or "") for text in EDGE_CASE_TEXTS]
    )
    nodes_df = PrefixTrie.build(make_corpus_df(spark, rows, DDL)).nodes(
        with_digests=True
    )
    assert_same_rows(rows_of(nodes_df), brute_force.build_prefix_trie(conversations))

    tied_rows = [
        (1, 0, "user", "one"),
        (1, 0, "user", "other"),
        (2, 0, "user", "other"),
        (2, 0, "user", "one"),
    ]
    assert_same_rows(
        rows_of(PrefixTrie.build(make_corpus_df(spark, tied_rows, DDL)).endings()),
        [(1, 1, 2), (2, 1, 2)],
    )


def test_handles_conversations_longer_than_matrix_width(spark):
    long_conversation = [("user", f"turn {i}") for i in range(5000)]
    conversations = {
        1: long_conversation,
        2: long_conversation[:3000] + TURNS[:1],
        **{conv_id: TURNS[2:] for conv_id in range(10, 500)},
    }
    nodes = rows_of(
        PrefixTrie.build(make_conversations_df(spark, conversations))
        .nodes()
        .where("conv_id < 10 AND depth > 0")
    )
    expected = [
        (1, depth, 1, 2, 1 + (depth == 3000), 2, 2 * (3001 - depth))
        for depth in range(1, 3001)
    ]
    expected += [
        (1, depth, 1, 1, int(depth < 5000), 1, 0) for depth in range(3001, 5001)
    ] + [(2, 3001, 1, 1, 0, 1, 0)]
    assert_same_rows(nodes, expected)


def test_empty_table_has_no_nodes(spark):
    nodes_df = PrefixTrie.build(make_corpus_df(spark, [], DDL)).nodes(with_digests=True)
    assert (nodes_df.columns, rows_of(nodes_df)) == ([*NODE_COLUMNS, "ends_sha256"], [])
