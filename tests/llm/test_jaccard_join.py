"""Tests that Jaccard join components match a brute-force all-pairs comparison, regardless of index sharding."""

from __future__ import annotations

import random
from fractions import Fraction
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import divide_skip, jaccard_join, text_shards
from tablewright.llm.batches import lengths_to_offsets
from tablewright.llm.jaccard_join import jaccard_components
from tablewright.llm.set_parts import sketch_sets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_corpus_df,
    make_near_duplicate,
    random_text,
)
from tests.support import rows_of

SETS = st.sets(st.integers(0, 11), min_size=1)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(SETS, st.integers(1, 8), st.booleans()), min_size=1),
    SETS,
    st.sampled_from([0, 0.3, 99]),
)
def test_index_search_finds_texts_meeting_min_overlap_for_any_probe_cost(
    entries, query, probe_cost
):
    shingle_sets, min_overlaps, is_candidate = zip(*entries)
    index = divide_skip.InvertedIndex(
        np.array([x for shingles in shingle_sets for x in shingles]),
        lengths_to_offsets(list(map(len, shingle_sets))),
        12,
    )
    with patch.object(divide_skip, "PROBE_COST", probe_cost):
        actual = list(
            index.search(
                np.array(sorted(query)), np.array(min_overlaps), np.array(is_candidate)
            )
        )
    assert actual == [
        i
        for i, shingles in enumerate(shingle_sets)
        if is_candidate[i] and len(shingles & query) >= min_overlaps[i]
    ]


@pytest.mark.parametrize("threshold", ["0.3", "0.8", "0.9", "1"])
def test_prefilter_keeps_all_pairs_at_threshold(threshold):
    threshold, rng, texts = Fraction(threshold), random.Random(0), []
    for n_common in range(1, 400):
        words = [f"{n_common}w{i}" for i in range(int(n_common / threshold))]
        start = rng.choice([0, rng.randint(0, len(words) - n_common)])
        texts += [" ".join(words[: start + n_common]), " ".join(words[start:])]
    *_, parts, min_shared_parts = sketch_sets(threshold, 1, pa.array(texts))
    parts = parts.to_pylist()
    for pair_start in range(0, len(texts), 2):
        assert (
            len({*parts[pair_start]} & {*parts[pair_start + 1]})
            >= max(min_shared_parts[pair_start : pair_start + 2])
            > 0
        )


def make_similarity_rows():
    """Build near-duplicate clusters above and around the threshold, a transitive chain, pairs at and just below 0.9, and edge cases."""
    chain_words = random_text(2, 400).split()
    at_threshold = random_text(3, 22)
    below_threshold = random_text(4, 21)
    texts = [
        *(
            make_near_duplicate(random_text(1, 120), seed, 1 + seed % 3)
            for seed in range(150)
        ),
        *(make_near_duplicate(random_text(7, 200), seed, 1) for seed in range(60)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 150, 5)),
        *(
            f"{random_text(8, 100)} {random_text(100 + seed, seed % 9)}"
            for seed in range(40)
        ),
        *[
            at_threshold,
            at_threshold.rsplit(" ", 2)[0],
            below_threshold,
            below_threshold.rsplit(" ", 2)[0],
        ],
        *[random_text(5, 40)] * 30,
        *[
            "a b",
            "A\tB\n",
            "b a",
            "É",
            "é",
            "x x x",
            "x x x x x x x",
            f"{EDGE_CASE_TEXTS[-1]} and more",
        ],
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, -20),
        *[(2**62, random_text(6, 30))] * 2,
        (None, random_text(5, 40)),
    ]


def test_components_match_brute_force(spark, either_join, monkeypatch):
    monkeypatch.setattr(text_shards, "SCOUTING_STRAYS", 4)
    monkeypatch.setattr(text_shards, "STRAYS_PER_SALT", 10)
    rows = make_similarity_rows()
    shard_shingles = {"broadcast": 200_000, "shuffle": 1500}[either_join]
    components_df = jaccard_components(
        make_corpus_df(spark, rows), shard_shingles=shard_shingles
    )
    assert_same_rows(
        rows_of(components_df),
        [row[:3] for row in brute_force.find_near_duplicates(rows, "0.9", 3)],
    )


def test_small_vocabulary_at_low_threshold_matches_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcdef", k=rng.randint(1, 14))))
        for doc_id in range(400)
    ]
    components_df = jaccard_components(
        make_corpus_df(spark, rows), threshold=0.6, shingle_words=2, shard_shingles=100
    )
    assert_same_rows(
        rows_of(components_df),
        [row[:3] for row in brute_force.find_near_duplicates(rows, "0.6", 2)],
    )


def test_search_count_is_bounded_with_boilerplate_and_large_clusters(
    spark, monkeypatch
):
    n_texts_searched = spark.sparkContext.accumulator(0)
    original_search = jaccard_join.search_shard

    def count_and_search(*args):
        n_texts_searched.add(len(args[-1]))
        return original_search(*args)

    monkeypatch.setattr(jaccard_join, "search_shard", count_and_search)
    boilerplate = random_text(-1, 160)
    base_text = random_text(-2, 200)
    rows = [
        (doc_id, f"{boilerplate} {random_text(doc_id + 9, 40)}")
        for doc_id in range(3000)
    ]
    rows += [(doc_id, f"{base_text} copy{doc_id}") for doc_id in range(3000, 6000)]
    components_df = jaccard_components(
        make_corpus_df(spark, rows), shard_shingles=20_000
    ).drop("n_shingles")
    assert_same_rows(
        rows_of(components_df), [(doc_id, min(doc_id, 3000)) for doc_id in range(6000)]
    )
    assert 3000 <= n_texts_searched.value < 4000


def test_empty_table_has_no_components(spark):
    assert rows_of(jaccard_components(make_corpus_df(spark, []))) == []
