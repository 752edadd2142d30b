"""Tests that near-duplicate components match a brute-force all-pairs comparison, regardless of how groups are chunked."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.frames import create_small_df
from tablewright.llm import near_dedup
from tablewright.llm.components import connected_components
from tablewright.llm.minhash import ShingleSimilarity
from tablewright.llm.near_dedup import drop_near_duplicates, near_duplicate_components
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_corpus_df,
    make_near_duplicate,
    random_text,
    check_and_collect,
)
from tests.support import rows_of


def make_similarity_rows():
    """Build a near-duplicate cluster around the threshold, a transitive chain, pairs at and just below 0.85, and edge cases."""
    chain_words = random_text(2, 400).split()
    at_threshold = random_text(3, 24)
    below_threshold = random_text(4, 23)
    texts = [
        *(
            make_near_duplicate(random_text(1, 90), seed, 1 + seed % 3)
            for seed in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 120, 6)),
        *[
            at_threshold,
            at_threshold.rsplit(" ", 3)[0],
            below_threshold,
            below_threshold.rsplit(" ", 3)[0],
        ],
        *[random_text(5, 40)] * 30,
        *["a b", "A\tB\n", "b a", "É", "é", "x x x x x", "x x x x x x x"],
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, -20),
        *[(2**62, random_text(6, 30))] * 2,
        (None, random_text(5, 40)),
    ]


def test_components_match_brute_force(spark, either_join):
    rows = make_similarity_rows()
    chunk_size = {"broadcast": 1000, "shuffle": 12}[either_join]
    components_df = near_duplicate_components(
        make_corpus_df(spark, rows), threshold=0.85, chunk_size=chunk_size
    )
    assert_same_rows(
        rows_of(components_df), brute_force.find_near_duplicates(rows, "0.85")
    )


def test_finds_near_duplicates_with_shared_boilerplate_without_comparing_all_pairs(
    spark, monkeypatch
):
    n_comparisons = spark.sparkContext.accumulator(0)

    class CountingSimilarity(ShingleSimilarity):
        def posterior_test(self, signatures):
            original_test = super().posterior_test(signatures)
            return lambda member, candidates: n_comparisons.add(
                len(candidates)
            ) or original_test(member, candidates)

    monkeypatch.setattr(near_dedup, "ShingleSimilarity", CountingSimilarity)
    rows = [
        (doc_id, f"{random_text(-1, 160)} {random_text(doc_id + 9, 40)}")
        for doc_id in range(4000)
    ]
    near_duplicates = [
        (5000 + i, make_near_duplicate(rows[i % 10][1], i, 1 + i % 5))
        for i in range(50)
    ]
    components_df = near_duplicate_components(
        make_corpus_df(spark, rows + near_duplicates), threshold=0.85
    )
    expected = brute_force.find_near_duplicates(rows[:10] + near_duplicates, "0.85")
    assert_same_rows(
        rows_of(components_df),
        expected + [(doc_id, 196, doc_id, True) for doc_id in range(10, 4000)],
    )
    assert 0 < n_comparisons.value < 20 * len(rows)


def test_keeps_one_row_per_component(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "CROWDED_BUCKET", 60)
    rows = make_similarity_rows()
    expected = {
        row
        for row, reference_row in zip(
            rows, brute_force.find_near_duplicates(rows, "0.8")
        )
        if reference_row[-1]
    }
    assert_same_rows(
        check_and_collect(
            drop_near_duplicates(make_corpus_df(spark, rows), chunk_size=40),
            "doc_id",
            "text",
        ),
        expected,
    )


def test_empty_table_has_no_components(spark):
    assert rows_of(near_duplicate_components(make_corpus_df(spark, []))) == []


@pytest.mark.parametrize(("n_shared", "least", "most"), [(80, 0.99, 1), (50, 0, 0.01)])
def test_signatures_keep_pairs_at_threshold_and_prune_dissimilar_pairs(
    n_shared, least, most
):
    similarity = ShingleSimilarity(0.8, 5, miss_probability=0.01)
    n_pairs = 500
    texts = [
        random_text(seed, length + 4)
        for seed in range(n_pairs)
        for length in (100, n_shared)
    ]
    posterior_test = similarity.posterior_test(similarity.sketch(pa.array(texts))[2])
    assert (
        least
        <= np.mean(
            [
                len(posterior_test(2 * pair, np.array([2 * pair + 1])))
                for pair in range(n_pairs)
            ]
        )
        <= most
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.85, 1.0])
def test_lsh_bands_satisfy_miss_probability(threshold):
    similarity = ShingleSimilarity(threshold, 5, miss_probability=1e-5)
    assert similarity.n_bands * similarity.band_width <= 256
    assert (1 - threshold**similarity.band_width) ** similarity.n_bands <= 0.5e-5


def test_connected_components_of_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 199))]
    edges += [tuple(rng.sample(range(200, 400), 2)) for _ in range(110)]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert (
        dict(
            rows_of(
                connected_components(
                    create_small_df(spark, edges * 2, "a long, b long")
                )
            )
        )
        == expected
    )
