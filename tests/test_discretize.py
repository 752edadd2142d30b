"""Tests that discretization cut points match the reference implementations regardless of partitioning."""

from __future__ import annotations

import bisect
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.frames import create_small_df
from tablewright.functions.numbers import leading_character_count
from tablewright.operators.discretize import chimerge, entropy, entropy_search
from tablewright.operators.discretize.chimerge import chimerge_cuts, rank_labelled_rows
from tablewright.operators.discretize.entropy import entropy_cuts
from tablewright.operators.discretize.equal_depth import build_equal_depth_intervals
from tablewright.operators.discretize.interval_blocks import (
    IntervalBlock,
    AdjacentIntervalTest,
    SweepContext,
)
from tablewright.operators.discretize.labels import label_intervals
from tablewright.operators.discretize.natural import compute_natural_edges
from tablewright.plans import brokers, enrolment
from tablewright.scratch import materialize
from tablewright.sources.datasets import RATIO_COLUMNS
from tests import brute_force
from tests.conftest import get_sample_dir
from tests.support import assert_rows, get_physical_plan, records


def schools_with_valid_enrollment(data_dir):
    schools = records(data_dir, "universities")
    return [
        school
        for school in schools
        if school["enrolled"] is not None and school["enrolled"] >= 0
    ]


def labels(value, cuts):
    if value is None or not math.isfinite(value):
        return None, None, None
    index = bisect.bisect_left(cuts, value)
    return (
        index,
        cuts[index - 1] if index else None,
        cuts[index] if index < len(cuts) else None,
    )


def make_ranked_df(spark, rows):
    return materialize(
        rank_labelled_rows(
            create_small_df(spark, rows, "`값` long, key long, `도` string"),
            "값",
            "도",
            key="key",
        )
    )


def test_enrolment_cuts_and_labels(spark, data_dir):
    schools = schools_with_valid_enrollment(data_dir)
    values = [school["enrolled"] for school in schools]
    labelled_rows = [
        (s["enrolled"], s["row_id"], s["province"])
        for s in schools
        if s["province"] is not None
    ]
    expected_entropy = brute_force.entropy_cuts(values, 5.2)
    expected_chimerge = brute_force.chimerge(labelled_rows, 30, 0.35)
    assert_rows(enrolment.discretize_entropy(spark, data_dir), expected_entropy)
    assert_rows(enrolment.discretize_chimerge(spark, data_dir), expected_chimerge)

    edges = [edge for _, edge in enrolment.discretize_345(spark, data_dir).collect()]
    all_cuts = [("entropy", *cut) for cut in expected_entropy] + [
        ("chimerge", *cut) for cut in expected_chimerge
    ]
    all_cuts += [("rule_345", None, edge) for edge in edges]
    assert_rows(enrolment.enrolment_discretization_job(spark, data_dir), all_cuts)

    cuts = sorted({value for _, value in expected_entropy})
    enrolled_by_id = {school["row_id"]: school["enrolled"] for school in schools}
    expected = [
        (
            school["row_id"],
            school["enrolled"],
            *labels(enrolled_by_id.get(school["row_id"]), cuts),
        )
        for school in records(data_dir, "universities")
    ]
    assert_rows(enrolment.entropy_interval_labels(spark, data_dir), expected)


def test_default_settings_split_column_across_groups(spark, monkeypatch):
    segment_sizes = []
    block_fractions = []
    data_dir = str(get_sample_dir("sf0.1"))
    original_remaining_cuts = entropy._remaining_cuts
    original_orders = chimerge._orders

    def spy_remaining_cuts(runs, segments, *settings):
        segment_sizes.extend(
            segment.high - segment.low + 1 for segment in segments.collect()
        )
        return original_remaining_cuts(runs, segments, *settings)

    def spy_orders(blocks, merge_test):
        sizes = [block.outline.n_intervals for block in blocks.values()]
        block_fractions.append(max(sizes) / sum(sizes))
        return original_orders(blocks, merge_test)

    monkeypatch.setattr(entropy, "_remaining_cuts", spy_remaining_cuts)
    monkeypatch.setattr(chimerge, "_orders", spy_orders)
    schools = schools_with_valid_enrollment(data_dir)
    values = np.sort([school["enrolled"] for school in schools])
    labelled_rows = [
        (s["enrolled"], s["row_id"], s["province"])
        for s in schools
        if s["province"] is not None
    ]
    in_memory_ranks = entropy_search.find_cuts_in_memory(values, 5.2, math.inf)
    assert_rows(
        enrolment.discretize_entropy(spark, data_dir),
        zip(in_memory_ranks, values[in_memory_ranks].tolist()),
    )
    assert_rows(
        enrolment.discretize_chimerge(spark, data_dir),
        brute_force.chimerge(labelled_rows, 30, 0.35),
    )
    assert max(segment_sizes) < len(values) / 2 and max(block_fractions) < 0.1


def test_natural_edges_of_enrolment(spark, sample_dir):
    values = [
        school["enrolled"] for school in schools_with_valid_enrollment(sample_dir)
    ]
    expected = enumerate(brute_force.natural_partition_edges(min(values), max(values)))
    assert_rows(enrolment.discretize_345(spark, sample_dir), expected)


def test_natural_edges_per_year_and_ratio(spark, data_dir):
    values_by_group = defaultdict(list)
    for row in records(data_dir, "broker_ratios"):
        for ratio in RATIO_COLUMNS:
            if (
                row["fiscal_year"] is not None
                and row[ratio] is not None
                and abs(row[ratio]) < 1e15
            ):
                values_by_group[row["fiscal_year"], ratio].append(row[ratio])
    expected = [
        (*group, *edge)
        for group, values in values_by_group.items()
        for edge in enumerate(
            brute_force.natural_partition_edges(
                math.floor(min(values)), math.ceil(max(values))
            )
        )
    ]
    assert_rows(brokers.discretize_345_by_year(spark, data_dir), expected)


@pytest.mark.parametrize(
    "edges",
    [
        [100, 167, 234, 300, 375, 450, 525, 600, 650, 700, 750, 799],
        [
            0,
            40,
            80,
            120,
            160,
            200,
            267,
            334,
            400,
            467,
            534,
            600,
            667,
            734,
            800,
            867,
            934,
            1000,
        ],
        [100, 101, 102, 103],
        [7],
        [],
    ],
)
def test_natural_edges_match_hand_computed_values(spark, edges):
    endpoints_df = create_small_df(spark, zip(edges[:1] + edges[-1:]), "x long")
    assert_rows(
        compute_natural_edges(endpoints_df, ["x"]).drop("column_name"), enumerate(edges)
    )


def test_natural_edges_handle_very_large_values(spark):
    edges_df = compute_natural_edges(
        create_small_df(spark, [(0.5,), (4e16,)], "x double"), ["x"], depth=1
    )
    assert_rows(edges_df.select("edge"), [(step * 8 * 10**15,) for step in range(6)])


def test_natural_edges_match_reference_for_random_ranges(spark):
    rng = random.Random(3)
    ranges = [
        sorted(rng.randint(-limit // 4, limit) for _ in "lh")
        for limit in (12, 130, 2500)
        for _ in range(100)
    ]
    endpoints_df = create_small_df(
        spark,
        [
            (range_id, bound)
            for range_id, bounds in enumerate(ranges)
            for bound in bounds
        ],
        "id long, x long",
    )
    expected = [
        (range_id, "x", *edge)
        for range_id, bounds in enumerate(ranges)
        for edge in enumerate(brute_force.natural_partition_edges(*bounds))
    ]
    assert_rows(compute_natural_edges(endpoints_df, ["x"], by=["id"]), expected)


def test_leading_character_count_handles_ranges_too_large_to_enumerate(spark):
    cases = [
        (-(2**63), 2**63 - 1, 11),
        (10**17, 2 * 10**17 - 1, 1),
        (8 * 10**17, 2 * 10**18, 4),
        (-(10**12), -1, 1),
    ]
    ranges_df = create_small_df(
        spark, [case[:2] for case in cases], "low long, high long"
    )
    assert_rows(
        ranges_df.withColumn("n", leading_character_count(col("low"), col("high"))),
        cases,
    )


@pytest.mark.parametrize(("threshold", "ranks"), [(5.2, [1]), (0.8, [1, 2, 3, 4, 5])])
def test_entropy_cuts_match_hand_computed_values(spark, threshold, ranks):
    values = [1, 2, 3, 4, 10, 20, 30, 100]
    cuts_df = entropy_cuts(
        create_small_df(spark, zip(values), "x long"), "x", threshold=threshold
    )
    assert_rows(cuts_df, [(rank, values[rank]) for rank in ranks])


@pytest.mark.parametrize("max_depth", [None, 2])
def test_distributed_entropy_cuts_match_reference(
    spark, either_join, max_depth, monkeypatch
):
    monkeypatch.setattr("tablewright.operators.discretize.entropy.MAX_UNIONED_STEPS", 2)
    rng = random.Random(5)
    values = (
        [0.0] * 15
        + [40.0] * 250
        + [round(rng.lognormvariate(4, 0.7), 1) for _ in range(450)]
    )
    df = create_small_df(spark, zip([*values, None, math.nan]), "`값` double")
    cuts_df = entropy_cuts(df, "값", threshold=2.5, max_depth=max_depth, task_ranks=128)
    assert_rows(cuts_df, brute_force.entropy_cuts(values, 2.5, max_depth or math.inf))


def test_entropy_block_bounds_are_robust_to_outliers(spark):
    rng = random.Random(6)
    values = [rng.randrange(1000) + 10**8 * (i < 3) for i in range(400)]
    cuts_df = entropy_cuts(
        create_small_df(spark, zip(values), "x long"),
        "x",
        threshold=1.0,
        max_depth=6,
        task_ranks=16,
    )
    assert_rows(cuts_df, brute_force.entropy_cuts(values, 1.0, 6))


def test_deep_unbalanced_splits_take_few_distributed_steps(spark, monkeypatch):
    step_calls = []
    original_step = entropy._step
    n_rows = 2**20 + 100_000
    depth = 60
    monkeypatch.setattr(
        entropy, "_step", lambda *args: step_calls.append(1) or original_step(*args)
    )
    df = spark.range(n_rows).selectExpr(
        "id * id % 100003 + IF(id % 500 = 0, 1000000000, 0) AS x"
    )
    cuts = entropy_cuts(df, "x", max_depth=depth).collect()
    values = np.sort(df.toArrow()["x"])
    monkeypatch.setattr(entropy_search, "DIRECT_RANKS", math.inf)
    exhaustive_ranks = entropy_search.find_cuts_in_memory(values, 5.2, depth)
    assert sorted(map(tuple, cuts)) == sorted(
        zip(exhaustive_ranks, values[exhaustive_ranks].tolist())
    )
    assert np.diff([0, *sorted(exhaustive_ranks), n_rows]).max() > 2**20 and 10 * len(
        step_calls
    ) <= depth <= len(cuts)


@pytest.mark.parametrize("seed", range(6))
def test_pruned_search_matches_exhaustive_search(monkeypatch, seed):
    rng = np.random.default_rng(seed)
    base_values = np.floor(rng.lognormal(seed, 0.5 + seed / 2, 5000))
    values = np.sort(base_values + 1e7 * (rng.random(5000) < seed % 2 / 200))
    exhaustive_ranks = entropy_search.find_cuts_in_memory(values, 3, math.inf)
    monkeypatch.setattr(entropy_search, "DIRECT_RANKS", 0)
    assert entropy_search.find_cuts_in_memory(values, 3, math.inf) == exhaustive_ranks


def test_entropy_rejects_negative_values_and_returns_no_cuts_for_two_rows(spark):
    assert entropy_cuts(spark.range(2), "id").isEmpty()
    with pytest.raises(ValueError, match="negative"):
        entropy_cuts(spark.range(-1, 5), "id")


def test_chimerge_matches_hand_computed_values(spark):
    ranked_df = make_ranked_df(
        spark,
        [(value, value, label) for value, label in enumerate("ABABCDCDA", start=1)],
    )
    assert_rows(chimerge_cuts(ranked_df, "값", "도", size=2), [(3, 4), (7, 8)])


@pytest.mark.parametrize(
    ("n_blocks", "max_sweeps"),
    [(1, None), (2, None), (99, None), (1, 2), (99, 2), (1, 0)],
)
def test_chimerge_is_independent_of_block_count(
    spark, monkeypatch, n_blocks, max_sweeps
):
    monkeypatch.setattr(chimerge, "BLOCKS_PER_PARTITION", n_blocks)
    rng = random.Random(11)
    values = [rng.choice([50, rng.randrange(200)]) for _ in range(803)]
    classes = [
        "가" if value < 20 else rng.choice("가나다라" + "마" * (value // 60))
        for value in values
    ]
    rows = list(zip(values, range(len(values)), classes))
    cuts_df = chimerge_cuts(
        make_ranked_df(spark, rows), "값", "도", size=8, max_sweeps=max_sweeps
    )
    assert_rows(
        cuts_df,
        brute_force.chimerge(
            rows, 8, 0.35, math.inf if max_sweeps is None else max_sweeps
        ),
    )


@pytest.mark.parametrize(("max_ranks", "most_intervals"), [(16, 4), (1, 1)])
def test_block_size_is_capped_for_large_inputs(
    spark, monkeypatch, max_ranks, most_intervals
):
    block_sizes = []
    original_orders = chimerge._orders

    def spy_orders(blocks, merge_test):
        block_sizes.extend(block.outline.n_intervals for block in blocks.values())
        return original_orders(blocks, merge_test)

    monkeypatch.setattr(chimerge, "MAX_BLOCK_RANKS", max_ranks)
    monkeypatch.setattr(chimerge, "_orders", spy_orders)
    rng = random.Random(5)
    rows = [(rank, rank, rng.choice("가나다")) for rank in range(1_200)]
    cuts_df = chimerge_cuts(
        make_ranked_df(spark, rows), "값", "도", size=4, max_sweeps=3
    )
    assert_rows(cuts_df, brute_force.chimerge(rows, 4, 0.35, 3))
    assert max(block_sizes) == most_intervals


def test_sweep_retests_only_boundaries_adjacent_to_a_merge(monkeypatch):
    classes = np.array([*np.repeat(range(10), 2), 98, 99, 98, 99, 0, 0])
    ranks = np.arange(26)
    merge_test = AdjacentIntervalTest(0.35)
    tested_intervals = []
    block = IntervalBlock.of_rows(ranks, ranks, classes, 2, merge_test)
    original_passes = merge_test.passes
    monkeypatch.setattr(
        merge_test,
        "passes",
        lambda lower, *args: tested_intervals.extend(lower.owners)
        or original_passes(lower, *args),
    )
    assert block.swept(SweepContext(0, None, False), merge_test).cut_ranks.tolist() == [
        *range(1, 20, 2),
        23,
        25,
    ]
    assert set(tested_intervals) == {9, 10}


def test_later_sweeps_rewrite_only_changed_blocks_without_shuffle(spark, monkeypatch):
    write_counts = []
    plans = []
    original_store = chimerge._store

    def spy_store(blocks_df):
        plans.append(get_physical_plan(blocks_df))
        write_counts.append(blocks_df.count())
        return original_store(blocks_df)

    monkeypatch.setattr(chimerge, "_store", spy_store)
    rows = [
        (rank, rank, str(rank % 2 if rank < 16 else rank // 2)) for rank in range(640)
    ]
    assert_rows(
        chimerge_cuts(make_ranked_df(spark, rows), "값", "도", size=2),
        brute_force.chimerge(rows, 2, 0.35),
    )
    assert write_counts == [32, 1, 1, 1] and not any(
        "Exchange" in plan for plan in plans[1:]
    )


def test_equal_depth_splits_a_value_that_spans_several_blocks(spark):
    df = spark.range(100_001).selectExpr("IF(id < 3, id, IF(id < 100000, 9, 10)) AS x")
    edges = {0: (0, 1), 1: (2, 9), 50_000: (10, 10)}
    expected = [
        (i, 2 * i, 2 - i // 50_000, *edges.get(i, (9, 9))) for i in range(50_001)
    ]
    assert_rows(build_equal_depth_intervals(df, "x", 2), expected)


@pytest.mark.parametrize("max_searched", [1000, 0])
@pytest.mark.parametrize(
    "cuts", [[], [3.0], [-2.5, 0.0, 3.0, 3.0, 7.25, 50.0, 60.0, None]]
)
def test_interval_labels_match_reference_for_search_and_merge_strategies(
    spark, either_join, cuts, max_searched
):
    values = [None, None, *range(-5, 12), *[3] * 50, 55, 99]
    df = create_small_df(spark, zip(values), "`값` long")
    cuts_df = create_small_df(spark, zip(cuts), "cut_value double")
    labelled_df = label_intervals(df, "값", cuts_df, max_searched=max_searched)
    assert_rows(
        labelled_df,
        [(value, *labels(value, sorted(set(cuts) - {None}))) for value in values],
    )
