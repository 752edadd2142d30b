"""Test that samples have exact sizes, are unbiased and do not depend on partitioning."""

from __future__ import annotations

import math
from collections import Counter
from functools import partial

import numpy as np
import pytest

from tablewright.operators import sampling
from tablewright.operators.sampling import (
    sample_random,
    sample_stratified,
    split_train_test,
)
from tablewright.plans.footfall import reduction
from tablewright.session import run_concurrently
from tablewright.sources.datasets import FOOTFALL_COUNT_COLUMNS
from tablewright.streaming.footfall import stream_random_sample
from tests.support import read_complete_rows, records, rows_of


def footfall_by_id(data_dir):
    rows = {
        row["row_id"]: row
        for row in sorted(records(data_dir, "footfall"), key=lambda row: row["row_id"])
    }
    for row in rows.values():
        row["counts"] = [row[name] for name in FOOTFALL_COUNT_COLUMNS]
        row["total"] = None if None in row["counts"] else sum(row["counts"])
    return rows


def assert_uniform_sample(sample, population, tolerance):
    for decile in np.array_split(sorted(population), 10):
        assert abs(len(set(decile) & set(sample)) - len(sample) / 10) <= tolerance


def spy_on_large_sample_sort(monkeypatch, sort_fn_name):
    """Force the large-sample code path and record the input row count of each call to the sort function."""
    row_counts = []
    sort_fn = getattr(sampling, sort_fn_name)
    monkeypatch.setattr(sampling, "SMALL_SAMPLE", 0)
    monkeypatch.setattr(
        sampling,
        sort_fn_name,
        lambda df, *args: row_counts.append(df.count()) or sort_fn(df, *args),
    )
    return row_counts


@pytest.fixture(params=["shortlist", "shortlist too short", "cells"])
def either_way(request, monkeypatch):
    """Cover each sampling path: the default candidate set, an undersized one that must expand, and large samples."""
    if request.param == "shortlist too short":
        monkeypatch.setattr(sampling, "SHORTLIST_FACTOR", 0.7)
    if request.param == "cells":
        monkeypatch.setattr(sampling, "SMALL_SAMPLE", 0)


@pytest.mark.parametrize("size", [0, 1, 2, 777, 4999, 5000, 6000])
def test_random_sample_has_exact_size(spark, either_way, size):
    df = spark.range(5000)
    sample = rows_of(sample_random(df, size, key="id"))
    assert len(set(sample)) == len(sample) == min(size, 5000)
    assert set(sample) == set(
        rows_of(df.where(sampling.is_sampled(df, size, key="id")))
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    sample = set(rows_of(sample_random(df, 300, key="id", seed=1)))
    assert sample == set(
        rows_of(sample_random(df.repartition(7), 300, key="id", seed=1))
    )
    assert len(sample & set(rows_of(sample_random(df, 300, key="id", seed=2)))) < 60


def test_sampling_is_independent_of_train_test_split(spark):
    split_df = split_train_test(
        spark.range(30_000).selectExpr("id", "id % 3 AS kind"), key="id"
    )
    for sample_df in (
        sample_random(split_df, 2000, key="id"),
        sample_stratified(split_df, ["kind"], 2000, key="id"),
    ):
        assert sample_df.where("subset = 'test'").count() == pytest.approx(600, abs=90)


def test_resplitting_training_set_sorts_few_rows(spark, monkeypatch):
    sort_sizes = spy_on_large_sample_sort(monkeypatch, "_highest_of_lowest")
    train_df = split_train_test(spark.range(100_000), key="id").where(
        "subset = 'train'"
    )
    assert (
        split_train_test(train_df, key="id").where("subset = 'test'").count() == 21_000
    )
    assert max(sort_sizes) < 200


def test_stratified_resampling_avoids_full_stratum_sort(spark, monkeypatch):
    sort_sizes = spy_on_large_sample_sort(monkeypatch, "_lowest_per_stratum")
    sample_df = split_train_test(
        spark.range(100_000).selectExpr("id", "0 AS kind"), key="id"
    ).where("subset = 'train'")
    for size in (20_000, 5000):
        sample_df = sample_stratified(sample_df, ["kind"], size, key="id").select(
            "id", "kind"
        )
    assert sample_df.count() == 5000 and max(sort_sizes) < 200


def test_random_sample_rejects_string_key(spark):
    with pytest.raises(TypeError):
        sample_random(spark.range(9).selectExpr("string(id) AS id"), 3, key="id")


@pytest.mark.parametrize(("n_rows", "n_test"), [(1, 1), (2, 1), (10, 3), (11, 4)])
def test_split_rounds_up_test_set_size(spark, n_rows, n_test):
    assert (
        split_train_test(spark.range(n_rows), key="id").where("subset = 'test'").count()
        == n_test
    )


def test_stratum_quotas_are_rounded_down(spark):
    df = spark.range(10).selectExpr(
        "id", "CASE WHEN id < 5 THEN 'a' WHEN id < 8 THEN 'b' END AS kind"
    )
    sample = rows_of(sample_stratified(df, ["kind"], 5, key="id").drop("id"))
    assert Counter(sample) == {("a", 5, 2): 2, ("b", 3, 1): 1, (None, 2, 1): 1}


def test_stratified_sample_matches_full_sort(spark, either_join, either_way):
    df = spark.range(60_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, int(sqrt(id))) AS kind"
    )
    ranked_df = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY kind ORDER BY xxhash64('stratified-4-60000', id)) AS place",
        "count(*) OVER (PARTITION BY kind) * 7000 DIV 60000 AS quota",
    )
    sample_df = sample_stratified(df.repartition(3), ["kind"], 7000, key="id", seed=4)
    assert sorted(rows_of(sample_df.select("id"))) == sorted(
        rows_of(ranked_df.where("place <= quota").select("id"))
    )


def test_footfall_train_test_split(spark, data_dir):
    source = footfall_by_id(data_dir)
    split_rows = rows_of(reduction.train_test_split(spark, data_dir))
    assert sorted(row[:2] for row in split_rows) == [
        (row_id, row["site_id"]) for row_id, row in source.items()
    ]
    test_ids = [row_id for row_id, _, subset in split_rows if subset == "test"]
    assert len(test_ids) == -(-3 * len(source) // 10)
    assert_uniform_sample(test_ids, source, 3 * math.sqrt(len(source) / 10) + 1)


def test_sample_by_site_meets_each_quota(spark, data_dir):
    source = footfall_by_id(data_dir)
    sample = rows_of(reduction.sample_by_site(spark, data_dir))
    sizes = Counter(row["site_id"] for row in source.values())
    quotas = {
        site: size * (len(source) // 10) // len(source) for site, size in sizes.items()
    }
    assert Counter(row[1] for row in set(sample)) == +Counter(quotas) and len(
        sample
    ) == sum(quotas.values())
    for row_id, site, *rest in sample:
        assert [site, *rest] == [
            source[row_id]["site_id"],
            sizes[site],
            quotas[site],
            *source[row_id]["counts"],
        ]


def test_sampling_job_returns_random_histogram_and_cluster_samples(spark, data_dir):
    source = footfall_by_id(data_dir)
    job_rows = rows_of(reduction.footfall_sampling_job(spark, data_dir))
    strata = {
        "random": dict.fromkeys(source, 0),
        "histogram": {
            row_id: row["total"] // 100
            for row_id, row in source.items()
            if row["total"] is not None
        },
        "cluster": {
            row_id: cluster
            for row_id, cluster, _ in rows_of(reduction.kmeans_cluster(spark, data_dir))
        },
    }
    for technique, stratum_by_id in strata.items():
        sample = {row[1]: row[2:] for row in job_rows if row[0] == technique}
        sizes = Counter(stratum_by_id.values())
        quotas = Counter(
            {
                stratum: min(size, size * 2000 // len(stratum_by_id))
                for stratum, size in sizes.items()
            }
        )
        assert Counter(stratum_by_id[row_id] for row_id in sample) == +quotas
        for row_id, actual in sample.items():
            row, stratum = source[row_id], stratum_by_id[row_id]
            assert actual == (row["site_id"], row["total"], stratum, sizes[stratum])
        assert_uniform_sample(sample, stratum_by_id, 70)
    assert len({row[:2] for row in job_rows}) == len(job_rows)


def test_standalone_samples_match_job_and_return_full_rows_in_source_order(
    spark, data_dir
):
    source = {
        row["row_id"]: tuple(row.values()) for row in records(data_dir, "footfall")
    }
    queries = [
        reduction.sample_random,
        reduction.sample_by_histogram,
        reduction.sample_by_cluster,
    ]
    steps = [
        partial(query, spark, data_dir)
        for query in (reduction.footfall_sampling_job, *queries)
    ]
    job_rows, *standalone_samples = map(rows_of, run_concurrently(spark, *steps))
    for technique, sample in zip(
        ("random", "histogram", "cluster"), standalone_samples
    ):
        assert sample == [
            source[row_id] for name, row_id, *_ in sorted(job_rows) if name == technique
        ]


def test_sample_means_approximate_population_means(spark, data_dir):
    population = read_complete_rows(data_dir, "footfall", FOOTFALL_COUNT_COLUMNS)
    estimates = rows_of(reduction.sample_mean_estimates(spark, data_dir))
    assert len(estimates) == (10 if len(population) else 0)
    for name, n_sample, population_mean, population_std, sample_mean in estimates:
        assert n_sample == min(len(population), 2000)
        assert (population_mean, population_std) == pytest.approx(
            (population[name].mean(), population[name].std(ddof=0))
        )
        assert abs(sample_mean - population_mean) <= 6 * population_std / math.sqrt(
            n_sample
        )


def test_streaming_sample_preserves_source_values(spark, data_dir):
    source = footfall_by_id(data_dir)
    sample = rows_of(stream_random_sample(spark, data_dir))
    assert len({row[0] for row in sample}) == len(sample) == min(len(source), 2000)
    for row_id, *rest in sample:
        assert rest == [
            source[row_id]["site_id"],
            *source[row_id]["counts"],
            len(source),
        ]
    assert_uniform_sample([row[0] for row in sample], source, 70)
