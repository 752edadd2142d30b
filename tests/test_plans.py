"""Test that physical plans avoid unnecessary scans and shuffles."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from tablewright.operators.discretize.labels import label_intervals
from tablewright.operators.ranking import with_rank
from tablewright.plans import (
    air,
    brokers,
    colleges,
    deliveries,
    enrolment,
    firm_exchange,
    firms,
    flowers,
    springs,
    universities,
    untyped,
)
from tablewright.plans.footfall import association, cleaning, outliers, reduction
from tests.support import assert_scalable_plan, get_physical_plan


def count_shuffles(df):
    return len(re.findall(r"\bExchange ", get_physical_plan(df)))


@pytest.fixture
def evaluated(spark, monkeypatch):
    """Capture the physical plan of every DataFrame collected, counted, checkpointed or written during the test."""
    plans = []

    def spy_on_action(cls, name, get_df):
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            plans.append(get_physical_plan(get_df(self).select("*")))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    for name in ("collect", "count", "checkpoint", "toArrow"):
        spy_on_action(type(spark.range(0)), name, lambda df: df)
    spy_on_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    yield plans
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.parametrize(
    "query",
    [
        cleaning.fill_site_mean,
        cleaning.scale_by_site,
        reduction.train_test_split,
        reduction.kmeans_cluster,
    ],
)
def test_applying_small_aggregates_does_not_shuffle(spark, sample_dir, query):
    assert count_shuffles(query(spark, sample_dir)) == 0


def test_ranking_shuffles_once_and_wavelet_job_twice(spark, sample_dir):
    assert count_shuffles(with_rank(spark.range(5000), ["id"])) == 1
    assert count_shuffles(air.air_wavelet_job(spark, sample_dir)) == 2


@pytest.mark.parametrize(
    ("query", "table", "most"),
    [
        (springs.spring_missing_values_job, "spring_tests", 2),
        (flowers.flower_tree_job, "flowers", 4),
    ],
)
def test_job_has_expected_source_scan_count(
    spark, sample_dir, evaluated, query, table, most
):
    query(spark, sample_dir).collect()
    assert sum(plan.count(f"{table}.parquet") for plan in evaluated) == most


@pytest.mark.parametrize(
    "query",
    [
        air.air_wavelet_reduction_job,
        brokers.broker_pca_job,
        brokers.discretize_345_by_year,
        brokers.kmeans_on_components,
        brokers.pca_loadings,
        brokers.pca_scatter_density,
        brokers.pca_scores,
        cleaning.approx_median_smoothing,
        colleges.college_employment_model_job,
        deliveries.csv_bad_lines,
        deliveries.csv_schema_inference,
        deliveries.csv_typed_scan,
        deliveries.port_csv_reload,
        enrolment.discretize_345,
        enrolment.discretize_chimerge,
        enrolment.discretize_entropy,
        enrolment.enrolment_discretization_job,
        enrolment.entropy_interval_labels,
        firm_exchange.firm_csv_exchange_job,
        firms.approx_distinct_counts,
        flowers.flower_depth_selection_job,
        flowers.flower_tree_job,
        flowers.tree_attribute_selection,
        flowers.tree_node_profile,
        flowers.tree_score_unlabelled,
        outliers.footfall_outlier_cleaning_job,
        reduction.footfall_sampling_job,
        reduction.kmeans_centres,
        reduction.kmeans_cluster,
        reduction.pca_variance,
        reduction.sample_by_cluster,
        reduction.sample_by_histogram,
        reduction.sample_by_site,
        reduction.sample_mean_estimates,
        reduction.sample_random,
        reduction.train_test_split,
        untyped.csv_mean_fill_job,
    ],
)
def test_query_without_reference_sql_executes_only_scalable_plans(
    spark, sample_dir, evaluated, query
):
    query(spark, sample_dir).collect()
    for plan in evaluated:
        assert_scalable_plan(plan)


def test_wavelets_trees_and_kmeans_run_in_jvm(spark, sample_dir, evaluated):
    for query in (
        air.air_wavelet_job,
        flowers.tree_node_profile,
        reduction.kmeans_cluster,
    ):
        query(spark, sample_dir).collect()
    assert not re.search("Python|Arrow|Pandas", "".join(evaluated))


def test_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(association.site_regressions(spark, sample_dir))
    assert "ReadSchema: struct<site_id:bigint,male_20:bigint,female_20:bigint>" in plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (springs.spring_serial_lookup, "In(serial_no"),
        (universities.cuboid_slice, "EqualTo(cuboid,2)"),
        (deliveries.csv_bad_lines, "EqualTo(dataset,ports)"),
    ],
)
def test_filters_are_pushed_down_to_scan(spark, sample_dir, query, pushed):
    assert pushed in get_physical_plan(query(spark, sample_dir))


def test_filter_on_interval_label_does_not_inline_search_expression(spark):
    labelled_df = label_intervals(
        spark.range(9000), "id", spark.range(0, 9000, 3).toDF("cut_value")
    )
    assert (
        get_physical_plan(labelled_df.where(col("interval_no") == 7)).count("CASE WHEN")
        < 20
    )


def test_plan_check_rejects_unpartitioned_window(spark):
    with pytest.raises(AssertionError):
        assert_scalable_plan(
            spark.range(9).selectExpr("row_number() OVER (ORDER BY -id)")
        )
