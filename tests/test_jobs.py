"""End-to-end job tests covering CP949 CSV and Parquet parity, side outputs, reports and reruns."""

from __future__ import annotations

import csv
import re

import pytest
from pyspark.sql.functions import expr

from tablewright import cli
from tablewright.plans import (
    air,
    brokers,
    colleges,
    firms,
    flowers,
    springs,
    universities,
)
from tablewright.plans.footfall import inspection, reduction
from tablewright.sources import datasets
from tablewright.sources.readers import read_table, table_path
from tablewright.streaming.universities import stream_cube_refresh
from tests.support import assert_rows, records, rows_of

INPUTS = {
    "spring_missing_values": datasets.SPRING_TESTS,
    "port_reload": datasets.PORT_TRAFFIC,
    "port_smoothing": datasets.PORT_TRAFFIC,
    "port_normalization": datasets.PORT_TRAFFIC,
    "footfall_correlation": datasets.FOOTFALL,
    "footfall_sampling": datasets.FOOTFALL.select(*datasets.FOOTFALL_COUNT_COLUMNS),
    "footfall_outlier_cleaning": datasets.FOOTFALL.select(
        *datasets.FOOTFALL_COUNT_COLUMNS
    ),
    "firm_independence": datasets.FIRMS,
    "firm_csv_exchange": datasets.FIRMS,
    "firm_register": datasets.FIRMS,
    "university_cube": datasets.UNIVERSITIES,
    "university_export": datasets.UNIVERSITIES,
    "flower_tree": datasets.FLOWERS,
    "flower_depth_selection": datasets.FLOWERS,
    "attribute_selection": datasets.FLOWERS,
    "air_wavelet": datasets.AIR_READINGS,
    "air_wavelet_reduction": datasets.AIR_READINGS,
    "broker_pca": datasets.BROKER_RATIOS,
    "entropy_discretization": datasets.UNIVERSITIES,
    "chimerge_discretization": datasets.UNIVERSITIES,
    "natural_discretization": datasets.UNIVERSITIES,
    "enrolment_discretization": datasets.UNIVERSITIES.select("province", "enrolled"),
    "college_screening": datasets.COLLEGE_INDICATORS,
    "employment_model": datasets.COLLEGE_INDICATORS,
}

# Random sampling depends on row IDs, which CSV files do not store; these columns are unaffected by sampling.
DETERMINISTIC_COLUMNS = {
    "flower_tree": ["subset"],
    "footfall_sampling": ["technique", "stratum", "stratum_rows"],
    "footfall_outlier_cleaning": ["row_id"],
}


def write_csv(data_dir, schema, path):
    with open(path, "w", encoding="cp949", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(schema.titles)
        rows = sorted(
            records(data_dir, schema.name), key=lambda row: row.get("row_id", 0)
        )
        writer.writerows([row[name] for name in schema.names] for row in rows)
    return str(path)


def replace_ids_with_ranks(df):
    """Replace row IDs with their dense rank, since CSV rows get different IDs in the same order."""
    rank = expr("dense_rank() OVER (ORDER BY row_id)")
    return df.withColumn("row_id", rank) if "row_id" in df.columns else df


@pytest.mark.parametrize("job", [job for job in cli.JOBS if job != "csv_mean_fill"])
def test_job_output_matches_for_csv_and_parquet_inputs(
    spark, sample_dir, tmp_path, warehouse, job
):
    parquet_result = cli.run_job(
        spark, job, table_path(sample_dir, INPUTS[job]), warehouse
    )
    csv_result = cli.run_job(
        spark, job, write_csv(sample_dir, INPUTS[job], tmp_path / "자료.csv"), warehouse
    )
    dfs = [
        replace_ids_with_ranks(result.table) for result in (csv_result, parquet_result)
    ]
    dfs = [df.select(DETERMINISTIC_COLUMNS.get(job, "*")) for df in dfs]
    if job == "footfall_sampling":
        dfs = [df.where("technique != 'cluster'") for df in dfs]
    assert_rows(dfs[0], rows_of(dfs[1]))
    assert csv_result.bad_lines.isEmpty() and parquet_result.bad_lines is None
    assert all(csv_result.side(name).columns for name in csv_result.side_outputs)
    assert len(csv_result.report()) == len(parquet_result.report())


def test_cli_writes_all_outputs_and_prints_report(spark, sample_dir, warehouse, capsys):
    path = table_path(sample_dir, datasets.COLLEGE_INDICATORS)
    cli.main(
        ["college_screening", path, warehouse.folder, "--candidates", '[1, "sc7"]']
    )
    assert re.search(
        r"^현장실습이수율 \(sc10\) against 취업률: r = -?0\.\d{3}$",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert_rows(
        warehouse.read("college_screening").where("selected").select("feature"),
        [("sc2",), ("sc7",)],
    )
    n_colleges = len(records(sample_dir, "college_indicators"))
    assert warehouse.read("college_screening_trend_lines").count() == 2 * n_colleges
    expected = rows_of(colleges.college_standardized_table(spark, sample_dir))
    assert_rows(warehouse.read("college_screening_standardized"), expected)


def test_spring_missing_value_strategies_output_complete_tables(spark, sample_dir):
    result = springs.run_spring_missing_values(
        spark, table_path(sample_dir, datasets.SPRING_TESTS)
    )
    assert result.side("regression").columns == ["row_id", *datasets.SPRING_TESTS.names]
    assert not any(
        None in row
        for technique in ("drop", "constant")
        for row in rows_of(result.side(technique))
    )


def test_independence_report_formats_statistic_and_p_value(
    spark, sample_dir, warehouse
):
    (line,) = firms.run_firm_independence(
        spark, table_path(sample_dir, datasets.FIRMS), warehouse
    ).report()
    assert re.fullmatch(r"statistic = \d+\.\d{3}, p-value = [01]\.\d{5}", line)


def test_each_cuboid_is_a_side_output_and_sums_to_grand_total(
    spark, sample_dir, warehouse
):
    result = universities.run_university_cube(
        spark, table_path(sample_dir, datasets.UNIVERSITIES), warehouse
    )
    assert not any(-1 in row for row in rows_of(warehouse.read("universities_loaded")))
    (grand_total,) = spark.sql(
        "SELECT attending FROM student_cube WHERE cuboid = 7"
    ).first()
    cuboids = [result.side(name) for name in result.side_outputs if name != "rejected"]
    assert [
        tuple(cuboid.columns[:-1]) for cuboid in cuboids
    ] == universities.STUDENT_CUBE.cuboids()
    assert [sum(row[-1] or 0 for row in rows_of(cuboid)) for cuboid in cuboids] == [
        grand_total
    ] * 8


def test_published_cube_is_unchanged_by_other_cube_queries(spark, sample_dir):
    expected = rows_of(universities.university_cube_job(spark, sample_dir))
    universities.cuboid_slice(spark, sample_dir)
    stream_cube_refresh(spark, sample_dir)
    assert_rows(spark.table("student_cube").drop("n_schools"), expected)


def test_cube_view_reflects_table_updates_in_another_session(
    spark, sample_dir, warehouse
):
    universities.run_university_cube(
        spark, table_path(sample_dir, datasets.UNIVERSITIES), warehouse
    )
    other_session = spark.newSession()
    query = f"SELECT n_schools FROM {warehouse.table('student_cube')} WHERE cuboid = 7"
    assert other_session.sql(query).first()[0] > 3
    warehouse.update("universities_loaded", lambda schools_df: schools_df.limit(3))
    assert other_session.sql(query).first()[0] == 3


def test_flower_subsets_are_standardized_with_training_statistics(spark, sample_dir):
    result = flowers.run_flower_tree(spark, table_path(sample_dir, datasets.FLOWERS))
    subsets = result.side("standardized").toPandas().groupby("subset")["petal_width"]
    assert (subsets.mean()["train"], subsets.std(ddof=0)["train"]) == pytest.approx(
        (0, 1), abs=1e-9
    )
    assert subsets.mean()["test"] != pytest.approx(0, abs=1e-9)
    assert re.fullmatch(r"accuracy: 0\.\d\d", result.report()[0])


def test_reduced_flower_table_keeps_selected_features(spark, sample_dir):
    result = flowers.run_attribute_selection(
        spark, table_path(sample_dir, datasets.FLOWERS), max_depth=1
    )
    ((feature,),) = rows_of(result.table.where("selected").select("feature"))
    assert result.side("reduced").columns == ["row_id", feature, "species"]


def test_stacked_signal_has_no_missing_values(spark, sample_dir):
    signal_df = air.run_air_wavelet(
        spark, table_path(sample_dir, datasets.AIR_READINGS)
    ).side("signal")
    assert signal_df.dropna().count() == 5 * len(records(sample_dir, "air_readings"))


def test_pca_report_stops_at_variance_target(spark, sample_dir):
    report = brokers.run_broker_pca(
        spark, table_path(sample_dir, datasets.BROKER_RATIOS), variance_target=0.7
    ).report()
    cumulative_variance = [float(line.split()[-1]) for line in report]
    assert [ratio >= 0.7 for ratio in cumulative_variance] == [False] * (
        len(report) - 1
    ) + [True]


def test_samples_contain_full_rows_in_source_order(spark, sample_dir):
    result = reduction.run_footfall_sampling(
        spark, table_path(sample_dir, datasets.FOOTFALL), size=300, n_clusters=4
    )
    rows_by_id = {
        row["row_id"]: tuple(row.values()) for row in records(sample_dir, "footfall")
    }
    for technique, line in zip(
        ("random", "histogram", "cluster"), result.report(), strict=True
    ):
        ids = sorted(row[1] for row in rows_of(result.table) if row[0] == technique)
        assert rows_of(result.side(technique)) == [rows_by_id[row_id] for row_id in ids]
        assert line == f"{technique} sample: {len(ids)} rows"
    n_bucketed, n_clustered = (
        sum(row[1] for row in rows_of(result.side(name)))
        for name in ("buckets", "clusters")
    )
    assert n_bucketed == n_clustered


def test_row_lookup_reports_unmatched_pick_count(spark, sample_dir):
    picks_df = read_table(spark, sample_dir, datasets.FOOTFALL_PICKS)
    result = inspection.lookup_picked_rows(
        read_table(spark, sample_dir, datasets.FOOTFALL), picks_df
    )
    assert result.report() == [
        f"{picks_df.count() - result.table.count()} picks match no row"
    ]
