"""Tests for correlation, regression, chi-square statistics, histograms, cubes and approximate aggregations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tablewright.frames import create_small_df
from tablewright.functions.distributions import chi_square_p_value, slope_p_value
from tablewright.operators.correlation import correlation_matrix, linear_regressions
from tablewright.operators.cube import Cube
from tablewright.operators.histogram import equal_width_histogram, scatter_density
from tablewright.operators.independence import ContingencyTable
from tablewright.plans import firms
from tablewright.plans.footfall.cleaning import approx_median_smoothing
from tablewright.sources.datasets import FIRMS, FOOTFALL_COUNT_COLUMNS
from tests import brute_force
from tests.support import assert_rows, read_complete_rows, records, rows_of


def test_p_values_are_accurate_in_extreme_tails(spark):
    cases = [
        (chi_square_p_value, 1000.0, 1, math.erfc(math.sqrt(500))),
        (chi_square_p_value, 1200.0, 2, math.exp(-600)),
        (chi_square_p_value, 0.0, 5, 1.0),
        (chi_square_p_value, 1e15, 200, 0.0),
        (slope_p_value, 1e-12, 1, 2 / math.pi * math.asin(1e-6)),
        (slope_p_value, 0.75, 2, 0.5),
        (slope_p_value, 1.0, 9, 1.0),
        (slope_p_value, 0.0, 9, 0.0),
        (slope_p_value, 0.5, 10**12, 0.0),
    ]
    actual = (
        spark.range(1)
        .select(*(p_value_fn(lit(x), lit(dof)) for p_value_fn, x, dof, _ in cases))
        .first()
    )
    assert list(actual) == pytest.approx([case[-1] for case in cases], rel=1e-9, abs=0)


def test_p_values_converge_to_normal_limit_for_large_dof(spark):
    dof = 10**10
    normal_tail = math.erfc(2 / math.sqrt(2)) / 2
    statistic = lit(dof + 2 * (2 * dof) ** 0.5)
    unexplained_ratio = lit(1 - 4 / dof)
    p_values = chi_square_p_value(statistic, lit(dof)), slope_p_value(
        unexplained_ratio, lit(dof)
    )
    assert list(spark.range(1).select(*p_values).first()) == pytest.approx(
        [normal_tail, 2 * normal_tail], rel=1e-3
    )


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        (
            [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5), (6, None)],
            (5, 0.6, 2.2, 0.774597, 0.282843, 0.124027),
        ),
        (
            [(x, 3001 * x + 7) for x in (1, 4, 6, 19, 23)],
            (5, 3001.0, 7.0, 1.0, 0.0, 0.0),
        ),
        ([(1, 5), (3, 1)], (2, -2.0, 7.0, -1.0, None, None)),
        ([(1, 5), (2, 5), (3, 5)], (3, 0.0, 5.0, None, None, None)),
        ([(2, 1), (2, 5), (2, 6), (9, None)], (3, None, None, None, None, None)),
        ([], (0, None, None, None, None, None)),
    ],
)
def test_linear_regression_matches_known_values(spark, points, expected):
    fits_df = linear_regressions(
        create_small_df(spark, points, "`가` long, `나` long"), [("가", "나")]
    )
    assert_rows(fits_df.drop("pair_no"), [expected], tolerance=1e-6)


def test_correlation_is_invariant_to_large_offset(spark):
    exprs = [
        "nullif(id % 13, 5) AS a",
        "id % 13 + id % 3 AS b",
        "IF(id % 13 = 5, id, 1) AS c",
    ]
    df = spark.range(3000).selectExpr(exprs)
    shifted_df = df.withColumn("a", col("a") + 10**17)
    matrix = rows_of(correlation_matrix(df, "abc"))
    assert_rows(correlation_matrix(shifted_df, "abc"), matrix)
    assert {a + b for a, b, _, r in matrix if r is None} == {"ac", "ca"}


def test_contingency_table_matches_known_values(spark):
    counts = {"ax": 10, "ay": 20, "bx": 20, "by": 10, "cx": 20}
    rows = [tuple(cell) for cell, n in counts.items() for _ in range(n)] + [
        ("a", None),
        (None, "z"),
    ]
    crosstab = ContingencyTable("시군", "구분")
    cells_df = crosstab.count(
        create_small_df(spark, rows, "`시군` string, `구분` string")
    )
    chi2 = crosstab.test(crosstab.row_sums(cells_df))
    assert (chi2.n_rows, chi2.statistic, chi2.dof, chi2.p_value) == pytest.approx(
        (80, 23.111111, 2, 9.582658e-06)
    )
    assert ("c", "y", 0, 7.5) in rows_of(crosstab.table(cells_df))


def test_sparse_contingency_table_includes_empty_cells_in_statistic_and_output(
    spark, either_join
):
    rng = random.Random(9)
    rows = [
        (rng.choice([0, rng.randrange(40)]), rng.choice([0, rng.randrange(25)]))
        for _ in range(500)
    ]
    counts = defaultdict(Counter)
    crosstab = ContingencyTable("a", "b")
    for a, b in rows:
        counts[a][b] += 1
    cells_df = crosstab.count(create_small_df(spark, rows, "a long, b long"))
    col_sums = Counter(b for _, b in rows)
    chi2 = crosstab.test(crosstab.row_sums(cells_df))
    assert (chi2.statistic, chi2.dof) == pytest.approx(
        brute_force.chi_square(list(counts.values()))
    )
    expected = [
        (a, b, row[b], row.total() * total / 500)
        for a, row in counts.items()
        for b, total in col_sums.items()
    ]
    assert_rows(crosstab.table(cells_df, tile_side=4), expected)


def test_chi_square_is_zero_for_independent_columns(spark):
    crosstab = ContingencyTable("a", "b")
    chi2 = crosstab.test(
        crosstab.row_sums(
            crosstab.count(spark.range(231).selectExpr("id % 7 AS a", "id % 11 AS b"))
        )
    )
    assert (chi2.statistic, chi2.dof, chi2.p_value) == (0, 60, 1)


def test_histogram_includes_empty_bins_and_expands_zero_width_range(spark):
    histogram_df = equal_width_histogram(
        create_small_df(spark, zip([0, 1, 6, 9, None]), "x long"), "x", 3
    )
    assert_rows(histogram_df, [(0, 0.0, 3.0, 2), (1, 3.0, 6.0, 0), (2, 6.0, 9.0, 2)])
    expanded_df = equal_width_histogram(
        create_small_df(spark, zip([4, 4]), "x long"), "x"
    )
    assert_rows(expanded_df, [(0, 3.5, 4.0, 0), (1, 4.0, 4.5, 2)])


def test_grid_cells_are_exact_over_full_bigint_range(spark):
    df = create_small_df(spark, zip([-(2**63) + 1, -1, 0, 2**63 - 1]), "x long")
    assert_rows(scatter_density(df, [["x"]], 50).select("x_cell"), zip([0, 24, 25, 49]))


def test_cube_distinguishes_subtotals_from_nulls_and_values_matching_total_label(spark):
    cube = Cube(("지역", "a.b"), ("n",), total_label="총계")
    rows = [("총계", 1, 5), (None, 1, 7), (None, 2, None)]
    cube_df = cube.build(
        create_small_df(spark, rows, "`지역` string, `a.b` int, n long")
    )
    assert_rows(cube.slice(cube_df, ["지역"]), [("총계", 1, 5), (None, 2, 7)])
    assert_rows(cube.slice(cube_df, ["a.b"]), [("1", 2, 12), ("2", 1, None)])
    assert_rows(cube.slice(cube.merge(cube_df, cube_df), []), [(6, 24)])
    with pytest.raises(ValueError):
        cube.slice(cube_df, ["n"])


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    rows = records(data_dir, "firms")
    estimates = rows_of(firms.approx_distinct_counts(spark, data_dir))
    assert [row[0] for row in estimates] == FIRMS.names
    for name, n_values, n_distinct in estimates:
        values = [row[name] for row in rows if row[name] is not None]
        assert n_distinct <= n_values == len(values)
        assert n_distinct == pytest.approx(len(set(values)), rel=0.05)


def test_approx_median_smoothing_uses_observed_total_near_bin_median(spark, data_dir):
    totals = (
        read_complete_rows(data_dir, "footfall", FOOTFALL_COUNT_COLUMNS)[
            list(FOOTFALL_COUNT_COLUMNS)
        ]
        .sum(axis=1)
        .to_dict()
    )
    rows = rows_of(approx_median_smoothing(spark, data_dir))
    bins = defaultdict(list)
    assert len(rows) == len(records(data_dir, "footfall"))
    for row_id, total, bin_no, smoothed in rows:
        if row_id in totals:
            assert (total, bin_no) == (totals[row_id], totals[row_id] // 500)
            bins[bin_no, smoothed].append(total)
        else:
            assert total is bin_no is smoothed is None
    assert len({bin_no for bin_no, _ in bins}) == len(bins)
    for (_, smoothed), values in bins.items():
        assert smoothed in values
        assert (
            max(sum(x < smoothed for x in values), sum(x > smoothed for x in values))
            <= 0.51 * len(values) + 1
        )
