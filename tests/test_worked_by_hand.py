"""Small test cases with expected values calculated by hand or with NumPy from textbook formulas."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablewright.frames import create_small_df
from tablewright.operators import impute, profile, reshape, screening
from tablewright.operators.constraints import find_violations
from tablewright.operators.discretize.chimerge import adjacent_interval_tests
from tablewright.operators.independence import ContingencyTable, pairwise_independence
from tablewright.operators.regression import fit_standardized_regression
from tablewright.plans import colleges
from tablewright.sources.datasets import INDICATOR_TITLES, PORT_TRAFFIC
from tests.support import assert_rows, read_complete_rows


@pytest.fixture(scope="module")
def table(spark):
    rows = [
        (1, "a", 1, 2.0),
        (2, "a", 3, math.nan),
        (3, "b", 3, 6.0),
        (4, "b", 14, 7.0),
        (5, None, None, None),
    ]
    return create_small_df(spark, rows, "id long, kind string, x long, y double")


def test_tables_are_aligned_by_position(spark, table):
    other_df = create_small_df(
        spark, [(90, "late"), (-4, "early")], "other_id long, name string"
    )
    aligned_df = reshape.align_by_position(
        table.where("id > 2").select("id"), other_df, "id", "other_id"
    )
    assert_rows(
        aligned_df, [(0, 3, -4, "early"), (1, 4, 90, "late"), (2, 5, None, None)]
    )


def test_pivot_returns_minimum_non_missing_value(table):
    pivoted_df = reshape.pivot_min(table, ["kind"], "x", "y", {1: "one", 3: "three"})
    assert_rows(
        pivoted_df, [("a", 2, 2.0, None), ("b", 2, None, 6.0), (None, 1, None, None)]
    )


def test_count_missing_patterns(table):
    assert_rows(
        impute.count_missing_patterns(table, ["x", "y"]),
        [("00", 0, 3, 0.6), ("01", 1, 1, 0.2), ("11", 2, 1, 0.2)],
    )


def test_profile_columns(table):
    assert_rows(
        profile.profile_columns(table, ["x"]),
        [("x", 5, 1, 3, 21, 1, 14, 5.25, math.sqrt(104.75 / 4))],
    )


def test_value_entropy(table):
    expected = [("a", 2, 4, math.log(4) - 0.75 * math.log(3)), ("b", 1, 3, 0.0)]
    assert_rows(
        profile.value_entropy(table.where("id <> 4"), "x", by=["kind"]), expected
    )


def test_approx_quantile_cuts_preserve_bigint_precision(spark):
    cuts_df = profile.approx_quantile_cuts(
        spark.range(400).selectExpr(f"{2**60 + 1} + 1000 * id AS x"), ["x"], 4
    )
    assert_rows(
        cuts_df.select("cut_value"),
        [(2**60 + 1 + 1000 * rank,) for rank in (99, 199, 299)],
    )


def test_finds_constraint_violations(spark):
    rows = [
        (1, "가", 99_999),
        (2, "가", -100_000),
        (3, None, None),
        (4, "나" * 21, 0),
        (5, "나" * 20, 0),
    ]
    ports_df = create_small_df(spark, rows, "id long, port string, in_ships long")
    expected = [
        (1, "port", "duplicate_key"),
        (2, "port", "duplicate_key"),
        (2, "in_ships", "too_many_digits"),
    ]
    expected += [(3, "port", "null_key"), (4, "port", "too_long")]
    assert_rows(
        find_violations(ports_df, PORT_TRAFFIC.select("port", "in_ships"), "id"),
        expected,
    )


def test_features_are_ranked_by_correlation_with_target(spark):
    rows = [(1, 1, 8, 5), (2, 3, 6, 5), (3, 2, 4, 5), (6, None, -2, 5)]
    df = create_small_df(
        spark, rows, "target long, loose long, falling long, flat long"
    )
    ranked_df = screening.rank_features(
        screening.compute_target_moments(df, df.columns[1:], "target"), keep=1
    )
    expected = [
        ("falling", 4, -1.0, 1, True),
        ("loose", 3, 0.5, 2, False),
        ("flat", 4, None, 3, False),
    ]
    assert_rows(
        ranked_df.select("feature", "n_rows", "r", "rank_no", "selected"), expected
    )
    moments_df = screening.compute_target_moments(df, ["loose"], "target", fill=True)
    assert_rows(
        moments_df.select("n_rows", "mean_x", "mean_y", "sxx", "syy", "sxy"),
        [(4, 2.0, 3.0, 2.0, 14.0, 1.0)],
    )


def test_adjacent_interval_chi_square(spark):
    ranked_df = create_small_df(
        spark, enumerate("ABBA" "AABB" "CCCC" "AB"), "rank_no long, label string"
    )
    expected = [
        (0, 2, 0.0, 1.0, True),
        (1, 2, 4.0, math.erfc(math.sqrt(2)), False),
        (2, 1, 0.0, None, False),
    ]
    assert_rows(adjacent_interval_tests(ranked_df, "label", size=2), expected)


def test_pairwise_chi_square_and_row_contributions(spark):
    df = create_small_df(
        spark, zip("aaaabb", "xxxyyy", "pqpqpq"), "one string, two string, three string"
    )
    chi2_df = pairwise_independence(df, df.columns).select(
        "column_a", "column_b", "statistic", "dof"
    )
    assert_rows(
        chi2_df,
        [("one", "two", 3.0, 1), ("one", "three", 0.0, 1), ("two", "three", 2 / 3, 1)],
    )
    crosstab = ContingencyTable("one", "two")
    contributions_df = crosstab.contributions(crosstab.count(df)).select(
        "one", "n_rows", "contribution", "p_value"
    )
    assert_rows(
        contributions_df,
        [
            ("a", 4, 1.0, math.erfc(math.sqrt(1.5))),
            ("b", 2, 2.0, math.erfc(math.sqrt(1.5))),
        ],
    )


def two_sided_t_test(t, dof):
    """Return the two-sided p-value by numerically integrating Student's t density.

    Substituting t = sqrt(dof) * tan(angle) reduces the integrand to a power of the cosine.
    """
    angles = np.linspace(math.atan(abs(t) / math.sqrt(dof)), math.pi / 2, 200_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        math.pi
    )
    return float(2 * scale * np.trapezoid(np.cos(angles) ** (dof - 1), angles))


def test_employment_model_matches_numpy_least_squares(spark, data_dir):
    indicators = read_complete_rows(data_dir, "college_indicators", [])[
        [*colleges.CANDIDATE_FEATURES, "tc"]
    ]
    coef_stats = [(None,) * 4] * 6
    if (indicators.nunique() > 1).all():
        indicators = indicators.where(np.isfinite(indicators))
        indicators = (indicators - indicators.mean()).fillna(0)
        *features, target = (indicators / indicators.std(ddof=0)).to_numpy().T
        design_matrix = np.column_stack([*features, np.ones(len(target))])
        dof = len(target) - 7
        coefs, (rss,), *_ = np.linalg.lstsq(design_matrix, target)
        std_errors = np.sqrt(
            rss / dof * np.linalg.inv(design_matrix.T @ design_matrix).diagonal()
        )
        r2 = float(1 - rss / len(target))
        coef_stats = [
            (coef, se, two_sided_t_test(coef / se, dof), r2)
            for coef, se in zip(coefs.tolist(), std_errors.tolist())
        ]
    expected = [
        (name, INDICATOR_TITLES[name], *stats)
        for name, stats in zip(colleges.CANDIDATE_FEATURES, coef_stats)
    ]
    assert_rows(
        colleges.college_employment_model_job(spark, data_dir), expected, tolerance=1e-7
    )


def test_regression_returns_nulls_for_collinear_features(spark):
    df = spark.range(50).selectExpr(
        "id % 7 AS a", "id % 5 AS b", "0.1 * (id % 7) - id % 5 AS c", "id"
    )
    model_df = fit_standardized_regression(df, ["a", "b", "c"], "id")
    assert_rows(model_df.select("coefficient", "p_value"), [(None, None)] * 3)
