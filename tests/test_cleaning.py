"""Example-based and property-based tests for imputation, smoothing and scaling."""

from __future__ import annotations

import math
import statistics
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tablewright.frames import create_small_df
from tablewright.functions.columns import get_column_range, resolve_columns
from tablewright.operators import impute
from tablewright.operators.profile import column_moments
from tablewright.operators.scale import SCALING_TECHNIQUES, Scaler, scale_within_groups
from tests.support import assert_rows, rows_of

REGRESSION_POINTS = [(1, 2), (2, 4), (3, 5), (4, 4), (5, 5)]
FAST_HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def round_half_away_from_zero(number):
    return int(math.copysign(1, number)) * math.floor(abs(number) + Fraction(1, 2))


def test_fill_mean_does_not_truncate_integer_column(spark):
    assert_rows(
        impute.fill_mean(
            create_small_df(spark, zip([1, 2, None]), "`수.1` long"), ["수.1"]
        ),
        zip([1.0, 2.0, 1.5]),
    )


def test_grouped_fill_mean_skips_null_keys_and_groups_without_valid_values(
    spark, either_join
):
    rows = [
        ("a", 1.0),
        ("a", 3.0),
        ("a", math.inf),
        ("b", math.nan),
        (None, None),
        (None, 8.0),
    ]
    imputed_df = impute.fill_mean(
        create_small_df(spark, rows, "`적합` string, x double"), ["x"], by=["적합"]
    )
    assert_rows(
        imputed_df,
        [("a", 1.0), ("a", 3.0), ("a", 2.0), ("b", None), (None, None), (None, 8.0)],
    )


def test_fill_regression_fits_separate_model_for_each_direction(spark):
    df = create_small_df(
        spark,
        [*REGRESSION_POINTS, (6, None), (None, 6), (None, None)],
        "x long, y long",
    )
    expected = [(float(x), float(y)) for x, y in [*REGRESSION_POINTS, (6, 5.8), (5, 6)]]
    assert_rows(impute.fill_regression(df, "x", "y"), [*expected, (None, None)])


def test_drop_missing_and_fill_constant_treat_nan_and_infinity_as_missing(spark):
    df = create_small_df(
        spark,
        [("", 1.0), (None, 2.0), ("c", math.nan), ("d", -math.inf)],
        "`a.b` string, x double",
    )
    assert_rows(impute.drop_missing(df), [("", 1.0)])
    assert_rows(
        impute.fill_constant(df, {"a.b": "0", "x": 0}),
        [("", 1.0), ("0", 2.0), ("c", 0.0), ("d", 0.0)],
    )


def test_imputation_comparison_matches_applying_each_method(spark, either_join):
    nullable_exprs = [
        "IF(id % 5 = 1, NULL, 1e6 + nullif(id % 7, 2)) AS x",
        "nullif(id % 3, 0) AS y",
    ]
    df = spark.range(300).selectExpr("nullif(id % 5, 0) AS `a.b`", *nullable_exprs)
    measures = ["x", "y"]
    results = {
        "drop": impute.drop_missing(df, measures),
        "constant": impute.fill_constant(df, dict.fromkeys(measures, 9)),
        "mean": impute.fill_mean(df, measures),
        "class_mean": impute.fill_mean(df, measures, by=["a.b"]),
    }
    expected = [
        (method, *row)
        for method, result_df in results.items()
        for row in rows_of(column_moments(result_df, measures))
    ]
    assert_rows(
        impute.compare_imputation_methods(df, measures, by="a.b", constant=9), expected
    )


@pytest.mark.parametrize(
    ("technique", "rows", "expected"),
    [
        ("min_max", [(1, 5), (3, 5)], [(0.0, 0.0), (1.0, 0.0)]),
        ("z_score", [(1, 5), (3, 5)], [(-1.0, 0.0), (1.0, 0.0)]),
        ("decimal", [(-986, 5), (917, 1000)], [(-0.986, 0.0005), (0.917, 0.1)]),
    ],
)
def test_scaling_matches_hand_computed_values(spark, technique, rows, expected):
    df = create_small_df(spark, rows, "`가` long, `나.1` long")
    assert_rows(Scaler.fit(df, df.columns).apply(df, technique), expected)


@FAST_HYPOTHESIS_SETTINGS
@given(
    values=st.lists(
        st.one_of(st.none(), st.integers(-9999, 9999).map(lambda n: n / 8)),
        min_size=1,
        max_size=20,
    )
)
@example(values=[0.1] * 7)
@example(values=[999.75, -3.0, math.nan])
def test_single_group_scaling_matches_global_scaling(spark, values):
    df = create_small_df(
        spark,
        [(key, "all", value) for key, value in enumerate(values)],
        "id long, g string, x double",
    )
    scaler, expected_df = Scaler.fit(df, ["x"]), df
    for technique in SCALING_TECHNIQUES:
        expected_df = scaler.apply(expected_df, technique, suffix=technique)
    result_df = scale_within_groups(
        df, "x", ["g"], {technique: technique for technique in SCALING_TECHNIQUES}
    )
    assert_rows(result_df.drop("x"), rows_of(expected_df.drop("x")))


def test_reloaded_scaler_uses_unit_scale_for_constant_training_columns(
    spark, warehouse
):
    ddl = "x double, flat double, unseen double"
    fitted = Scaler.fit(
        create_small_df(spark, [(1, 5, None), (5, 5, math.nan)], ddl),
        ["x", "flat", "unseen"],
    )
    reloaded = Scaler.from_frame(warehouse.replace("scaler", fitted.to_frame(spark)))
    assert reloaded == fitted
    assert_rows(
        reloaded.apply(create_small_df(spark, [(7, 8, 1)], ddl)), [(2.0, 3.0, None)]
    )


def test_resolves_columns_by_range_name_and_position(spark):
    assert get_column_range(
        spark.range(1).selectExpr("1 a", "2 b", "3 c", "4 d"), "b", "c"
    ) == ["b", "c"]
    assert resolve_columns(["a", "b", "c"], [2, "a"]) == ["c", "a"]
    with pytest.raises(ValueError):
        resolve_columns(["a"], ["z"])
