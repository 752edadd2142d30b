"""Correlation and regression analysis of college indicators against the employment rate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, get, posexplode, sqrt, when

from tablewright.functions.columns import (
    finite,
    literal_array,
    lookup_name,
    resolve_columns,
)
from tablewright.functions.moments import PairMoments
from tablewright.operators import reshape
from tablewright.operators.impute import fill_mean, count_missing_patterns
from tablewright.operators.regression import fit_standardized_regression
from tablewright.operators.scale import Scaler
from tablewright.operators.screening import rank_features, compute_target_moments
from tablewright.plans.job import JobResult, figure
from tablewright.schema import ROW_ID
from tablewright.sources.datasets import (
    COLLEGE_INDICATORS,
    EMPLOYMENT_RATE,
    INDICATOR_TITLES,
    INDICATOR_COLUMNS,
    UNIVERSITIES,
)
from tablewright.sources.readers import read_source, read_table, table_path

# Candidate regression features: enrolment fill rate, student-loan rate, spending per student,
# teaching share of full-time staff, field-training rate and capstone funding per student.
CANDIDATE_FEATURES = ("sc1", "sc5", "sc6", "sc8", "sc10", "sc12")
N_SELECTED = 6
SUFFIX = "_n"


def _standardize(
    colleges: DataFrame, features: Sequence[str] = INDICATOR_COLUMNS
) -> DataFrame:
    """Mean-impute the features and the employment rate, and convert them to z-scores."""
    columns = [*features, EMPLOYMENT_RATE]
    scaled = (
        Scaler.fit(colleges, columns)
        .after_mean_fill()
        .apply(colleges, fill=True, suffix=SUFFIX)
    )
    return scaled.select(ROW_ID, *(name + SUFFIX for name in columns))


def _mean_filled_correlations(
    colleges: DataFrame, features: Sequence[str]
) -> list[float | None]:
    moments = compute_target_moments(colleges, features, EMPLOYMENT_RATE, fill=True)
    correlations = dict(moments.select("feature", PairMoments.stored().r).collect())
    return [correlations[feature] for feature in features]


def _correlation_report(colleges: DataFrame) -> list[str]:
    return [
        f"{INDICATOR_TITLES[feature]} ({feature}) against {INDICATOR_TITLES[EMPLOYMENT_RATE]}: r = {figure(r, 3)}"
        for feature, r in zip(
            INDICATOR_COLUMNS, _mean_filled_correlations(colleges, INDICATOR_COLUMNS)
        )
    ]


def _trend_lines(colleges: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return each college's standardized point per feature. For z-scores, the regression line is ``y = r x``."""
    slope = get(
        literal_array(_mean_filled_correlations(colleges, features), "double"), "place"
    )
    x_values = posexplode(array(*(name + SUFFIX for name in features))).alias(
        "place", "x"
    )
    points = _standardize(colleges, features).select(
        ROW_ID, x_values, col(EMPLOYMENT_RATE + SUFFIX).alias("y")
    )
    return points.where(slope.isNotNull()).select(
        ROW_ID,
        lookup_name(features, "place").alias("feature"),
        "x",
        "y",
        (col("x") * slope).alias("fitted"),
    )


def run_college_screening(
    spark: SparkSession,
    path: str,
    *,
    candidates: Sequence[str | int] = CANDIDATE_FEATURES,
) -> JobResult:
    """Correlate college indicators with the employment rate and fit a simple regression per candidate.

    Indicators are mean-imputed and standardized. Candidates are given by name or 0-based position.
    Side outputs are the ``standardized`` table and the candidates' ``trend_lines``.
    """
    colleges, bad_lines = read_source(spark, path, COLLEGE_INDICATORS)
    candidates = resolve_columns(INDICATOR_COLUMNS, candidates)
    moments = PairMoments.stored()
    is_selected = col("feature").isin(candidates)
    regression_stats = {
        "slope": moments.r,
        "intercept": when(moments.r.isNotNull(), 0.0),
        "std_err": when(
            moments.n_rows > 2, sqrt(moments.unexplained / (moments.n_rows - 2))
        ),
        "p_value": moments.p_value,
    }
    table = compute_target_moments(
        colleges, INDICATOR_COLUMNS, EMPLOYMENT_RATE, fill=True
    ).select(
        "feature",
        moments.r.alias("r"),
        is_selected.alias("selected"),
        *(
            when(is_selected, value).alias(name)
            for name, value in regression_stats.items()
        ),
    )
    return JobResult(
        table,
        {
            "standardized": lambda: _standardize(colleges),
            "trend_lines": lambda: _trend_lines(colleges, candidates),
        },
        lambda: _correlation_report(colleges),
        bad_lines,
    )


def run_employment_model(
    spark: SparkSession,
    path: str,
    *,
    candidates: Sequence[str | int] = CANDIDATE_FEATURES,
) -> JobResult:
    """Fit a multiple regression of the employment rate on the candidates and return coefficients and p-values.

    All columns are mean-imputed and standardized first, so the coefficients are comparable.
    """
    colleges, bad_lines = read_source(spark, path, COLLEGE_INDICATORS)
    candidates = resolve_columns(INDICATOR_COLUMNS, candidates)
    model = fit_standardized_regression(
        fill_mean(colleges, [*candidates, EMPLOYMENT_RATE]), candidates, EMPLOYMENT_RATE
    )
    title = lookup_name(
        [INDICATOR_TITLES[name] for name in candidates], "feature_no"
    ).alias("title")
    table = model.select(
        "feature", title, "coefficient", "std_err", "p_value", "r_squared"
    )
    return JobResult(
        table, report=lambda: _correlation_report(colleges), bad_lines=bad_lines
    )


def college_employment_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients and p-values of the six candidates in a multiple regression of the employment rate."""
    return run_employment_model(spark, table_path(data_dir, COLLEGE_INDICATORS)).table


def college_screening_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each indicator's correlation with the employment rate and each candidate's regression statistics."""
    return run_college_screening(spark, table_path(data_dir, COLLEGE_INDICATORS)).table


def college_standardized_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all thirteen columns mean-imputed and converted to z-scores, ready for analysis."""
    return _standardize(read_table(spark, data_dir, COLLEGE_INDICATORS))


def trend_line_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each college's data point and fitted value for each candidate's trend line."""
    return _trend_lines(
        read_table(spark, data_dir, COLLEGE_INDICATORS), CANDIDATE_FEATURES
    )


def target_correlation_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank indicators by correlation with the employment rate, without imputation, and flag the top six."""
    moments = compute_target_moments(
        read_table(spark, data_dir, COLLEGE_INDICATORS),
        INDICATOR_COLUMNS,
        EMPLOYMENT_RATE,
    )
    return rank_features(moments, N_SELECTED).select(
        "feature", "n_rows", "r", "rank_no", "selected"
    )


def screening_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and rank indicators within each province, and fit unscaled regression lines for its top six."""
    colleges = read_table(spark, data_dir, COLLEGE_INDICATORS).where(
        "province IS NOT NULL"
    )
    group_cols = ["province"]
    ranked = rank_features(
        compute_target_moments(
            colleges, INDICATOR_COLUMNS, EMPLOYMENT_RATE, by=group_cols, fill=True
        ),
        N_SELECTED,
        by=group_cols,
    )
    moments = PairMoments.stored()
    is_selected = col("selected")
    regression_cols = [
        when(is_selected, moments.slope).alias("slope"),
        when(is_selected, moments.intercept).alias("intercept"),
    ]
    return ranked.select(
        "province", "feature", "n_rows", "r", "rank_no", "selected", *regression_cols
    )


def missing_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per missing-value pattern, to help choose between dropping and imputing."""
    return count_missing_patterns(
        read_table(spark, data_dir, COLLEGE_INDICATORS),
        [*INDICATOR_COLUMNS, EMPLOYMENT_RATE],
    )


def align_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join school names to employment rates by row position, since the tables share no join key."""
    names = read_table(spark, data_dir, UNIVERSITIES).select(
        col(ROW_ID).alias("university_row_id"), "school_name"
    )
    rates = read_table(spark, data_dir, COLLEGE_INDICATORS).select(
        col(ROW_ID).alias("indicator_row_id"),
        finite(EMPLOYMENT_RATE).alias(EMPLOYMENT_RATE),
    )
    return reshape.align_by_position(
        names, rates, "university_row_id", "indicator_row_id"
    )
