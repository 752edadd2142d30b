"""Missing-value handling for spring-water test results."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from tablewright.functions.columns import cols, present
from tablewright.operators import impute
from tablewright.operators.joins import with_table_and_group_stats
from tablewright.operators.ranking import distinct_in_order
from tablewright.plans.job import JobResult, explode_variants
from tablewright.schema import ROW_ID
from tablewright.sources.datasets import SPRING_MEASURE_COLUMNS, SPRING_TESTS
from tablewright.sources.readers import read_source, read_table, table_path

SPOT_CHECK_SERIALS = (4, 17, 20)
ZERO_BY_TYPE = {"string": "0", "bigint": 0, "double": 0.0}


def _zero_fill_values(df: DataFrame) -> dict[str, object]:
    return {
        name: ZERO_BY_TYPE[dtype] for name, dtype in df.dtypes if dtype in ZERO_BY_TYPE
    }


MISSING_VALUE_STRATEGIES = {
    "drop": impute.drop_missing,
    "constant": lambda df: impute.fill_constant(df, _zero_fill_values(df)),
    "mean": partial(impute.fill_mean, columns=SPRING_MEASURE_COLUMNS),
    "class_mean": partial(
        impute.fill_mean, columns=SPRING_MEASURE_COLUMNS, by=["verdict"]
    ),
    "regression": partial(impute.fill_regression, first="bacteria", second="nitrate"),
}


def _apply_all_strategies(df: DataFrame) -> DataFrame:
    """Apply each of ``MISSING_VALUE_STRATEGIES``, computing global and per-class statistics in a single pass."""
    mean, class_mean = (
        impute.mean_fill_strategy(SPRING_MEASURE_COLUMNS, name)
        for name in ("mean", "class_mean")
    )
    regression = impute.regression_fill_strategy(*SPRING_MEASURE_COLUMNS)
    with_stats_df = with_table_and_group_stats(
        df, {**mean.stats, **regression.stats}, class_mean.stats, ["verdict"]
    )
    variants = {
        "drop": {},
        "constant": {
            name: coalesce(present(df, name), lit(zero))
            for name, zero in _zero_fill_values(df).items()
        },
        "mean": mean.values,
        "class_mean": class_mean.values,
        "regression": regression.values,
    }
    exploded_df = explode_variants(
        with_stats_df.withColumn("_n_gaps", impute.count_missing(df, df.columns)),
        variants,
    )
    return exploded_df.where("technique <> 'drop' OR _n_gaps = 0").select(
        cols(["technique", *df.columns])
    )


def run_spring_missing_values(spark: SparkSession, path: str) -> JobResult:
    """Handle missing values in spring tests five ways: drop the row, or impute by constant, mean, class mean or regression.

    Each strategy is applied to the original rows and has its own side output with all columns.
    ``spot_check`` shows the results of all five strategies for a few serial numbers.
    """
    df, bad_lines = read_source(spark, path, SPRING_TESTS)
    combined_df = _apply_all_strategies(df)
    side_outputs = {
        technique: partial(strategy, df)
        for technique, strategy in MISSING_VALUE_STRATEGIES.items()
    }
    side_outputs["spot_check"] = lambda: combined_df.where(
        combined_df["serial_no"].isin(*SPOT_CHECK_SERIALS)
    )
    result_df = combined_df.select(
        "technique", ROW_ID, "verdict", *SPRING_MEASURE_COLUMNS
    )
    return JobResult(result_df, side_outputs, bad_lines=bad_lines)


def spring_missing_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spring tests as processed by each of the five missing-value strategies."""
    return run_spring_missing_values(spark, table_path(data_dir, SPRING_TESTS)).table


def spring_serial_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spot-check mean imputation on selected serial numbers, using means computed over the whole table."""
    df = read_table(spark, data_dir, SPRING_TESTS)
    flagged_df = df.withColumn(
        "had_gap", impute.count_missing(df, SPRING_MEASURE_COLUMNS) > 0
    )
    imputed_df = impute.fill_mean(flagged_df, SPRING_MEASURE_COLUMNS)
    spot_check_df = imputed_df.where(imputed_df["serial_no"].isin(*SPOT_CHECK_SERIALS))
    return spot_check_df.select(
        ROW_ID, "serial_no", "spring_name", *SPRING_MEASURE_COLUMNS, "had_gap"
    )


def distinct_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct spring names in order of first appearance."""
    return distinct_in_order(
        read_table(spark, data_dir, SPRING_TESTS), "spring_name", ROW_ID
    )


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spring tests that have no missing values."""
    return MISSING_VALUE_STRATEGIES["drop"](read_table(spark, data_dir, SPRING_TESTS))


def fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spring tests with missing values replaced by zero."""
    return MISSING_VALUE_STRATEGIES["constant"](
        read_table(spark, data_dir, SPRING_TESTS)
    )


def fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spring tests with missing measurements imputed with the column mean."""
    return MISSING_VALUE_STRATEGIES["mean"](read_table(spark, data_dir, SPRING_TESTS))


def fill_group_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spring tests with missing measurements imputed with the column mean for the same verdict."""
    return MISSING_VALUE_STRATEGIES["class_mean"](
        read_table(spark, data_dir, SPRING_TESTS)
    )


def fill_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spring tests with missing bacteria values imputed by regression on nitrate, and vice versa."""
    return MISSING_VALUE_STRATEGIES["regression"](
        read_table(spark, data_dir, SPRING_TESTS)
    )
