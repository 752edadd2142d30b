"""Air quality: imputation of missing sensor readings and wavelet decomposition."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from tablewright.functions.columns import literal_array, lookup_name
from tablewright.operators import impute, reshape, wavelet
from tablewright.operators.scale import Scaler
from tablewright.plans.job import JobResult
from tablewright.schema import ROW_ID
from tablewright.scratch import stage
from tablewright.sources.datasets import AIR_READINGS, POLLUTANT_COLUMNS
from tablewright.sources.readers import read_source, read_table, table_path
from tablewright.sources.warehouse import Warehouse

RETAINED_COEFFICIENTS_TABLE = "air_kept_coefficients"

# A detail coefficient must exceed the standard deviation by this margin, so rounding error cannot affect retention.
THRESHOLD_MARGIN = 1e-9


def _as_readings(signal_df: DataFrame) -> DataFrame:
    return signal_df.select(
        "pos",
        col("column_name").alias("pollutant"),
        ROW_ID,
        col("value").alias("reading"),
    )


def run_air_wavelet(
    spark: SparkSession, path: str, *, levels: int = wavelet.DEFAULT_LEVELS
) -> JobResult:
    """Stack the five pollutants into one signal and apply a Haar transform with periodic extension.

    Missing values are first imputed with the column mean, or 0 if the column has no values. The stacked
    signal is available as the side output ``signal``.
    """
    readings_df, bad_lines = read_source(
        spark, path, AIR_READINGS.select(*POLLUTANT_COLUMNS)
    )
    imputed_df = impute.fill_mean(readings_df, POLLUTANT_COLUMNS).fillna(
        0.0, POLLUTANT_COLUMNS
    )
    signal_df = reshape.stack_columns(imputed_df, POLLUTANT_COLUMNS, ROW_ID)
    coefficients_df = wavelet.haar_decompose(signal_df, levels=levels)
    return JobResult(
        coefficients_df,
        {"signal": lambda: _as_readings(signal_df)},
        bad_lines=bad_lines,
    )


def run_air_wavelet_reduction(
    spark: SparkSession,
    path: str,
    warehouse: Warehouse,
    *,
    levels: int = wavelet.DEFAULT_LEVELS,
) -> JobResult:
    """Compress each pollutant by hard-thresholding its Haar detail coefficients, then reconstruct the readings.

    Each signal consists of a pollutant's non-missing values in source order. All approximations are retained,
    along with details whose magnitude exceeds the signal's standard deviation. Only these coefficients are
    written to ``air_kept_coefficients``. The result pairs each ``reading`` with its ``restored`` value.
    """
    readings_df, bad_lines = read_source(
        spark, path, AIR_READINGS.select(*POLLUTANT_COLUMNS)
    )
    stats = Scaler.fit(readings_df, POLLUTANT_COLUMNS).stats.values()
    by = ["column_no"]
    signals_df = stage(
        wavelet.build_column_signals(readings_df, POLLUTANT_COLUMNS, ROW_ID)
    )
    pollutant = lookup_name(POLLUTANT_COLUMNS, "column_no")
    stddev = get(
        literal_array([col_stats.std for col_stats in stats], "double"), "column_no"
    )
    is_retained = (col("kind") == "approximation") | (
        F.abs("coefficient") - stddev > THRESHOLD_MARGIN
    )
    retained_df = wavelet.haar_decompose(signals_df, by=by, levels=levels).where(
        is_retained
    )
    stored_df = warehouse.replace(
        RETAINED_COEFFICIENTS_TABLE, retained_df.withColumn("pollutant", pollutant)
    )

    counts = dict(stored_df.groupBy(by).count().collect())
    n_retained = [
        counts.get(column_no, 0) for column_no in range(len(POLLUTANT_COLUMNS))
    ]
    length = get(
        literal_array([col_stats.n_values for col_stats in stats], "long"), "column_no"
    )
    result_df = signals_df.join(
        wavelet.haar_reconstruct(stored_df, length, by=by, levels=levels), [*by, "pos"]
    ).select(
        pollutant.alias("pollutant"),
        ROW_ID,
        col("value").alias("reading"),
        "restored",
        get(literal_array(n_retained, "long"), "column_no").alias("n_kept"),
    )
    lines = [
        f"{name}: {n} coefficients for {col_stats.n_values} readings"
        for name, n, col_stats in zip(POLLUTANT_COLUMNS, n_retained, stats)
    ]
    return JobResult(result_df, report=lambda: lines, bad_lines=bad_lines)


def air_wavelet_reduction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with the value reconstructed from its pollutant's retained coefficients."""
    return run_air_wavelet_reduction(
        spark, table_path(data_dir, AIR_READINGS), Warehouse.scratch(spark)
    ).table


def air_wavelet_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 12-level Haar coefficients of the stacked pollutant signal."""
    return run_air_wavelet(spark, table_path(data_dir, AIR_READINGS)).table


def stack_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack the five pollutant columns end to end, each in source order, with contiguous positions."""
    return _as_readings(
        reshape.stack_columns(
            read_table(spark, data_dir, AIR_READINGS), POLLUTANT_COLUMNS, ROW_ID
        )
    )


def haar_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Haar coefficients of each station's PM10 time series."""
    valid_df = read_table(spark, data_dir, AIR_READINGS).where(
        "station_id IS NOT NULL AND measured_at IS NOT NULL"
    )
    signals_df = wavelet.build_group_signals(
        valid_df, "pm10", ["station_id"], ["measured_at", ROW_ID]
    )
    return wavelet.haar_decompose(signals_df, by=["station_id"])


def haar_level_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pollutant's energy distribution across Haar levels, to show which levels compression can drop."""
    signals_df = wavelet.build_column_signals(
        read_table(spark, data_dir, AIR_READINGS), POLLUTANT_COLUMNS, ROW_ID
    )
    energy_df = wavelet.level_energy(
        wavelet.haar_decompose(signals_df, by=["column_no"]), ["column_no"]
    )
    return energy_df.select(
        lookup_name(POLLUTANT_COLUMNS, "column_no").alias("pollutant"), "*"
    ).drop("column_no")


def fill_regression_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute NO2 from CO and CO from NO2 using per-station linear regression."""
    readings_df = read_table(spark, data_dir, AIR_READINGS).select(
        ROW_ID, "station_id", "no2", "co"
    )
    return impute.fill_regression(readings_df, "no2", "co", by=["station_id"])


def imputation_effect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how dropping rows and three imputation methods affect each pollutant's count, mean and dispersion."""
    effects_df = impute.compare_imputation_methods(
        read_table(spark, data_dir, AIR_READINGS), POLLUTANT_COLUMNS, by="station_id"
    )
    return effects_df.withColumnRenamed("column_name", "pollutant")
