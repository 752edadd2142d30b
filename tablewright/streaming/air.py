"""Streaming imputation and scaling of air readings using pre-fitted statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.impute import count_missing
from tablewright.operators.scale import Scaler
from tablewright.schema import ROW_ID
from tablewright.sources.datasets import AIR_READINGS, POLLUTANT_COLUMNS
from tablewright.sources.readers import read_table
from tablewright.sources.warehouse import Warehouse
from tablewright.streaming.runner import write_append_stream, stream_table

SCALER_TABLE = "air_scaler"
PREPARED_TABLE = "air_prepared"


def write_prepared_readings(
    readings: DataFrame,
    warehouse: Warehouse,
    history_df: DataFrame,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append mean-imputed, standardized readings along with each row's missing-value count.

    The scaler is fitted on ``history_df`` and saved on the first run only, so all rows stay
    comparable across restarts. Pollutants with zero variance in ``history_df`` are set to 0.
    """
    if not warehouse.exists(SCALER_TABLE):
        warehouse.replace(
            SCALER_TABLE,
            Scaler.fit(history_df, POLLUTANT_COLUMNS).to_frame(warehouse.spark),
        )
    scaler = Scaler.from_frame(warehouse.read(SCALER_TABLE))
    features_df = readings.select(
        ROW_ID,
        "station_id",
        *POLLUTANT_COLUMNS,
        count_missing(readings, POLLUTANT_COLUMNS).alias("n_gaps"),
    )
    zero_variance_columns = {
        name: lit(0.0) for name, stats in scaler.stats.items() if stats.std == 0
    }
    prepared_df = scaler.apply(features_df, fill=True).withColumns(
        zero_variance_columns
    )
    return write_append_stream(prepared_df, warehouse, PREPARED_TABLE, every=every)


def stream_fill_and_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all readings and return the prepared table, fitting the scaler on the same readings."""
    warehouse = Warehouse.scratch(spark)
    history_df = read_table(spark, data_dir, AIR_READINGS)
    write_prepared_readings(
        stream_table(spark, data_dir, AIR_READINGS), warehouse, history_df
    ).awaitTermination()
    return warehouse.read(PREPARED_TABLE)
