"""Assign rows to the intervals defined by a set of cut values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit, when

from tablewright.functions.columns import present
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup
from tablewright.operators.ranges import (
    MAX_RANGES,
    collect_lowest_points,
    build_point_arrays,
    with_bucket_index,
)
from tablewright.operators.ranking import with_running_totals
from tablewright.scratch import materialize

LABEL_COLUMNS = ("interval_no", "low_cut", "high_cut")


def _label_by_binary_search(rows: DataFrame, points: list[str]) -> DataFrame:
    """Label rows by binary search over a small set of cuts embedded in the query plan, avoiding a shuffle."""
    (cuts,) = build_point_arrays(rows, ["_value"], points)
    bucket_index = when(col("_value").isNotNull(), col("_below"))
    labels = dict(
        zip(
            LABEL_COLUMNS,
            [
                bucket_index.cast("long"),
                get(cuts, bucket_index - 1),
                get(cuts, bucket_index),
            ],
        )
    )
    return (
        with_bucket_index(rows, ["_value"], points, "_below")
        .withColumns(labels)
        .drop("_below")
    )


def _label_by_sort_merge(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """Label rows by sorting the cuts together with the distinct values and counting the cuts before each value.

    Scales to any number of cuts.
    """
    values = rows.groupBy("_value").agg(
        count("*").alias(GROUP_COUNT_COL), lit(0).alias("_is_cut")
    )
    values_and_cuts = materialize(
        values.unionByName(cuts.withColumn("_is_cut", lit(1)), allowMissingColumns=True)
    )
    merged = materialize(
        with_running_totals(
            values_and_cuts, ["_value", "_is_cut"], {"interval_no": col("_is_cut")}
        )
    )

    values = merged.where("_is_cut = 0").withColumn(
        "interval_no", expr("IF(_value IS NULL, NULL, interval_no)")
    )
    bounds = "stack(2, interval_no + 1, _value, NULL, interval_no, NULL, _value) AS (interval_no, low_cut, high_cut)"
    intervals = (
        merged.where("_is_cut = 1")
        .selectExpr(bounds)
        .unionByName(values.select("interval_no", "_is_cut"), allowMissingColumns=True)
        .groupBy("interval_no")
        .agg(
            *(F.max(bound).alias(bound) for bound in LABEL_COLUMNS[1:]),
            count("_is_cut").alias(GROUP_COUNT_COL),
        )
    )
    numbered = values.select(
        "_value", "interval_no", col(GROUP_COUNT_COL).alias("_rows")
    )
    labelled = join_lookup(numbered, intervals, ["interval_no"])
    return join_lookup(
        rows, labelled.withColumnRenamed("_rows", GROUP_COUNT_COL), ["_value"]
    )


def label_intervals(
    df: DataFrame,
    column: str,
    cuts: DataFrame,
    *,
    cut_column: str = "cut_value",
    max_searched: int = MAX_RANGES,
) -> DataFrame:
    """Label each row with its interval ``(low_cut, high_cut]``; the cuts may come from any table.

    ``interval_no`` is the number of distinct cuts below the value, and an unbounded end is null.
    Missing values get null labels. Binary search is used for up to ``max_searched`` cuts and sort-merge
    for more; both give the same result.
    """
    values = df.select(present(df, column).alias("_value"))
    cuts = cuts.select(present(cuts, cut_column).alias("_value")).dropna()
    common_type = values.unionByName(cuts).schema["_value"].dataType
    rows = df.withColumn("_value", present(df, column).cast(common_type))
    cuts = cuts.select(col("_value").cast(common_type)).distinct()
    points = collect_lowest_points(cuts, ["_value"], max_searched + 1)
    labelled = (
        _label_by_binary_search(rows, points)
        if len(points) <= max_searched
        else _label_by_sort_merge(rows, cuts)
    )
    return labelled.drop("_value")
