"""Range partitioning: split a sort order into similarly sized ranges to parallelize ordered operations.

Range boundaries are sampled and then embedded in the query plan as literals. They affect only load
balance, never results, and every pass and task retry assigns a row to the same range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, from_json, get, lit, struct, to_json, when
from pyspark.sql.types import ArrayType, StructField, StructType

from tablewright.functions.columns import col, cols, optimization_barrier
from tablewright.session import get_shuffle_partitions

RANGE_ID_COL = "_range"

# Several small ranges per shuffle partition sort faster, and balance better, than one large one.
MIN_RANGES = 8
MIN_RANGE_ROWS = 2**17
MAX_RANGES_PER_PARTITION = 8
MAX_RANGES = 2**16
SAMPLES_PER_RANGE = 64
MAX_SAMPLES = 2**19

_SEARCH_INDEX_COL = "_search_place"
_MICROSECOND_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": _MICROSECOND_FORMAT,
    "timestampFormat": _MICROSECOND_FORMAT + "XXX",
}


def _key(columns: Sequence[str]) -> Column:
    return struct(*(col(name).alias(f"k{i}") for i, name in enumerate(columns)))


def collect_lowest_points(
    df: DataFrame, order_by: Sequence[str], limit: int
) -> list[str]:
    """Collect the first ``limit`` values of ``order_by``, ascending with nulls last, as lossless JSON strings."""
    sorted_df = df.orderBy(*(col(name).asc_nulls_last() for name in order_by)).limit(
        limit
    )
    return [
        row[0]
        for row in sorted_df.select(
            to_json(_key(order_by), _JSON_TIMESTAMP_OPTIONS)
        ).collect()
    ]


def build_point_arrays(
    df: DataFrame, order_by: Sequence[str], points: Sequence[str]
) -> list[Column]:
    """Parse the output of ``collect_lowest_points`` into one constant array per sort column."""
    point_schema = StructType(
        [
            StructField(f"k{i}", df.schema[name].dataType)
            for i, name in enumerate(order_by)
        ]
    )
    parsed = from_json(lit(f"[{','.join(points)}]"), ArrayType(point_schema))
    return [parsed.getField(name) for name in point_schema.names]


def _sorts_after(left_cols: Sequence[Column], right_cols: Sequence[Column]) -> Column:
    """Check whether ``left_cols`` sorts lexicographically after ``right_cols``, ascending with nulls last."""
    left, right = left_cols[0], right_cols[0]
    tiebreaker = (
        _sorts_after(left_cols[1:], right_cols[1:])
        if len(left_cols) > 1
        else lit(False)
    )
    return when(left.eqNullSafe(right), tiebreaker).otherwise(
        coalesce(left > right, left.isNull())
    )


def with_bucket_index(
    df: DataFrame, order_by: Sequence[str], boundaries: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's bucket index: the number of sorted ``boundaries`` below its ``order_by`` value.

    Uses a binary search with one projection per step so that it runs in generated code;
    a higher-order function over the same array is ten times slower.
    """
    n_steps = len(boundaries).bit_length()
    padded = [*boundaries, *["null"] * (2**n_steps - 1 - len(boundaries))]
    search_df = df.withColumn(_SEARCH_INDEX_COL, lit(0))
    index = F.col(_SEARCH_INDEX_COL)
    sort_cols = cols(order_by)
    for stride in (2**step for step in range(n_steps, 0, -1)):
        pivot = [
            get(array, index)
            for array in build_point_arrays(
                df, order_by, padded[stride // 2 - 1 :: stride]
            )
        ]
        search_df = search_df.withColumn(
            _SEARCH_INDEX_COL, index * 2 + _sorts_after(sort_cols, pivot).cast("int")
        )
    # Block predicate pushdown: a pushed filter expression would multiply in size at each projection.
    return search_df.select("*", optimization_barrier(index).alias(output_col)).drop(
        _SEARCH_INDEX_COL
    )


def with_range_ids(
    df: DataFrame, order_by: Sequence[str], n_rows: int | None = None
) -> tuple[DataFrame, int]:
    """Return ``df`` with ``RANGE_ID_COL`` added, and the number of ranges.

    Range IDs are 0-based and non-decreasing in ``order_by`` order. Rows that tie on all sort columns
    share a range, so append a unique key to split a skewed value. Pass ``n_rows`` to skip the row count.
    """
    n_rows = df.count() if n_rows is None else n_rows
    max_ranges = min(
        MAX_RANGES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_RANGES
    )
    n_ranges = max(MIN_RANGES, min(n_rows // MIN_RANGE_ROWS, max_ranges))
    n_samples = min(n_ranges * SAMPLES_PER_RANGE, MAX_SAMPLES)
    sample = collect_lowest_points(
        df.sample(min(1.0, n_samples / max(n_rows, 1)), seed=0), order_by, 2 * n_samples
    )
    boundaries = list(
        dict.fromkeys(
            sample[len(sample) * i // n_ranges] for i in range(1, n_ranges) if sample
        )
    )
    return with_bucket_index(df, order_by, boundaries, RANGE_ID_COL), n_ranges
