"""ChiMerge discretization: find cut points by merging adjacent intervals with similar class distributions.

The initial intervals hold equal numbers of consecutive ranks; an incomplete last interval is ignored. Each
sweep pairs them up (first with second, third with fourth) and merges every pair whose chi-square test of
interval against class gives a p-value above the significance level. A pair with a single class never
merges. Sweeps repeat until one produces no merges.

The intervals are shuffled once into blocks, which cache each boundary's test result until an adjacent
merge invalidates it. Later sweeps need no shuffle: the block sizes and the class counts of each block's
first and last intervals determine the pairing within blocks and the merges across them. Only blocks
affected by a merge are read and rewritten.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Mapping
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrays_zip,
    coalesce,
    collect_list,
    count,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.functions.columns import col, literal_array, present, quote
from tablewright.functions.distributions import chi_square_p_value
from tablewright.operators.discretize.equal_depth import DEFAULT_SIZE
from tablewright.operators.discretize.interval_blocks import (
    IntervalBlock,
    AdjacentIntervalTest,
    SparseClassCounts,
    SweepContext,
)
from tablewright.operators.ranking import with_rank
from tablewright.scratch import materialize, persist_with_metrics
from tablewright.session import register_pickle_by_value_module, get_shuffle_partitions

register_pickle_by_value_module(__name__)

DEFAULT_SIGNIFICANCE = 0.35
BLOCKS_PER_PARTITION = 4
# A task holds a block's rows in memory, so larger inputs get more blocks rather than larger ones.
MAX_BLOCK_RANKS = 2**21
INTERVALS_PER_TASK = 10_000

# ``parities`` holds the index parities of the intervals that can merge with the next interval.
_BLOCKS_SCHEMA = """block long, cut_ranks array<long>, cut_values array<{}>, alike array<boolean>,
    owners array<long>, classes array<long>, counts array<long>,
    outline struct<n_intervals: long, parities: array<long>, first: array<array<long>>, last: array<array<long>>>"""


class _StoredBlock(NamedTuple):
    """The DataFrame holding a block's latest state, and the block summary used to plan sweeps."""

    table: DataFrame
    outline: Row


def rank_labelled_rows(
    df: DataFrame, column: str, label: str, *, key: str
) -> DataFrame:
    """Drop rows missing a value or label and add ``rank_no`` ordered by value; the unique ``key`` breaks ties."""
    rows = df.select(col(key), col(label), present(df, column).alias(column))
    return with_rank(rows.dropna(subset=[quote(label), quote(column)]), [column, key])


def adjacent_interval_tests(
    ranked: DataFrame,
    label: str,
    *,
    size: int = DEFAULT_SIZE,
    significance: float = DEFAULT_SIGNIFICANCE,
) -> DataFrame:
    """Return ``n_classes``, ``statistic``, ``p_value`` and ``would_merge`` for each complete pair in the first sweep.

    For equal-sized intervals, a class with counts a and b contributes ``(a - b)^2 / (a + b)`` to the statistic.
    """
    count_diff = expr(f"sum(IF(rank_no % {2 * size} < {size}, 1, -1)) AS surplus")
    return (
        ranked.groupBy(expr(f"rank_no DIV {2 * size} AS pair_no"), col(label))
        .agg(count("*").alias("n_rows"), count_diff)
        .groupBy("pair_no")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").cast("int").alias("n_classes"),
            expr("sum(surplus * surplus / n_rows) AS statistic"),
        )
        .where(F.col("n_rows") == 2 * size)
        .drop("n_rows")
        .withColumn(
            "p_value", chi_square_p_value(F.col("statistic"), F.col("n_classes") - 1)
        )
        .withColumn(
            "would_merge", coalesce(F.col("p_value") > significance, lit(False))
        )
    )


def _block_to_record_batch(
    block_id: int, block: IntervalBlock, schema: pa.Schema
) -> pa.RecordBatch:
    n_intervals = len(block.alike)
    first, last = (
        list(block.cells.where(block.cells.owners == end)[1:])
        for end in (0, n_intervals - 1)
    )
    summary = (n_intervals, np.unique(np.flatnonzero(block.alike) % 2), first, last)
    values = (
        block_id,
        block.cut_ranks,
        block.cut_values,
        block.alike,
        *block.cells,
        summary,
    )
    return pa.record_batch([[value] for value in values], schema=schema)


def _build_initial_blocks(
    rows: DataFrame, size: int, test: AdjacentIntervalTest
) -> DataFrame:
    """Build the initial interval blocks from rows of rank, ``value``, class and ``block``."""
    schema = StructType.fromDDL(
        _BLOCKS_SCHEMA.format(rows.schema["value"].dataType.simpleString())
    )

    def build_block(table: pa.Table) -> pa.Table:
        ranks, values, classes, block_ids = (
            column.to_numpy() for column in table.columns
        )
        block = IntervalBlock.of_rows(ranks, values, classes, size, test)
        return pa.Table.from_batches(
            [_block_to_record_batch(block_ids[0], block, to_arrow_schema(schema))]
        )

    return rows.groupBy("block").applyInArrow(build_block, schema)


def _sweep_block_batches(
    orders: Mapping[int, SweepContext],
    test: AdjacentIntervalTest,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block_id, *list_fields, _ in zip(*batch.columns):
            arrays = [
                field.values.to_numpy(zero_copy_only=False) for field in list_fields
            ]
            if swept := IntervalBlock(
                *arrays[:3], SparseClassCounts(*arrays[3:])
            ).swept(orders[block_id.as_py()], test):
                yield _block_to_record_batch(block_id.as_py(), swept, batch.schema)


def _store(blocks: DataFrame) -> dict[int, _StoredBlock]:
    table, summaries = persist_with_metrics(
        materialize, blocks, collect_list(struct("block", "outline"))
    )
    return {block_id: _StoredBlock(table, summary) for block_id, summary in summaries}


def _read_blocks(blocks: Mapping[int, _StoredBlock]) -> DataFrame:
    """Read the latest state of each given block."""
    ids_by_table: dict[DataFrame, list[int]] = {}
    for block_id, stored in blocks.items():
        ids_by_table.setdefault(stored.table, []).append(block_id)
    block = F.col("block")
    parts = (
        table.where(array_contains(literal_array(ids, "long"), block))
        for table, ids in ids_by_table.items()
    )
    return reduce(DataFrame.union, parts)


def _boundary_cells(ends: list[list[list[int]]]) -> SparseClassCounts:
    """Combine the class counts of blocks' first or last intervals, indexed by position in ``ends``."""
    interval_ids = np.repeat(
        np.arange(len(ends)), [len(classes) for classes, _ in ends]
    )
    return SparseClassCounts(
        interval_ids,
        *(
            np.array([value for end in ends for value in end[i]], np.int64)
            for i in (0, 1)
        ),
    )


def _orders(
    blocks: Mapping[int, _StoredBlock], test: AdjacentIntervalTest
) -> dict[int, SweepContext]:
    """Return a ``SweepContext`` for each block affected by a merge in the next sweep."""
    block_ids = sorted(blocks)
    summaries = [blocks[block_id].outline for block_id in block_ids]
    last_intervals = [s["last"] for s in summaries[:-1]]
    first_intervals = [s["first"] for s in summaries[1:]]
    contexts, offset, carryover = {}, 0, None
    can_merge_with_next = test.passes(
        _boundary_cells(last_intervals),
        _boundary_cells(first_intervals),
        len(block_ids),
    )
    for block_id, summary, can_merge in zip(block_ids, summaries, can_merge_with_next):
        context = SweepContext(
            offset % 2,
            carryover,
            bool(can_merge) and (offset + summary.n_intervals) % 2 == 1,
        )
        if context.guest or context.gives_last or context.parity in summary.parities:
            contexts[block_id] = context
        offset = offset + summary.n_intervals
        carryover = _boundary_cells([summary["last"]]) if context.gives_last else None
    return contexts


def _sweep(
    blocks: Mapping[int, _StoredBlock],
    orders: Mapping[int, SweepContext],
    test: AdjacentIntervalTest,
) -> dict[int, _StoredBlock]:
    affected = _read_blocks({block_id: blocks[block_id] for block_id in orders})
    n_tasks = min(
        len(orders),
        sum(blocks[block_id].outline.n_intervals for block_id in orders)
        // INTERVALS_PER_TASK
        + 1,
    )
    swept = affected.coalesce(n_tasks).mapInArrow(
        partial(_sweep_block_batches, orders, test), affected.schema
    )
    return {
        block_id: stored
        for block_id, stored in blocks.items()
        if block_id not in orders
    } | _store(swept)


def chimerge_cuts(
    ranked: DataFrame,
    column: str,
    label: str,
    *,
    size: int = DEFAULT_SIZE,
    significance: float = DEFAULT_SIGNIFICANCE,
    max_sweeps: int | None = None,
) -> DataFrame:
    """Return the last rank (``cut_rank``) and value (``cut_value``) of each final interval.

    ``ranked`` should be the materialized output of ``rank_labelled_rows``.
    """
    if size < 1 or not 0 < significance < 1:
        raise ValueError(
            "needs a positive interval size and a significance level between 0 and 1"
        )
    n_intervals = ranked.count() // size
    n_blocks = BLOCKS_PER_PARTITION * get_shuffle_partitions(ranked.sparkSession)
    rows = ranked.where(F.col("rank_no") < n_intervals * size)
    if not n_intervals:
        return rows.select(
            F.col("rank_no").alias("cut_rank"), col(column).alias("cut_value")
        )

    test = AdjacentIntervalTest(significance)
    ranks_per_block = size * math.ceil(
        min(n_intervals / n_blocks, MAX_BLOCK_RANKS / size)
    )
    rows = rows.select(
        "rank_no",
        col(column),
        xxhash64(col(label)),
        expr(f"rank_no DIV {ranks_per_block}"),
    )
    blocks = _store(
        _build_initial_blocks(
            rows.toDF("rank_no", "value", "class", "block"), size, test
        )
    )
    for _ in itertools.count() if max_sweeps is None else range(max_sweeps):
        if not (contexts := _orders(blocks, test)):
            break
        blocks = _sweep(blocks, contexts, test)
    return (
        _read_blocks(blocks)
        .select(inline(arrays_zip("cut_ranks", "cut_values")))
        .toDF("cut_rank", "cut_value")
    )
