"""Entropy discretization: find cut points by recursively splitting sorted values to minimize weighted entropy.

The method is unsupervised: H is the entropy of a range of values normalized by their sum. In a
segment of ranks ``low..high``, the cost of each interior rank i is the size-weighted mean of
``H(low..i)`` and ``H(i+1..high)``. The first rank with the minimum cost is a cut. Unless that cost is
below the threshold, ``low..i`` and ``i..high``, which share rank i, are split recursively.

Prefix sums of x and ``x ln x`` give the cost of any rank in constant time. They are stored at the end
of every run of equal values and form a tree: a leaf holds the sums of 64 runs, its parent holds those
at the ends of 64 leaves, and so on. In one Spark step, the task for a long segment reads a bounded
number of nodes and splits as deep as those nodes give exact results. It then continues speculatively
on estimates, only to find which nodes to prefetch for later cuts. A chain of a thousand unbalanced
splits therefore takes a few steps instead of a thousand. The many remaining short segments are split
to completion in parallel.
"""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, explode, expr, lit, size

from tablewright.frames import create_small_df
from tablewright.functions.numbers import x_log_x
from tablewright.operators.discretize.entropy_search import Knots, find_cuts_in_memory
from tablewright.operators.discretize.runs import (
    ValueCounts,
    split_runs_into_blocks,
    count_values,
)
from tablewright.operators.ranking import with_running_totals
from tablewright.scratch import materialize, persist_with_metrics
from tablewright.session import (
    get_broadcast_threshold,
    register_pickle_by_value_module,
    choose_task_count,
)

register_pickle_by_value_module(__name__)

DEFAULT_THRESHOLD = 5.2

RANKS_PER_TASK = 2**20
SHARED_DEPTHS = 2
BLOCKS_PER_TASK = 64
MAX_UNIONED_STEPS = 32

NODE_BITS = 6
MAX_TREE_LEVELS = 16
# The first step reads the top of the tree, down to a level with at most this many nodes.
INITIAL_NODE_COUNT = 256
# Per-task limits for one step: cuts made (including speculative ones) and, approximately, extra nodes requested.
STEP_CUTS, STEP_NODES = 2048, 8192
REQUEST_BYTES = 96

_SEGMENT_SCHEMA = "low long, high long, depth long, nodes array<long>"


def _node_for_run(run_no: int) -> int:
    """Return the node holding the prefix sums at the end of a run (1-based).

    Run numbers with more trailing zero bits are stored higher in the tree.
    """
    level = ((run_no & -run_no).bit_length() - 1) // NODE_BITS
    return (run_no >> NODE_BITS * (level + 1)) * MAX_TREE_LEVELS + level


def _highest_node_between(run_no: int, later_run_no: int) -> int:
    """Return the highest node holding a run strictly between the two given runs."""
    highest_diff_bit = (run_no ^ (later_run_no - 1)).bit_length() - 1
    return _node_for_run((later_run_no - 1) >> highest_diff_bit << highest_diff_bit)


def _top_nodes(n_runs: int) -> list[int]:
    stride = 2**NODE_BITS
    while n_runs // stride > INITIAL_NODE_COUNT * 2**NODE_BITS:
        stride <<= NODE_BITS
    return sorted(
        {*map(_node_for_run, range(stride, n_runs, stride)), _node_for_run(n_runs)}
    )


def _compute_run_prefix_sums(value_counts: ValueCounts) -> DataFrame:
    """Return each run's ``value``, ``run_start`` and ``repeats``, the ``knot`` at its end, and that knot's ``node``."""
    value = col("value").cast("double")
    repeats = col("repeats")
    weights = {
        "run_start": repeats,
        "sums": value * repeats,
        "logs": x_log_x(value) * repeats,
        "run_no": lit(1),
    }
    runs = with_running_totals(
        value_counts.counts, ["value"], weights, n_rows=value_counts.n_distinct
    )
    position, sums, logs, run_no = (
        col(name) + weight for name, weight in weights.items()
    )
    level = f"int(bit_count((run_no & -run_no) - 1) DIV {NODE_BITS})"
    node = f"shiftright(run_no, {NODE_BITS} * ({level} + 1)) * {MAX_TREE_LEVELS} + {level} AS node"
    knot = array(
        *(field.cast("double") for field in (position, sums, logs, value, run_no))
    )
    return runs.withColumns({"knot": knot, "run_no": run_no}).selectExpr(
        "value", "run_start", "repeats", "knot", node
    )


@dataclass(frozen=True)
class _SegmentSplitter:
    """Executor-side logic for splitting one segment, identified by its ``low`` and ``high`` ranks and its ``depth``."""

    threshold: float
    max_depth: float
    task_ranks: int

    def step(self, runs: pa.Table) -> pa.Table:
        """Split a long segment, returning exact cuts, short segments, and unfinished long ones with their ``nodes``."""
        knot_matrix = (
            runs["knot"].combine_chunks().flatten().to_numpy().reshape(len(runs), -1)
        )
        order = np.argsort(knot_matrix[:, 0])
        knots = Knots(*(np.append(0, field) for field in knot_matrix[order].T))
        pending = deque(
            [(*(runs[name][0].as_py() for name in ("low", "high", "depth")), True)]
        )
        cuts, short_segments, unfinished, estimated_gaps, n_cuts = [], [], [], set(), 0
        while pending:
            low, high, depth, is_exact_segment = pending.popleft()
            if high - low < 2 or depth >= self.max_depth:
                continue
            if depth >= SHARED_DEPTHS and high - low < self.task_ranks:
                short_segments += [(low, high, depth, None)] * is_exact_segment
            elif n_cuts >= STEP_CUTS or len(estimated_gaps) >= STEP_NODES:
                unfinished += [(low, high, depth)] * is_exact_segment
            else:
                cut = knots.best_cut(low, high)
                n_cuts = n_cuts + 1
                estimated_gaps.update(cut.guesses.tolist())
                if is_exact_cut := is_exact_segment and not len(cut.guesses):
                    cuts.append(cut.rank)
                elif is_exact_segment:
                    unfinished.append((low, high, depth))
                if cut.cost >= self.threshold:
                    pending += [
                        (low, cut.rank, depth + 1, is_exact_cut),
                        (cut.rank, high, depth + 1, is_exact_cut),
                    ]

        segments = short_segments + [
            (*segment, _nodes_to_read(knots, estimated_gaps, *segment[:2]))
            for segment in unfinished
        ]
        schema = pa.schema(
            dict.fromkeys(("low", "high", "depth"), pa.int64())
            | {"nodes": pa.list_(pa.int64())}
        )
        cuts = np.array(cuts, np.int64)
        tables = (
            pa.Table.from_pylist(
                [dict(zip(schema.names, segment)) for segment in segments], schema
            ),
            pa.table(
                {
                    "cut_rank": cuts,
                    "cut_value": runs["value"].take(
                        order[knots.knot_after(cuts + 1) - 1]
                    ),
                }
            ),
        )
        return pa.concat_tables(tables, promote_options="default").combine_chunks()

    def finish(self, runs: pa.Table) -> pa.Table:
        """Compute all cuts of a short segment in memory."""
        runs = runs.sort_by("first_rank")
        values = np.repeat(runs["value"].to_numpy(), runs["n_ranks"].to_numpy())
        cuts = np.array(
            find_cuts_in_memory(
                values, self.threshold, self.max_depth - runs["depth"][0].as_py()
            ),
            np.int64,
        )
        cut_values = pa.array(values[cuts], runs["value"].type)
        return pa.table(
            {"cut_rank": cuts + runs["low"][0].as_py(), "cut_value": cut_values}
        )


def _nodes_to_read(
    knots: Knots, estimated_gaps: set[int], low: int, high: int
) -> list[int]:
    """Return a segment's loaded nodes, plus those that refine each estimated gap and its two neighbours."""
    first, last = knots.knot_after([low + 1, high + 1]).tolist()
    run_nos = dict(
        enumerate(
            knots.run_nos[first - 1 : last + 1].astype(np.int64).tolist(), first - 1
        )
    )
    to_refine = (
        knot
        for knot in range(first, last + 1)
        if not estimated_gaps.isdisjoint((knot - 1, knot, knot + 1))
    )
    gaps = ((run_nos[knot - 1], run_nos[knot]) for knot in to_refine)
    finer_nodes = {
        _highest_node_between(before, after)
        for before, after in gaps
        if after - before > 1
    }
    return sorted(
        finer_nodes.union(
            _node_for_run(run_no) for run_no in run_nos.values() if run_no
        )
    )


def _apply_per_segment(
    runs: DataFrame, n_segments: int, func: Callable[[pa.Table], pa.Table], ddl: str
) -> DataFrame:
    """Apply ``func`` to each segment's runs. It must return the columns in ``ddl`` plus ``cut_value``."""

    def apply(table: pa.Table) -> pa.Table:
        return func(table)

    segments = runs.repartition(
        choose_task_count(runs.sparkSession, n_segments), "low"
    ).groupBy("low")
    return segments.applyInArrow(
        apply, f"{ddl}, cut_value {runs.schema['value'].dataType.simpleString()}"
    )


def _step(
    runs: DataFrame,
    segments: DataFrame,
    n_segments: int,
    n_requests: int,
    splitter: _SegmentSplitter,
) -> DataFrame:
    """Join each long segment to its requested nodes and run one splitting step.

    Small request sets are broadcast to avoid shuffling the runs for the join.
    """
    spark = runs.sparkSession
    requests = segments.select("low", "high", "depth", explode("nodes").alias("node"))
    if n_requests * REQUEST_BYTES <= get_broadcast_threshold(spark):
        requests = broadcast(requests)
    segment_runs = runs.join(requests, "node").select(
        "low", "high", "depth", "value", "knot"
    )
    return _apply_per_segment(
        segment_runs, n_segments, splitter.step, f"{_SEGMENT_SCHEMA}, cut_rank long"
    )


def _remaining_cuts(
    runs: DataFrame, segments: DataFrame, n_rows: int, splitter: _SegmentSplitter
) -> DataFrame:
    """Compute all cuts of the given short segments."""
    block_size = max(min(splitter.task_ranks, n_rows) // BLOCKS_PER_TASK, 2)
    blocks = f"explode(sequence(low DIV {block_size}, high DIV {block_size})) AS block"
    n_ranks = expr("least(last_rank, high) - greatest(first_rank, low) + 1 AS n_ranks")
    segment_runs = split_runs_into_blocks(runs, block_size).join(
        segments.selectExpr("low", "high", "depth", blocks), "block"
    )
    segment_runs = segment_runs.select(
        "low", "depth", "first_rank", "value", n_ranks
    ).where("n_ranks > 0")
    return _apply_per_segment(
        segment_runs,
        2 * n_rows // splitter.task_ranks + 2**SHARED_DEPTHS,
        splitter.finish,
        "cut_rank long",
    )


def entropy_cuts(
    df: DataFrame,
    column: str,
    *,
    threshold: float = DEFAULT_THRESHOLD,
    max_depth: int | None = None,
    task_ranks: int = RANKS_PER_TASK,
) -> DataFrame:
    """Return the 0-based ``cut_rank`` and the ``cut_value`` of each cut in a non-negative column's non-missing values.

    A segment of more than about ``2 * exp(threshold)`` rows is usually split again, so without
    ``max_depth`` the number of cuts grows with the table. If a few very large values dominate the sum,
    each split is highly unbalanced and the recursion gets very deep. ``task_ranks`` is the length of the
    longest segment that one task reads in full; it does not affect the result.
    """
    if max_depth is not None and max_depth < 1:
        raise ValueError(f"max_depth must be at least 1, not {max_depth}")
    value_counts = count_values(df, column)
    if not value_counts.n_rows:
        return value_counts.counts.selectExpr(
            "repeats AS cut_rank", "value AS cut_value"
        )
    if value_counts.least < 0:
        raise ValueError(
            f"entropy takes the values as weights, so {column!r} must not be negative"
        )

    runs = materialize(_compute_run_prefix_sums(value_counts))
    splitter = _SegmentSplitter(threshold, max_depth or math.inf, task_ranks)
    nodes = _top_nodes(value_counts.n_distinct)
    segments = create_small_df(
        df.sparkSession, [(0, value_counts.n_rows - 1, 0, nodes)], _SEGMENT_SCHEMA
    )
    results = []
    n_segments = 1
    n_requests = len(nodes)
    while n_segments:
        step = _step(runs, segments, n_segments, n_requests, splitter)
        step, n_segments, n_requests = persist_with_metrics(
            materialize, step, count("nodes"), F.sum(size("nodes"))
        )
        segments = step.where("nodes IS NOT NULL")
        results = [*results, step.where("nodes IS NULL")]
        if len(results) == MAX_UNIONED_STEPS:
            results = [materialize(reduce(DataFrame.union, results))]
    combined = reduce(DataFrame.union, results)
    short_segment_cuts = _remaining_cuts(
        runs, combined.where("cut_rank IS NULL"), value_counts.n_rows, splitter
    )
    return (
        combined.where("cut_rank IS NOT NULL")
        .select(short_segment_cuts.columns)
        .union(short_segment_cuts)
    )
