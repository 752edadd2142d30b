"""Split a corpus into shards of near-equal byte size using histogram sort (Kale and Krishnan, 1993).

Rows are ordered by a 64-bit key. Each iteration counts the exact bytes and rows below a set of probe
keys, then refines the histogram wherever no probe is close enough to a target boundary. The search
reads only keys and sizes. The full rows are shuffled once, at the end.

A probe cannot split rows that share a key. The search detects the few hot keys with too many rows for
one task, and their rows are ranked by range partitioning on ID instead.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    shiftright,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.columns import cols, literal_array
from tablewright.llm.documents import text_or_empty, unpack_rows
from tablewright.operators.ranking import with_rank
from tablewright.scratch import stage
from tablewright.session import get_shuffle_partitions

KEY_BITS = 64
LOWEST_KEY, KEY_LIMIT = -(2**63), 2**63
# Each iteration splits every interval that is still too coarse into 2 ** STEP_BITS histogram cells.
STEP_BITS = 8
TIE_BITS = 24
# Ranges are hash-partitioned across tasks, so use several per task to balance the load.
RANGES_PER_TASK = 4


class Probe(NamedTuple):
    """A key with the cumulative byte and row counts of all rows below it."""

    key: int
    n_bytes: int
    n_rows: int


class Splitters(NamedTuple):
    """Start points of shards (balanced by bytes) and ranges (roughly by work). Each hot key gets its own range."""

    shards: list[Probe]
    ranges: list[Probe]
    crowded_keys: list[int]


class _Boundary(NamedTuple):
    """A target split point, satisfied by a probe whose ``measure`` is within ``slack`` of ``goal``."""

    measure: Callable[[Probe], float]
    goal: float
    slack: float

    def bracket(self, probes: Sequence[Probe]) -> tuple[Probe, Probe]:
        upper_index = bisect_left(probes, self.goal, key=self.measure)
        return probes[upper_index - 1], probes[upper_index]

    def miss(self, probe: Probe) -> float:
        return abs(self.measure(probe) - self.goal)

    def nearest(self, probes: Sequence[Probe]) -> Probe:
        return min(self.bracket(probes), key=self.miss)

    def is_settled(self, probes: Sequence[Probe]) -> bool:
        lower, upper = self.bracket(probes)
        return (
            upper.n_rows - lower.n_rows == 1
            or self.miss(self.nearest(probes)) <= self.slack
        )


def content_key() -> Column:
    """Build a uniformly distributed sort key that keeps identical texts adjacent, breaking ties by ID hash."""
    tie_mask = 2**TIE_BITS - 1
    return (
        xxhash64(text_or_empty())
        .bitwiseAND(~tie_mask)
        .bitwiseOR(xxhash64("doc_id").bitwiseAND(tie_mask))
    )


def _compute_cell_probes(
    sizes: DataFrame, starts: Sequence[Probe], shift: int
) -> set[Probe]:
    """Return probes bounding each non-empty cell of ``2 ** shift`` keys within the parent cells at ``starts``."""
    if shift + STEP_BITS < KEY_BITS:
        parent_cells = ", ".join(
            f"{start.key >> (shift + STEP_BITS)}L" for start in starts
        )
        sizes = sizes.where(f"shiftright(key, {shift + STEP_BITS}) IN ({parent_cells})")
    histogram = (
        sizes.groupBy(shiftright("key", shift)).agg(F.sum("size"), count("*")).collect()
    )
    probes, end = set(), starts[0]
    for cell, n_bytes, n_rows in sorted(histogram):
        parent_start = starts[
            bisect_right(starts, cell << shift, key=lambda start: start.key) - 1
        ]
        start = max(end, parent_start)._replace(key=cell << shift)
        end = Probe((cell + 1) << shift, start.n_bytes + n_bytes, start.n_rows + n_rows)
        probes |= {start, end}
    return probes


def find_splitters(
    sizes: DataFrame, n_shards: int, tolerance: float, n_ranges: int
) -> Splitters:
    """Find splitters that divide ``(key, size)`` rows into shards of equal bytes and ranges of roughly equal work."""
    probes = sorted(
        _compute_cell_probes(sizes, [Probe(LOWEST_KEY, 0, 0)], KEY_BITS - STEP_BITS)
    )
    if not probes:
        return Splitters([], [], [])
    total = probes[-1]

    def byte_fraction(probe: Probe) -> float:
        return probe.n_bytes / total.n_bytes

    def work_fraction(probe: Probe) -> float:
        return (probe.n_bytes / total.n_bytes + probe.n_rows / total.n_rows) / 2

    shards = [
        _Boundary(byte_fraction, i / n_shards, tolerance / (2 * n_shards))
        for i in range(1, n_shards)
    ]
    ranges = [
        _Boundary(work_fraction, i / n_ranges, 1 / (2 * n_ranges))
        for i in range(1, n_ranges)
    ]
    for shift in range(KEY_BITS - 2 * STEP_BITS, -1, -STEP_BITS):
        starts = {
            boundary.bracket(probes)[0]
            for boundary in shards + ranges
            if not boundary.is_settled(probes)
        }
        if not starts:
            break
        probes = sorted({*probes, *_compute_cell_probes(sizes, sorted(starts), shift)})
    # The finest cells hold one key each, so a range boundary that has not converged must fall inside a hot key.
    hot_key_bounds = sorted(
        {
            boundary.bracket(probes)
            for boundary in ranges
            if not boundary.is_settled(probes)
        }
    )
    return Splitters(
        [boundary.nearest(probes) for boundary in shards],
        [boundary.nearest(probes) for boundary in ranges]
        + [probe for bounds in hot_key_bounds for probe in bounds],
        [lower.key for lower, _ in hot_key_bounds],
    )


def _with_range(df: DataFrame, start_keys: Sequence[int]) -> DataFrame:
    """Add ``range``, the index of the last sorted ``start_keys`` entry at or below ``key``, using binary search."""
    keys = literal_array(start_keys, "long")
    df = df.withColumn("range", lit(0))
    for bit in reversed(range((len(start_keys) - 1).bit_length())):
        mid = col("range") + 2**bit
        df = df.withColumn(
            "range", when(get(keys, mid) <= col("key"), mid).otherwise(col("range"))
        )
    return df


def _with_range_position(
    df: DataFrame, start_keys: Sequence[int], hot_keys: Sequence[int]
) -> DataFrame:
    """Add each row's ``range`` and ``place``, its consecutive zero-based position within that range."""
    sort_columns = ["key", "has_id", "doc_id", "size"]
    is_hot_key = col("key").isin(hot_keys)
    df = df.withColumn("has_id", col("doc_id").isNotNull())
    position = row_number().over(Window.partitionBy("range").orderBy(sort_columns)) - 1
    ranked = _with_range(df.where(~is_hot_key), start_keys).withColumn(
        "place", position
    )
    if not hot_keys:
        return ranked
    # Staging keeps the tiebreaker ID for duplicate rows stable across task retries.
    hot_rows = df.where(is_hot_key).withColumn("copy", monotonically_increasing_id())
    hot_ranked = with_rank(
        stage(_with_range(hot_rows, start_keys)),
        [*sort_columns, "copy"],
        "place",
        by=["range"],
    )
    return ranked.unionByName(hot_ranked.drop("copy"))


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    *,
    key: Column | None = None,
    tolerance: float = 0.005,
) -> DataFrame:
    """Add ``size``, ``shard`` (zero-based) and ``slot``, the row's consecutive position within its shard.

    A row's size is the UTF-8 byte length of its ``text`` (0 if null) plus 1 for a separator. Shards and
    slots are ordered by ``key``, a deterministic integer column, with nulls first. Every shard is within
    ``tolerance`` of the mean size, or as close as whole rows allow; small inputs may leave shards empty.

    The default key is ``content_key``, so identical texts share a shard unless the tolerance requires
    splitting their group. Rows with equal keys, such as duplicates, share a shard and get consecutive
    slots in ID order, nulls first; hot keys are ranked across several tasks. Texts are never split,
    other columns pass through regardless of name, and empty input gives empty output.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    keyed = docs.select(
        struct(*cols(docs.columns)).alias("row"),
        coalesce(
            (content_key() if key is None else key).cast("long"), lit(LOWEST_KEY)
        ).alias("key"),
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        "doc_id",
    )
    n_ranges = RANGES_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    splitters = find_splitters(
        stage(keyed.select("key", "size")), n_shards, tolerance, n_ranges
    )

    shard_starts = [Probe(LOWEST_KEY, 0, 0), *splitters.shards]
    starts = sorted(
        start for start in {*shard_starts, *splitters.ranges} if start.key < KEY_LIMIT
    )
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in starts]
    slot_offsets = [
        start.n_rows - shard_starts[shard].n_rows
        for start, shard in zip(starts, shard_ids)
    ]
    outputs = {
        "size": col("size"),
        "shard": get(literal_array(shard_ids, "int"), "range"),
        "slot": get(literal_array(slot_offsets, "long"), "range") + col("place"),
    }
    return unpack_rows(
        _with_range_position(
            keyed, [start.key for start in starts], splitters.crowded_keys
        ),
        outputs,
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, *, tolerance: float = 0.005
) -> None:
    """Write the output of ``assign_shards`` as Parquet partitioned by ``shard``. The path must not already exist."""
    sharded = assign_shards(docs, n_shards, tolerance=tolerance)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
