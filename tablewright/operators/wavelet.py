"""Multi-level Haar wavelet transform with periodic extension.

Each level transforms its input x into approximations ``(x[2k] + x[2k+1]) / sqrt(2)``, which feed the next
level, and details ``(x[2k] - x[2k+1]) / sqrt(2)``. An odd-length input is first padded by appending its
first element.

A level-l coefficient is therefore a signed sum of ``2 ** l`` adjacent samples, once the signal has been
padded with copies of its leading samples. A single aggregation computes all coefficients. Levels are
batched into tiers: each group sums its samples per slot and derives its coefficients from those sums.
Adjacent samples are partially aggregated before the shuffle. The inverse processes the same tiers top-down.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    expr,
    lit,
    posexplode,
    shiftright,
    struct,
    try_divide,
)

from tablewright.functions.columns import col, cols, finite
from tablewright.operators.ranking import with_rank, with_running_totals

DEFAULT_LEVELS = 12
LEVELS_PER_TIER = 4
# Positions are 64-bit integers, and Spark takes the shift amount modulo 64.
MAX_SHIFT_BITS = 63


def _shift_right_sql(value_sql: str, n_bits: str | int) -> str:
    return f"shiftright({value_sql}, least({n_bits}, {MAX_SHIFT_BITS}))"


def _pad_signals(signals_df: DataFrame, levels: int) -> DataFrame:
    """Apply periodic padding by copying the leading samples for each level with an odd-length input.

    Single-element inputs are not padded: pairing an element with itself gives a zero detail and doubles its sum.
    """
    levels = min(levels, MAX_SHIFT_BITS)
    n_inputs = "(shiftright(length - 1, below) + 1)"
    is_copied = f"shiftright(pos, below) = 0 AND {n_inputs} % 2 = 1 AND {n_inputs} > 1"
    odd_length_levels = f"filter(sequence(0, {levels - 1}), below -> {is_copied})"
    pad_positions = (
        f"transform({odd_length_levels}, below -> pos + shiftleft({n_inputs}, below))"
    )
    may_be_copied = f"pos < least({2 ** (levels - 1)}, length DIV 2)"
    positions = expr(
        f"explode(IF({may_be_copied}, array_append({pad_positions}, pos), array(pos)))"
    )
    return signals_df.withColumns(
        {name: F.col(name).cast("long") for name in ("pos", "length")}
    ).withColumn("pos", positions)


def _decomposition_sql(levels: int) -> str:
    """Build SQL for an array of a group's unscaled detail and approximation coefficients from its slot sums."""

    def build_struct_sql(is_detail: bool, step: int, offset: int) -> str:
        slots = [f"_slot{slot}" for slot in range(offset << step, (offset + 1) << step)]
        left_sum, right_sum = (
            " + ".join(half)
            for half in (slots[: len(slots) // 2], slots[len(slots) // 2 :])
        )
        return f"struct({is_detail}, {step}, {offset}, ({left_sum}) {'-' if is_detail else '+'} ({right_sum}))"

    steps = [(True, step) for step in range(1, LEVELS_PER_TIER + 1)] + [
        (False, (levels - 1) % LEVELS_PER_TIER + 1)
    ]
    structs = [
        build_struct_sql(is_detail, step, offset)
        for is_detail, step in steps
        for offset in range(2 ** (LEVELS_PER_TIER - step))
    ]
    return f"array({', '.join(structs)})"


def haar_decompose(
    signals_df: DataFrame, *, by: Sequence[str] = (), levels: int = DEFAULT_LEVELS
) -> DataFrame:
    """Decompose each signal, given as rows of ``by``, contiguous 0-based ``pos``, ``value`` and the signal's ``length``.

    Returns ``by``, ``kind``, ``level_no``, ``idx`` and ``coefficient``, with detail coefficients for every
    level and approximation coefficients for the last. Values must not be null.
    """
    if levels < 1:
        raise ValueError(f"needs at least one level, not {levels}")
    n_slots = 2**LEVELS_PER_TIER
    # Levels above this one have a single input element, which is paired with itself.
    max_level = f"least(length(bin(length - 1)) - int(length = 1), {levels})"
    detail_sql = f"IF(level_no > {max_level}, 0D, _sum * pow(2, -level_no / 2))"
    return (
        _pad_signals(signals_df, levels)
        .withColumn(
            "value", expr("coalesce(double(value), raise_error('a signal has a gap'))")
        )
        .withColumn("_below", explode(lit(list(range(0, levels, LEVELS_PER_TIER)))))
        .withColumn(
            "_slot", expr(f"{_shift_right_sql('pos', '_below')} & {n_slots - 1}")
        )
        .groupBy(
            *cols(by),
            "length",
            "_below",
            expr(_shift_right_sql("pos", f"_below + {LEVELS_PER_TIER}")).alias(
                "_group"
            ),
        )
        .agg(
            *(
                expr(f"sum(IF(_slot = {slot}, value, 0D)) AS _slot{slot}")
                for slot in range(n_slots)
            )
        )
        .selectExpr(
            "*",
            f"inline({_decomposition_sql(levels)}) AS (_is_detail, _step, _place, _sum)",
        )
        .withColumn("level_no", expr("_below + _step"))
        .withColumn(
            "idx", expr(f"shiftleft(_group, {LEVELS_PER_TIER} - _step) + _place")
        )
        .where(f"level_no = {levels} OR (_is_detail AND level_no < {levels})")
        .where(f"idx <= {_shift_right_sql('length - 1', 'level_no')}")
        .select(
            *cols(by),
            expr("IF(_is_detail, 'detail', 'approximation') AS kind"),
            "level_no",
            "idx",
            expr(
                f"IF(_is_detail, {detail_sql}, _sum * pow(2, {levels} / 2 - {max_level})) AS coefficient"
            ),
        )
    )


def _reconstruction_sql(n_levels: int) -> str:
    """Build SQL for an array of the approximations ``n_levels`` below the approximation in slot 0.

    The other slots hold the intermediate details in binary heap order: the top-level detail is in slot 1,
    and the children of slot s are in slots 2s and 2s + 1.
    """

    def build_leaf_sql(leaf: int) -> str:
        terms = (
            f"{'+-'[leaf >> height - 1 & 1]} _slot{leaf >> height} * {2 ** (-height / 2)!r}D"
            for height in range(1, n_levels + 1)
        )
        return f"_slot0 * {2 ** (-n_levels / 2)!r}D {' '.join(terms)}"

    return f"array({', '.join(build_leaf_sql(leaf) for leaf in range(2**n_levels, 2 ** (n_levels + 1)))})"


def haar_reconstruct(
    coefficients_df: DataFrame,
    length: Column | int,
    *,
    by: Sequence[str] = (),
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Invert ``haar_decompose``, treating missing details as 0. Returns ``by``, ``pos`` and the ``restored`` value.

    ``length`` is each signal's length, as a constant or an expression over its ``by`` columns. Tiers are
    processed top-down: each approximation is grouped with its details in that tier and expanded into finer
    approximations. Groups have at most 16 rows, regardless of the number of levels. Each tier reads its own
    levels from ``coefficients_df``, so materialize it first.
    """
    approximations_df = coefficients_df.where("kind = 'approximation'")
    for base_level in reversed(range(0, levels, LEVELS_PER_TIER)):
        tier_levels = min(LEVELS_PER_TIER, levels - base_level)
        n_siblings = f"shiftleft(1, {base_level + tier_levels} - level_no)"
        details_df = coefficients_df.where(
            f"kind = 'detail' AND level_no BETWEEN {base_level + 1} AND {base_level + tier_levels}"
        )
        group_and_slot = expr(f"idx DIV {n_siblings}"), expr(
            f"{n_siblings} + idx % {n_siblings}"
        )
        approximations_df = (
            approximations_df.select(
                *cols(by),
                "coefficient",
                F.col("idx").alias("_group"),
                lit(0).alias("_slot"),
            )
            .union(details_df.select(*cols(by), "coefficient", *group_and_slot))
            .groupBy(*cols(by), "_group")
            .agg(
                *(
                    expr(f"sum(IF(_slot = {slot}, coefficient, 0D)) AS _slot{slot}")
                    for slot in range(2**tier_levels)
                )
            )
            .selectExpr(
                "*",
                f"posexplode({_reconstruction_sql(tier_levels)}) AS (_place, coefficient)",
            )
            .withColumn("idx", expr(f"shiftleft(_group, {tier_levels}) + _place"))
            .where(
                F.col("idx")
                <= shiftright(
                    lit(length).cast("long") - 1, min(base_level, MAX_SHIFT_BITS)
                )
            )
        )
    return approximations_df.select(
        *cols(by), F.col("idx").alias("pos"), F.col("coefficient").alias("restored")
    )


def build_group_signals(
    df: DataFrame, column: str, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Build one ``haar_decompose`` signal per group from the column's non-missing values. The ordering must be unique."""
    values_df = df.select(
        *cols([*by, *order_by]), finite(column).alias("value")
    ).dropna(subset="value")
    return with_rank(values_df, order_by, "pos", by=by, size="length").drop(*order_by)


def build_column_signals(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Build one ``haar_decompose`` signal per ``column_no`` from the column's non-missing values in ``key`` order.

    A single sort assigns positions for all columns, each skipping its own missing values. Samples keep their ``key``.
    """
    indices = range(len(columns))
    indexed_df = with_running_totals(
        df.select(cols([key, *columns])),
        [key],
        {
            f"_pos{i}": finite(name).isNotNull().cast("int")
            for i, name in zip(indices, columns)
        },
        totals={f"_pos{i}": f"_length{i}" for i in indices},
    )
    samples = [
        struct(
            expr(f"_pos{i} AS pos"),
            finite(name).alias("value"),
            expr(f"_length{i} AS length"),
        )
        for i, name in zip(indices, columns)
    ]
    stacked_df = indexed_df.select(
        col(key), posexplode(array(*samples)).alias("column_no", "sample")
    )
    return stacked_df.select(col(key), "column_no", "sample.*").dropna(subset="value")


def level_energy(coefficients_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each signal's energy (sum of squared coefficients) per kind and level, and its fraction of the signal's total."""
    energy_df = coefficients_df.groupBy(*cols(by), "kind", "level_no").agg(
        count("*").alias("n_coefficients"),
        expr("sum(coefficient * coefficient) AS energy"),
    )
    return energy_df.withColumn(
        "energy_share",
        try_divide("energy", F.sum("energy").over(Window.partitionBy(cols(by)))),
    )
