"""Skew-aware joins of per-group aggregates back to rows, for any number and size of groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    count,
    expr,
    grouping_id,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from tablewright.functions.columns import col, cols, quote
from tablewright.scratch import materialize, persist_with_metrics
from tablewright.session import get_broadcast_threshold, get_shuffle_partitions

GROUP_COUNT_COL = "_group_rows"

# A key is hot if its rows would fill more than a quarter of an average shuffle partition.
HOT_KEYS_PER_PARTITION = 4
HASH_ENTRY_BYTES = 32
FIXED_WIDTH_TYPES = (IntegerType(), LongType(), DoubleType())

# The Bloom filter sets four bits in one 64-bit word per key, and is broadcast as rows of two longs.
BLOOM_BIT_SHIFTS = (0, 6, 12, 18)
BLOOM_WORD_SHIFT = 24
BLOOM_WORD_BYTES = HASH_ENTRY_BYTES + 16
# Target and maximum keys per word, with false positive rates of about 1/200 and 1/6 respectively.
KEYS_PER_WORD, MOST_KEYS_PER_WORD = 4, 16


def _estimate_row_bytes(df: DataFrame) -> Column:
    sizes = [f"{HASH_ENTRY_BYTES + 8 * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(f"coalesce(octet_length({quote(field.name)}), 0)")
        elif (
            isinstance(field.dataType, ArrayType)
            and field.dataType.elementType in FIXED_WIDTH_TYPES
        ):
            sizes.append(f"16 + 9L * coalesce(array_size({quote(field.name)}), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(f"4 * coalesce(octet_length(to_json({quote(field.name)})), 0)")
    return expr(" + ".join(sizes))


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated size is within the session's broadcast threshold."""
    return (
        df.agg(F.sum(_estimate_row_bytes(df))).first()[0] or 0
    ) <= get_broadcast_threshold(df.sparkSession)


def join_on_groups(
    df: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    how: str,
    *,
    null_matches: bool = True,
) -> DataFrame:
    """Equi-join on ``by``, preserving ``df``'s column order. Null-safe by default, consistent with ``groupBy``."""
    key_aliases = {name: f"_group_key_{i}" for i, name in enumerate(by)}
    equality_op = "<=>" if null_matches else "="
    join_condition = expr(
        " AND ".join(
            f"{quote(name)} {equality_op} {alias}"
            for name, alias in key_aliases.items()
        )
    )
    return df.join(groups.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def bloom_word_and_mask(key_hash: Column, n_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for a 64-bit hash."""
    positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in BLOOM_BIT_SHIFTS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return shiftrightunsigned(key_hash, BLOOM_WORD_SHIFT) % n_words, reduce(
        lambda acc, bit: acc.bitwiseOR(bit), bits
    )


class GroupLookup:
    """A materialized per-group lookup table that uses its size statistics to avoid skewed joins.

    ``groups`` has one row per ``by`` key, with the number of rows it will match in ``GROUP_COUNT_COL``
    (1 if the column is absent). A small lookup is broadcast, avoiding a shuffle. Otherwise only the
    hot keys are broadcast, of which there are at most ``HOT_KEYS_PER_PARTITION`` per shuffle
    partition, and the remaining rows go through a balanced shuffle join.
    """

    def __init__(self, groups: DataFrame, by: Sequence[str]) -> None:
        spark = groups.sparkSession
        self._by = list(by)
        self._groups = materialize(
            groups
            if GROUP_COUNT_COL in groups.columns
            else groups.withColumn(GROUP_COUNT_COL, lit(1))
        )
        metrics = (
            count("*"),
            F.sum(_estimate_row_bytes(groups)),
            F.sum(GROUP_COUNT_COL),
            F.max(GROUP_COUNT_COL),
        )
        self._n_groups, n_bytes, n_rows, max_group_size = self._groups.agg(
            *metrics
        ).first()
        self._is_small = (n_bytes or 0) <= get_broadcast_threshold(spark)
        self._hot_above = max(
            1, (n_rows or 0) / (HOT_KEYS_PER_PARTITION * get_shuffle_partitions(spark))
        )
        self._has_hot_groups = (max_group_size or 0) > self._hot_above

    def join(
        self, df: DataFrame, how: str = "left", *, null_matters: bool = True
    ) -> DataFrame:
        """Join the lookup columns to ``df``; ``how="inner"`` drops unmatched rows.

        Set ``null_matters=False`` if groups with a null key contain only nulls; this allows a faster hash table.
        """
        groups, by = self._groups, self._by
        df = df.drop(*(name for name in groups.columns if name not in by))
        if self._is_small:
            return join_on_groups(
                df,
                broadcast(groups.drop(GROUP_COUNT_COL)),
                by,
                how,
                null_matches=null_matters,
            )
        if not self._has_hot_groups:
            return join_on_groups(df, groups.drop(GROUP_COUNT_COL), by, how)

        is_hot = F.col(GROUP_COUNT_COL) > self._hot_above
        hot_groups = groups.where(is_hot).drop(GROUP_COUNT_COL)
        cold_groups = groups.where(~is_hot).drop(GROUP_COUNT_COL)
        hot_df = join_on_groups(df, broadcast(hot_groups), by, "inner")
        remaining_df = join_on_groups(
            df, broadcast(hot_groups.select(cols(by))), by, "left_anti"
        )
        return hot_df.unionByName(join_on_groups(remaining_df, cold_groups, by, how))

    def join_sparse(
        self, df: DataFrame, how: str = "left", *, null_matters: bool = True
    ) -> DataFrame:
        """Like ``join``, but optimized for wide rows that are cheap to rescan and mostly unmatched.

        If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead, and only
        rows that pass it are shuffled. If no selective filter fits the threshold either, all rows are shuffled.
        """
        n_words = min(
            self._n_groups // KEYS_PER_WORD + 1,
            get_broadcast_threshold(df.sparkSession) // BLOOM_WORD_BYTES,
        )
        if self._is_small or self._n_groups > MOST_KEYS_PER_WORD * n_words:
            return self.join(df, how, null_matters=null_matters)
        word_index, mask = bloom_word_and_mask(xxhash64(*cols(self._by)), n_words)
        bloom_filter = self._groups.groupBy(word_index.alias("_filter_word")).agg(
            bit_or(mask).alias("_filter_bits")
        )
        # Cast to the lookup's key types, since equal values only hash equally if their types match.
        keys = [
            col(name).try_cast(self._groups.schema[name].dataType) for name in self._by
        ]
        word_index, mask = bloom_word_and_mask(xxhash64(*keys), n_words)
        probed_df = df.join(
            broadcast(bloom_filter), word_index == F.col("_filter_word"), "left"
        )
        might_match = F.col("_filter_bits").bitwiseAND(mask).eqNullSafe(mask)
        left_cols = cols(
            name
            for name in df.columns
            if name in self._by or name not in self._groups.columns
        )
        joined_df = self.join(probed_df.where(might_match).select(left_cols), how)
        if how == "inner":
            return joined_df
        return joined_df.unionByName(
            probed_df.where(~might_match).select(left_cols), allowMissingColumns=True
        )


def join_lookup(
    df: DataFrame,
    groups: DataFrame,
    by: Sequence[str],
    how: str = "left",
    *,
    null_matters: bool = True,
) -> DataFrame:
    """Join ``groups`` to ``df`` with a single-use ``GroupLookup``."""
    return GroupLookup(groups, by).join(df, how, null_matters=null_matters)


def _group_aggregates(stats: Mapping[str, Column], by: Sequence[str]) -> list[Column]:
    keys_not_null = expr(" AND ".join(f"{quote(name)} IS NOT NULL" for name in by))
    return [
        count("*").alias(GROUP_COUNT_COL),
        *(when(keys_not_null, value).alias(name) for name, value in stats.items()),
    ]


def with_group_stats(
    df: DataFrame, stats: Mapping[str, Column], by: Sequence[str] = ()
) -> DataFrame:
    """Add per-group aggregates to each row, or global aggregates if ``by`` is empty.

    Works like a window partitioned by ``by``, but never shuffles a whole group into one task.
    A row with a null in ``by`` belongs to no group and gets nulls.
    """
    if not by:
        summary = df.agg(*(value.alias(name) for name, value in stats.items()))
        values = summary.first()
        return df.withColumns(
            {
                field.name: lit(values[field.name]).cast(field.dataType)
                for field in summary.schema
            }
        )
    return join_lookup(
        df,
        df.groupBy(cols(by)).agg(*_group_aggregates(stats, by)),
        by,
        null_matters=False,
    )


def with_table_and_group_stats(
    df: DataFrame,
    table_stats: Mapping[str, Column],
    group_stats: Mapping[str, Column],
    by: Sequence[str],
) -> DataFrame:
    """Like ``with_group_stats``, but compute both global and per-group numeric aggregates in a single pass."""
    aggregates = [
        value.alias(name) for name, value in table_stats.items()
    ] + _group_aggregates(group_stats, by)
    stats_df = df.groupingSets([cols(by), []], *cols(by)).agg(
        (grouping_id() > 0).alias("_is_table"), *aggregates
    )
    stats_df, *values = persist_with_metrics(
        materialize,
        stats_df,
        *(F.max(when(F.col("_is_table"), col(name))) for name in table_stats),
    )
    constants = {
        name: lit(value).cast(stats_df.schema[name].dataType)
        for name, value in zip(table_stats, values)
    }
    groups = stats_df.where("NOT _is_table").drop("_is_table", *table_stats)
    return join_lookup(df, groups, by, null_matters=False).withColumns(constants)


def _count_requests(requests: DataFrame, key: str) -> DataFrame:
    return requests.groupBy(col(key)).agg(count("*").alias(GROUP_COUNT_COL))


def lookup_rows(table: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Look up the ``table`` row for each request; ``key`` must be unique in ``table`` but may repeat in ``requests``."""
    columns = cols(
        [*requests.columns, *(name for name in table.columns if name != key)]
    )
    if fits_broadcast(requests):
        return table.join(broadcast(requests), key).select(columns)
    # Keep unmatched keys in the lookup so that hot ones are still detected and their rows are not shuffled.
    lookup_df = _count_requests(requests, key).join(
        table.withColumn("_found", lit(True)), key, "left"
    )
    return (
        join_lookup(requests, lookup_df, [key], "inner").where("_found").select(columns)
    )


def find_unmatched_keys(table: DataFrame, requests: DataFrame, key: str) -> DataFrame:
    """Return the keys, including null, that ``lookup_rows`` cannot match, with their request counts."""
    unmatched_df = _count_requests(requests, key).join(
        table.select(col(key)), key, "left_anti"
    )
    return unmatched_df.withColumnRenamed(GROUP_COUNT_COL, "n_requests")
