"""Upsert and deduplication operators that keep the latest version of each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, max_by

from tablewright.functions.columns import col, cols
from tablewright.operators.joins import fits_broadcast, join_on_groups


def get_latest_rows(df: DataFrame, key: str, version: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the entire row with the highest ``version``, including its nulls.

    Rows with the same key and version must be exact duplicates. Partial aggregation runs before the
    shuffle, so a key with many versions does not cause skew.
    """
    latest_exprs = [
        max_by(col(name), col(version)).alias(name)
        for name in df.columns
        if name != key
    ]
    return df.groupBy(col(key)).agg(*latest_exprs).select(cols(df.columns))


def _get_incoming_keys(incoming_df: DataFrame, key: str) -> DataFrame:
    """Return the incoming keys, broadcast when small enough to avoid shuffling unaffected target rows."""
    keys_df = incoming_df.select(col(key))
    return broadcast(keys_df) if fits_broadcast(keys_df) else keys_df.distinct()


def get_upserted_rows(
    target_df: DataFrame, incoming_df: DataFrame, key: str, version: str
) -> DataFrame:
    """Return the latest row across both inputs for each key in ``incoming_df``."""
    matched_df = join_on_groups(
        target_df, _get_incoming_keys(incoming_df, key), [key], "left_semi"
    )
    return get_latest_rows(matched_df.unionByName(incoming_df), key, version)


def get_untouched_rows(
    target_df: DataFrame, incoming_df: DataFrame, key: str
) -> DataFrame:
    """Return the target rows whose key is not in ``incoming_df``."""
    return join_on_groups(
        target_df, _get_incoming_keys(incoming_df, key), [key], "left_anti"
    )


def upsert(
    target_df: DataFrame, incoming_df: DataFrame, key: str, version: str
) -> DataFrame:
    """Insert rows with new keys and replace existing rows with higher versions. The operation is idempotent."""
    return get_untouched_rows(target_df, incoming_df, key).unionByName(
        get_upserted_rows(target_df, incoming_df, key, version)
    )
