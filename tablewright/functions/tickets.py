"""Deterministic sampling: each row gets a pseudorandom hash (ticket) that depends only on its key and a seed.

The same rows are therefore sampled across task retries and file layouts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

from tablewright.functions.columns import col, is_integral


def ticket(df: DataFrame, key: str, seed: int | str) -> Column:
    """Return a uniform, seeded 64-bit hash of the key. It is bijective on 64-bit keys, so there are no collisions."""
    if not is_integral(df, key):
        raise TypeError(
            f"random draws need a unique integer key, and {key!r} is not an integer column"
        )
    return xxhash64(lit(str(seed)), col(key).cast("long"))


def to_unit_interval(hashes: Column) -> Column:
    """Scale 64-bit hashes to [0, 1], preserving their order."""
    return hashes / float(2**64) + 0.5
