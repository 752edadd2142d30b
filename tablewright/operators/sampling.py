"""Exact-size uniform sampling without replacement, avoiding a global sort.

A sample of size q is the q rows with the smallest random sort keys. Sort keys are uniformly distributed,
so a row's sort key predicts its rank to within a few times sqrt(q). Two strategies select the same rows:

- For small samples, filter to candidate rows with small sort keys and sort only those. In the very
  unlikely case that there are too few candidates, retry with a higher threshold.
- For large samples, count rows in narrow buckets around rank q. All rows in buckets below the one
  containing rank q are selected, and only that boundary bucket is sorted. Both the number of buckets
  and their size grow as the fourth root of q: a few thousand for a trillion rows.

Sort keys depend on the operator and the row count as well as the seed, so they stay uniform and
independent of the sort keys used by any earlier sample or split.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    floor,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from tablewright.functions.columns import col, cols
from tablewright.functions.numbers import mul_div_floor
from tablewright.functions.tickets import ticket, to_unit_interval
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup, join_on_groups
from tablewright.scratch import materialize, persist_with_metrics

SMALL_SAMPLE = 20_000
SHORTLIST_FACTOR = 16


def _random_sort_key(
    df: DataFrame, key: str, operator: str, seed: int | str, n_rows: int
) -> Column:
    return ticket(df, key, f"{operator}-{seed}-{n_rows}")


def _candidate_filters(sort_key: Column, size: int, n_rows: int) -> Iterator[Column]:
    """Yield progressively looser filters on the sort key, ending with one that matches every row."""
    fraction = SHORTLIST_FACTOR * max(size, 1) / max(n_rows, 1)
    while fraction < 1:
        yield to_unit_interval(sort_key) < fraction
        fraction *= 2
    yield lit(True)


def _first_complete_sample(attempts: Iterator[DataFrame], size: int) -> DataFrame:
    for attempt in attempts:
        sample_df, n_sampled = persist_with_metrics(materialize, attempt, count("*"))
        if n_sampled == size:
            return sample_df
    raise ValueError("the table has fewer rows than were counted for it")


def _cell(sort_key: Column, n_rows: Column, quota: Column) -> Column:
    """Return the bucket index for a sort key.

    Narrow buckets cover eight standard deviations on either side of the quota; two overflow buckets hold the rest.
    """
    fourth_root = sqrt(sqrt(quota))
    bound = ceil(fourth_root * 2) + 8
    return greatest(
        -bound,
        least(
            bound,
            floor((to_unit_interval(sort_key) * n_rows - quota) / (fourth_root * 4)),
        ),
    )


def _highest_of_lowest(df: DataFrame, sort_key: Column, size: int) -> int | None:
    """Return the ``size``-th smallest sort key, or None if there are fewer than ``size`` rows."""
    rows = (
        df.select(sort_key.alias("ticket"))
        .orderBy("ticket")
        .offset(size - 1)
        .limit(1)
        .collect()
    )
    return rows[0].ticket if rows else None


def _find_sort_key_cutoff(
    df: DataFrame, sort_key: Column, size: int, n_rows: int
) -> int:
    if size <= SMALL_SAMPLE:
        candidate_dfs = map(df.where, _candidate_filters(sort_key, size, n_rows))
        cutoffs = (
            _highest_of_lowest(candidate_df, sort_key, size)
            for candidate_df in candidate_dfs
        )
        return next(cutoff for cutoff in cutoffs if cutoff is not None)
    bucket = _cell(sort_key, lit(n_rows), lit(size))
    remaining = size
    for boundary_bucket, bucket_rows in sorted(df.groupBy(bucket).count().collect()):
        if remaining <= bucket_rows:
            break
        remaining -= bucket_rows
    return _highest_of_lowest(df.where(bucket == boundary_bucket), sort_key, remaining)


def is_sampled(
    df: DataFrame,
    size: int,
    *,
    key: str,
    seed: int | str = 0,
    n_rows: int | None = None,
) -> Column:
    """Return a predicate matching exactly ``size`` rows of ``df``, or all rows if there are fewer."""
    n_rows = df.count() if n_rows is None else n_rows
    if size <= 0 or size >= n_rows:
        return lit(size > 0)
    sort_key = _random_sort_key(df, key, "random", seed, n_rows)
    return sort_key <= _find_sort_key_cutoff(df, sort_key, size, n_rows)


def sample_random(
    df: DataFrame,
    size: int,
    *,
    key: str,
    seed: int | str = 0,
    n_rows: int | None = None,
) -> DataFrame:
    """Sample exactly ``size`` rows, or all rows if there are fewer. ``key`` must be a unique integer column."""
    n_rows = df.count() if n_rows is None else n_rows
    if size > SMALL_SAMPLE:
        return df.where(is_sampled(df, size, key=key, seed=seed, n_rows=n_rows))
    sort_key = _random_sort_key(df, key, "random", seed, n_rows)
    attempts = (
        df.where(cond).orderBy(sort_key).limit(size)
        for cond in _candidate_filters(sort_key, size, n_rows)
    )
    return _first_complete_sample(attempts, min(size, n_rows))


def split_train_test(
    df: DataFrame, *, key: str, test_share: float = 0.3, seed: int = 0
) -> DataFrame:
    """Add ``subset``: ``test`` for exactly ``test_share`` of the rows, rounded up, and ``train`` for the rest."""
    if not 0 <= test_share <= 1:
        raise ValueError(f"test_share must lie between 0 and 1, not {test_share}")
    keys_df, n_rows = persist_with_metrics(materialize, df.select(col(key)), count("*"))
    n_test = math.ceil(Fraction(str(test_share)) * n_rows)
    is_test = is_sampled(keys_df, n_test, key=key, seed=f"split-{seed}", n_rows=n_rows)
    return df.withColumn("subset", when(is_test, "test").otherwise("train"))


def proportional_quota(stratum_rows: Column, size: int, n_rows: int) -> Column:
    """Return a stratum's share of a sample of ``size`` out of ``n_rows``, rounded down and capped at its row count."""
    return mul_div_floor(stratum_rows, min(size, n_rows), max(n_rows, 1))


def _lowest_per_stratum(
    df: DataFrame, by: Sequence[str], sort_key: Column, limit_col: str
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(cols(by)).orderBy(sort_key))
    return (
        df.withColumn("_place", row_number)
        .where(F.col("_place") <= F.col(limit_col))
        .drop("_place")
    )


def _sample_small_quotas(
    df: DataFrame,
    by: Sequence[str],
    quotas: DataFrame,
    sort_key: Column,
    filters: Iterator[Column],
) -> DataFrame:
    # Safe to broadcast: the number of strata with a quota cannot exceed the small sample size.
    candidate_dfs = (
        join_on_groups(df.where(cond), broadcast(quotas), by, "inner")
        for cond in filters
    )
    attempts = (
        _lowest_per_stratum(candidate_df, by, sort_key, "quota")
        for candidate_df in candidate_dfs
    )
    return _first_complete_sample(attempts, quotas.agg(F.sum("quota")).first()[0] or 0)


def _sample_large_quotas(
    df: DataFrame, by: Sequence[str], quotas: DataFrame, sort_key: Column
) -> DataFrame:
    bucket = _cell(sort_key, F.col("stratum_rows"), F.col("quota")).alias("_cell")
    cumulative_rows = F.sum("_cell_rows").over(
        Window.partitionBy(cols(by)).orderBy("_cell")
    )
    boundary_buckets = (
        join_lookup(
            df, quotas.withColumn(GROUP_COUNT_COL, F.col("stratum_rows")), by, "inner"
        )
        .groupBy(*cols(by), "stratum_rows", "quota", bucket)
        .agg(count("*").alias("_cell_rows"))
        .withColumn("_missing", F.col("quota") - cumulative_rows + F.col("_cell_rows"))
        .where("_missing BETWEEN 1 AND _cell_rows")
        .withColumn(GROUP_COUNT_COL, F.col("stratum_rows"))
        .withColumnRenamed("_cell", "_last_cell")
    )
    joined_df = join_lookup(df, boundary_buckets, by, "inner").select("*", bucket)
    boundary_sample_df = _lowest_per_stratum(
        joined_df.where("_cell = _last_cell"), by, sort_key, "_missing"
    )
    return joined_df.where("_cell < _last_cell").unionByName(boundary_sample_df)


def sample_stratified(
    df: DataFrame,
    by: Sequence[str],
    size: int | Callable[[int], int],
    *,
    key: str,
    seed: int | str = 0,
    strata: DataFrame | None = None,
) -> DataFrame:
    """Sample exactly ``proportional_quota`` rows from each stratum, treating null as its own stratum.

    ``size`` is the total target sample size, or a function that computes it from the row count. Quotas
    are rounded down, so the sample may be smaller. Adds the ``stratum_rows`` and ``quota`` columns.
    To save a scan, pass precomputed counts (the ``by`` columns and ``stratum_rows``) as ``strata``.
    """
    if strata is None:
        strata = materialize(df.groupBy(cols(by)).agg(count("*").alias("stratum_rows")))
    n_rows = strata.agg(F.sum("stratum_rows")).first()[0] or 0
    size = size(n_rows) if callable(size) else size
    quotas = strata.withColumn(
        "quota", proportional_quota(F.col("stratum_rows"), size, n_rows)
    ).where("quota > 0")
    sort_key = _random_sort_key(df, key, "stratified", seed, n_rows)
    if size <= SMALL_SAMPLE:
        sample_df = _sample_small_quotas(
            df, by, quotas, sort_key, _candidate_filters(sort_key, size, n_rows)
        )
    else:
        sample_df = _sample_large_quotas(df, by, quotas, sort_key)
    return sample_df.select(cols([*df.columns, "stratum_rows", "quota"]))
