"""Test ranks, running totals, order statistics and group lookups on skewed data and edge cases."""

from __future__ import annotations

import datetime
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, floor, spark_partition_id

from tablewright.frames import create_small_df
from tablewright.operators.joins import (
    GROUP_COUNT_COL,
    GroupLookup,
    lookup_rows,
    find_unmatched_keys,
    with_group_stats,
    with_table_and_group_stats,
)
from tablewright.operators.ranges import RANGE_ID_COL, with_range_ids
from tablewright.operators.ranking import (
    get_first_rows,
    values_at_ranks,
    with_rank,
    with_running_totals,
)
from tablewright.operators.upsert import get_latest_rows, upsert
from tests.support import assert_rows, rows_of, session_with_broadcast_limit

NOON = datetime.datetime(2024, 3, 1, 12)
SORTED_VALUES = {
    "double": [-math.inf, -1e300, -0.5, 0.0, 5e-324, 1.0, math.inf, math.nan, None],
    "long": [-(2**63), -1, 2**53, 2**53 + 1, 2**63 - 1, None],
    "string": ["", " ", '"', "A", "\\", "a", "a ", "똠", "😀", None],
    "timestamp_ntz": [
        NOON + datetime.timedelta(microseconds=step) for step in (0, 1, 999, 1000, 1001)
    ]
    + [None],
}


def make_skewed_rows(n_rows=3000):
    """Build ``(key, group, value)`` rows: about a third in one group, a sixth with a null group, half with one value."""
    rng = random.Random(7)
    groups = rng.choices(
        ["hot", None, *map(str, range(300))], [200, 100, *[1] * 300], k=n_rows
    )
    return [
        (key * 3, group, rng.choice([5, rng.randrange(-50, 50)]))
        for key, group in enumerate(groups)
    ]


def make_skewed_df(spark):
    return create_small_df(
        spark, make_skewed_rows(), "`번호` long, `a.b` string, `값 1` long"
    ).repartition(5)


def sorted_groups():
    groups = defaultdict(list)
    for key, group, value in sorted(
        make_skewed_rows(), key=lambda row: (row[2], row[0])
    ):
        groups[group].append((key, value))
    return groups


@pytest.mark.parametrize("kind", SORTED_VALUES)
def test_ranks_follow_sort_order_for_each_data_type(spark, kind):
    rows = [(value, key) for value in SORTED_VALUES[kind] for key in range(150)]
    shuffled_rows = random.Random(1).sample(
        [(*row, rank) for rank, row in enumerate(rows)], len(rows)
    )
    ranked_df = with_rank(
        create_small_df(spark, shuffled_rows, f"value {kind}, key long, expected long"),
        ["value", "key"],
    )
    assert_rows(
        ranked_df.select("expected", "rank_no"),
        [(rank, rank) for rank in range(len(rows))],
    )


@pytest.mark.parametrize(
    "kind",
    ["bigint({})", "timestamp_micros({})", "to_timestamp_ntz(timestamp_micros({}))"],
)
def test_skewed_value_is_split_across_ranges(spark, kind):
    df = spark.range(8_000_000).withColumn(
        "value", expr(kind.format("IF(id % 2 = 0, 7, id)"))
    )
    ranged_df, _ = with_range_ids(df, ["value", "id"])
    assert (
        max(size for _, size in rows_of(ranged_df.groupBy(RANGE_ID_COL).count()))
        < 8_000_000 / 16
    )


def test_running_totals_carry_across_ranges_within_each_group(spark):
    totals_df = with_running_totals(
        make_skewed_df(spark),
        ["값 1", "번호"],
        {"before": col("`값 1`")},
        by=["a.b"],
        totals={"before": "all"},
    )
    expected = [
        (key, group, value, sum(v for _, v in members[:i]), sum(v for _, v in members))
        for group, members in sorted_groups().items()
        for i, (key, value) in enumerate(members)
    ]
    assert_rows(totals_df, expected)


def test_values_at_ranks_handles_large_and_single_row_groups(spark, either_join):
    result_df = values_at_ranks(
        make_skewed_df(spark),
        "값 1",
        lambda n: array(n * 0, floor(n / 3), n - 1, n),
        key="번호",
        by=["a.b"],
    )
    expected = [
        (group, len(members), request_no, rank, members[rank][1])
        for group, members in sorted_groups().items()
        for request_no, rank in enumerate([0, len(members) // 3, len(members) - 1])
    ]
    assert_rows(result_df, expected)


def test_get_first_rows_returns_all_rows_of_small_table(spark):
    preview_df = get_first_rows(
        create_small_df(spark, [(None, 9), ("a", 4)], "name string, key long"), "key"
    )
    assert rows_of(preview_df) == [(0, 4, "a"), (1, 9, None)]


def test_group_stats_preserve_all_rows_and_skip_null_groups(spark, either_join):
    sums = {
        group: sum(value for _, value in members)
        for group, members in sorted_groups().items()
        if group
    }
    stats_df = with_group_stats(
        make_skewed_df(spark), {"sum": F.sum("`값 1`")}, ["a.b"]
    )
    assert_rows(stats_df, [(*row, sums.get(row[1])) for row in make_skewed_rows()])


@pytest.mark.parametrize("n_copies", [0, 3])
def test_single_pass_stats_distinguish_global_aggregate_from_null_group(
    spark, either_join, n_copies
):
    expected = [
        ("가", 1.0, 2.0, 5.0),
        ("가", 3.0, 2.0, 5.0),
        ("나", None, None, 5.0),
        (None, 11.0, None, 5.0),
    ]
    df = create_small_df(
        spark, [row[:2] for row in expected] * n_copies, "`도.시` string, x double"
    )
    result_df = with_table_and_group_stats(
        df, {"mean": avg("x")}, {"group_mean": avg("x")}, ["도.시"]
    )
    assert_rows(result_df, expected * n_copies)


def test_hot_key_stays_distributed_across_partitions(spark, either_join):
    df = spark.range(0, 90_000, 1, 6).selectExpr("id", "IF(id % 3 = 0, -1, id) AS site")
    joined_df = with_group_stats(df, {"mean": avg("id")}, ["site"]).withColumn(
        "task", spark_partition_id()
    )
    hot_rows_per_partition = Counter(
        partition_id for _, site, _, partition_id in rows_of(joined_df) if site == -1
    )
    assert max(hot_rows_per_partition.values()) == 30_000 / 6


@pytest.mark.parametrize(
    "limit", [0, 2_000, 10**6], ids=["shuffle", "filter", "broadcast"]
)
def test_sparse_join_matches_null_and_hot_keys_across_key_types(spark, limit):
    session = session_with_broadcast_limit(spark, limit)
    keys = [*range(-1000, 1000), *[10] * 900, None, None, 2**40]
    names = {key: f"group {key}" for key in [*range(-1000, 1000, 10), None]}
    groups = [(key, name, keys.count(key)) for key, name in names.items()]
    lookup = GroupLookup(
        create_small_df(
            session, groups, f"`a.b` int, name string, {GROUP_COUNT_COL} long"
        ),
        ["a.b"],
    )
    df = create_small_df(
        session, [("stale", key) for key in keys], "name string, `a.b` long"
    )
    assert_rows(lookup.join_sparse(df), [(key, names.get(key)) for key in keys])
    assert_rows(
        lookup.join_sparse(df, "inner"),
        [(key, names[key]) for key in keys if key in names],
    )


def test_sparse_join_filters_most_unmatched_rows_before_shuffle(spark, monkeypatch):
    session = session_with_broadcast_limit(spark, 20_000)
    shuffled_row_counts = []
    lookup = GroupLookup(session.range(0, 100_000, 100), ["id"])
    monkeypatch.setattr(
        lookup, "join", lambda df, how: shuffled_row_counts.append(df.count())
    )
    lookup.join_sparse(session.range(100_000), "inner")
    assert 1000 <= shuffled_row_counts[0] < 2000


def test_lookup_preserves_duplicate_requests_and_reports_unmatched_keys(
    spark, either_join
):
    df = create_small_df(
        spark, [(key, f"row {key}") for key in range(200)], "key long, name string"
    )
    lookup_keys = [3] * 500 + list(range(150, 210)) + [None] * 40
    requests_df = create_small_df(
        spark, [(key, "why") for key in lookup_keys], "key long, reason string"
    )
    assert_rows(
        lookup_rows(df, requests_df, "key"),
        [(key, "why", f"row {key}") for key in lookup_keys if key and key < 200],
    )
    assert_rows(
        find_unmatched_keys(df, requests_df, "key"),
        [(None, 40), *((key, 1) for key in range(200, 210))],
    )


def test_upsert_keeps_latest_version_including_nulls(spark, either_join):
    ddl = "key string, version long, value long"
    versions_df = create_small_df(
        spark, [("a", 1, 1), ("a", 2, 2), ("b", 9, 9), ("c", 3, 3)], ddl
    )
    current_df = get_latest_rows(versions_df, "key", "version")
    updates_df = create_small_df(
        spark, [("a", 5, None), ("a", 4, 4), ("b", 6, 6), ("A", 7, 7)], ddl
    )
    merged_df = upsert(current_df, updates_df, "key", "version")
    expected = [("a", 5, None), ("b", 9, 9), ("c", 3, 3), ("A", 7, 7)]
    assert_rows(merged_df, expected)
    assert_rows(upsert(merged_df, updates_df, "key", "version"), expected)
