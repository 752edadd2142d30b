"""Tests that shards have balanced byte sizes and contiguous slots for any key or size distribution."""

from __future__ import annotations

import random
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tablewright.llm import queries
from tablewright.llm.sharding import assign_shards, content_key, write_shards
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_corpus_df,
    check_and_collect,
)
from tests.support import assert_scalable_plan, get_physical_plan, records, rows_of


def shard_sizes(assignments):
    """Return the total bytes per shard from (size, shard, slot) rows, asserting that slots are contiguous."""
    shards = defaultdict(list)
    for size, shard, slot in assignments:
        shards[shard].append((slot, size))
    assert all(
        sorted(slot for slot, _ in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return {shard: sum(size for _, size in rows) for shard, rows in shards.items()}


def test_splits_hot_key_across_shards_and_keeps_small_groups_together(spark):
    text = "IF(id % 3 = 0, repeat('hot', 20), concat(id DIV 6, repeat('é', int(id DIV 6 % 50))))"
    docs_df = spark.range(60_000).selectExpr("id AS doc_id", f"{text} AS text")
    sharded_df = assign_shards(docs_df, 7, tolerance=0.002)
    assert_scalable_plan(sharded_df)
    assert get_physical_plan(sharded_df).count(
        "Exchange"
    ) == 1 and "Python" not in get_physical_plan(sharded_df)
    rows = rows_of(sharded_df)
    sizes = shard_sizes(row[2:] for row in rows)
    assert sizes == pytest.approx(
        dict.fromkeys(range(7), sum(sizes.values()) / 7), rel=0.002
    )
    assignments = {
        (text, shard) for _, text, _, shard, _ in rows if not text.startswith("hot")
    }
    assert len(assignments) == len(dict(assignments))
    assert_same_rows(
        rows_of(assign_shards(docs_df.repartition(3), 7, tolerance=0.002)), rows
    )


@pytest.mark.parametrize("shared_id", ["NULL", "7"])
def test_slot_numbering_for_heavily_duplicated_row_is_spread_across_tasks(
    spark, shared_id
):
    columns = (
        f"IF(id % 3 = 0, {shared_id}, id) AS doc_id",
        "IF(id % 3 = 0, 'again', string(id)) AS text",
    )
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set(
        "spark.sql.adaptive.coalescePartitions.enabled", "false"
    )
    docs_df = no_coalesce_session.range(30_000).selectExpr(*columns)
    rows = rows_of(assign_shards(docs_df, 4).withColumn("task", spark_partition_id()))
    assert_same_rows([row[:2] for row in rows], rows_of(docs_df))
    shard_sizes(row[2:5] for row in rows)
    shards, slots, tasks = zip(*(row[3:] for row in rows if row[1] == "again"))
    assert len(set(shards)) == 1 and max(slots) - min(slots) == 9_999
    assert max(Counter(tasks).values()) < 2_500


def test_rows_with_skewed_keys_are_ordered_by_doc_id(spark):
    key_expr = f"CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN 2000 WHEN 2 THEN {2**63 - 1} ELSE id END AS copy"
    docs_df = spark.range(4_000).selectExpr(
        "IF(id < 8, NULL, id * 37 % 4001) AS doc_id", "'same' AS text", key_expr
    )
    assignments = sorted(
        rows_of(assign_shards(docs_df, 5, key=col("copy"))), key=lambda row: row[4:]
    )
    shard_sizes(row[3:] for row in assignments)
    assert [row[:3] for row in assignments] == rows_of(
        docs_df.orderBy("copy", "doc_id")
    )


def test_shards_and_slots_are_ordered_by_custom_key(spark):
    ids = [None, -(2**63), *range(-500, 497), 2**63 - 1]
    sharded_df = assign_shards(
        make_corpus_df(spark, [(doc_id, "same") for doc_id in ids]),
        4,
        key=col("doc_id"),
        tolerance=0,
    )
    assert sorted(check_and_collect(sharded_df, "shard", "slot", "doc_id")) == [
        (*divmod(n, 250), ids[n]) for n in range(1000)
    ]


def test_query_shard_boundaries_match_prefix_sum_reference(spark, tmp_path):
    rng = random.Random(0)
    docs_df = make_corpus_df(
        spark, [(n, "é" * rng.randrange(200, 900)) for n in range(500)]
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    sorted_rows = sorted(rows_of(docs_df.select(content_key(), "doc_id", "text")))
    offsets = list(
        accumulate((len(text.encode()) + 1 for *_, text in sorted_rows), initial=0)
    )
    starts = [
        min(
            range(501), key=lambda index: abs(offsets[index] - offsets[-1] * shard / 16)
        )
        for shard in range(16)
    ]
    shards = [bisect_right(starts, index) - 1 for index in range(500)]
    expected = [
        (row[1], shard, index - starts[shard])
        for index, (row, shard) in enumerate(zip(sorted_rows, shards))
    ]
    assert_same_rows(
        rows_of(
            queries.sharding(spark, str(tmp_path)).select("doc_id", "shard", "slot")
        ),
        expected,
    )


@pytest.mark.parametrize("n_shards", [1, 40])
def test_all_edge_case_rows_are_assigned_a_shard(spark, n_shards):
    rows = [*enumerate(EDGE_CASE_TEXTS), *[(None, "twice")] * 2]
    actual = check_and_collect(
        assign_shards(make_corpus_df(spark, rows), n_shards),
        "doc_id",
        "size",
        "shard",
        "slot",
    )
    assert_same_rows(
        [row[:2] for row in actual],
        [(doc_id, len((text or "").encode()) + 1) for doc_id, text in rows],
    )
    assert set(shard_sizes(row[1:] for row in actual)) <= set(range(n_shards))


def test_empty_input_returns_no_rows(spark):
    assert check_and_collect(assign_shards(make_corpus_df(spark, []), 4), "shard") == []


def test_write_shards_writes_all_rows_partitioned_by_shard(spark, tmp_path):
    rows = [(doc_id, f"text {doc_id}") for doc_id in range(90)]
    write_shards(make_corpus_df(spark, rows), str(tmp_path / "shards"), 3)
    assert sorted(folder.name for folder in tmp_path.glob("shards/shard=*")) == [
        "shard=0",
        "shard=1",
        "shard=2",
    ]
    assert_same_rows(
        check_and_collect(
            spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
        ),
        rows,
    )


def test_sample_shard_sizes_are_within_one_document_of_the_mean(spark, sample_dir):
    texts = {
        doc["doc_id"]: doc["text"].encode() for doc in records(sample_dir, "documents")
    }
    actual = rows_of(
        queries.sharding(spark, sample_dir).select(
            "doc_id", "text_crc32", "size", "shard", "slot"
        )
    )
    assert_same_rows(
        [row[:3] for row in actual],
        [(n, zlib.crc32(text), len(text) + 1) for n, text in texts.items()],
    )
    sizes = shard_sizes(row[2:] for row in actual)
    assert sizes == pytest.approx(
        dict.fromkeys(range(16), sum(sizes.values()) / 16),
        abs=max(map(len, texts.values())),
    )
