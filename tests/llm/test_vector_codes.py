"""Compare product quantization codes, errors and codebooks against brute force. All vectors are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col, lit

from tablewright.llm import part_trie, queries
from tablewright.llm.part_trie import PartTrie
from tablewright.llm.vector_codes import ProductQuantizer
from tests.llm import brute_force
from tests.llm.support import assert_same_rows, make_corpus_df, check_and_collect
from tests.support import assert_scalable_plan, get_physical_plan, records, rows_of

DDL = "vec_id long, embedding array<float>, label int"


def small_integer_arrays(max_rows):
    return arrays(
        np.int16,
        st.tuples(st.integers(1, max_rows), st.just(4)),
        elements=st.integers(-1, 2),
    )


@settings(deadline=None)
@given(small_integer_arrays(80), small_integer_arrays(5), st.sampled_from([1, 3, 2048]))
def test_trie_finds_lowest_index_nearest_centroid_for_any_batch_size(
    subvectors, codebook, batch_size
):
    trie, row_to_leaf = PartTrie.build(subvectors)
    with patch.object(part_trie, "RUN_NODES", batch_size):
        (centroid_ids, errors), (counts, sums) = trie.nearest(
            codebook
        ), trie.weighted_sums(codebook)
    distances = np.square(subvectors[:, None] - codebook).sum(axis=2)
    assert trie.leaves.tolist() == sorted(map(list, {*map(tuple, subvectors.tolist())}))
    assert centroid_ids[row_to_leaf].tolist() == distances.argmin(axis=1).tolist()
    assert errors[row_to_leaf].tolist() == distances.min(axis=1).tolist()
    clusters = [
        subvectors[distances.argmin(axis=1) == centroid_id]
        for centroid_id in range(len(codebook))
    ]
    assert (counts.tolist(), sums.tolist()) == (
        list(map(len, clusters)),
        [cluster.sum(axis=0).tolist() for cluster in clusters],
    )


def expected_rows(valid_rows):
    codebooks, codes = brute_force.product_quantize(
        [vector for _, vector, _ in valid_rows]
    )
    digest = sha256(
        ",".join(
            str(x) for codebook in codebooks for centroid in codebook for x in centroid
        ).encode()
    ).hexdigest()
    error_by_label = Counter()
    for (*_, label), (_, error) in zip(valid_rows, codes):
        error_by_label[label] += error
    return [
        (key, code.hex(), error, error_by_label[label], digest)
        for (key, _, label), (code, error) in zip(valid_rows, codes)
    ]


@pytest.mark.parametrize("n_rows", [3, 300])
def test_drops_invalid_vectors_and_handles_duplicates_and_ties(
    spark, tmp_path, either_join, n_rows
):
    rng = random.Random(n_rows)
    values = [-20.0, -0.5, -(2**-13), 0.0, 2**-12, 0.5]
    vectors = [
        [0.25] * 24 if key % 3 == 0 else rng.choices(values, k=24)
        for key in range(n_rows)
    ]
    valid_rows = [
        (key, vector, rng.choice([None, 1, 2])) for key, vector in enumerate(vectors)
    ]
    valid_rows += [valid_rows[-1], (None, [1.5] * 24, None)]
    invalid_vectors = [
        None,
        [],
        [1.0] * 8,
        [1.0] * 23,
        *([0.0] * 23 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = valid_rows + [
        (-key, vector, 1) for key, vector in enumerate(invalid_vectors, 1)
    ]
    make_corpus_df(spark, rng.sample(rows, len(rows)), DDL).repartition(
        3
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_same_rows(
        rows_of(queries.vector_code_compression(spark, str(tmp_path))),
        expected_rows(valid_rows),
    )


def test_sample_embedding_codes_match_brute_force(spark, sample_dir):
    rows = sorted(tuple(row.values()) for row in records(sample_dir, "embeddings"))
    result_df = queries.vector_code_compression(spark, sample_dir)
    assert_scalable_plan(result_df)
    assert_same_rows(rows_of(result_df), expected_rows(rows))


def test_long_vectors_round_trip_within_half_a_quantization_step_without_shuffle(spark):
    vectors = np.random.default_rng(0).normal(size=(5, 3000)).tolist()
    df = make_corpus_df(
        spark, enumerate(vectors), "`번호` long, `값.1` array<double>"
    ).withColumn("CODE", lit("old"))
    quantizer = ProductQuantizer.fit(
        df, "값.1", key="번호", n_parts=2, rounds=1, scale=100
    )
    decoded_df = quantizer.encode(df, "값.1").withColumn(
        "decoded", quantizer.decode(col("code"))
    )
    assert "Exchange" not in get_physical_plan(decoded_df)
    actual = sorted(check_and_collect(decoded_df, "`번호`", "error", "decoded"))
    assert actual == [
        (key, 0, pytest.approx(vector, abs=0.005)) for key, vector in enumerate(vectors)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, [], 1)]], ids=["empty", "unusable"]
)
def test_input_without_valid_vectors_returns_no_rows(spark, tmp_path, rows):
    make_corpus_df(spark, rows, DDL).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert rows_of(queries.vector_code_compression(spark, str(tmp_path))) == []


def test_fit_raises_when_distances_would_overflow(spark):
    with pytest.raises(OverflowError, match="scale below 4096"):
        ProductQuantizer.fit(make_corpus_df(spark, [(1, [1e9] * 8, 1)], DDL))
