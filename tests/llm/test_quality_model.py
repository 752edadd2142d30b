"""Tests that the factorisation machine matches its pairwise definition, learns feature interactions, and scores any row."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from tablewright.frames import create_small_df
from tablewright.llm import quality_features, quality_model, queries
from tablewright.llm.quality_features import SparseRows
from tablewright.llm.quality_model import QualityModel, logits, loss_gradient
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    is_held_out,
    random_text,
    check_and_collect,
)
from tests.support import assert_rows, records, rows_of

DDL = "doc_id long, text string, kind string, stars double"
LABELS_DDL = "doc_id long, quality int"
PARAMETERS = np.random.default_rng(0).normal(size=(4, 6))
ROWS = SparseRows(
    np.array([0, 4, 5, 8]), np.array([0, 2, 3, 5, 1, 0, 1, 5]), np.linspace(0.2, 1.6, 8)
)


def test_sum_of_squares_identity_matches_pairwise_sum():
    for logit, start, end in zip(
        logits(PARAMETERS, ROWS)[0], ROWS.offsets, ROWS.offsets[1:]
    ):
        terms = [
            PARAMETERS[:, ROWS.indices[entry]] * ROWS.values[entry]
            for entry in range(start, end)
        ]
        pairwise_sum = sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        assert logit == pytest.approx(sum(term[0] for term in terms) + pairwise_sum)


def test_gradient_matches_finite_differences():
    labels = np.array([1, 0, 1])

    def compute_loss(parameters):
        return np.logaddexp(0, (1 - 2 * labels) * logits(parameters, ROWS)[0]).mean()

    feature_indices, gradient = loss_gradient(PARAMETERS, ROWS, labels)
    for (factor, position), derivative in np.ndenumerate(gradient):
        perturbed = PARAMETERS.copy()
        perturbed[factor, feature_indices[position]] += 1e-6
        assert derivative == pytest.approx(
            (compute_loss(perturbed) - compute_loss(PARAMETERS)) / 1e-6, abs=1e-4
        )


def test_learns_xor_interaction_and_handles_edge_cases(spark):
    def make_row(doc_id):
        text = random_text(doc_id, 30)
        return (
            doc_id,
            text.replace(" ", "; 1 ") if doc_id % 2 else text,
            ["code", "news"][doc_id // 2 % 2],
            1.0,
        )

    def get_label(doc_id):
        return int(doc_id % 2 != doc_id // 2 % 2)

    edge_case_rows = [
        (1000 + i, text, None, [None, float("nan"), -1e300][i % 3])
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows = [
        *map(make_row, range(400)),
        make_row(0),
        *edge_case_rows,
        (None, "no id", "news", 0.0),
    ]
    labels = [
        *((doc_id, get_label(doc_id)) for doc_id in range(300)),
        (0, None),
        (None, 1),
        (1000, 0),
        (1000, 1),
        (5000, 1),
    ]
    docs_df = make_corpus_df(spark, rows, DDL)
    model = QualityModel.fit(
        docs_df,
        create_small_df(spark, labels, LABELS_DDL),
        metadata=["kind", "stars"],
        n_tasks=2,
    )
    scores = check_and_collect(model.score(docs_df), "doc_id", "score")
    assert len(scores) == len(rows) and all(0 <= score <= 1 for _, score in scores)
    assert all(
        (score > 0.5) == get_label(doc_id)
        for doc_id, score in scores
        if doc_id in range(300, 400)
    )


def reference_features(text):
    """Yield (feature index, value) pairs for each statistic's interpolation knots (at most two nonzero) and each word hash bucket."""
    words = brute_force.split_words(text.translate(brute_force.ASCII_LOWERCASE_MAP))
    text_bytes = text.encode()
    features = quality_features
    bucket_counts = Counter(
        xxh3_64_intdigest(word.encode()) % features.WORD_BUCKETS for word in words
    )
    n_words = len(words)
    statistics = [
        math.sqrt(sum(map(text.count, group)) / len(text_bytes))
        for group in features.CHARACTER_GROUPS
    ] + [
        math.log(1 + n_words, features.LONG_TEXT),
        sum(map(len, words)) / n_words / features.LONG_WORD,
        sum(len(word) <= features.SHORT_WORD for word in words) / n_words,
        len(bucket_counts) / n_words,
        math.sqrt(max(bucket_counts.values()) / n_words),
        brute_force.text_statistics(" ".join(words))[4] / n_words,
        brute_force.text_statistics(text)[3] / (text.count("\n") + 1),
    ]
    for stat_index, value in enumerate(statistics):
        for knot in range(features.KNOTS):
            yield stat_index * features.KNOTS + knot, max(
                1 - abs(min(value, 1) * (features.KNOTS - 1) - knot), 0
            )
    yield from (
        (features.WORDS_START + bucket, math.sqrt(count / n_words))
        for bucket, count in bucket_counts.items()
    )


def test_scores_match_pairwise_sum_over_reference_features(spark):
    parameters = (
        np.random.default_rng(1)
        .normal(0, 0.1, (4, quality_features.N_FEATURES))
        .astype(np.float32)
    )
    texts, expected = [
        random_text(1, 60),
        "Buy now!\nBuy now!\n$ 12 #deal, é",
        "a b c " * 9 + "w" * 900,
    ], []
    for doc_id, text in enumerate(texts):
        terms = [
            parameters[:, index].astype(float) * value
            for index, value in reference_features(text)
        ]
        logit = sum(term[0] for term in terms) + sum(
            left[1:] @ right[1:] for left, right in combinations(terms, 2)
        )
        expected.append((doc_id, 1 / (1 + math.exp(-logit))))
    scored_df = QualityModel(parameters, ()).score(
        make_corpus_df(spark, enumerate(texts))
    )
    assert_rows(scored_df.select("doc_id", "score"), expected, tolerance=1e-5)


def test_held_out_labels_do_not_affect_scores_and_training_set_is_capped(
    spark, tmp_path
):
    docs_df = make_corpus_df(
        spark, [(n, random_text(n, 20) + " $" * (n % 2)) for n in range(60)]
    )
    scores = []
    for flip in (False, True):
        labels_df = create_small_df(
            spark,
            [(n, n % 2 ^ (flip and is_held_out(n))) for n in range(60)],
            LABELS_DDL,
        )
        for table_name, df in {"documents": docs_df, "labels": labels_df}.items():
            df.write.parquet(f"{tmp_path}/{flip}/{table_name}.parquet")
        scores.append(
            sorted(rows_of(queries.quality_classifier(spark, f"{tmp_path}/{flip}")))
        )
    assert scores[0] == scores[1]
    assert (
        quality_model._build_training_examples(
            docs_df, labels_df, "quality", (), max_examples=25
        ).count()
        == 25
    )


def test_empty_training_set_scores_one_half(spark):
    docs_df = make_corpus_df(spark, [(1, "text"), (2, None)])
    model = QualityModel.fit(docs_df, create_small_df(spark, [], LABELS_DDL))
    assert check_and_collect(model.score(docs_df), "score") == [(0.5,), (0.5,)]
    assert check_and_collect(model.score(docs_df.limit(0)), "score") == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_labels = {
        label["doc_id"]: label["quality"] for label in records(sample_dir, "labels")
    }
    predictions = rows_of(queries.quality_classifier(spark, sample_dir))
    assert len(predictions) == len(records(sample_dir, "documents"))
    held_out_pairs = [
        (true_labels[doc_id], predicted)
        for doc_id, held_out, _, predicted in predictions
        if held_out and doc_id in true_labels
    ]
    assert np.mean([label == predicted for label, predicted in held_out_pairs]) > 0.93
