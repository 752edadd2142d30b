"""Tests that language profiles are sums of trigram vectors (bound letter vectors) and classify held-out texts correctly."""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from itertools import cycle

import numpy as np
import pyarrow as pa

from tablewright.llm import queries
from tablewright.llm.language_id import (
    LanguageProfiles,
    sum_trigram_vectors,
    letter_vectors,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_corpus_df,
    is_held_out,
    random_text,
    check_and_collect,
)
from tests.support import assert_rows, records, rows_of

DDL = "doc_id long, text string, lang string"
SYNTHETIC_LANGUAGES = {
    "aa": SYLLABLES,
    "bb": [syllable[::-1] for syllable in SYLLABLES],
    "cc": "да но ли мы ру ск".split(),
}


def reference_profile(text, dimensions):
    @cache
    def encode_letter(character, rotation):
        bits = letter_vectors(
            np.array([0 if character == " " else ord(character)]), dimensions
        )
        return np.roll(
            1 - 2 * np.unpackbits(bits.view(np.uint8)).astype(int), 64 * rotation
        )

    words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    counts = Counter(
        trigram for word in words for trigram in zip(word, word[1:], word[2:])
    )
    return sum(
        n.bit_length() * encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
        for (a, b, c), n in counts.items()
    )


def test_trigram_vector_sum_matches_reference_profile():
    texts = [
        "Éa, éa 12 éa!b",
        "",
        "".join(np.random.default_rng(0).choice(list("abcdefghijklmno "), 4000)),
    ]
    for text, profile in zip(
        texts, sum_trigram_vectors(pa.array(texts), np.arange(3), 256)
    ):
        assert (profile == reference_profile(text, 256)).all()


def test_query_predicts_nearest_prototype_without_label_leakage(spark, tmp_path):
    true_langs = dict(zip(range(60), cycle(SYNTHETIC_LANGUAGES)))
    texts = {
        doc_id: random_text(doc_id, 1 + doc_id % 20, SYNTHETIC_LANGUAGES[lang])
        for doc_id, lang in true_langs.items()
    }
    rows = [
        (doc_id, text, "leaked" if is_held_out(doc_id) else true_langs[doc_id])
        for doc_id, text in texts.items()
    ]
    make_corpus_df(spark, rows, DDL).write.parquet(f"{tmp_path}/documents.parquet")
    profiles = {doc_id: reference_profile(text, 2048) for doc_id, text in texts.items()}
    prototypes = {
        lang: sum(profiles[doc_id] for doc_id, _, label in rows if label == lang)
        for lang in SYNTHETIC_LANGUAGES
    }
    expected = []
    for doc_id, profile in profiles.items():
        score, lang = max(
            (profile @ p / np.linalg.norm(profile) / np.linalg.norm(p), lang)
            for lang, p in prototypes.items()
        )
        expected.append((doc_id, is_held_out(doc_id), lang, score))
    assert_rows(queries.language_id(spark, str(tmp_path)), expected)


def test_identifies_synthetic_languages_and_handles_edge_cases(spark):
    train_rows = [
        (doc_id, random_text(doc_id, 80, SYNTHETIC_LANGUAGES[lang]), lang)
        for doc_id in range(10)
        for lang in SYNTHETIC_LANGUAGES
    ]
    train_rows += [
        (20, None, "aa"),
        (21, "123", "no letters"),
        (22, "unlabelled", None),
    ]
    train_rows += [
        (doc_id, text, "dd") for doc_id, text, lang in train_rows if lang == "cc"
    ]
    profiles = LanguageProfiles.fit(make_corpus_df(spark, train_rows, DDL))
    assert profiles.languages == ("aa", "bb", "cc", "dd")
    assert (
        profiles.prototypes
        == LanguageProfiles.fit(make_corpus_df(spark, train_rows[::-1], DDL)).prototypes
    ).all()

    rows = [
        (None, random_text(99, 12, syllables).upper(), lang)
        for lang, syllables in SYNTHETIC_LANGUAGES.items()
    ] * 2
    rows += [
        (doc_id, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, "완전히 다른 문자로 쓴 글"])
    ]
    actual = check_and_collect(
        profiles.identify(make_corpus_df(spark, rows, DDL)),
        "text",
        "lang",
        "lang_pred",
        "score",
    )
    assert len(actual) == len(rows)
    for text, lang, predicted, score in actual:
        if not any(map(str.isalpha, text or "")):
            assert (predicted, score) == ("und", 0)
        elif lang or text == EDGE_CASE_TEXTS[-1]:
            assert predicted == (lang or "aa") and 0.3 < score <= 1
        else:
            assert predicted in profiles.languages and 0 <= score < 0.1


def test_empty_training_set_predicts_undetermined(spark):
    empty_df = make_corpus_df(spark, [], DDL)
    profiles = LanguageProfiles.fit(empty_df)
    assert check_and_collect(
        profiles.identify(make_corpus_df(spark, [(1, "words")])), "lang_pred", "score"
    ) == [("und", 0)]
    assert check_and_collect(profiles.identify(empty_df), "lang_pred") == []


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    true_langs = {
        doc["doc_id"]: doc["lang"] for doc in records(sample_dir, "documents")
    }
    predictions = rows_of(queries.language_id(spark, sample_dir))
    assert len(predictions) == len(true_langs)
    assert (
        np.mean(
            [
                predicted == true_langs[doc_id]
                for doc_id, held_out, predicted, _ in predictions
                if held_out
            ]
        )
        > 0.97
    )
