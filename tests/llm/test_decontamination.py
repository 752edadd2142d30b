"""Tests that benchmark items are detected verbatim or with changed slot values, without false positives. All items are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright.llm import decontamination, queries
from tablewright.llm.decontamination import mark_contaminated
from tablewright.llm.templates import NAME, NUMBER, WORD, to_template, tokenize
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_same_rows,
    make_corpus_df,
    random_text,
    check_and_collect,
)
from tests.support import records, rows_of

BENCHMARK_DDL = "item_id long, text string"
QUESTION_TEMPLATE = "{} buys {} of rope and gives {} to {} at noon. How much does {} have left after {} has gone home?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "12 meters", "3 meters", "Ann", "Tom", "Ann"
)
GERMAN_TEXT = "die große straße führt am fluß entlang bis zum weißen schloß und dann schließlich nach außen"
BENCHMARK = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, random_text(1, 40)),
    (3, GERMAN_TEXT),
    (None, "what do blue herons eat"),
]
BENCHMARK += [(5, None), (6, ""), (7, "too short")]


def test_template_has_one_slot_per_name_and_per_number_with_unit():
    text = "Li Wei ran twenty-one miles, 1,200.5km for 3€ on foot"
    template = to_template(tokenize(pa.array(["größer", text])))
    tokens = [
        (text[start:end], token_type)
        for start, end, token_type in zip(
            template.starts, template.ends, template.types
        )
    ]
    assert tokens[1:] == [
        *[
            ("Li Wei", NAME),
            ("ran", WORD),
            ("twenty-one miles", NUMBER),
            ("1,200.5km", NUMBER),
        ],
        *[("for", WORD), ("3€", NUMBER), ("on", WORD), ("foot", WORD)],
    ]


@settings(deadline=None)
@given(st.lists(st.text() | st.text("aA1.ß $"), min_size=1, max_size=4))
def test_tokenization_is_independent_of_batching(texts):
    def get_tokens(batch):
        template = to_template(tokenize(pa.array(batch)))
        return list(
            zip(template.types, template.values, template.starts, template.ends)
        )

    assert get_tokens(texts) == [
        token for text in texts for token in get_tokens([text])
    ]


def test_flags_copies_and_changed_slot_values_but_not_inconsistent_slots(
    spark, either_join
):
    cases = {
        ORIGINAL_QUESTION: [(1, False)],
        ORIGINAL_QUESTION.upper().replace(" ", ",\n"): [(1, False)],
        QUESTION_TEMPLATE.format(
            "Mary Jane", "7.5 feet", "two feet", "Omar", "Mary Jane", "Omar"
        ): [(1, True)],
        QUESTION_TEMPLATE.format("Kim", "9 yards", "4 hours", "Lee", "Max", "Eva"): [],
        random_text(1, 13): [(2, False)],
        random_text(1, 12): [],
        f"{GERMAN_TEXT.upper()} {random_text(1, 40)}": [(2, False), (3, False)],
        "what do blue herons eat?": [(None, False)],
        "what do blue herons want? too short": [],
    }
    cases = {
        f"{random_text(7, 30)}. {passage} {random_text(8, 30)}": matches
        for passage, matches in cases.items()
    }
    cases |= dict.fromkeys(EDGE_CASE_TEXTS, []) | {
        f"{EDGE_CASE_TEXTS[-1]} {ORIGINAL_QUESTION}": [(1, False)]
    }
    rows = [*enumerate(cases), *[(None, text) for text in list(cases)[2:4]] * 2]
    marked_df = mark_contaminated(
        make_corpus_df(spark, rows), make_corpus_df(spark, BENCHMARK, BENCHMARK_DDL)
    )
    actual = check_and_collect(marked_df, "doc_id", "text", "contaminated", "matches")
    assert_same_rows([row[:2] for row in actual], rows)
    for _, text, contaminated, matches in actual:
        assert [
            (match["item_id"], match["n_changed_slots"] > 0) for match in matches
        ] == cases[text]
        assert contaminated == bool(matches)
        if text and ORIGINAL_QUESTION in text:
            assert (
                text[matches[0]["start"] : matches[0]["end"]],
                matches[0]["coverage"],
            ) == (ORIGINAL_QUESTION[:-1], 1)


def assert_matches(spark, items, cases):
    marked_df = mark_contaminated(
        make_corpus_df(spark, enumerate(cases)),
        make_corpus_df(spark, enumerate(items), BENCHMARK_DDL),
    )
    actual = check_and_collect(marked_df, "text", "matches")
    assert {
        text: [(match["item_id"], match["n_changed_slots"]) for match in matches]
        for text, matches in actual
    } == cases


def test_matches_long_items_with_few_word_boundaries(spark):
    # These questions are synthetic test data.
    chinese = "如果园丁每天早晨都给花园里的玫瑰浇水，那么到了秋天花园会变成什么样子？"
    japanese = "青い鷺の食べ物について、次のうち正しいものはどれですか。"
    cases = {
        chinese: [(0, 0)],
        f"老师问我们{chinese[:-1]}呢": [(0, 0)],
        f"問題は{japanese}": [(1, 0)],
        "山の天気に関して、次のうち正しいものはどれですか。": [],
        "Now define heron thermoregulation, please.": [(2, 0)],
        "define heron migration": [],
    }
    assert_matches(spark, [chinese, japanese, "Define heron thermoregulation."], cases)


def test_matches_slot_heavy_items_with_changed_numbers(spark):
    def make_mean_question(start, count):
        return f"Find the mean of {', '.join(map(str, range(start, start + count)))}."

    # These questions are synthetic test data.
    items = [
        "What is 12 + 35 - 7 * 4?",
        make_mean_question(10, 30),
        "Who is Wilhelmina Quillfeather?",
        "Simplify 18 * 18 / 6 + 18",
    ]
    cases = {
        items[0]: [(0, 0)],
        "So what is 81+6-20*3? Nobody knew.": [(0, 4)],
        "What is 81 * 6 + 20 - 3? Score is 81, 6, 20, 3.": [],
        "What is 81 + 6": [],
        "- 20 * 3": [],
        make_mean_question(100, 30): [(1, 30)],
        "Who is Tom? This is Ann.": [],
        "Simplify 5 * 5 / 2 + 5": [(3, 4)],
        "Simplify 5 * 7 / 2 + 9": [],
    }
    assert_matches(spark, items, cases | dict.fromkeys(EDGE_CASE_TEXTS, []))


def test_short_items_match_only_whole_lines(spark):
    cases = {
        "17 * 23 = ?": [(0, 0)],
        "Homework\r\n 17*23=?\r\nTOO  SHORT.": [(0, 0), (1, 0)],
        "17 + 23 = ?\nThe rope is too short": [],
        "x\n\ny": [(2, 0)],
        "x\nz\ny": [],
    }
    assert_matches(
        spark,
        ["17 * 23 = ?", "too short", "x\ny", " \n"],
        cases | dict.fromkeys(EDGE_CASE_TEXTS, []),
    )


def test_sentence_initial_words_are_not_names_and_number_slots_include_units(spark):
    walk_template = (
        "If {} walks to the old mill every day, how far does {} walk in a year?"
    )
    late_template = (
        "Yesterday {} came late although {} had promised yesterday to come early"
    )
    price_template = "A pen costs {} and a book costs {}. What do both cost together?"
    items = [
        "What is the capital of France?",
        walk_template.format("Tom", "Tom"),
        late_template.format("Tom", "Tom"),
    ]
    items.append(price_template.format("$12", "$5"))
    cases = {
        "Lima is the capital of Peru and lies on the coast": [],
        "What is the capital of Peru?": [(0, 1)],
        walk_template.format("Kim", "Kim"): [(1, 2)],
        walk_template.format("Kim", "Eva"): [],
        late_template.format("Kim", "Kim"): [(2, 2)],
        late_template.format("Kim", "Eva"): [],
        price_template.format("20 euros", "8 euros"): [(3, 2)],
    }
    assert_matches(spark, items, cases)


def test_shared_instruction_is_not_flagged_and_is_filtered_before_join(
    spark, monkeypatch
):
    join_counts = []
    original_alignments = decontamination._alignments
    monkeypatch.setattr(
        decontamination,
        "_alignments",
        lambda joined_df: join_counts.append(joined_df.count())
        or original_alignments(joined_df),
    )
    instruction = random_text(-1, 17)
    other_instruction = random_text(-2, 17)
    items = [f"{instruction} {random_text(10 + n, 12)}" for n in range(200)]
    items += [f"{other_instruction} add {n} to {n + 500}" for n in range(200)] + [
        f"{instruction} blue herons"
    ]
    cases = {
        f"{instruction} {random_text(300 + n, 5)}. {other_instruction}": []
        for n in range(200)
    }
    cases |= {
        items[7]: [(7, 0)],
        random_text(18, 12): [(8, 0)],
        items[400]: [(400, 0)],
        f"{instruction} blue whales": [],
    }
    cases |= {
        f"{other_instruction} add 7777 to 1": [(200, 2)],
        items[205]: [(200, 2), (205, 0)],
    }
    assert_matches(spark, items, cases)
    assert join_counts[0] < 100


def test_matches_agree_with_brute_force_alignment(spark):
    rng = random.Random(3)
    names = ["Tom", "Ann", "Kim", "Eva"]

    def perturb_tokens(tokens, noise_rate):
        substitutions = {
            token: rng.choice(names) if token in names else str(rng.randrange(4))
            for token in tokens
        }
        tokens = [
            token if token.islower() else substitutions[token] for token in tokens
        ]
        return [
            rng.choice(["other", "Omar", "9"]) if rng.random() < noise_rate else token
            for token in tokens
        ]

    items = [
        [
            (
                rng.choice([word] * 2 + [rng.choice(names), str(rng.randrange(3))])
                if position % 2
                else word
            )
            for position, word in enumerate(random_text(n, 6 + n).split())
        ]
        for n in range(25)
    ]
    texts = [
        [
            "before",
            *perturb_tokens(rng.choice(items), n % 3 / 20)[n % 4 :],
            "afterwards",
        ]
        for n in range(300)
    ]
    doc_rows, benchmark_rows = (
        list(enumerate(map(", ".join, token_lists))) for token_lists in (texts, items)
    )
    marked_df = mark_contaminated(
        make_corpus_df(spark, doc_rows),
        make_corpus_df(spark, benchmark_rows, BENCHMARK_DDL),
    )
    matched_item_ids = (
        [
            item_id
            for item_id, item in enumerate(items)
            if brute_force.contains_benchmark_item(text, item)
        ]
        for text in texts
    )
    expected = dict(enumerate(matched_item_ids))
    assert dict(check_and_collect(marked_df, "doc_id", "matches.item_id")) == expected
    assert 50 < sum(map(bool, expected.values())) < 250


def test_empty_tables(spark):
    docs_df = make_corpus_df(spark, [(1, ORIGINAL_QUESTION)])
    benchmark_df = make_corpus_df(spark, BENCHMARK, BENCHMARK_DDL)
    assert check_and_collect(
        mark_contaminated(docs_df, benchmark_df.limit(0)), "contaminated", "matches"
    ) == [(False, [])]
    assert (
        check_and_collect(
            mark_contaminated(docs_df.limit(0), benchmark_df), "contaminated"
        )
        == []
    )


def test_sample_contamination_matches_substring_search(spark, sample_dir):
    items = [
        (item["item_id"], item["text"].casefold())
        for item in records(sample_dir, "benchmark")
    ]
    texts = {
        doc["doc_id"]: doc["text"].casefold()
        for doc in records(sample_dir, "documents")
    }
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            rows_of(
                queries.benchmark_decontamination(spark, sample_dir).select(
                    "doc_id", "item_ids"
                )
            )
        )
        == expected
    )
