"""Helpers for building and checking small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablewright.frames import create_small_df
from tests.support import rows_of

SYLLABLES = "ba ke li mo nu pra sti tho ven wex yal zor qui dra fel gon".split()
# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMNS = (
    "row",
    "text_hash",
    "hash",
    "digest",
    "key",
    "range",
    "group",
    "host",
    "count",
    "_group_rows",
    "a.b",
    "c d",
)


def random_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate random words. Texts from different seeds have almost no n-gram overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def make_near_duplicate(text: str, seed: int, n_edits: int) -> str:
    """Return a near-duplicate of ``text`` with ``n_edits`` words replaced."""
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(2)}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "x",
    "12 345 !?",
    "Ünï çödé 😀 한글 글 İ ß\x00\x1c é",
    "w" * 70_000,
    random_text(9999, 160_000),
]


def is_held_out(doc_id: int) -> bool:
    """Return whether the document is in the holdout set, which queries must not train on."""
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str = "doc_id long, text string"
) -> DataFrame:
    """Create a two-partition DataFrame, adding each of ``CONFLICTING_COLUMNS`` with its own name as the value."""
    return (
        create_small_df(spark, rows, ddl)
        .coalesce(2)
        .withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
    )


def check_and_collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns, asserting that ``CONFLICTING_COLUMNS`` passed through unchanged."""
    rows = rows_of(df.select(*columns, *(f"`{name}`" for name in CONFLICTING_COLUMNS)))
    assert all(row[len(columns) :] == CONFLICTING_COLUMNS for row in rows)
    return [row[: len(columns)] for row in rows]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order. Long rows are truncated in the failure message."""
    actual, expected = Counter(actual), Counter(expected)
    differences = [str(row)[:200] for row in actual - expected], [
        str(row)[:200] for row in expected - actual
    ]
    assert differences == ([], [])
