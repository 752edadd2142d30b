"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector. A trigram vector is the element-wise product of its
three letter vectors, each rotated by its position. A text profile is the sum of its trigram vectors, and
a language prototype is the sum of its text profiles. The prediction is the language whose prototype has
the highest cosine similarity. Letter vectors are derived from code points, so the model stores only one
vector per language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from tablewright.functions.columns import col
from tablewright.llm.batches import (
    GOLDEN_GAMMA,
    chunk_bounds,
    mix64,
    run_starts,
    offsets_to_segment_ids,
    unique_with_counts,
    with_arrow_columns,
)
from tablewright.llm.documents import text_or_empty
from tablewright.llm.words import Characters

UNDETERMINED = "und"
WORD_BITS = 64
# Number of trigram vectors to materialize at a time.
TRIGRAM_BLOCK = 1024


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one row of pseudorandom bits per code point, packed into 64-bit words.

    A set bit represents -1, so XOR is equivalent to element-wise multiplication.
    """
    word_indices = np.arange(1, dimensions // WORD_BITS + 1, dtype=np.uint64)
    return mix64(
        mix64(code_points.astype(np.uint64))[:, None] + word_indices * GOLDEN_GAMMA
    )


def _trigram_counts(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and the code, text index and count of each distinct (trigram, text), sorted by trigram."""
    characters = Characters.split(texts)
    lowercase_table = characters.table(
        lambda character: ord(character.lower()[0]) if character.isalpha() else 0,
        np.int64,
    )
    alphabet = np.unique(lowercase_table[characters.alphabet])
    letters = np.searchsorted(alphabet, lowercase_table)[characters.points]
    # Non-letters map to 0, the word separator. Trigrams with a separator in the middle are excluded.
    codes = (letters[:-2] * len(alphabet) + letters[1:-1]) * len(alphabet) + letters[2:]
    pairs, counts = unique_with_counts(
        (codes * len(texts) + offsets_to_segment_ids(characters.offsets)[1:-1])[
            letters[1:-1] > 0
        ]
    )
    return alphabet, *np.divmod(pairs, len(texts)), counts


def sum_trigram_vectors(
    texts: pa.Array, target_rows: np.ndarray, dimensions: int
) -> np.ndarray:
    """Sum the trigram vectors of text ``i`` into row ``target_rows[i]`` of the result.

    Each trigram is weighted by ``1 + floor(log2(count))`` within its text, so a repeated phrase cannot
    dominate the profile. All sums are integer-valued and independent of how texts are batched.
    """
    alphabet, codes, text_indices, counts = _trigram_counts(texts)
    vectors = letter_vectors(alphabet, dimensions)
    rotated = [np.roll(vectors, shift, axis=1) for shift in (2, 1, 0)]
    offsets = np.append(run_starts(codes), len(codes))
    rows = target_rows[text_indices]
    weights = np.frexp(counts)[1]
    profiles = np.zeros((target_rows.max() + 1, dimensions))
    for start in range(0, len(offsets) - 1, TRIGRAM_BLOCK):
        block_offsets = offsets[start : start + TRIGRAM_BLOCK + 1]
        letters = np.unravel_index(codes[block_offsets[:-1]], [len(alphabet)] * 3)
        trigram_vectors = (
            rotated[0][letters[0]] ^ rotated[1][letters[1]] ^ rotated[2][letters[2]]
        )
        entries = slice(block_offsets[0], block_offsets[-1])
        flat_indices = rows[entries] * len(trigram_vectors) + offsets_to_segment_ids(
            block_offsets
        )
        weight_matrix = np.bincount(
            flat_indices, weights[entries], len(profiles) * len(trigram_vectors)
        ).reshape(len(profiles), -1)
        negative_weights = weight_matrix.astype(np.float32) @ np.unpackbits(
            trigram_vectors.view(np.uint8), axis=1
        ).astype(np.float32)
        profiles += weight_matrix.sum(axis=1, keepdims=True) - 2 * negative_weights
    return profiles


def _build_partial_prototypes(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = defaultdict(float)
    for batch in batches:
        for start, end in chunk_bounds(batch["text"]):
            languages = batch["lang"][start:end].dictionary_encode()
            profiles = sum_trigram_vectors(
                batch["text"][start:end], languages.indices.to_numpy(), dimensions
            )
            for language, profile in zip(languages.dictionary.to_pylist(), profiles):
                sums[language] += profile
    if sums:
        yield pa.record_batch({"lang": list(sums), "profile": list(sums.values())})


def _predict_languages(
    languages: Sequence[str], prototypes: np.ndarray, texts: pa.Array
) -> list:
    if not languages:
        return [[UNDETERMINED] * len(texts), np.zeros(len(texts))]
    profiles = sum_trigram_vectors(texts, np.arange(len(texts)), prototypes.shape[1])
    norm_products = np.outer(
        np.linalg.norm(profiles, axis=1), np.linalg.norm(prototypes, axis=1)
    )
    similarities = profiles @ prototypes.T / np.maximum(norm_products, 1)
    predictions = np.where(
        profiles.any(axis=1), similarities.argmax(axis=1), len(languages)
    )
    return [
        pa.array([*languages, UNDETERMINED]).take(predictions),
        similarities.max(axis=1).clip(0, 1),
    ]


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted language identifier: sorted language labels and their prototype vectors."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(
        cls, docs: DataFrame, label: str = "lang", *, dimensions: int = 2048
    ) -> LanguageProfiles:
        """Fit one prototype per language on the untruncated ``text`` of every row, including duplicates.

        Rows with a null ``label`` or no letters are ignored. Empty input gives a model with no languages.
        """
        if dimensions % WORD_BITS or dimensions < 3 * WORD_BITS:
            raise ValueError(
                f"the dimensions must be a multiple of {WORD_BITS} from {3 * WORD_BITS} up"
            )
        sums = (
            docs.select(
                col(label).cast("string").alias("lang"), text_or_empty().alias("text")
            )
            .where("lang IS NOT NULL")
            .mapInArrow(
                partial(_build_partial_prototypes, dimensions),
                "lang string, profile array<double>",
            )
            .select("lang", posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .toArrow()
            .sort_by([("lang", "ascending"), ("dimension", "ascending")])
        )
        prototypes = sums["value"].to_numpy().reshape(-1, dimensions)
        is_nonzero = prototypes.any(axis=1)
        return cls(
            tuple(sums["lang"].to_numpy()[::dimensions][is_nonzero]),
            prototypes[is_nonzero],
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the predicted language as ``lang_pred`` and its cosine similarity, clipped at 0, as ``score``.

        Ties resolve to the first language in order. Texts that are null or have no letters get ``und``
        with score 0, as do all texts if the model has no languages. Duplicate rows get the same result,
        other columns are preserved regardless of name, and empty input returns no rows.
        """
        predict = partial(_predict_languages, self.languages, self.prototypes)
        return with_arrow_columns(
            docs, predict, [text_or_empty()], "lang_pred string, score double"
        )
