"""Tokenize texts into four representations: literal, lines, template and formula.

Tokens are case-folded runs of letters, digits or unit symbols; all other characters are delimiters.
Chinese and Japanese do not mark word boundaries, so each of their characters is a token.
A template replaces every name, and every number with its unit, with a typed placeholder, so that
"Ana walks 3 km" and "Li Wei walks twenty-one miles" match.
When that leaves too few plain words, a formula is more precise: it keeps names and arithmetic
operators, uses placeholders only for numbers and units, and forms a single window of any length.
An item too short for any of these is tokenized by line, with one token per line.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tablewright.llm.batches import GOLDEN_GAMMA, as_strings, mix64, lengths_to_offsets
from tablewright.llm.words import Characters

# Token types.
WORD, NUMBER, NAME, UNIT = range(4)
# Character classes. Lowercase and uppercase differ only in the lowest bit; the last two classes never form runs.
GAP = 0
DIGIT = 2
SIGN = 4
SMALL = 6
CAPITAL = 7
UNSPACED = 8
OPERATOR = 10
# Unicode name prefixes of Chinese and Japanese letters.
UNSPACED_SCRIPTS = ("CJK", "IDEOGRAPHIC", "HIRAGANA", "KATAKANA", "HALFWIDTH KATAKANA")
# Operators that Unicode does not classify as math symbols.
PLAIN_OPERATORS = "-*/^"

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion"""
# Words treated as units of length, mass, volume, time, speed, currency or proportion when they follow a number.
UNIT_WORDS = """mm cm m km meter meters metre metres centimeter centimeters centimetre centimetres kilometer kilometers
    kilometre kilometres inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints quart quarts gallon gallons
    sec second seconds min minute minutes h hour hours day days week weeks month months year years mph kph
    cent cents dollar dollars euro euros yen percent degree degrees"""
UNIT_SIGNS = "%‰°"
# English function words and verbs that often start a question. Never treated as names, even when capitalized.
OPENING_WORDS = """a an the this that these those each every all some any no both another
    he she it we you they his her its our your their my there here
    what which who whom whose when where why how if whether while because although since unless
    and or but so then now also not is are was were be do does did has have had can could should would must
    in on at to of for from by with without about after before during between among under over as
    answer calculate choose compute consider define describe determine evaluate explain find give given let list name
    select simplify solve suppose write"""

# Maps an array of hashes to a boolean set-membership mask.
MembershipTest = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Tokens:
    """The type, spelling hash and in-text span of each token. ``offsets`` marks the boundaries between texts."""

    types: np.ndarray
    values: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @cached_property
    def continues(self) -> np.ndarray:
        """Whether each token continues an unspaced run of letters, and therefore counts as half a word."""
        is_word = self.types == WORD
        mask = np.zeros(len(self.types) + 1, bool)
        mask[1:-1] = (self.starts[1:] == self.ends[:-1]) & is_word[1:] & is_word[:-1]
        mask[self.offsets] = False
        return mask[:-1]


def _character_class(operators: bool, character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        if unicodedata.name(character, "").startswith(UNSPACED_SCRIPTS):
            return UNSPACED
        return CAPITAL if character.isupper() else SMALL
    if operators and (category == "Sm" or character in PLAIN_OPERATORS):
        return OPERATOR
    return (
        DIGIT
        if category[0] == "N"
        else SIGN if category == "Sc" or character in UNIT_SIGNS else GAP
    )


def _spelling_hashes(char_hashes: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Compute a position-independent polynomial hash of each character run."""
    powers = np.cumprod(np.full(len(char_hashes), GOLDEN_GAMMA))
    # Shift every run to the end of the array, then cancel that power with its modular inverse.
    shifted = (
        np.add.reduceat(char_hashes * powers, run_starts) * powers[::-1][run_starts]
    )
    return mix64(shifted * np.uint64(pow(int(GOLDEN_GAMMA), -len(char_hashes), 2**64)))


def tokenize(texts: pa.Array, *, operators: bool = False) -> Tokens:
    """Split texts into tokens, inferring types from spelling alone. Capitalized words are treated as names."""
    characters = Characters.split(texts)
    codepoints = characters.points
    offsets = characters.offsets
    # ß uppercases to SS, so treat it as two letters.
    sharp_s = np.flatnonzero(codepoints == ord("ß"))
    codepoints = np.insert(codepoints, sharp_s, ord("ß"))
    inserted = sharp_s + np.arange(len(sharp_s))
    classes = characters.table(partial(_character_class, operators), np.uint8)[
        codepoints
    ]
    between_digits = 1 + np.flatnonzero(
        (classes[:-2] == DIGIT) & (classes[2:] == DIGIT)
    )
    classes[
        between_digits[np.isin(codepoints[between_digits], [ord("."), ord(",")])]
    ] = DIGIT

    run_starts = 1 + np.flatnonzero(
        ((classes[1:] ^ classes[:-1]) > 1) | (classes[1:] >= UNSPACED)
    )
    is_token = classes[run_starts] != GAP
    starts, ends = run_starts[is_token], run_starts[1:][is_token[:-1]]
    char_hashes = mix64(
        characters.table(lambda character: ord(character.casefold()[0]), np.uint64)
    )[codepoints]
    first, last = classes[starts], classes[ends - 1]
    types = (
        (first == DIGIT) * NUMBER
        + (first == SIGN) * UNIT
        + ((first == CAPITAL) & (last == SMALL)) * NAME
    )

    starts, ends = (
        positions - np.searchsorted(inserted, positions) for positions in (starts, ends)
    )
    token_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1] + 1, np.diff(token_offsets))
    values = _spelling_hashes(char_hashes, run_starts)[is_token]
    return Tokens(
        types.astype(np.int8),
        values,
        starts - text_starts,
        ends - text_starts,
        token_offsets,
    )


def _is_in(values: np.ndarray, words: str) -> np.ndarray:
    word_hashes = tokenize(pa.array([words])).values
    return pc.is_in(values, pa.array(word_hashes)).to_numpy(zero_copy_only=False)


def to_template(tokens: Tokens, is_common_word: MembershipTest | None = None) -> Tokens:
    """Merge the tokens of each name, or of each number and its unit, into a single placeholder.

    A capitalized word is not treated as a name if it is in ``OPENING_WORDS`` or matches ``is_common_word``.
    """
    types = tokens.types.copy()
    names = np.flatnonzero(tokens.types == NAME)
    is_stopword = _is_in(tokens.values[names], OPENING_WORDS)
    types[
        names[
            (
                is_stopword | is_common_word(tokens.values[names])
                if is_common_word
                else is_stopword
            )
        ]
    ] = WORD
    types[_is_in(tokens.values, NUMBER_WORDS)] = NUMBER
    is_adjacent = np.zeros(len(types) + 1, bool)
    is_adjacent[1:-1] = tokens.starts[1:] - tokens.ends[:-1] <= 1
    is_adjacent[tokens.offsets] = False
    after_number = np.flatnonzero(is_adjacent[:-1] & (np.roll(types, 1) == NUMBER))
    types[after_number[_is_in(tokens.values[after_number], UNIT_WORDS)]] = NUMBER
    types[types == UNIT] = NUMBER
    first_indices = np.flatnonzero(
        ~is_adjacent[:-1] | (types == WORD) | (types != np.roll(types, 1))
    )
    last_indices = np.append(first_indices, len(types))[1:] - 1
    values = np.add.reduceat(tokens.values, first_indices)
    offsets = np.searchsorted(first_indices, tokens.offsets)
    return Tokens(
        types[first_indices],
        values,
        tokens.starts[first_indices],
        tokens.ends[last_indices],
        offsets,
    )


def to_formula(texts: pa.Array) -> Tokens:
    """Build a template that treats operators and capitalized words as plain words."""
    tokens = tokenize(texts, operators=True)
    return to_template(
        replace(
            tokens, types=np.where(tokens.types == NAME, np.int8(WORD), tokens.types)
        )
    )


def to_lines(texts: pa.Array) -> Tokens:
    """Convert each non-blank line to one word token, ignoring case, whitespace and sentence-ending punctuation."""
    lines, counts = [], []
    for text in as_strings(texts):
        start, n_before = 0, len(lines)
        for line in text.split("\n"):
            if key := "".join(line.casefold().split()):
                lines.append(
                    (
                        xxh3_64_intdigest((key.rstrip(".?!") or key).encode()),
                        start,
                        start + len(line),
                    )
                )
            start += len(line) + 1
        counts.append(len(lines) - n_before)
    values, starts, ends = np.array(lines, np.uint64).reshape(-1, 3).T
    return Tokens(
        np.zeros(len(lines), np.int8),
        values,
        starts.astype(int),
        ends.astype(int),
        lengths_to_offsets(counts),
    )
