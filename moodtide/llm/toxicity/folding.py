"""Normalize common spelling obfuscations in two steps.

`fold_text` removes irrelevant differences: case, styled letters, homoglyphs and invisible
characters. `skeleton` also merges characters that *may* be equivalent: accented and unaccented
letters, and digits and the letters they resemble. Terms are matched against the skeleton, and
`matches_term` then verifies each match, so `1d1ot` and `ídiot` match `idiot` but `ano` does not
match `año`.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable
from functools import cache

import numpy as np

from moodtide.llm.texts import code_points, from_code_points, collapse_spaces

# Maps Cyrillic, Greek and phonetic letters to their Latin look-alikes in upper or lower case.
HOMOGLYPHS = {
    **dict(zip("авсԁеніјкморԛѕтԝху", "abcdehijkmopqstwxy")),
    **dict(zip("αβεικμορτυνχζ", "abeikmoptuvxz")),
    **dict(zip("ɑɡı", "agi")),
}
# Leetspeak substitutions: the letters that each digit or symbol can represent.
DIGIT_SUBSTITUTES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
SYMBOL_SUBSTITUTES = {"@": "a", "$": "s", "!": "i"}

# Treat symbols as letters only where they cannot be punctuation.
_SYMBOL_IN_WORD = re.compile(r"\$\$?(?=[^\W\d_])|[@!](?<=[^\W\d_].)(?=[a-z])")
_SYMBOLS = str.maketrans(SYMBOL_SUBSTITUTES)
_LETTER_PLANES = 0x40000
_COMBINING_ACCENTS = range(0x300, 0x370)
_INVISIBLE = "\0"


def fold_text(text: str) -> str:
    """Normalize text to lowercase alphanumeric words, separated and padded by single spaces."""
    if any(symbol in text for symbol in SYMBOL_SUBSTITUTES):
        text = _SYMBOL_IN_WORD.sub(lambda match: match[0].translate(_SYMBOLS), text)
    points = code_points(f" {unicodedata.normalize('NFC', text)} ")
    points = _table(_fold_character).take(points, mode="clip")
    return from_code_points(
        collapse_spaces(points if points.all() else points[points > 0])
    )


def skeleton(folded: str) -> str:
    """Map confusable characters in folded text to a canonical letter, preserving length."""
    return from_code_points(_table(_skeleton_character).take(code_points(folded)))


def matches_term(candidate: str, term: str) -> bool:
    """Check whether a folded `candidate` with the skeleton of `term` is a valid variant of it."""
    return candidate == term or (
        any(map(str.isalpha, candidate))
        and all(
            actual == expected
            or expected in DIGIT_SUBSTITUTES.get(actual, _strip_accents(actual))
            for actual, expected in zip(candidate, term)
        )
    )


def _fold_character(character: str) -> str:
    if unicodedata.category(character) == "Cf" or ord(character) in _COMBINING_ACCENTS:
        return _INVISIBLE
    folded = unicodedata.normalize("NFKC", character)
    folded = (folded if len(folded) == 1 else character).lower()[0]
    return (
        HOMOGLYPHS.get(folded, folded)
        if unicodedata.category(folded)[0] in "LMN"
        else " "
    )


def _skeleton_character(character: str) -> str:
    base_char = _strip_accents(character)
    return "i" if base_char == "l" else DIGIT_SUBSTITUTES.get(base_char, base_char)[0]


def _strip_accents(character: str) -> str:
    base_char = unicodedata.normalize("NFD", character)[0]
    return HOMOGLYPHS.get(base_char, base_char)


@cache
def _table(convert: Callable[[str], str]) -> np.ndarray:
    return np.array(
        [ord(convert(chr(point))) for point in range(_LETTER_PLANES)], np.uint32
    )
