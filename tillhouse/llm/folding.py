"""Normalization of obfuscated text: homoglyphs, invisible characters and leetspeak."""

import re
import unicodedata
from itertools import pairwise

import numpy as np

from tillhouse.llm.words import SPACE, Alphabet, to_code_points
from tillhouse.session import ship_with_tasks

ship_with_tasks(__name__)

# Cyrillic, Greek and other homoglyphs of each Latin letter.
_HOMOGLYPHS = {
    "a": "аАαΑɑ",
    "b": "ВΒβ",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "g": "ɡ",
    "h": "һНΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "l": "ӏ",
    "m": "мМΜ",
    "n": "Νηո",
    "o": "оОοΟօ",
    "p": "рРρΡ",
    "q": "ԛ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥγ",
    "z": "Ζ",
}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Leetspeak substitutions are ambiguous: symbols may be real punctuation, and 1 can mean i or l.
_LEET_CHARS = "0123456789@$!"
_LEET_TO_LETTERS = str.maketrans(_LEET_CHARS, "oizeasgtbgasi")
_LEET_TO_LETTERS_WITH_L = str.maketrans(_LEET_CHARS, "olzeasgtbgasi")
_LEET_DIGITS_TO_LETTERS = str.maketrans(_LEET_CHARS, "oizeasgtbg   ")

# Translation tables for a leetspeak run, as (before a letter, at word end) pairs. Most likely first.
_LEET_TRANSLATIONS = (
    (_LEET_TO_LETTERS, _LEET_DIGITS_TO_LETTERS),
    (_LEET_TO_LETTERS_WITH_L, _LEET_DIGITS_TO_LETTERS),
    (_LEET_DIGITS_TO_LETTERS, _LEET_TO_LETTERS_WITH_L),
)

_LEET_RUN_PATTERN = re.compile(f"[{_LEET_CHARS}]+")
_INVISIBLE_MARKER = "\x01"


def _normalize_char(char: str) -> str:
    if unicodedata.category(char) in ("Cf", "Mn", "Me"):
        return _INVISIBLE_MARKER
    char = unicodedata.normalize("NFKC", char)[0]
    if not (char.isalnum() or char in _LEET_CHARS):
        return " "
    lower = char.lower()[0]
    return (
        _HOMOGLYPH_TO_LATIN.get(char)
        or _HOMOGLYPH_TO_LATIN.get(lower)
        or _HOMOGLYPH_TO_LATIN.get(char.upper(), lower)
    )


class TextNormalizer:
    """Lowercases texts, maps homoglyphs to Latin, drops invisible characters and puts one space around each word."""

    def __init__(self):
        self._alphabet = Alphabet(_normalize_char)

    def __call__(self, texts: list[str]) -> list[str]:
        code_points, boundaries = to_code_points(texts)
        code_points = self._alphabet(code_points)
        is_boundary = np.zeros(len(code_points), bool)
        is_boundary[boundaries] = True
        if not (is_visible := code_points != ord(_INVISIBLE_MARKER)).all():
            code_points = code_points[is_visible]
            is_boundary = is_boundary[is_visible]
        is_repeated_space = np.append(
            False, (code_points[1:] == SPACE) & (code_points[:-1] == SPACE)
        )
        boundaries = np.flatnonzero(is_boundary)
        boundaries -= np.flatnonzero(is_repeated_space).searchsorted(
            boundaries, "right"
        )
        normalized = str(code_points[~is_repeated_space], "utf-32-le")
        return [
            normalized[start : end + 1] for start, end in pairwise(boundaries.tolist())
        ]


def decode_leet_variants(text: str) -> list[str]:
    """Return the distinct, length-preserving leetspeak decodings of normalized text. Standalone numbers are kept."""
    spans = [match.span() for match in _LEET_RUN_PATTERN.finditer(text)]
    spans = [
        (start, end)
        for start, end in spans
        if text[start - 1] != " " or text[end] != " "
    ]

    def decode_variant(before_letter_table: dict, word_end_table: dict) -> str:
        parts, pos = [], 0
        for start, end in spans:
            parts += text[pos:start], text[start:end].translate(
                word_end_table if text[end] == " " else before_letter_table
            )
            pos = end
        return "".join(parts) + text[pos:]

    return (
        list(dict.fromkeys(decode_variant(*tables) for tables in _LEET_TRANSLATIONS))
        if spans
        else [text]
    )
