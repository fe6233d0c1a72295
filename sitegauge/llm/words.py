"""Tokenize text into single-script words and compute hashed features for the language model."""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# The Unicode ranges of each script, as inclusive (first, last) code points.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF), (0xFB00, 0xFB06), (0xFF21, 0xFF5A)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Han": [(0x3005, 0x3007), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}

# Script ids start at 1 in the order above. 0 marks non-letters, and the last id all other scripts.
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2
_COMBINING_MARK = 255

# Feature types: character unigrams, character trigrams and whole words.
NUM_FEATURE_KINDS = 3

_MULTIPLIER = np.uint32(0x9E3779B1)


class Words(NamedTuple):
    """A tokenized text. `features` are 32-bit hashes: two per letter and one per word."""

    starts: np.ndarray
    lengths: np.ndarray
    scripts: np.ndarray
    features: tuple[np.ndarray, np.ndarray, np.ndarray]

    @property
    def first_letters(self) -> np.ndarray:
        """The offset of each word in the per-letter feature arrays."""
        return np.cumsum(self.lengths) - self.lengths


def find_words(text: str) -> Words:
    """Tokenize `text` into runs of letters of one script, including their combining marks."""
    script_table, lowercase_table = _build_character_tables()
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4").astype(np.intp)
    scripts = script_table[code_points]
    if (scripts == _COMBINING_MARK).any():
        scripts = scripts[
            np.maximum.accumulate(
                np.arange(len(code_points)) * (scripts != _COMBINING_MARK)
            )
        ]
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    is_word_start = scripts[boundaries[:-1]] > 0
    starts = boundaries[:-1][is_word_start]
    lengths = np.diff(boundaries)[is_word_start]

    char_codes = lowercase_table[code_points] * (scripts > 0)
    is_letter = scripts[1:-1] > 0
    trigram_codes = (
        char_codes[:-2] * _MULTIPLIER + char_codes[1:-1]
    ) * _MULTIPLIER + char_codes[2:]
    trigram_hashes = _mix_hashes(trigram_codes[is_letter])
    word_hashes = _mix_hashes(
        np.add.reduceat(trigram_hashes, np.cumsum(lengths) - lengths, dtype=np.uint32)
    )
    return Words(
        starts - 1,
        lengths,
        scripts[starts],
        (char_codes[1:-1][is_letter], trigram_hashes, word_hashes),
    )


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> 15)) * _MULTIPLIER
    return hashes ^ (hashes >> 14)


@lru_cache(maxsize=1)
def _build_character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables that map each code point to its script id and its lowercase form."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    categories = np.array(
        [
            unicodedata.category(chr(code_point))[0]
            for code_point in range(len(code_points))
        ]
    )
    scripts = np.full(len(code_points), NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), 1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    scripts[categories != "L"] = 0
    scripts[categories == "M"] = _COMBINING_MARK
    code_points[categories == "L"] = [
        ord(chr(code_point).lower()[0])
        for code_point in code_points[categories == "L"].tolist()
    ]
    return scripts, code_points
