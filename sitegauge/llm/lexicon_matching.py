"""Match lexicon entries in obfuscated text using a single Aho-Corasick automaton.

Text is normalised into two forms of equal length. `fold` removes differences that never change a
word: case, styled letters, homoglyphs, invisible characters and most punctuation. The *skeleton*,
which the automaton scans, also maps leetspeak digits and symbols to letters and strips accents.

The automaton finds each entry's first word. The hit is then verified in the folded text, where a
symbol may be a letter or a separator, as in "id!ot!Go". So "idiot" matches "1d10t" and "ídíót", but
"schön" does not match "schon", nor "ass" "455". Phrases never match across a sentence boundary.
"""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Callable, Iterable
from typing import NamedTuple

import ahocorasick

# Cyrillic, Greek and Latin homoglyphs of each ASCII letter.
_HOMOGLYPHS_BY_LETTER = {
    "a": "аαɑᴀ",
    "b": "вьβʙ",
    "c": "сϲᴄ",
    "d": "ԁđᴅ",
    "e": "еёєεᴇ",
    "g": "ɡɢ",
    "h": "һнΗʜ",
    "i": "іїιıɪ",
    "j": "јᴊ",
    "k": "кκᴋ",
    "l": "ӏłʟ",
    "m": "мΜᴍ",
    "n": "пηΝɴ",
    "o": "оοøᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υμᴜ",
    "v": "ѵνᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγΥʏ",
    "z": "Ζᴢ",
}
_HOMOGLYPHS = {
    glyph: letter
    for letter, glyphs in _HOMOGLYPHS_BY_LETTER.items()
    for glyph in glyphs
}

# Leetspeak substitutions for digits and symbols. A "1" may be an "i" or an "l".
_LEET_DIGITS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
}
_LEET_SYMBOLS = {"@": "a", "!": "il", "|": "il", "$": "s"}

# These all fold to a full stop. An exclamation mark not used as a letter also ends a sentence.
_SENTENCE_TERMINATORS = ".?。؟।"
_SEPARATORS = frozenset(" .").union(_LEET_SYMBOLS)
_GAP_PATTERN = re.compile("[ @|$]*")

# A run of three or more identical symbols is treated as punctuation, never as letters.
_REPEATED_SYMBOL_PATTERN = re.compile(r"([@!|$])\1\1+")
_NON_WORD_SEPARATOR_PATTERN = re.compile(r"[.@!|$](?!(?<=\w[@!|$])\w)")
_COMBINING_MARK_PATTERN = re.compile(r"[\u0300-\u036f\ufe00-\ufe0f]")
_MULTI_SPACE_PATTERN = re.compile("  +")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each mapping on first lookup."""

    def __init__(self, rule: Callable[[str], str]):
        super().__init__()
        self._rule = rule

    def __missing__(self, code_point: int) -> str:
        self[code_point] = self._rule(chr(code_point))
        return self[code_point]


def _normalise_char(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or _COMBINING_MARK_PATTERN.match(character):
        return ""
    if category[0] not in "LMN" and character not in _LEET_SYMBOLS:
        return "." if character in _SENTENCE_TERMINATORS else " "
    lower = character.lower()[0]
    return _HOMOGLYPHS.get(character) or _HOMOGLYPHS.get(lower, lower)


def _get_candidate_letters(character: str) -> str:
    """Return the letters that a folded character may represent in addition to itself."""
    base = unicodedata.normalize("NFD", character)[0]
    return (_LEET_DIGITS | _LEET_SYMBOLS).get(
        character, base if base.isascii() else character
    )


_NORMALISATION_TABLE = _LazyTranslationTable(_normalise_char)
_SKELETON_TABLE = _LazyTranslationTable(
    lambda character: _get_candidate_letters(character)[0].replace("l", "i")
)


def fold(text: str) -> str:
    """Return the normalised text, with single spaces between words and at both ends."""
    text = unicodedata.normalize("NFKC", text)
    text = _REPEATED_SYMBOL_PATTERN.sub(
        lambda match: "." if match[1] == "!" else " ", text
    )
    return _MULTI_SPACE_PATTERN.sub(" ", f" {text.translate(_NORMALISATION_TABLE)} ")


def normalise_separators(folded: str) -> str:
    """Replace each separator in folded text with a space, except for symbols inside a word."""
    return _NON_WORD_SEPARATOR_PATTERN.sub(" ", folded)


class _Phrase(NamedTuple):
    """A lexicon entry, or an exception if `entry` is empty, with its word boundary requirements."""

    entry: str
    words: list[str]
    starts_word: bool
    ends_word: bool

    def span(self, folded: str, start: int) -> tuple[int, int] | None:
        """Return the span of the match at `start`, including required separators, or None."""
        if self.starts_word and folded[start - 1] not in _SEPARATORS:
            return None
        ends, starts = [], [start]
        for word in self.words:
            ends = [
                pos + len(word)
                for pos in starts
                if _matches_obfuscated_word(folded[pos : pos + len(word)], word)
            ]
            starts = [
                pos + 1
                for end in ends
                for pos in range(end, _GAP_PATTERN.match(folded, end).end())
            ]
        ends = [end for end in ends if not self.ends_word or folded[end] in _SEPARATORS]
        return (start - self.starts_word, max(ends) + self.ends_word) if ends else None


class LexiconMatcher:
    """Finds occurrences of `entries` that are not contained in a match of `exceptions`.

    Both are words or phrases and match on word boundaries. A leading or trailing "*" is a wildcard.
    """

    def __init__(self, entries: Iterable[str], exceptions: Iterable[str] = ()):
        phrases_by_skeleton = defaultdict(list)
        for text, entry in [
            *((term, term) for term in entries),
            *((term, "") for term in exceptions),
        ]:
            if words := fold(text).split():
                phrase = _Phrase(entry, words, text[0] != "*", text[-1] != "*")
                phrases_by_skeleton[words[0].translate(_SKELETON_TABLE)].append(phrase)
        self._automaton = ahocorasick.Automaton()
        for skeleton, phrases in phrases_by_skeleton.items():
            self._automaton.add_word(skeleton, phrases)
        self._automaton.make_automaton()

    def find(self, folded: str) -> list[str]:
        """Return the entry for each match in folded text, skipping those nested in a longer one."""
        if not len(self._automaton):
            return []
        spans = [
            (span[0], -span[1], phrase.entry)
            for end_idx, phrases in self._automaton.iter(
                folded.translate(_SKELETON_TABLE)
            )
            for phrase in phrases
            if (span := phrase.span(folded, end_idx + 1 - len(phrase.words[0])))
        ]
        hits, max_end = [], 0
        for _, neg_end, entry in sorted(spans):
            if -neg_end > max_end:
                max_end = -neg_end
                if entry:
                    hits.append(entry)
        return hits


def _matches_obfuscated_word(candidate: str, word: str) -> bool:
    """Check if `candidate` is `word` or an obfuscation with a real letter and no trailing "!"."""
    return candidate == word or (
        len(candidate) == len(word)
        and candidate[-1] != "!"
        and any(map(str.isalpha, candidate))
        and all(
            actual == expected or expected in _get_candidate_letters(actual)
            for actual, expected in zip(candidate, word)
        )
    )
