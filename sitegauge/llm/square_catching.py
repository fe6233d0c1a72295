"""Online detection of periodic runs in a word sequence, in a single left-to-right pass.

Each completed block of 2, 4, 8, ... words, aligned to its size, gets a *catcher*. The catcher
detects when the block recurs as a suffix of the text read so far, and the distance between the two
occurrences is a candidate period. A run of period q repeats at least q words, so it contains a full
block of about half that size. A catcher therefore only covers periods of two to four times its
size, and then expires.

Each match is extended to the left to find the position where its square (two consecutive copies of
a sequence) will be complete, and is verified at that position. A confirmed square is extended word
by word, absorbing all later squares with the same period, until the first mismatch.

Catchers are from Kosolobov, "Online Detection of Repetitions with Backtracking" (CPM 2015). Here
they are indexed by the last words of their blocks, so each word triggers only those it can match.
"""

from __future__ import annotations

from collections.abc import Hashable, Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

# Spans longer than this are first compared by rolling hash, in constant time.
_DIRECT_COMPARE_WORDS = 32
_BASE = 0x1B873593CC9E2D51
_MODULUS = (1 << 61) - 1


class PeriodicRun(NamedTuple):
    """A span with minimal period `period` that cannot be extended in either direction."""

    start: int
    length: int
    period: int


def catch_runs(words: Sequence[Hashable], min_length: int) -> Iterator[PeriodicRun]:
    """Yield each run spanning at least `min_length` words and two periods, as soon as it ends.

    Takes roughly linear time on prose, and O(n log² n) in the worst case.
    """
    detector = _OnlineSquareDetector(words, min_length)
    active_runs = detector.growing
    pending_squares = detector.due
    key_length = min(2, detector.block_size(1))
    catchers: dict[Hashable, list[int]] = {}
    for words_read, key in enumerate(
        pairwise(words) if key_length == 2 else words, key_length
    ):
        if active_runs:
            for period in [
                p
                for p in active_runs
                if words[words_read - 1 - p] != words[words_read - 1]
            ]:
                start = active_runs.pop(period)
                yield PeriodicRun(start, words_read - 1 - start, period)
        if key in catchers:
            catchers[key] = [
                end for end in catchers[key] if detector.wake(end, words_read)
            ]
        if words_read in pending_squares:
            detector.confirm(words_read)
        if not words_read % key_length:
            catchers.setdefault(key, []).append(words_read)
    yield from (
        PeriodicRun(start, len(words) - start, period)
        for period, start in active_runs.items()
    )


class _OnlineSquareDetector:
    """Tracks candidate and confirmed squares. No method looks past the first `words_read` words."""

    def __init__(self, words: Sequence[Hashable], min_length: int):
        self._words, self._min_length = words, min_length
        self._fewest_repeats = max(1, (min_length + 1) // 2)
        self._prefixes = [0]
        # Candidate squares as (period, start), keyed by the word count at which they will be complete.
        self.due: dict[int, list[tuple[int, int]]] = {}
        # Start index of each confirmed square that extends to the latest word, keyed by period.
        self.growing: dict[int, int] = {}

    def block_size(self, period: int) -> int:
        """Return the largest aligned block size that fits in the repeated part of any run with `period`."""
        return 1 << ((max(period, self._fewest_repeats) + 1).bit_length() - 2)

    def wake(self, end: int, words_read: int) -> bool:
        """Match the current suffix against a block ending at `end`.

        Return False once all catchers for blocks ending there have expired.
        """
        period = words_read - end
        size = self.block_size(period)
        if end % size:
            return False
        start = end - size
        if not self._is_known(start, period) and self._repeats(start, end, period):
            # If the previous block also repeats, its catcher has already handled this candidate.
            if not (start and self._repeats(start - size, start, period)):
                while start and (size := size // 2):
                    start -= size * self._repeats(start - size, start, period)
                square_end = start + max(self._min_length, 2 * period)
                self.due.setdefault(square_end, []).append((period, start))
        return True

    def confirm(self, words_read: int) -> None:
        """Verify the candidates due at `words_read` and promote exact matches to active runs."""
        words = self._words
        for period, start in sorted(self.due.pop(words_read)):
            if not self._is_known(start, period) and self._repeats(
                start, words_read - period, period
            ):
                if (
                    words[start : words_read - period]
                    == words[start + period : words_read]
                ):
                    self.growing[period] = start

    def _is_known(self, start: int, period: int) -> bool:
        for run_period, run_start in self.growing.items():
            if run_start <= start and not period % run_period:
                return True
        return False

    def _repeats(self, start: int, end: int, period: int) -> bool:
        """Return whether the words from `start` to `end` recur `period` words later."""
        words = self._words
        prefix_end = min(end, start + _DIRECT_COMPARE_WORDS)
        return words[start:prefix_end] == words[
            start + period : prefix_end + period
        ] and (prefix_end == end or self._fingerprints_agree(start, end, period))

    def _fingerprints_agree(self, start: int, end: int, period: int) -> bool:
        prefix_hashes = self._prefixes
        for word in self._words[len(prefix_hashes) - 1 : end + period]:
            prefix_hashes.append((prefix_hashes[-1] * _BASE + hash(word)) % _MODULUS)
        scaled_start_diff = (
            prefix_hashes[start + period] - prefix_hashes[start]
        ) * _base_power(end - start)
        return (
            not (prefix_hashes[end + period] - prefix_hashes[end] - scaled_start_diff)
            % _MODULUS
        )


@lru_cache
def _base_power(exponent: int) -> int:
    return pow(_BASE, exponent, _MODULUS)
