"""Batched Viterbi decoding with a constant penalty for every label transition.

Texts are split into segments that are decoded in lockstep, one word per step, so a long text takes
no more steps than a short one. Each segment starts from a guessed state and is recomputed if the
previous segment ends in a different one. A few unambiguous words remove any dependence on the
initial state, so two passes usually give exactly the scores of one sequential pass (Maleki et al.,
"Parallelizing Dynamic Programming Through Rank Convergence", PPoPP 2014). Segments that have not
converged by then are recomputed in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

SEGMENT_WORDS = 512


def viterbi_runs(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    stretch_words: int = SEGMENT_WORDS,
) -> Iterator[list[tuple[int, int, int]]]:
    """Yield each text's best label sequence as (start, end, label) runs of words.

    `scores` has one row per word and one column per label. Text i spans the rows from `offsets[i]`
    up to `offsets[i + 1]`, and `stretch_words` is the segment length. A transition always comes
    from the best label, so backtracking only needs each word's best label and the start of its run.
    """
    path_scores = _compute_path_scores(scores, offsets, penalty, stretch_words)
    best_labels = path_scores.argmax(axis=1)
    positions = np.arange(len(scores))
    is_run_start = np.roll(path_scores < -penalty, 1, axis=0)
    is_run_start[offsets[offsets < len(scores)]] = True
    run_starts = np.empty_like(positions)
    for label in np.flatnonzero(np.bincount(best_labels)):
        np.copyto(
            run_starts,
            np.maximum.accumulate(positions * is_run_start[:, label]),
            where=best_labels == label,
        )
    for start, end in pairwise(offsets.tolist()):
        runs = []
        while end > start:
            runs.append((int(run_starts[end - 1]), end, int(best_labels[end - 1])))
            end = runs[-1][0]
        yield runs[::-1]


def _compute_path_scores(
    scores: np.ndarray, offsets: np.ndarray, penalty: float, stretch_words: int
) -> np.ndarray:
    """Return the best path score for each word and label, relative to that word's maximum."""
    segment_starts = np.concatenate(
        [np.arange(*span, stretch_words) for span in pairwise(offsets)]
    )
    segment_sizes = np.diff(segment_starts, append=len(scores))
    is_continuation = ~np.isin(segment_starts, offsets)
    path_scores = np.empty(scores.shape, scores.dtype)
    initial_scores = np.zeros_like(scores[segment_starts])

    def run_forward_pass(segments: np.ndarray) -> None:
        segments = segments[np.argsort(-segment_sizes[segments], kind="stable")]
        positions = segment_starts[segments]
        lengths = segment_sizes[segments]
        current_scores = initial_scores[segments]
        for num_active in np.searchsorted(-lengths, -np.arange(lengths[0])).tolist():
            current_scores = (
                np.maximum(current_scores[:num_active], -penalty)
                + scores[positions[:num_active]]
            )
            current_scores -= current_scores.max(axis=1, keepdims=True)
            path_scores[positions[:num_active]] = current_scores
            positions = positions[:num_active] + 1

    pending = np.ones(len(segment_starts), bool)
    num_passes = 0
    while pending.any():
        run_forward_pass(np.flatnonzero(pending))
        pending = is_continuation & (
            initial_scores != path_scores[segment_starts - 1]
        ).any(axis=1)
        num_passes = num_passes + 1
        if num_passes > 1:
            pending &= ~np.roll(pending, 1)
        initial_scores[pending] = path_scores[segment_starts[pending] - 1]
    return path_scores
