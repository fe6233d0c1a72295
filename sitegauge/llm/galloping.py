"""Galloping (exponential) search of one sorted array in another (Bentley and Yao, 1976)."""

from __future__ import annotations

import numpy as np

# Each search resumes where the previous one ended. To vectorize this, the values are split into
# lanes of this size, and all lanes advance in lockstep.
LANE_VALUES = 128


def rank_run_ends(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each of `a_ends`, return the count of smaller `b_ends` and whether one is equal to it.

    Both arrays must be strictly increasing and end in the same value. The shorter array is searched
    for in the longer one.
    """
    if len(a_ends) <= len(b_ends):
        ranks = galloping_search(a_ends, b_ends)
    else:
        indices = galloping_search(b_ends, a_ends)
        upper_bounds = indices + (a_ends[indices] == b_ends)
        ranks = np.cumsum(np.bincount(upper_bounds)[: len(a_ends)])
    return ranks, b_ends[ranks] == a_ends


def galloping_search(
    values: np.ndarray, sorted_array: np.ndarray, lane_size: int = LANE_VALUES
) -> np.ndarray:
    """Return the leftmost insertion index in `sorted_array` for each of the ascending `values`.

    Each search doubles its stride until it reaches or passes the target, then binary searches the
    last interval. The cost is logarithmic in the distance covered.
    """
    if not len(values):
        return np.empty(0, np.intp)
    lanes = np.pad(values, (0, -len(values) % lane_size), "edge").reshape(-1, lane_size)
    with_sentinel = np.append(sorted_array, values[-1])
    indices = np.empty(lanes.T.shape, np.intp)
    high = np.zeros(len(lanes), np.intp)
    for step, targets in enumerate(np.ascontiguousarray(lanes.T)):
        low, stride = high - 1, 1
        bisect_lanes = gallop_lanes = np.flatnonzero(with_sentinel[high] < targets)
        while len(gallop_lanes):
            low[gallop_lanes] = prev_high = high[gallop_lanes]
            high[gallop_lanes] = next_high = np.minimum(
                prev_high + stride, len(sorted_array)
            )
            gallop_lanes = gallop_lanes[
                with_sentinel[next_high] < targets[gallop_lanes]
            ]
            stride = 2 * stride
        while len(
            bisect_lanes := bisect_lanes[high[bisect_lanes] - low[bisect_lanes] > 1]
        ):
            mid = (low[bisect_lanes] + high[bisect_lanes]) // 2
            is_below = with_sentinel[mid] < targets[bisect_lanes]
            low[bisect_lanes[is_below]], high[bisect_lanes[~is_below]] = (
                mid[is_below],
                mid[~is_below],
            )
        indices[step] = high
    return indices.T.ravel()[: len(values)]
