"""Represent Arrow list columns as a flat NumPy array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa


class FlatListArray(NamedTuple):
    """The concatenated `values` of all rows, with `offsets` running from 0 to `len(values)`."""

    values: np.ndarray
    offsets: np.ndarray


def flat(list_array: pa.ListArray) -> FlatListArray:
    """Flatten a numeric list column into values and offsets. The column must not contain nulls."""
    offsets = list_array.offsets.to_numpy()
    return FlatListArray(list_array.flatten().to_numpy(), offsets - offsets[0])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets. This is the inverse of `flat`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end of the last one."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. An empty segment sums to 0."""
    return np.diff(sizes_to_offsets(values)[offsets])
