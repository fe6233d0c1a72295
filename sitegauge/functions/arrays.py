"""Helpers for building multi-step array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once however often `body` references it."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Compute a prefix scan: the integer accumulator after `merge` of each item, starting from 0.

    Spark's `aggregate` returns only the final state, and appending to an array copies it. States
    are therefore collected in blocks, which keeps the copying cost well below quadratic.
    """

    def prefix_scan(values: Column) -> Column:
        block_size = F.ceil(F.cbrt(F.array_size(values) + 1)).cast("int")

        def append_state(states: Column, value: Column) -> Column:
            return F.array_append(states, merge(F.element_at(states, -1), value))

        def append_block(blocks: Column, start: Column) -> Column:
            initial_state = F.slice(F.element_at(blocks, -1), -1, 1)
            states = F.aggregate(
                F.slice(values, start, block_size), initial_state, append_state
            )
            return F.array_append(blocks, F.slice(states, 2, block_size))

        block_starts = F.sequence(F.lit(1), F.array_size(values) + 1, block_size)
        blocks = F.aggregate(
            block_starts, F.lit([[0]]).cast("array<array<int>>"), append_block
        )
        return F.slice(F.flatten(blocks), 2, F.array_size(values))

    return let(items, prefix_scan)
