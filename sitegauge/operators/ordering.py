"""Window functions for groups that are too large for a single task.

`Window.partitionBy(group)` sends an entire group to one task, and a single scan or site can hold
a third of all rows. This module range-partitions each group into contiguous slices and evaluates
the window within each slice. The carry-over from other slices is computed from one summary row
per slice and joined back. The results match those of a regular window.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitegauge.folders import materialize_with_metric

_SLICE_COLUMN = "order_slice"
_PART_COLUMN = "order_part"
_CARRY_COLUMN = "order_carry"

_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


class OrderedGroups:
    """Rows grouped by `group_by` and sorted ascending by `order_by`. Group keys must not be null.

    Slices are Spark's sampled range partitions, which are balanced for any distribution as long
    as few rows tie on `order_by`. The input is materialized eagerly so that every consumer sees
    the same partition boundaries.

    Each `with_` method adds a column and can be chained. `rows` returns the result.
    """

    def __init__(self, df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]):
        sliced = df.repartitionByRange(*group_by, *order_by).withColumn(
            _SLICE_COLUMN, F.spark_partition_id()
        )
        self._sliced, self._has_cuts = materialize_with_metric(
            sliced, F.min(_SLICE_COLUMN) < F.max(_SLICE_COLUMN)
        )
        self._order = list(order_by)
        self._keys = [*group_by, _SLICE_COLUMN]
        self._rows_of_slice = Window.partitionBy(*self._keys).orderBy(*order_by)
        self._slices_of_group = Window.partitionBy(*group_by).orderBy(_SLICE_COLUMN)

    @property
    def rows(self) -> DataFrame:
        """The DataFrame with all columns added so far."""
        return self._sliced.drop(_SLICE_COLUMN)

    def with_numbers(self, name: str, total: str | None = None) -> OrderedGroups:
        """Add a 1-based row number per group, and optionally the group size as `total`."""
        return self.with_running_sum(name, F.lit(1), total)

    def with_running_sum(
        self, name: str, value: Column, total: str | None = None
    ) -> OrderedGroups:
        """Add the inclusive running sum of `value`, and optionally the group sum as `total`."""
        local_sums = {
            name: F.sum(value).over(self._rows_of_slice.rowsBetween(*_CUMULATIVE_FRAME))
        }
        offsets = [
            F.sum(_PART_COLUMN)
            .over(self._slices_of_group.rowsBetween(*_PRECEDING_FRAME))
            .alias(name)
        ]
        if total:
            local_sums[total] = F.sum(value).over(
                self._rows_of_slice.rowsBetween(*_UNBOUNDED_FRAME)
            )
            group_sum = F.sum(_PART_COLUMN).over(
                self._slices_of_group.rowsBetween(*_UNBOUNDED_FRAME)
            )
            offsets.append((group_sum - F.col(_PART_COLUMN)).alias(total))
        combined = {
            col: F.col(col) + F.zeroifnull(F.col(_CARRY_COLUMN)[col])
            for col in local_sums
        }
        return self._with_window(local_sums, F.sum(value), F.struct(*offsets), combined)

    def with_running_max(self, name: str, value: Column) -> OrderedGroups:
        """Add the inclusive running maximum of `value`; null until the first non-null value."""
        return self._with_window(
            inside={
                name: F.max(value).over(
                    self._rows_of_slice.rowsBetween(*_CUMULATIVE_FRAME)
                )
            },
            part=F.max(value),
            carry=F.max(_PART_COLUMN).over(
                self._slices_of_group.rowsBetween(*_PRECEDING_FRAME)
            ),
            combined={name: F.greatest(name, _CARRY_COLUMN)},
        )

    def with_previous(self, name: str, columns: Sequence[str]) -> OrderedGroups:
        """Add the previous row's `columns` as a struct; null for the first row of a group."""
        value = F.struct(*columns)
        return self._with_window(
            inside={name: F.lag(value).over(self._rows_of_slice)},
            part=F.max_by(value, F.struct(*self._order)),
            carry=F.lag(_PART_COLUMN).over(self._slices_of_group),
            combined={name: F.coalesce(name, _CARRY_COLUMN)},
        )

    def _with_window(
        self,
        inside: dict[str, Column],
        part: Column,
        carry: Column,
        combined: dict[str, Column],
    ) -> OrderedGroups:
        """Evaluate the `inside` expressions per slice and merge in carry-over from other slices.

        `part` is the partial aggregate of a slice, `carry` is a window expression over those
        partial aggregates, and `combined` merges the per-slice result with the carry-over.
        """
        df = self._sliced.withColumns(inside)
        if self._has_cuts:
            # Only the first and last group in a range partition can cross its boundaries, so the
            # broadcast holds at most two rows per shuffle partition.
            joined = df.join(
                F.broadcast(self._carries(part, carry)), self._keys, "left"
            )
            df = joined.withColumns(combined).select(*df.columns)
        result = copy.copy(self)
        result._sliced = df
        return result

    def _carries(self, part: Column, carry: Column) -> DataFrame:
        """Return one carry-over row per slice for groups that span multiple slices."""
        slice_count = F.count("*").over(
            self._slices_of_group.rowsBetween(*_UNBOUNDED_FRAME)
        )
        return (
            self._sliced.groupBy(*self._keys)
            .agg(part.alias(_PART_COLUMN))
            .select(
                *self._keys, carry.alias(_CARRY_COLUMN), slice_count.alias("slices")
            )
            .filter(F.col("slices") > 1)
            .drop("slices")
        )
