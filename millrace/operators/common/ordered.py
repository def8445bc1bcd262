"""Skew-tolerant window functions.

A window function sorts each group in a single task, which fails when one key or one log partition
holds a large share of the data. This module splits skewed groups into consecutive slices. Each slice
gets a leading boundary row that aggregates all earlier slices and a trailing one that aggregates all
later slices. A regular window function over the slice then returns the same result as over the whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from millrace.operators.common.frames import with_range_bucket
from millrace.operators.common.skew import measure_skew

_OPENING, _OWN, _CLOSING = -1, 0, 1


class WindowFrame(Enum):
    """Window frame bounds, relative to the current row."""

    BEFORE = (Window.unboundedPreceding, -1)
    THROUGH = (Window.unboundedPreceding, Window.currentRow)
    WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)

    def of(self, window: WindowSpec) -> WindowSpec:
        return window.rowsBetween(*self.value)


@dataclass(frozen=True)
class RunningAggregate:
    """A window ``function`` applied to a ``value`` column.

    ``summary`` takes the values and their sort key and returns a partial aggregate that can replace them.
    """

    value: Column
    function: Callable[[Column, WindowSpec], Column]
    summary: Callable[[Column, Column], Column]


def running_max(value: Column, frame: WindowFrame) -> RunningAggregate:
    """Build an aggregate for the maximum non-null value in the frame."""
    return RunningAggregate(
        value,
        lambda col, window: F.max(col).over(frame.of(window)),
        lambda col, _: F.max(col),
    )


def total(value: Column, frame: WindowFrame) -> RunningAggregate:
    """Build an aggregate for the sum of the non-null values in the frame, or null if there are none."""
    return RunningAggregate(
        value,
        lambda col, window: F.sum(col).over(frame.of(window)),
        lambda col, _: F.sum(col),
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null value before the current row."""
    return RunningAggregate(
        value,
        lambda col, window: last(col, ignorenulls=True).over(
            WindowFrame.BEFORE.of(window)
        ),
        lambda col, order: max_by(col, when(col.isNotNull(), order)),
    )


def next_value(value: Column) -> RunningAggregate:
    """Build an aggregate for the next row's value (``lead``)."""
    return RunningAggregate(value, lambda col, window: lead(col).over(window), min_by)


class OrderedGroups:
    """Evaluates window functions over ordered groups, splitting skewed groups across tasks.

    ``rows`` is read to detect hot keys, so it should be cached or materialized. ``order`` must
    start with a numeric column and uniquely identify each row within its group.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self._skew = measure_skew(rows, keys, position=order[0])

    @property
    def splits_groups(self) -> bool:
        """Whether any group is skewed, in which case ``scan`` reads its input twice."""
        return bool(self._skew.heavy_hashes)

    def with_slice(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add each row's slice index within its group. Indexes are zero-based and follow the sort order."""
        position = when(self._skew.is_heavy(), F.col(self._order[0]))
        return with_range_bucket(rows, output_col, position, self._skew.cuts)

    def last_slice(self) -> Column:
        """Return the highest possible slice index for a row's group, or 0 if the group is not skewed."""
        return when(self._skew.is_heavy(), len(self._skew.cuts)).otherwise(0)

    def scan(
        self, rows: DataFrame, per: Sequence[str] = (), **aggregates: RunningAggregate
    ) -> DataFrame:
        """Add one column per aggregate to the original DataFrame or one derived from it.

        ``per`` lists additional columns to partition by.
        """
        keys = [*self._keys, *per]
        if not self.splits_groups:
            window = Window.partitionBy(*keys).orderBy(*self._order)
            return rows.withColumns(
                {
                    name: agg.function(agg.value, window)
                    for name, agg in aggregates.items()
                }
            )

        sliced_df = self.with_slice(rows, "_slice").withColumn("_edge", lit(_OWN))
        boundary_df = self._edge_rows(
            sliced_df.filter(self._skew.is_heavy()), keys, aggregates
        )
        window, is_data_row = (
            Window.partitionBy(*keys, "_slice").orderBy("_edge", *self._order),
            F.col("_edge") == _OWN,
        )
        result_cols = {
            name: agg.function(
                when(is_data_row, agg.value).otherwise(F.col("_others")[name]), window
            )
            for name, agg in aggregates.items()
        }
        combined_df = sliced_df.unionByName(boundary_df, allowMissingColumns=True)
        return (
            combined_df.withColumns(result_cols)
            .filter(is_data_row)
            .drop("_slice", "_edge", "_others")
        )

    def _edge_rows(
        self,
        skewed_df: DataFrame,
        keys: Sequence[str],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        """Build each slice's leading and trailing boundary rows, with partial aggregates in ``_others``."""
        slice_col = F.col("_slice")

        def build_boundary(side: int, slice_order: Column) -> Column:
            window = WindowFrame.BEFORE.of(
                Window.partitionBy(*keys).orderBy(slice_order)
            )
            partials = [
                agg.summary(F.col(name), slice_col).over(window).alias(name)
                for name, agg in aggregates.items()
            ]
            return struct(lit(side).alias("_edge"), struct(*partials).alias("_others"))

        return (
            skewed_df.groupBy(slice_col, *keys)
            .agg(
                *[
                    agg.summary(agg.value, struct(*self._order)).alias(name)
                    for name, agg in aggregates.items()
                ]
            )
            .select(
                *keys,
                slice_col,
                array(
                    build_boundary(_OPENING, slice_col.asc()),
                    build_boundary(_CLOSING, slice_col.desc()),
                ).alias("_edges"),
            )
            .select(*keys, slice_col, inline("_edges"))
        )
