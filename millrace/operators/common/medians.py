"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from millrace.operators.common.ordered import OrderedGroups, WindowFrame, total
from millrace.scratch import materialize


def exact_medians(rows: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Compute the ``median`` (as a double) and count (``values``) of the non-null values for each non-null key.

    Spark's built-in exact median holds all of a group's distinct values in one task's memory. This
    implementation counts each distinct value and locates the median with a running total.
    """
    value_column = col("value")
    value_counts = (
        rows.select(*keys, value.cast("double").alias("value"))
        .filter(value_column.isNotNull())
        .groupBy(*keys, "value")
        .count()
    )
    value_counts = materialize(value_counts, "value-counts")
    count = col("count")
    running_count = col("reached")
    group_size = col("values")
    ranked = OrderedGroups(value_counts, keys, ["value"]).scan(
        value_counts,
        reached=total(count, WindowFrame.THROUGH),
        values=total(count, WindowFrame.WHOLE),
    )
    return (
        ranked.filter(
            (2 * running_count >= group_size)
            & (2 * (running_count - count) <= group_size)
        )
        .groupBy(*keys)
        .agg(
            ((F.min(value_column) + F.max(value_column)) / 2).alias("median"),
            F.max(group_size).alias("values"),
        )
    )
