"""Cumulative key-value state over ordered writes, for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_append,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    inline,
    lead,
    lit,
    max_by,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from millrace.operators.common.ordered import OrderedGroups

# Number of consecutive steps folded by a single aggregate expression.
_STEPS_PER_CHUNK = 32


def with_cumulative_entries(
    steps: DataFrame, key: str, order: Sequence[str]
) -> DataFrame:
    """Replace each step's ``written`` entries with ``entries``: the latest value per entry key as of that step.

    ``steps`` must be materialized. Entries are ``key``/``value`` pairs. ``order`` starts with a numeric
    column, and nulls in it sort first. No window function can merge entries, so each group is folded in
    small chunks, each seeded with the state from the preceding chunks. Skewed groups are first split into
    slices that are seeded the same way. Everything except that slicing needs only a single shuffle.
    """
    groups = OrderedGroups(steps, [key], order)
    passthrough = [name for name in steps.columns if name not in (key, "written")]
    rows = groups.with_slice(steps, "_slice").withColumn("_own", struct(*passthrough))
    if groups.splits_groups:
        rows = rows.unionByName(
            _build_slice_seed_rows(rows, key, order, groups.last_slice()),
            allowMissingColumns=True,
        )

    partition_keys = [key, "_slice"]
    entries_type = steps.schema["written"].dataType.simpleString()
    chunks = _with_initial_entries(
        _split_into_chunks(rows, partition_keys, order), partition_keys, entries_type
    )

    def append_next_state(acc: Column, written: Column) -> Column:
        return array_append(acc, _upsert_entries(element_at(acc, -1), written))

    states = aggregate(
        "_steps.written",
        array("_opening").cast(f"array<{entries_type}>"),
        append_next_state,
    )
    step_states = arrays_zip(
        col("_steps._own").alias("_own"),
        F.slice(states, 2, _STEPS_PER_CHUNK).alias("entries"),
    )
    return (
        chunks.select(key, inline(step_states))
        .filter(col("_own").isNotNull())
        .select(key, "_own.*", "entries")
    )


def _split_into_chunks(
    rows: DataFrame, partition_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Group each partition's consecutive ``_steps`` by ``_chunk``, adding its highest index as ``_last_chunk``."""
    return (
        rows.withColumn(
            "_number",
            row_number().over(Window.partitionBy(*partition_keys).orderBy(*order)) - 1,
        )
        .groupBy(
            *partition_keys, floor(col("_number") / _STEPS_PER_CHUNK).alias("_chunk")
        )
        .agg(
            sort_array(collect_list(struct("_number", "written", "_own"))).alias(
                "_steps"
            )
        )
        .withColumn(
            "_last_chunk", F.max("_chunk").over(Window.partitionBy(*partition_keys))
        )
    )


def _with_initial_entries(
    chunks: DataFrame, partition_keys: Sequence[str], entries_type: str
) -> DataFrame:
    """Add each chunk's initial state, ``_opening``: the entries accumulated by the preceding chunks.

    Each chunk is exploded into one row for its steps and one row per entry in its final state.
    The entry rows are carried forward to later chunks.
    """
    chunk = col("_chunk")
    last_chunk = col("_last_chunk")
    empty = array().cast(entries_type)
    final_entries = when(
        chunk < last_chunk, aggregate("_steps.written", empty, _upsert_entries)
    ).otherwise(empty)
    is_steps_row = col("_entry").isNull()
    target_chunks = when(is_steps_row, array(chunk)).otherwise(
        _carry_forward_range([*partition_keys, "_entry.key"], chunk, last_chunk)
    )
    return (
        chunks.withColumn("_entry", explode(array_append(final_entries, lit(None))))
        .withColumn("_steps", when(is_steps_row, col("_steps")))
        .withColumn("_reach", target_chunks)
        .withColumn("_chunk", explode("_reach"))
        .groupBy(*partition_keys, "_chunk")
        .agg(
            collect_list("_entry").alias("_opening"),
            any_value("_steps", lit(True)).alias("_steps"),
        )
    )


def _upsert_entries(entries: Column, written: Column) -> Column:
    return concat(
        written,
        F.filter(entries, lambda entry: ~array_contains(written["key"], entry["key"])),
    )


def _carry_forward_range(
    partition_keys: Sequence[str], index: Column, last_index: Column
) -> Column:
    """Return the indices of later chunks or slices that inherit an entry, through the next one that writes it."""
    end_index = coalesce(
        lead(index).over(Window.partitionBy(*partition_keys).orderBy(index)), last_index
    )
    return when(index < end_index, sequence(index + 1, end_index))


def _build_slice_seed_rows(
    sliced: DataFrame, key: str, order: Sequence[str], last_slice: Column
) -> DataFrame:
    """Build steps without order columns that seed each slice of a skewed group with the state from earlier slices."""
    return (
        sliced.filter(last_slice > 0)
        .select(key, "_slice", *order, explode("written").alias("_entry"))
        .groupBy(key, "_slice", col("_entry.key").alias("_name"))
        .agg(array(max_by("_entry", struct(*order))).alias("written"))
        .withColumn(
            "_reach", _carry_forward_range([key, "_name"], col("_slice"), last_slice)
        )
        .select(key, explode("_reach").alias("_slice"), "written")
    )
