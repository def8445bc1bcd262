"""Batching records by time window, and unpacking batches back into records.

A window can hold any number of records, so its batch is split into *pages* rather than held in one array.
A page holds the records of one partition within a fixed offset range, sorted by offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
)

from millrace.functions.numbers import floor_to
from millrace.functions.times import add_seconds, window_start
from millrace.operators.common.ordered import OrderedGroups, WindowFrame, total
from millrace.scratch import materialize

OFFSETS_PER_PAGE = 4096
PARTITION_BATCH_KEY = ("window_start", "log_partition")
PAGE_KEY = (*PARTITION_BATCH_KEY, "page_start")


def to_single_record_pages(
    records: DataFrame, window_seconds: int, *item_cols: str
) -> DataFrame:
    """Wrap each record's offset and ``item_cols`` in a single-item page within its ``log_time`` window."""
    return records.select(
        window_start(col("log_time"), window_seconds).alias("window_start"),
        "log_partition",
        floor_to(col("log_offset"), OFFSETS_PER_PAGE).alias("page_start"),
        array(struct("log_offset", *item_cols)).alias("items"),
    )


def merge_pages(pages: DataFrame, keys: Sequence[str] = PAGE_KEY) -> DataFrame:
    """Merge partial pages regardless of arrival order. Coarser ``keys`` also merge separate pages."""
    return pages.groupBy(*keys).agg(
        sort_array(flatten(collect_list("items"))).alias("items")
    )


def unpack_batches(pages: DataFrame) -> DataFrame:
    """Explode merged pages into one row per record, with its ``batch_position`` and its window's ``batch_size``."""
    pages = materialize(pages, "pages")
    page_size = size("items")
    pages_with_counts = OrderedGroups(
        pages, ["window_start"], ["page_start", "log_partition"]
    ).scan(
        pages,
        earlier=total(page_size, WindowFrame.BEFORE),
        batch_size=total(page_size, WindowFrame.WHOLE),
    )
    position = coalesce("earlier", lit(0)) + col("place")
    return pages_with_counts.select(
        *PAGE_KEY, "earlier", "batch_size", posexplode("items").alias("place", "item")
    ).select(
        "log_partition",
        "window_start",
        "batch_size",
        position.alias("batch_position"),
        "item.*",
    )


def describe_partition_batches(batches: DataFrame, window_seconds: int) -> DataFrame:
    """Summarize the change count, offsets and operations of each merged batch, per partition and window."""
    return batches.select(
        "log_partition",
        "window_start",
        add_seconds(col("window_start"), window_seconds).alias("window_end"),
        size("items").cast("bigint").alias("changes"),
        array_join(col("items.log_offset").cast("array<string>"), ",").alias("offsets"),
        array_join("items.op_type", "").alias("ops"),
    )
