"""Event time: watermarks, windows and late events.

Spark's watermark is global and advances only between micro-batches, so which events are late
depends on batch boundaries. A partition's *clock*, the maximum event time over its preceding
offsets, depends only on the log and is deterministic across replays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    timestamp_millis,
    try_subtract,
    when,
    window,
)

from millrace.functions.numbers import WIDE_INTEGER, floor_to
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.common.ordered import OrderedGroups, WindowFrame, running_max
from millrace.operators.metrics.events import filter_timed_events
from millrace.scratch import materialize

# Watermark delay relative to the maximum event time, and tumbling window duration.
WATERMARK_DELAY_MS = 5000
WINDOW_MS = 10_000

CLOCK_SCHEMA = "log_partition int, timestamp_op bigint"


def partition_clocks(events: DataFrame) -> DataFrame:
    """Return the maximum ``timestamp_op`` per partition."""
    return events.groupBy("log_partition").agg(
        F.max("timestamp_op").alias("timestamp_op")
    )


def with_partition_clock(
    events: DataFrame, previous_clocks: DataFrame | None = None
) -> DataFrame:
    """Add ``clock_ms`` to cached or materialized events. It is null for a partition's first event.

    ``previous_clocks`` holds the event times each partition had reached before these events.
    """
    # Include each previous clock as a row with a null offset, which sorts before all real events.
    rows = (
        events
        if previous_clocks is None
        else events.unionByName(previous_clocks, allowMissingColumns=True)
    )
    partitions = OrderedGroups(events, ["log_partition"], ["log_offset"])
    events_with_clock = partitions.scan(
        rows, clock_ms=running_max(col("timestamp_op"), WindowFrame.BEFORE)
    )
    return events_with_clock.filter(col("log_offset").isNotNull())


def clamp_event_times(
    events_with_clock: DataFrame, delay_ms: int = WATERMARK_DELAY_MS
) -> DataFrame:
    """Clamp out-of-order event times up to the partition's clock so that no event is late."""
    event_ms = greatest("timestamp_op", "clock_ms")
    return events_with_clock.withColumns(
        {
            "event_ms": event_ms,
            "watermark_ms": try_subtract(event_ms, lit(delay_ms)),
            "moved": event_ms > col("timestamp_op"),
        }
    ).drop("clock_ms")


def with_lateness(
    events_with_clock: DataFrame,
    delay_ms: int = WATERMARK_DELAY_MS,
    window_ms: int = WINDOW_MS,
) -> DataFrame:
    """Add ``window_start`` to timestamped events, and set ``is_late`` if the partition's watermark had closed that window."""
    start_ms = floor_to(col("timestamp_op"), window_ms)
    is_window_closed = start_ms + window_ms <= col("clock_ms") - delay_ms
    return events_with_clock.withColumns(
        {
            "window_start": timestamp_millis(start_ms),
            "is_late": coalesce(is_window_closed, lit(False)),
        }
    )


def to_window_stats(flagged_events: DataFrame) -> DataFrame:
    """Map each event, on time or late, to partial aggregates for its partition and window."""
    is_late = col("is_late")
    return flagged_events.select(
        "log_partition",
        "window_start",
        (~is_late).cast("bigint").alias("timely"),
        is_late.cast("bigint").alias("late"),
        when(~is_late, col("num").cast(WIDE_INTEGER)).alias("timely_sum"),
    )


def merge_window_figures(figures: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per partition and window."""
    return figures.groupBy("log_partition", "window_start").agg(
        *[F.sum(name).alias(name) for name in ("timely", "late", "timely_sum")]
    )


def closed_windows(
    events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS, window_ms: int = WINDOW_MS
) -> DataFrame:
    """Count and sum a stream per metric and window. In append mode, each window is emitted once, when it closes."""
    return (
        filter_timed_events(events)
        .withWatermark("event_time", f"{delay_ms} milliseconds")
        .groupBy("id", window("event_time", f"{window_ms} milliseconds"))
        .agg(
            count("*").alias("events"),
            F.sum(col("num").cast(WIDE_INTEGER)).alias("num_sum"),
        )
        .select("id", col("window.start").alias("window_start"), "events", "num_sum")
    )


def profile_watermark_delays(events: DataFrame, delays_ms: Sequence[int]) -> DataFrame:
    """Count, per partition, the events whose lateness exceeds each candidate watermark delay."""
    events_with_clock = with_partition_clock(
        materialize(
            filter_timed_events(events).select(*LOG_POSITION_COLUMNS, "timestamp_op"),
            "event-times",
        )
    )
    lateness = greatest(col("clock_ms") - col("timestamp_op"), lit(0))
    candidates = [
        struct(
            lit(delay).cast("bigint").alias("delay_ms"),
            count_if(lateness > delay).alias("late_events"),
        )
        for delay in delays_ms
    ]
    return (
        events_with_clock.groupBy("log_partition")
        .agg(
            count("*").alias("events"),
            F.max(lateness).alias("max_lateness_ms"),
            array(*candidates).alias("candidates"),
        )
        .select("*", inline("candidates"))
        .select(
            "log_partition",
            "delay_ms",
            "events",
            "late_events",
            (col("late_events") / col("events")).alias("late_share"),
            "max_lateness_ms",
        )
    )
