"""Per-metric statistics over days, sliding windows and entire logs.

Statistics are stored as mergeable partial aggregates, so a late event can be merged into its period
at any time while the job remains stateless.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lead,
    lit,
    struct,
    timestamp_millis,
    when,
)

from millrace.functions.numbers import WIDE_INTEGER, floor_div, percentile_estimates
from millrace.functions.times import DEFAULT_ZONE, day_of, add_seconds, window_start
from millrace.operators.common.frames import LOG_ORDER
from millrace.operators.metrics.events import (
    filter_named_events,
    filter_timed_events,
    valued,
)
from millrace.scratch import materialize


def _initial_stats() -> list[Column]:
    num = col("num")
    return [
        lit(1).cast("bigint").alias("events"),
        num.alias("num_min"),
        num.alias("num_max"),
        num.cast(WIDE_INTEGER).alias("num_sum"),
    ]


def _merge_stats() -> list[Column]:
    return [
        F.sum("events").alias("events"),
        F.min("num_min").alias("num_min"),
        F.max("num_max").alias("num_max"),
        F.sum("num_sum").alias("num_sum"),
    ]


def to_daily_stats(events: DataFrame, time_zone: str = DEFAULT_ZONE) -> DataFrame:
    """Map each event with an ID and a valid timestamp to partial aggregates for its metric and local day."""
    has_value = col("num").isNotNull()
    return filter_timed_events(filter_named_events(events)).select(
        "id",
        day_of(col("event_time"), time_zone).alias("local_day"),
        *_initial_stats(),
        has_value.cast("bigint").alias("valued"),
        when(has_value, struct("timestamp_op", *LOG_ORDER, "num")).alias("last"),
    )


def merge_day_figures(figures: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per metric and day."""
    return figures.groupBy("id", "local_day").agg(
        *_merge_stats(), F.sum("valued").alias("valued"), F.max("last").alias("last")
    )


def daily_rollup(days: DataFrame) -> DataFrame:
    """Project merged daily aggregates to the output schema."""
    return days.select(
        "id",
        "local_day",
        "events",
        "valued",
        "num_min",
        "num_max",
        "num_sum",
        col("last.num").alias("last_num"),
    )


def to_pane_stats(events: DataFrame, slide_seconds: int = 60) -> DataFrame:
    """Map each event with an ID, a value and a valid timestamp to partial aggregates for its pane.

    A pane is the interval between the starts of two consecutive sliding windows.
    """
    return filter_timed_events(valued(filter_named_events(events))).select(
        "id",
        window_start(col("event_time"), slide_seconds).alias("pane_start"),
        *_initial_stats(),
    )


def merge_pane_figures(figures: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row per metric and pane."""
    return figures.groupBy("id", "pane_start").agg(*_merge_stats())


def sliding_stats(
    panes: DataFrame, slide_seconds: int = 60, panes_per_window: int = 5
) -> DataFrame:
    """Compute statistics for every sliding window that covers a pane, exploding panes rather than raw events."""
    return (
        panes.withColumn("place", explode(lit(list(range(panes_per_window)))))
        .groupBy(
            "id",
            add_seconds(col("pane_start"), -col("place") * slide_seconds).alias(
                "window_start"
            ),
        )
        .agg(*_merge_stats())
        .withColumn("num_avg", col("num_sum").cast("double") / col("events"))
        .drop("num_sum")
    )


def estimate_quantiles(events: DataFrame) -> DataFrame:
    """Compute each metric's exact count, min and max, and its approximate p50, p90 and p99."""
    return (
        valued(filter_named_events(events))
        .groupBy("id")
        .agg(
            count("*").alias("events"),
            F.min("num").alias("num_min"),
            F.max("num").alias("num_max"),
            *percentile_estimates(col("num").cast("double"), (50, 90, 99)),
        )
    )


def find_reporting_gaps(
    events: DataFrame, gap_threshold_ms: int = 6 * 3600 * 1000
) -> DataFrame:
    """Find periods in which a metric didn't report. Gaps still open at the log's latest event have a null ``resumed_at``.

    A gap longer than ``gap_threshold_ms`` can't fit inside a time bucket of that width, so only each
    bucket's first and last timestamps are sorted. The sort cost is therefore independent of event rate.
    """
    time_buckets = materialize(
        filter_timed_events(filter_named_events(events))
        .groupBy(
            "id", floor_div(col("timestamp_op"), gap_threshold_ms).alias("stretch")
        )
        .agg(
            F.min("timestamp_op").alias("first_ms"),
            F.max("timestamp_op").alias("last_ms"),
        ),
        "stretches",
    )
    latest_event_ms = time_buckets.agg(F.max("last_ms")).scalar()
    return (
        time_buckets.withColumn(
            "resumed_ms",
            lead("first_ms").over(Window.partitionBy("id").orderBy("stretch")),
        )
        .select(
            "id",
            timestamp_millis("last_ms").alias("silent_from"),
            timestamp_millis("resumed_ms").alias("resumed_at"),
            (coalesce("resumed_ms", latest_event_ms) - col("last_ms")).alias("gap_ms"),
        )
        .filter(col("gap_ms") > gap_threshold_ms)
    )
