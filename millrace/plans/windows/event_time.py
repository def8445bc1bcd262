"""Arrival-time batching and event-time windowing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.event_time import ClosedWindowJob, LateSplitJob, MonotonicTimeJob
from millrace.jobs.summaries import CHANGE_BATCHES, METRIC_BATCHES
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.metrics.event_time import profile_watermark_delays
from millrace.plans.inputs import (
    build_backlog,
    build_job_paths,
    build_ordered_backlog,
    read_metrics,
    summarise,
)
from millrace.sources.backlog import Backlog
from millrace.sources.parquet import table_source

CANDIDATE_DELAYS_MS = (0, 1000, 5000, 60_000, 3_600_000)


def window_global_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the whole metric stream into ten-second batches, then flatten them back into records."""
    records_df = summarise(
        spark, build_backlog(spark, data_dir, "metric_log"), METRIC_BATCHES
    )
    return records_df.select(
        *LOG_POSITION_COLUMNS,
        "window_start",
        "batch_size",
        "batch_position",
        "id",
        "num",
    )


def window_partition_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each partition's changes into twenty-second batches, preserving arrival order."""
    return summarise(
        spark, build_backlog(spark, data_dir, "change_log"), CHANGE_BATCHES
    )


def monotonic_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed metric the running maximum event time of its partition."""
    backlog = build_ordered_backlog(spark, data_dir, "metric_log")
    job = MonotonicTimeJob(
        source=backlog.topic,
        **build_job_paths(spark, "monotonic-time", "clocks", "output"),
    )
    backlog.play(job)
    return job.stamped.read(spark).select(
        *LOG_POSITION_COLUMNS, "timestamp_op", "event_ms", "watermark_ms", "moved"
    )


def watermark_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-metric ten-second windows closed by a five-second watermark."""
    backlog = Backlog.at_once(spark, table_source(data_dir, "metric_log"))
    job = ClosedWindowJob(
        source=backlog.topic,
        shuffle_partitions=backlog.state_partitions,
        **build_job_paths(spark, "closed-windows", "output"),
    )
    backlog.play(job)
    return job.windows(spark)


def watermark_late_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late metrics per partition and window, writing late records to a side output."""
    backlog = build_ordered_backlog(spark, data_dir, "metric_log")
    job = LateSplitJob(
        source=backlog.topic,
        **build_job_paths(spark, "late-split", "clocks", "output", "late_output"),
    )
    backlog.play(job)
    return job.windows.read(spark)


def watermark_delay_profile(
    spark: SparkSession, data_dir: str, delays_ms: Sequence[int] = CANDIDATE_DELAYS_MS
) -> DataFrame:
    """Count the metrics that would be late under each candidate watermark delay."""
    return profile_watermark_delays(read_metrics(spark, data_dir), delays_ms)
