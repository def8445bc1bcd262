"""Jobs that window metrics by event time."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from millrace.files import escape_glob
from millrace.functions.numbers import WIDE_INTEGER
from millrace.jobs.base import Job, OffsetOrderedJob
from millrace.operators.metrics import event_time
from millrace.operators.metrics.events import decode_metric_events, filter_timed_events
from millrace.streaming.batches import Batch, cached
from millrace.streaming.tables import BatchTable, MergeTable

_EVENT_SCHEMA = "log_partition int, log_offset bigint, id string, num bigint, ts string, timestamp_op bigint"


@dataclass(frozen=True, kw_only=True)
class ClosedWindowJob(Job):
    """Appends each metric's window aggregates to ``output`` once, when the watermark closes the window.

    Events that arrive after that are dropped; use ``LateSplitJob`` to retain them.
    """

    output: str
    delay_ms: int = event_time.WATERMARK_DELAY_MS
    window_ms: int = event_time.WINDOW_MS

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return event_time.closed_windows(
            decode_metric_events(stream_df), self.delay_ms, self.window_ms
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self.output)
        )

    def windows(self, spark: SparkSession) -> DataFrame:
        """Read the aggregates of all windows closed so far."""
        schema = (
            f"id string, window_start timestamp, events bigint, num_sum {WIDE_INTEGER}"
        )
        return spark.read.schema(schema).parquet(escape_glob(self.output))


@dataclass(frozen=True, kw_only=True)
class PartitionClockJob(OffsetOrderedJob):
    """Job that compares events to a per-partition event-time clock, persisted at ``clocks`` between batches."""

    clocks: str
    delay_ms: int = event_time.WATERMARK_DELAY_MS

    @abstractmethod
    def apply_clocked(self, events_df: DataFrame, batch_id: Batch) -> None:
        """Write a batch of events that includes the ``clock_ms`` column."""

    def apply_in_order(self, batch_df: DataFrame, batch_id: Batch) -> None:
        spark = batch_df.sparkSession
        clock_table = MergeTable(
            self.clocks, event_time.CLOCK_SCHEMA, event_time.partition_clocks
        )
        events_df = event_time.with_partition_clock(
            batch_df, clock_table.read_parts(spark, before=batch_id)
        )
        self.write_targets(
            spark,
            batch_id,
            clocks=partial(clock_table.write, batch_df, batch_id),
            output=partial(self.apply_clocked, events_df, batch_id),
        )


@dataclass(frozen=True, kw_only=True)
class MonotonicTimeJob(PartitionClockJob):
    """Appends timestamped metrics to ``output``, clamping event times to be non-decreasing per partition."""

    output: str

    @property
    def stamped(self) -> BatchTable:
        return BatchTable(
            self.output,
            f"{_EVENT_SCHEMA}, event_ms bigint, watermark_ms bigint, moved boolean",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return (
            decode_metric_events(stream_df)
            .filter(col("timestamp_op").isNotNull())
            .drop("log_time")
        )

    def apply_clocked(self, events_df: DataFrame, batch_id: Batch) -> None:
        self.stamped.write(
            event_time.clamp_event_times(events_df, self.delay_ms), batch_id
        )


@dataclass(frozen=True, kw_only=True)
class LateSplitJob(PartitionClockJob):
    """Writes on-time and late counts per partition and window to ``output``, and late metrics to ``late_output``."""

    output: str
    late_output: str
    window_ms: int = event_time.WINDOW_MS

    @property
    def windows(self) -> MergeTable:
        schema = f"log_partition int, window_start timestamp, timely bigint, late bigint, timely_sum {WIDE_INTEGER}"
        return MergeTable(self.output, schema, event_time.merge_window_figures)

    @property
    def late_metrics(self) -> BatchTable:
        return BatchTable(self.late_output, f"{_EVENT_SCHEMA}, clock_ms bigint")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return filter_timed_events(decode_metric_events(stream_df)).drop(
            "log_time", "event_time"
        )

    def apply_clocked(self, events_df: DataFrame, batch_id: Batch) -> None:
        with cached(
            event_time.with_lateness(events_df, self.delay_ms, self.window_ms)
        ) as flagged_df:
            self.windows.write(event_time.to_window_stats(flagged_df), batch_id)
            self.late_metrics.write(flagged_df.filter("is_late"), batch_id)
