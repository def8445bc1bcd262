"""Base classes for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from typing import ClassVar
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from millrace.operators.common.rejects import REJECT_REASON_COLUMN, accepted
from millrace.sources.positions import Earliest, StartPosition
from millrace.sources.schemas import LOG_SCHEMA
from millrace.sources.topics import Source
from millrace.streaming.batches import (
    QUERY_DEFAULTS,
    Batch,
    cached,
    for_each_batch,
    run_concurrently,
    start_query,
)
from millrace.streaming.order import validate_offset_order
from millrace.streaming.targets import OffsetCommitLog, Quarantine


@dataclass(frozen=True, kw_only=True)
class Job(ABC):
    """Streaming job that reads ``source`` from ``start_at``, triggering a micro-batch every ``interval``.

    Checkpoints are stored in one directory per topic under ``progress``. If a checkpoint exists, the job
    resumes from it and ignores ``start_at``. ``shuffle_partitions`` overrides the session setting,
    but a stateful job keeps the partition count from its first run.
    """

    source: Source
    progress: str
    start_at: StartPosition = Earliest()
    interval: str = "10 seconds"
    shuffle_partitions: int | None = None

    # Expected schema for file sources, and the default Spark config for the query.
    record_schema: ClassVar[str] = LOG_SCHEMA
    query_defaults: ClassVar[Mapping[str, str]] = QUERY_DEFAULTS

    @property
    def progress_folder(self) -> str:
        """Directory holding the checkpoint and other progress data for this job's topic."""
        return (
            f"{self.progress}/{encode_path_segment(self.source.name or 'all-topics')}"
        )

    def start(
        self, spark: SparkSession, until_caught_up: bool = False
    ) -> StreamingQuery:
        """Start the query in the background. With ``until_caught_up``, stop after the currently available input."""
        progress_dir = self.progress_folder
        stream_df = self.prepare(
            self.source.subscribe(spark, self.first_position(), progress_dir)
        )
        interval = None if until_caught_up else self.interval
        return start_query(
            spark,
            self.writer(stream_df),
            f"{progress_dir}/checkpoint",
            interval,
            self.query_defaults,
            self.shuffle_partitions,
        )

    def catch_up(self, spark: SparkSession) -> None:
        """Process all currently available input, blocking until done."""
        self.start(spark, until_caught_up=True).awaitTermination()

    def first_position(self) -> StartPosition:
        """Return the start position to use when there is no checkpoint."""
        return self.start_at

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the streaming DataFrame."""

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build the writer for the transformed stream."""


@dataclass(frozen=True, kw_only=True)
class FanOutJob(Job):
    """Job that reads and transforms each micro-batch once and writes it to multiple targets.

    Writes are not atomic across targets. Instead, each target skips batches it has already committed, so a
    restart after a partial failure performs only the missing writes. The ``before_write`` hook is called
    with the target name and batch ID before every write, for monitoring and fault injection.
    """

    before_write: Callable[[str, Batch], None] | None = None

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        """Write one transformed, cached micro-batch."""

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        """Reduce a micro-batch before caching, so that the targets don't each repeat the work."""
        return batch_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(stream_df, self._apply_cached)

    def write_targets(
        self, spark: SparkSession, batch_id: Batch, /, **writes: Callable[[], None]
    ) -> None:
        """Run the writes, keyed by target name, concurrently."""
        run_concurrently(
            spark,
            [
                partial(self._write_target, name, write, batch_id)
                for name, write in writes.items()
            ],
        )

    def _write_target(
        self, name: str, write: Callable[[], None], batch_id: Batch
    ) -> None:
        if self.before_write:
            self.before_write(name, batch_id)
        write()

    def _apply_cached(self, batch_df: DataFrame, batch_id: Batch) -> None:
        with cached(self.reduce(batch_df)) as cached_df:
            self.apply(cached_df, batch_id)


@dataclass(frozen=True, kw_only=True)
class OffsetOrderedJob(FanOutJob):
    """Job that requires each partition to be delivered in offset order, as a broker guarantees.

    File sources deliver files oldest first instead, so the job checks each batch and fails on out-of-order offsets.
    """

    @abstractmethod
    def apply_in_order(self, batch_df: DataFrame, batch_id: Batch) -> None:
        """Write a batch whose offsets all follow those of earlier batches."""

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        validate_offset_order(batch_df, batch_id, self.progress_folder)
        self.apply_in_order(batch_df, batch_id)


@dataclass(frozen=True, kw_only=True)
class ValidatingJob(FanOutJob):
    """Job that validates every record and writes rejected records to ``quarantine``.

    In ``strict`` mode, a rejected record fails the job before its batch reaches any other target.
    Per-batch ``records`` and ``rejected`` counts appear in the query progress as the observed metric ``verdicts``.
    """

    quarantine: str
    strict: bool = False

    @abstractmethod
    def apply_accepted(self, accepted_df: DataFrame, batch_id: Batch) -> None:
        """Write the accepted records of a batch."""

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        counts = count("*").alias("records"), count(REJECT_REASON_COLUMN).alias(
            "rejected"
        )
        return super().writer(stream_df.observe("verdicts", *counts))

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        # The quarantine write runs before all other writes, which also materializes the cache for them.
        quarantine = Quarantine(self.quarantine, self.record_schema, self.strict)
        self.write_targets(
            batch_df.sparkSession,
            batch_id,
            quarantine=partial(quarantine.write, batch_df, batch_id),
        )
        self.apply_accepted(accepted(batch_df), batch_id)


@dataclass(frozen=True, kw_only=True)
class ConsumerJob(ValidatingJob):
    """Validating job that reads a topic and optionally commits offsets for the consumer ``group``.

    Once a batch is written to all targets, its offsets are appended to the table at ``commits``, which can be
    used to measure consumer lag or start a replacement job. Committing requires batches in offset order,
    so a job with a group fails on an out-of-order batch.
    """

    group: str | None = None
    commits: str | None = None

    def __post_init__(self) -> None:
        if self.group and not self.commits:
            raise ValueError("a consumer group needs a table for its commits")

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        if self.group:
            validate_offset_order(batch_df, batch_id, self.progress_folder)
        super().apply(batch_df, batch_id)
        if self.group:
            commit_log = OffsetCommitLog(self.commits, self.group)
            self.write_targets(
                batch_df.sparkSession,
                batch_id,
                commits=partial(commit_log.write, batch_df, batch_id),
            )


def encode_path_segment(name: str) -> str:
    """Encode a name as a single safe, non-hidden path segment. Distinct names never collide."""
    escaped = quote(name, safe="")
    return f"%{escaped}" if escaped[:1] in ("", ".", "_") else escaped
