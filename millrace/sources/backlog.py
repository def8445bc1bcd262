"""Replay a stored table through a streaming job, for backfills, reprocessing and test runs."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Callable, Iterable
from dataclasses import replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import StreamingQuery

from millrace.files import HadoopFileSystem
from millrace.operators.common.frames import (
    LOG_ORDER,
    SEQ_TYPE,
    log_seq,
    with_range_bucket,
)
from millrace.scratch import TemporaryFolder
from millrace.sources.parquet import (
    ParquetSource,
    get_decode_partition_count,
    estimate_parallelism,
)
from millrace.sources.topics import FolderTopic
from millrace.streaming.batches import await_batch

# Maximum on-disk input per core for a micro-batch, because each batch is cached while its sinks are written.
BATCH_BYTES_PER_CORE = 512 << 20

_SMALL_BACKLOG_BYTES = 128 << 20

# Number of records to sample per batch when choosing batch boundaries.
_SAMPLES_PER_BATCH = 200


class SupportsCatchUp(Protocol):
    """A job that can process all available input and then stop."""

    def catch_up(self, spark: SparkSession) -> None: ...


class Backlog:
    """A stored table exposed as a micro-batch ``source``.

    The table is split into at least ``min_batches``, and more if needed to bound batch size. Jobs that depend on
    batch boundaries, or that scan a whole target for each batch, should cap the count with ``max_batches``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: ParquetSource,
        copy: TemporaryFolder | None = None,
        deliveries: Iterable[tuple[str, str]] = (),
    ):
        self.source = source
        self._spark = spark
        self._copy = copy
        self._deliveries = deque(deliveries)

    @classmethod
    def at_once(cls, spark: SparkSession, table: ParquetSource) -> Backlog:
        """Read the table in place as a single batch, so a watermark treats none of its rows as late."""
        return cls(
            spark,
            replace(table, tasks=get_decode_partition_count(spark, table.size(spark))),
        )

    @classmethod
    def in_any_order(
        cls,
        spark: SparkSession,
        table: ParquetSource,
        min_batches: int = 1,
        max_batches: int | None = None,
    ) -> Backlog:
        """Read the table in place in batches of whole files, rewriting it first only if it has too few files."""
        num_batches, batch_bytes = _compute_batch_count_and_size(
            spark, table, min_batches, max_batches
        )
        if num_batches == 1:
            return cls.at_once(spark, table)
        df, temp_dir = table.stored(spark), None
        if len(df.inputFiles()) < num_batches:
            temp_dir = TemporaryFolder(spark, "backlog")
            table = replace(table, path=f"{temp_dir.path}/rows")
            rows_per_file = _items_per_part(
                df.count(), num_batches * estimate_parallelism(spark, batch_bytes)
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(table.path)
        files_per_batch = _items_per_part(
            len(table.stored(spark).inputFiles()), num_batches
        )
        return cls(spark, replace(table, files_per_batch=files_per_batch), temp_dir)

    @classmethod
    def in_log_order(
        cls,
        spark: SparkSession,
        log: ParquetSource,
        min_batches: int = 1,
        max_batches: int | None = None,
    ) -> Backlog:
        """Batch records in log order, as a broker would deliver them, regardless of file order.

        The log is range-partitioned in a single shuffle, and ``deliver`` moves each range into the source.
        The file count is at most the number of tasks plus the number of ranges.
        """
        num_batches, batch_bytes = _compute_batch_count_and_size(
            spark, log, min_batches, max_batches
        )
        if num_batches == 1:
            return cls.at_once(spark, log)
        df = log.stored(spark)
        temp_dir = TemporaryFolder(spark, "backlog")
        staging_dir = f"{temp_dir.path}/waiting"
        source_dir = f"{temp_dir.path}/delivered"
        ranged_df = df.repartitionByRange(
            num_batches * estimate_parallelism(spark, batch_bytes), *LOG_ORDER
        )
        bucketed_df = with_range_bucket(
            ranged_df,
            "range",
            log_seq(),
            _find_batch_boundaries(df, num_batches),
            SEQ_TYPE,
        )
        bucketed_df.write.partitionBy("range").parquet(staging_dir)

        fs = HadoopFileSystem(spark, temp_dir.path)
        fs.make_folder(source_dir)
        range_ids = sorted(
            int(name.partition("=")[2]) for name in fs.names(staging_dir, r"range=\d+")
        )
        deliveries = [
            (f"{staging_dir}/range={range_id}", f"{source_dir}/range-{range_id}")
            for range_id in range_ids
        ]
        return cls(spark, ParquetSource(source_dir, log.schema), temp_dir, deliveries)

    @property
    def topic(self) -> FolderTopic:
        """The source as a topic, for a backlog of log records."""
        return FolderTopic(self.source)

    @property
    def state_partitions(self) -> int | None:
        """State partition count for a small backlog, as state stores are costly to open; None for a large backlog."""
        size_bytes = self.source.size(self._spark)
        return (
            estimate_parallelism(self._spark, size_bytes)
            if size_bytes < _SMALL_BACKLOG_BYTES
            else None
        )

    def deliver(self) -> bool:
        """Move the next staged offset range into the source. Return False if none remain."""
        if not self._deliveries:
            return False
        staged_path, target_path = self._deliveries.popleft()
        HadoopFileSystem(self._spark, staged_path).rename(staged_path, target_path)
        return True

    def play(self, job: SupportsCatchUp) -> None:
        """Run a job that reads ``source`` until it has consumed the backlog. A backlog can be replayed only once."""
        self.deliver()
        job.catch_up(self._spark)
        while self.deliver():
            job.catch_up(self._spark)
        self._discard()

    def play_live(self, start_fn: Callable[[SparkSession], StreamingQuery]) -> None:
        """Start a query on the first range, deliver the next range after each batch, then stop the query."""
        num_ranges = len(self._deliveries)
        self.deliver()
        query = start_fn(self._spark)
        try:
            for batch_id in range(num_ranges):
                await_batch(query, batch_id)
                self.deliver()
        finally:
            query.stop()
        self._discard()

    def _discard(self) -> None:
        if self._copy:
            self._copy.discard()


def _compute_batch_count_and_size(
    spark: SparkSession, table: ParquetSource, min_batches: int, max_batches: int | None
) -> tuple[int, int]:
    size_bytes = table.size(spark)
    required_batches = math.ceil(
        size_bytes / (BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism)
    )
    num_batches = max(
        min_batches, min(required_batches, max_batches or required_batches)
    )
    return num_batches, size_bytes // num_batches


def _find_batch_boundaries(df: DataFrame, num_batches: int) -> list[dict]:
    """Return the end position of every batch but the last. Boundaries depend on log positions, not file layout."""
    stride = max(1, df.count() // (_SAMPLES_PER_BATCH * num_batches))
    samples = sorted(
        seq
        for (seq,) in df.filter(xxhash64(*LOG_ORDER) % stride == 0)
        .select(log_seq())
        .collect()
    )
    return [
        samples[(len(samples) * i - 1) // num_batches].asDict()
        for i in range(1, num_batches)
        if samples
    ]


def _items_per_part(num_items: int, num_parts: int) -> int:
    """Return a chunk size that yields exactly ``num_parts`` chunks if possible, or else more, given enough items."""
    rounded_up = math.ceil(num_items / num_parts)
    return max(
        1,
        (
            rounded_up
            if rounded_up * (num_parts - 1) < num_items
            else num_items // num_parts
        ),
    )
