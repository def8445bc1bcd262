"""Helpers for starting streaming queries and writing their micro-batches to multiple sinks."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

_LOG = logging.getLogger(__name__)

# Default query settings, applied only where the session doesn't already set a value.
QUERY_DEFAULTS = {
    # Let AQE coalesce small cached batches so they use fewer tasks and write fewer files.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Keep keyed state on disk and checkpoint it incrementally. Tracking row counts would add a read to every write.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class Batch(NamedTuple):
    """A micro-batch identifier. Both fields are stable when the batch is retried after a restart."""

    stream: str
    number: int


def start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
    defaults: Mapping[str, str] = QUERY_DEFAULTS,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. If it is None, process the available data and stop."""
    writer = (
        writer.trigger(availableNow=True)
        if interval is None
        else writer.trigger(processingTime=interval)
    )
    settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    # A query copies the session config at startup, so the original values can be restored immediately.
    with _session_settings(spark, settings):
        return writer.option("checkpointLocation", checkpoint_dir).start()


@contextmanager
def _session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def await_batch(
    query: StreamingQuery, batch_id: int, poll_seconds: float = 0.2
) -> None:
    """Block until a running query has completed the given batch."""
    while not any(
        p.batchId >= batch_id and "addBatch" in p.durationMs
        for p in query.recentProgress
    ):
        if query.awaitTermination(poll_seconds):
            raise RuntimeError(f"the query was stopped before batch {batch_id}")


def for_each_batch(
    stream_df: DataFrame, batch_fn: Callable[[DataFrame, Batch], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch and its ``Batch``."""

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        query_id = rows.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_fn(rows, Batch(query_id.replace("-", "")[:12], batch_id))

    return stream_df.writeStream.foreachBatch(process_batch)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Partitions are recomputed if an executor is lost."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> None:
    """Force evaluation of a DataFrame for its side effects, discarding the output."""
    rows.write.format("noop").mode("append").save()


def run_concurrently(
    spark: SparkSession, writes: Iterable[Callable[[], None]], max_workers: int = 8
) -> None:
    """Run independent writes concurrently, waiting for all of them before raising the first failure."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def run_with_restarts(
    start_fn: Callable[[], StreamingQuery], restarts: int = 4, pause_seconds: float = 10
) -> None:
    """Run a query until it terminates, restarting it from its checkpoint on failure up to ``restarts`` times."""
    for remaining in range(restarts, -1, -1):
        try:
            start_fn().awaitTermination()
            return
        except StreamingQueryException:
            if not remaining:
                raise
            _LOG.exception(
                "the job failed and will be restarted in %s seconds", pause_seconds
            )
            time.sleep(pause_seconds)
