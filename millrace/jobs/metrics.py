"""Jobs that run SQL over JSON events and store, index, print or publish the result."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit
from pyspark.sql.streaming import DataStreamWriter

from millrace.functions.json_text import record_json
from millrace.jobs.base import ConsumerJob, Job
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, log_seq
from millrace.operators.common.json_rows import (
    decode_rows,
    to_json_document,
    query_with_temp_view,
    to_unkeyed_records,
)
from millrace.operators.common.rejects import accepted, clear_accepted_payloads
from millrace.operators.common.skew import lookup
from millrace.operators.metrics.events import (
    METRIC_FIELDS,
    METRIC_SCHEMA,
    METRIC_TABLE,
    decode_metrics,
    increment_num,
)
from millrace.operators.store.cells import (
    DEFAULT_FAMILY,
    require_key,
    encode_typed_cells,
    decode_typed_rows,
)
from millrace.sources.positions import AtTime, Latest, StartPosition
from millrace.streaming.batches import Batch, for_each_batch
from millrace.streaming.sinks import ConsoleSink, Sink, resolve_sink, write_with_state
from millrace.streaming.tables import BatchTable
from millrace.streaming.targets import CellStore, DocumentLog, RecordLog


@dataclass(frozen=True, kw_only=True)
class SqlPublishJob(Job):
    """Publishes the results of a SQL ``statement`` as unkeyed JSON records.

    The topic is registered as the temp view ``table_name``, with the log columns and those declared in
    ``schema``. Records that don't match the schema are dropped. For windowed aggregations, set ``event_time``
    to the timestamp column; a window is published once the watermark, delayed by ``lateness``, passes its end.
    """

    statement: str
    output: str | Sink
    table_name: str = METRIC_TABLE
    schema: str = METRIC_SCHEMA
    event_time: str | None = None
    lateness: str = "5 seconds"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        accepted_df = accepted(decode_rows(stream_df, self.schema))
        if self.event_time:
            accepted_df = accepted_df.withWatermark(self.event_time, self.lateness)
        return to_unkeyed_records(
            query_with_temp_view(accepted_df, self.table_name, self.statement)
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return for_each_batch(
            stream_df, partial(write_with_state, resolve_sink(self.output, RecordLog))
        )


@dataclass(frozen=True, kw_only=True)
class MetricTailJob(ConsumerJob):
    """Tails a metric topic, from the latest offsets by default, and appends each micro-batch to ``output``."""

    output: str
    start_at: StartPosition = Latest()
    console: Sink | None = None

    @property
    def metrics(self) -> BatchTable:
        """Output table of metrics, each tagged with its batch number."""
        return BatchTable(
            self.output,
            f"log_partition int, log_offset bigint, {METRIC_SCHEMA}, batch_no bigint",
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clear_accepted_payloads(decode_metrics(stream_df))

    def apply_accepted(self, metrics_df: DataFrame, batch_id: Batch) -> None:
        output_df = metrics_df.withColumn(
            "batch_no", lit(batch_id.number).cast("bigint")
        )
        writes = {"output": partial(self.metrics.write, output_df, batch_id)}
        if self.console:
            writes["console"] = partial(
                self.console.write, metrics_df.select(*METRIC_FIELDS), batch_id
            )
        self.write_targets(metrics_df.sparkSession, batch_id, **writes)


@dataclass(frozen=True, kw_only=True)
class MetricReplayJob(MetricTailJob):
    """Replays a metric topic from ``replay_from_ms``, increments each metric with SQL and prints it.

    A replay timestamp of 0 disables replay, and the job starts at ``start_at`` instead.
    """

    replay_from_ms: int = 0
    console: Sink | None = ConsoleSink()

    def first_position(self) -> StartPosition:
        return AtTime(self.replay_from_ms) if self.replay_from_ms else self.start_at

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return increment_num(super().prepare(stream_df))


@dataclass(frozen=True, kw_only=True)
class MetricStoreJob(ConsumerJob):
    """Increments metrics with SQL and upserts them by ID into ``store`` as typed cells.

    Null fields never overwrite stored values. Malformed records and records without a key go to ``quarantine``.
    """

    store: str | Sink
    family: str = DEFAULT_FAMILY

    @property
    def cells(self) -> CellStore:
        """The target cell store. Only available when ``store`` is a table path."""
        if not isinstance(self.store, str):
            raise TypeError("only a store at a path can be read back")
        return CellStore(self.store, "binary")

    def stored_metrics(self, spark: SparkSession) -> DataFrame:
        """Read the store and decode its cells into metric rows."""
        return decode_typed_rows(self.cells.read(spark), METRIC_SCHEMA, self.family)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return increment_num(
            clear_accepted_payloads(require_key(decode_metrics(stream_df), "id"))
        )

    def apply_accepted(self, metrics_df: DataFrame, batch_id: Batch) -> None:
        self.write_targets(
            metrics_df.sparkSession,
            batch_id,
            store=partial(self._upsert, metrics_df, batch_id),
        )

    def _upsert(self, metrics_df: DataFrame, batch_id: Batch) -> None:
        sink = resolve_sink(self.store, partial(CellStore, value_type="binary"))
        sink.write(
            encode_typed_cells(metrics_df, "id", METRIC_FIELDS, log_seq(), self.family),
            batch_id,
        )


@dataclass(frozen=True, kw_only=True)
class MetricDualSinkJob(MetricStoreJob):
    """Stores and prints the incremented metrics, and appends one document per metric to ``index``."""

    index: str | Sink
    index_fields: Sequence[str] = ("id", "num")
    console: Sink | None = ConsoleSink()
    interval: str = "1 second"

    def apply_accepted(self, metrics_df: DataFrame, batch_id: Batch) -> None:
        writes = {
            "store": partial(self._upsert, metrics_df, batch_id),
            "index": partial(self._append, metrics_df, batch_id),
        }
        if self.console:
            writes["console"] = partial(
                self.console.write, metrics_df.select(*METRIC_FIELDS), batch_id
            )
        self.write_targets(metrics_df.sparkSession, batch_id, **writes)

    def _append(self, metrics_df: DataFrame, batch_id: Batch) -> None:
        # Derive the document ID from topic, partition and offset so that retried writes to a service are idempotent.
        documents_df = metrics_df.select(
            *LOG_POSITION_COLUMNS,
            "id",
            concat_ws(":", "topic", *LOG_POSITION_COLUMNS).alias("doc_id"),
            to_json_document(metrics_df, self.index_fields).alias("doc_json"),
        )
        resolve_sink(self.index, DocumentLog).write(documents_df, batch_id)


@dataclass(frozen=True, kw_only=True)
class MetricUpsertPublishJob(MetricStoreJob):
    """Upserts each batch, then publishes the full stored row to ``output`` once per input metric."""

    store: str
    output: str | Sink

    def apply_accepted(self, metrics_df: DataFrame, batch_id: Batch) -> None:
        super().apply_accepted(metrics_df, batch_id)
        self.write_targets(
            metrics_df.sparkSession,
            batch_id,
            output=partial(self._publish, metrics_df, batch_id),
        )

    def _publish(self, metrics_df: DataFrame, batch_id: Batch) -> None:
        lookup_keys_df = metrics_df.select(
            *LOG_POSITION_COLUMNS, col("id").alias("row_key")
        )
        stored_rows_df = decode_typed_rows(
            self.cells.read_keys(lookup_keys_df.select("row_key")),
            METRIC_SCHEMA,
            self.family,
        )
        records_df = stored_rows_df.select(
            "row_key",
            lit(None).cast("string").alias("record_key"),
            record_json(*METRIC_FIELDS).alias("record_json"),
        )
        resolve_sink(self.output, RecordLog).write(
            lookup(lookup_keys_df, records_df, ["row_key"], LOG_POSITION_COLUMNS),
            batch_id,
        )
