"""External sinks: the console, Kafka and any other Spark connector."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, make_valid_utf8, when, xxhash64

from millrace.functions.json_text import record_json
from millrace.operators.common.frames import LOG_ORDER
from millrace.streaming.batches import Batch, materialize
from millrace.streaming.tables import BatchTable

# An executor's tasks share one stdout pipe, and pipe writes are atomic only up to this size.
_ATOMIC_WRITE_BYTES = 4096


class Sink(Protocol):
    """Interface for writing micro-batches. The last batch may be replayed after a restart."""

    def write(self, rows: DataFrame, batch: Batch) -> None: ...


@dataclass(frozen=True)
class ConsoleSink:
    """Prints each row as a JSON line. Executors print to their own logs, so nothing is collected to the driver."""

    def write(self, rows: DataFrame, batch: Batch) -> None:
        def print_partition(
            record_batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for record_batch in record_batches:
                lines = pa.ListArray.from_arrays(
                    [0, len(record_batch)], record_batch["line"]
                )
                text = pc.binary_join(lines, "\n")[0].as_buffer().to_pybytes() + b"\n"
                start = 0
                while start < len(text):
                    end = (
                        text.rfind(b"\n", start, start + _ATOMIC_WRITE_BYTES) + 1
                        or text.index(b"\n", start) + 1
                    )
                    sys.stdout.buffer.write(text[start:end])
                    sys.stdout.buffer.flush()
                    start = end
                yield pa.record_batch({"printed": [len(record_batch)]})

        lines_df = rows.select(
            make_valid_utf8(record_json("*", keep_nulls=True)).alias("line")
        )
        materialize(lines_df.mapInArrow(print_partition, "printed bigint"))


@dataclass(frozen=True)
class DataSourceSink:
    """Appends each batch through a Spark data source with at-least-once semantics."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(self, rows: DataFrame, batch: Batch) -> None:
        rows.write.format(self.format).options(**self.options).mode("append").save()


@dataclass(frozen=True)
class KafkaSink:
    """Publishes records to a Kafka topic with at-least-once semantics. Requires the ``spark-sql-kafka`` package.

    Records are partitioned by key, or all sent to ``partition`` if it is set.
    Within a batch, records that share a key and have log positions are sent by a single task, in log order.
    """

    servers: str
    topic: str
    partition: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def messages(self, records: DataFrame) -> DataFrame:
        """Convert records to the schema that Spark's Kafka sink expects."""
        if set(LOG_ORDER) <= set(records.columns):
            # Records with null keys need no ordering, so salt them to avoid sending them all to one task.
            salt = when(col("record_key").isNull(), xxhash64(*LOG_ORDER))
            records = records.repartition("record_key", salt).sortWithinPartitions(
                *LOG_ORDER
            )
        return records.select(
            col("record_key").cast("binary").alias("key"),
            col("record_json").cast("binary").alias("value"),
            lit(self.topic).alias("topic"),
            lit(self.partition).cast("int").alias("partition"),
        )

    def write(self, rows: DataFrame, batch: Batch) -> None:
        DataSourceSink(
            "kafka", {"kafka.bootstrap.servers": self.servers, **self.options}
        ).write(self.messages(rows), batch)


def resolve_sink(target: str | Sink, table_factory: Callable[[str], Sink]) -> Sink:
    """Return ``target`` if it is already a sink, or a table built by ``table_factory`` if it is a path."""
    return table_factory(target) if isinstance(target, str) else target


def write_with_state(sink: Sink, rows: DataFrame, batch: Batch) -> None:
    """Write a batch from a potentially stateful query.

    State is only updated when a batch is computed, so a batch that is already committed is still materialized.
    """
    if isinstance(sink, BatchTable) and sink.has(rows.sparkSession, batch):
        materialize(rows)
    else:
        sink.write(rows, batch)
