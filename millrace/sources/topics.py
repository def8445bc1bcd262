"""Partitioned logs backed by a directory or by Kafka. Both produce streams with ``LOG_SCHEMA``."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit

from millrace.files import HadoopFileSystem
from millrace.functions.numbers import WIDE_INTEGER
from millrace.functions.text import decode_utf8
from millrace.sources.parquet import ParquetSource
from millrace.sources.positions import (
    AtTime,
    Offsets,
    StartPosition,
    is_at_or_after_offsets,
)
from millrace.sources.schemas import LOG_SCHEMA

# Sentinel for a partition's latest offset in Spark's Kafka source.
_KAFKA_LATEST = -1


class Source(Protocol):
    """A streaming input for a job. Progress is checkpointed under the source's name."""

    name: str | None

    def subscribe(
        self, spark: SparkSession, start_at: StartPosition, progress_dir: str
    ) -> DataFrame:
        """Return a stream from ``start_at``, or from the original start of the job that owns ``progress_dir``."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files. If ``name`` is set, records from other topics are filtered out."""

    files: ParquetSource
    name: str | None = None

    @classmethod
    def at(
        cls, path: str, name: str | None = None, files_per_batch: int | None = None
    ) -> FolderTopic:
        return cls(ParquetSource(path, LOG_SCHEMA, files_per_batch), name)

    def subscribe(
        self, spark: SparkSession, start_at: StartPosition, progress_dir: str
    ) -> DataFrame:
        return self.subscribe_showing_start(spark, start_at, progress_dir).drop(
            "start_offset"
        )

    def subscribe_showing_start(
        self, spark: SparkSession, start_at: StartPosition, progress_dir: str
    ) -> DataFrame:
        """Return the stream with a ``start_offset`` column, which is null for partitions read from the beginning."""
        offsets_json = self._first_start(
            spark, start_at, f"{progress_dir}/start-offsets.json"
        )
        # A partition's end offset is its last offset plus one, which can overflow a 64-bit integer.
        offsets_by_topic = from_json(
            lit(offsets_json), f"map<string,map<string,{WIDE_INTEGER}>>"
        )
        start_offset = offsets_by_topic[col("topic")][
            col("log_partition").cast("string")
        ]
        df = self._own(self.files.stream(spark)).filter(
            is_at_or_after_offsets(_offsets_from_json(offsets_json))
        )
        return df.withColumn("start_offset", start_offset.try_cast("bigint"))

    def _own(self, df: DataFrame) -> DataFrame:
        return df if self.name is None else df.filter(col("topic") == self.name)

    def _first_start(
        self, spark: SparkSession, start_at: StartPosition, path: str
    ) -> str:
        """Return the starting offsets as JSON, saving them on first use since Spark's checkpoint tracks only files."""
        fs = HadoopFileSystem(spark, path)
        if not fs.exists(path):
            offsets = start_at.resolve(self._own(self.files.stored(spark)))
            if not offsets and self.name is not None:
                offsets = start_at.known_offsets({self.name})
            fs.create_text(path, offsets_to_json(offsets))
        return fs.read_text(path)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires Spark's ``spark-sql-kafka`` package.

    Spark requires starting offsets to cover every partition, so ``partitions`` must be set to the
    topic's partition count when starting at explicit or committed offsets.
    """

    servers: str
    name: str
    partitions: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    def reader_options(self, start_at: StartPosition) -> dict[str, str]:
        """Build the Kafka source options for a start position."""
        base_options = {"kafka.bootstrap.servers": self.servers, "subscribe": self.name}
        if isinstance(start_at, AtTime):
            base_options["startingTimestamp"] = str(start_at.epoch_ms)
            base_options["startingOffsetsByTimestampStrategy"] = "latest"
        elif known_offsets := start_at.known_offsets({self.name}):
            if self.partitions is None:
                raise ValueError(
                    f"starting {self.name} at offsets needs its number of partitions"
                )
            latest_offsets = {
                (self.name, partition): _KAFKA_LATEST
                for partition in range(self.partitions)
            }
            base_options["startingOffsets"] = offsets_to_json(
                latest_offsets | known_offsets
            )
        else:
            base_options["startingOffsets"] = (
                "latest" if start_at.others_start_at_end else "earliest"
            )
        return {**base_options, **self.options}

    def subscribe(
        self, spark: SparkSession, start_at: StartPosition, progress_dir: str
    ) -> DataFrame:
        return from_kafka_columns(
            spark.readStream.format("kafka")
            .options(**self.reader_options(start_at))
            .load()
        )


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to ``LOG_SCHEMA``."""
    return df.select(
        col("offset").alias("log_offset"),
        col("partition").alias("log_partition"),
        "topic",
        col("timestamp").alias("log_time"),
        col("key").alias("msg_key"),
        col("value").alias("payload"),
    )


def as_records(df: DataFrame) -> DataFrame:
    """Decode topic records into key-value pairs. Input without a ``payload`` column is returned unchanged."""
    if "payload" not in df.columns:
        return df
    return df.select(
        decode_utf8(col("msg_key")).alias("record_key"),
        decode_utf8(col("payload")).alias("record_json"),
    )


def as_numbered_text(df: DataFrame) -> DataFrame:
    """Decode topic records into text numbered by offset, assuming each key stays in one partition.

    Input without a ``payload`` column is returned unchanged.
    """
    if "payload" not in df.columns:
        return df
    return df.select(
        col("log_offset").alias("arrival_no"), decode_utf8(col("payload")).alias("body")
    )


def offsets_to_json(offsets: Offsets) -> str:
    """Serialize offsets as ``{"topic": {"partition": offset}}``."""
    offsets_by_topic: dict[str, dict[int, int]] = {}
    for (topic, partition), offset in sorted(offsets.items()):
        offsets_by_topic.setdefault(topic, {})[partition] = offset
    return json.dumps(offsets_by_topic)


def _offsets_from_json(text: str) -> Offsets:
    return {
        (topic, int(p)): offset
        for topic, offsets in json.loads(text).items()
        for p, offset in offsets.items()
    }
