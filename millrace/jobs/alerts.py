"""Monitoring jobs for metric spikes and failed index writes."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from millrace.files import escape_glob
from millrace.jobs.base import FanOutJob, Job
from millrace.operators.cdc.changes import get_valid_changes
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.index.failures import join_failure_stream
from millrace.operators.metrics.events import decode_metric_events
from millrace.operators.metrics.models import (
    SCORE_THRESHOLD,
    observations,
    score_spikes,
)
from millrace.sources.parquet import ParquetSource
from millrace.streaming.batches import QUERY_DEFAULTS, Batch
from millrace.streaming.tables import BatchTable


@dataclass(frozen=True, kw_only=True)
class SpikeScoringJob(FanOutJob):
    """Scores metrics timestamped at or after ``score_from_ms`` against ``baselines`` and appends them to ``output``."""

    baselines: str
    output: str
    score_from_ms: int = 0
    threshold: float = SCORE_THRESHOLD

    @property
    def scores(self) -> BatchTable:
        schema = (
            "log_partition int, log_offset bigint, id string, num bigint, "
            "center double, spread double, score double, anomalous boolean"
        )
        return BatchTable(self.output, schema)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return observations(decode_metric_events(stream_df)).filter(
            col("timestamp_op") >= self.score_from_ms
        )

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        spark = batch_df.sparkSession
        baselines_df = ParquetSource(
            self.baselines, "id string, center double, spread double"
        ).stored(spark)
        scored_df = score_spikes(batch_df, baselines_df, self.threshold)
        self.write_targets(
            spark, batch_id, output=partial(self.scores.write, scored_df, batch_id)
        )


@dataclass(frozen=True, kw_only=True)
class FailureMatchJob(Job):
    """Joins streamed ``failures`` to changes at most ``within_seconds`` earlier and appends the matches to ``output``.

    The source is the change log. Rows in either stream that arrive more than ``lateness`` behind the latest
    event are not matched, which bounds the join state. When processing a backlog, set ``failures_are_complete``
    so that only the records referenced by a failure are decoded and kept in state.
    """

    failures: ParquetSource
    output: str
    within_seconds: int = 600
    lateness: str = "1 day"
    failures_are_complete: bool = False

    # An inner join emits nothing when only the watermark advances, so state eviction can wait for the next batch.
    query_defaults: ClassVar[Mapping[str, str]] = {
        **QUERY_DEFAULTS,
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if self.failures_are_complete:
            failed_df = (
                self.failures.stored(stream_df.sparkSession)
                .select(*LOG_POSITION_COLUMNS)
                .dropna()
                .distinct()
            )
            stream_df = stream_df.join(
                failed_df, list(LOG_POSITION_COLUMNS), "left_semi"
            )
        return join_failure_stream(
            self.failures.stream(stream_df.sparkSession),
            get_valid_changes(stream_df),
            self.within_seconds,
            self.lateness,
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", self.output)
        )

    def matches(self, spark: SparkSession) -> DataFrame:
        """Read the matches written so far."""
        schema = (
            "failure_id bigint, log_partition int, log_offset bigint, row_key string, op_type string, "
            "source_table string, delay_ms bigint, disposition string"
        )
        return spark.read.schema(schema).parquet(escape_glob(self.output))
