"""Job that archives raw topic records for later replay."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from millrace.files import escape_glob
from millrace.functions.times import day_of
from millrace.jobs.base import Job
from millrace.sources.schemas import LOG_SCHEMA


@dataclass(frozen=True, kw_only=True)
class ArchiveJob(Job):
    """Writes every record of a topic, byte for byte and exactly once, to ``archive/log_topic=T/log_day=D``."""

    archive: str

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        # Partition by a copy of the topic column so the files retain it and any partition can be replayed as a topic.
        return stream_df.withColumns(
            {"log_topic": col("topic"), "log_day": day_of(col("log_time"))}
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return (
            stream_df.writeStream.format("parquet")
            .partitionBy("log_topic", "log_day")
            .option("path", self.archive)
        )

    def records(self, spark: SparkSession) -> DataFrame:
        """Read all archived records. Filters on ``log_topic`` and ``log_day`` enable partition pruning."""
        return spark.read.schema(
            f"{LOG_SCHEMA}, log_topic string, log_day date"
        ).parquet(escape_glob(self.archive))
