"""Plans that archive topics and manage consumer offsets."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from millrace.functions.text import decode_utf8
from millrace.jobs.archiving import ArchiveJob
from millrace.jobs.maintenance import RepartitionTask
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, union_all
from millrace.operators.logs import records
from millrace.scratch import scratch_folder
from millrace.sources.parquet import read_table, table_source
from millrace.sources.positions import AtGroup, StartPosition
from millrace.sources.topics import FolderTopic
from millrace.streaming.batches import for_each_batch, start_query
from millrace.streaming.tables import BatchTable

LOGS = ("change_log", "metric_log")

REPLAY_TIMES = tuple(datetime(2025, 3, day, tzinfo=UTC) for day in range(6, 14))


def log_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both logs unchanged, partitioned by topic and day, and return the archive manifest."""
    output_dir = scratch_folder(spark, "archive")
    jobs = {
        log: ArchiveJob(
            source=FolderTopic(table_source(data_dir, log)),
            progress=f"{output_dir}/progress/{log}",
            archive=f"{output_dir}/{log}",
        )
        for log in LOGS
    }
    for query in [job.start(spark, until_caught_up=True) for job in jobs.values()]:
        query.awaitTermination()
    return union_all(
        records.build_manifest(job.records(spark)).select(
            lit(log).alias("source_log"), "*"
        )
        for log, job in jobs.items()
    )


def log_start_offsets(
    spark: SparkSession, data_dir: str, start_at: StartPosition | None = None
) -> DataFrame:
    """Stream the change log from ``start_at``, defaulting to the ``replicator`` consumer group's committed offsets."""
    start_at = start_at or AtGroup(
        "replicator", read_table(spark, data_dir, "group_offsets")
    )
    output_dir = scratch_folder(spark, "resumed-log")
    stream = FolderTopic(table_source(data_dir, "change_log")).subscribe_showing_start(
        spark, start_at, output_dir
    )
    record_metadata = stream.select(
        *LOG_POSITION_COLUMNS,
        "topic",
        "start_offset",
        "log_time",
        decode_utf8(col("msg_key")).alias("msg_key"),
        octet_length("payload").cast("bigint").alias("payload_bytes"),
    )
    output_table = BatchTable(f"{output_dir}/records", record_metadata.schema)
    writer = for_each_batch(record_metadata, output_table.write)
    start_query(
        spark, writer, f"{output_dir}/checkpoint", interval=None
    ).awaitTermination()
    return output_table.read(spark)


def log_offsets_for_time(
    spark: SparkSession, data_dir: str, moments: Sequence[datetime] = REPLAY_TIMES
) -> DataFrame:
    """Return the replay start offset and read volume per partition for each timestamp in ``moments``."""
    return records.build_replay_plan(
        _read_all_logs(spark, data_dir), moments, ["source_log", "log_partition"]
    )


def log_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition, in records and bytes."""
    return records.compute_consumer_lag(
        read_table(spark, data_dir, "group_offsets"), _read_all_logs(spark, data_dir)
    )


def log_repartition_job(
    spark: SparkSession, data_dir: str, num_partitions: int = 24
) -> DataFrame:
    """Repartition the change log by row key and migrate the ``replicator`` consumer group's offsets."""
    task = RepartitionTask(
        log=table_source(data_dir, "change_log"),
        group_commits=table_source(data_dir, "group_offsets"),
        group="replicator",
        new_topic="changes-by-key",
        new_partitions=num_partitions,
        output=scratch_folder(spark, "repartitioned"),
    )
    task.run(spark)
    return task.result(spark)


def _read_all_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_all(
        read_table(spark, data_dir, log).withColumn("source_log", lit(log))
        for log in LOGS
    )
