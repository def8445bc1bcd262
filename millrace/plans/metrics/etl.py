"""Plans that run the metric ETL jobs over the full metric log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    from_json,
    inline,
    lit,
    max_by,
    struct,
)

from millrace.jobs.drills import RestartDrill
from millrace.jobs.metrics import (
    MetricDualSinkJob,
    MetricReplayJob,
    MetricTailJob,
    MetricUpsertPublishJob,
    SqlPublishJob,
)
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.common.rejects import REJECT_REASON_COLUMN, split_and_quarantine
from millrace.operators.metrics.events import (
    INCREMENTED_NUM,
    METRIC_SCHEMA,
    METRIC_TABLE,
    decode_metrics,
)
from millrace.plans.inputs import (
    DEFAULT_MIN_BATCHES,
    build_backlog,
    build_job_paths,
    build_lookup_backlog,
    build_ordered_backlog,
)
from millrace.scratch import scratch_folder
from millrace.sources.parquet import read_payloads, read_table
from millrace.sources.positions import AtGroup, Earliest
from millrace.streaming.targets import DocumentLog, RecordLog

INCREMENT_STATEMENT = (
    f"SELECT id, timestampOp, {INCREMENTED_NUM} AS num, ts FROM {METRIC_TABLE}"
)

REPLAY_FROM = datetime(2025, 3, 8, tzinfo=UTC)


def metric_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record into a typed metric, or quarantine it and return its reject reason."""
    decoded = decode_metrics(read_payloads(spark, data_dir, "metric_log"))
    return split_and_quarantine(decoded, scratch_folder(spark, "metrics")).select(
        *LOG_POSITION_COLUMNS, *_metric_columns(), REJECT_REASON_COLUMN
    )


def metric_json_publish(
    spark: SparkSession, data_dir: str, statement: str = INCREMENT_STATEMENT
) -> DataFrame:
    """Run an SQL statement over the metric stream and publish its rows as unkeyed JSON records."""
    backlog = build_backlog(spark, data_dir, "metric_log")
    job = SqlPublishJob(
        source=backlog.topic,
        statement=statement,
        **build_job_paths(spark, "sql-publish", "output"),
    )
    backlog.play(job)
    return RecordLog(job.output).read(spark).select("record_key", "record_json")


def metric_replay_job(
    spark: SparkSession, data_dir: str, replay_from: datetime = REPLAY_FROM
) -> DataFrame:
    """Replay the metric stream from a point in time, incrementing and printing each metric."""
    backlog = build_backlog(spark, data_dir, "metric_log")
    job = MetricReplayJob(
        source=backlog.topic,
        replay_from_ms=round(replay_from.timestamp() * 1000),
        **build_job_paths(spark, "replay", "output", "quarantine"),
    )
    backlog.play(job)
    return job.metrics.read(spark).select(*LOG_POSITION_COLUMNS, *_metric_columns())


def metric_tail_from_latest(
    spark: SparkSession, data_dir: str, num_live_batches: int = 2, **settings
) -> DataFrame:
    """Tail the metric topic from the latest offsets, emitting new records every ten seconds.

    The log is split into batches in offset order. The first is published before the job starts
    and is skipped; the remaining ``num_live_batches`` arrive while it runs. ``settings`` override
    the job's defaults.
    """
    backlog = build_ordered_backlog(spark, data_dir, "metric_log", 1 + num_live_batches)
    job = MetricTailJob(
        source=backlog.topic,
        **build_job_paths(spark, "tail", "output", "quarantine"),
        **settings,
    )
    backlog.play_live(job.start)
    return job.metrics.read(spark).select(
        *LOG_POSITION_COLUMNS, *_metric_columns(), "batch_no"
    )


def metric_dual_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream incremented metrics to a store and an index, and return the contents of both sinks."""
    backlog = build_backlog(spark, data_dir, "metric_log")
    job = MetricDualSinkJob(
        source=backlog.topic,
        **build_job_paths(spark, "dual-sink", "store", "index", "quarantine"),
    )
    backlog.play(job)
    cells = job.cells.read(spark).select(
        lit("store"), "row_key", "qualifier", F.hex("cell_value")
    )
    documents = (
        DocumentLog(job.index)
        .read(spark)
        .select(lit("index"), "id", lit(None), "doc_json")
    )
    return cells.union(documents).toDF("target", "id", "qualifier", "content")


def metric_dual_sink_restart(
    spark: SparkSession, data_dir: str, consumer_group: str = "metric-etl"
) -> DataFrame:
    """Inject a failure between the dual-sink job's writes, restart it, and compare the sinks by id.

    The first run starts from the committed offsets of ``consumer_group``.
    """
    backlog = build_backlog(spark, data_dir, "metric_log", DEFAULT_MIN_BATCHES)
    job = MetricDualSinkJob(
        source=backlog.topic,
        start_at=AtGroup(consumer_group, read_table(spark, data_dir, "group_offsets")),
        **build_job_paths(spark, "dual-sink", "store", "index", "quarantine"),
    )
    RestartDrill(job, target="store", batch_number=1, restart_at=Earliest()).run(
        backlog
    )
    document_counts = (
        DocumentLog(job.index)
        .read(spark)
        .groupBy("id")
        .agg(count("*").alias("documents"))
    )
    return (
        job.stored_metrics(spark)
        .join(document_counts, "id", "full")
        .select(*_metric_columns(), "documents")
    )


def metric_windowed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incremented metrics per micro-batch and publish each metric's stored row.

    Return the latest published values and the number of published records for each id.
    """
    backlog = build_lookup_backlog(spark, data_dir, "metric_log")
    job = MetricUpsertPublishJob(
        source=backlog.topic,
        **build_job_paths(spark, "upsert-publish", "store", "output", "quarantine"),
    )
    backlog.play(job)
    published_counts = (
        RecordLog(job.output).read(spark).groupBy("batch_no", "record_json").count()
    )
    return (
        published_counts.select(
            "batch_no", "count", inline(array(from_json("record_json", METRIC_SCHEMA)))
        )
        .groupBy("id")
        .agg(
            max_by(struct("num", "ts", "timestampOp"), "batch_no").alias("last"),
            F.sum("count").alias("published"),
        )
        .select("id", "last.*", "published")
        .select(*_metric_columns(), "published")
    )


def _metric_columns() -> list[Column | str]:
    return ["id", "num", "ts", col("timestampOp").alias("timestamp_op")]
