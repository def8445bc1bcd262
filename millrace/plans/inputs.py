"""Shared input and job setup helpers for plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.summaries import Summary, SummaryJob
from millrace.operators.cdc.changes import get_valid_changes
from millrace.operators.metrics.events import decode_metric_events
from millrace.scratch import scratch_folder
from millrace.sources.backlog import Backlog
from millrace.sources.parquet import read_payloads, table_source

# Minimum number of micro-batches for plans whose jobs keep state across batches.
DEFAULT_MIN_BATCHES = 3


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid changes from the change log."""
    return get_valid_changes(read_payloads(spark, data_dir, "change_log"))


def read_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the decodable metrics from the metric log."""
    return decode_metric_events(read_payloads(spark, data_dir, "metric_log"))


def build_backlog(
    spark: SparkSession, data_dir: str, table_name: str, min_batches: int = 1
) -> Backlog:
    """Build a backlog from a table for a job whose result does not depend on batch order."""
    return Backlog.in_any_order(spark, table_source(data_dir, table_name), min_batches)


def build_lookup_backlog(
    spark: SparkSession, data_dir: str, table_name: str, min_batches: int = 1
) -> Backlog:
    """Build an unordered backlog for a job that looks up each batch's keys in a table.

    The keys are spread across the whole lookup table, so the batch count stays small at any
    input size to keep the total work linear.
    """
    return Backlog.in_any_order(
        spark, table_source(data_dir, table_name), min_batches, DEFAULT_MIN_BATCHES
    )


def build_ordered_backlog(
    spark: SparkSession, data_dir: str, log_name: str, num_batches: int | None = None
) -> Backlog:
    """Split a log into batches in log order. Setting ``num_batches`` gives the same batch boundaries on any cluster."""
    return Backlog.in_log_order(
        spark,
        table_source(data_dir, log_name),
        num_batches or DEFAULT_MIN_BATCHES,
        num_batches,
    )


def build_job_paths(spark: SparkSession, label: str, *targets: str) -> dict[str, str]:
    """Return job path settings for ``progress`` and each named target under a new scratch directory."""
    output_dir = scratch_folder(spark, label)
    return {name: f"{output_dir}/{name}" for name in ("progress", *targets)}


def summarise(spark: SparkSession, backlog: Backlog, summary: Summary) -> DataFrame:
    """Run a summary job over a backlog and return the resulting summary table."""
    job = SummaryJob(
        source=backlog.source,
        summary=summary,
        **build_job_paths(spark, "summary", "table"),
    )
    backlog.play(job)
    return job.result(spark)
