"""Plans that handle failed index writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.alerts import FailureMatchJob
from millrace.operators.index import failures
from millrace.operators.index.documents import build_index_actions
from millrace.plans.inputs import build_job_paths, read_changes
from millrace.scratch import materialize, save_table, scratch_folder
from millrace.sources.backlog import Backlog
from millrace.sources.parquet import read_table, table_source


def index_failure_routing(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Route failed writes to separate partitions by disposition: retry, drop or fail the job.

    If ``strict`` is set, any write with the last disposition fails the plan.
    """
    routed = failures.route_failures(
        read_table(spark, data_dir, "index_failures"), strict
    )
    return save_table(routed, scratch_folder(spark, "routed-failures"), "disposition")


def index_retry_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue retries for actions rejected by an overloaded index, flagging those superseded by newer data."""
    output_dir = scratch_folder(spark, "retries")
    actions = materialize(build_index_actions(read_changes(spark, data_dir)), "actions")
    failed_writes = read_table(spark, data_dir, "index_failures")
    retryable = materialize(
        failures.select_failures_by_disposition(failed_writes, failures.RETRY),
        "retries",
    )
    retry_queue = save_table(
        failures.build_retry_actions(actions, retryable), f"{output_dir}/queue"
    )
    save_table(
        failures.find_unmatched_failures(retryable, retry_queue),
        f"{output_dir}/unmatched",
    )
    return retry_queue


def index_lost_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the fields that would be incorrect if writes dropped after a timeout were never applied."""
    dropped_writes = failures.select_failures_by_disposition(
        read_table(spark, data_dir, "index_failures"), failures.DROP
    )
    return failures.diff_dropped_writes(
        build_index_actions(read_changes(spark, data_dir)), dropped_writes
    )


def index_failure_stream_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match failures to their originating changes using a stream-stream join with a ten-minute time bound."""
    change_backlog = Backlog.at_once(spark, table_source(data_dir, "change_log"))
    failure_backlog = Backlog.at_once(spark, table_source(data_dir, "index_failures"))
    job = FailureMatchJob(
        source=change_backlog.topic,
        failures=failure_backlog.source,
        failures_are_complete=True,
        shuffle_partitions=change_backlog.state_partitions,
        **build_job_paths(spark, "failure-match", "output"),
    )
    change_backlog.play(job)
    return job.matches(spark)
