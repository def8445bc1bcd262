"""Data quality audits and profiling reports for the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.summaries import CHANGE_ACTIVITY
from millrace.operators.cdc import audits, profiles, routing
from millrace.operators.common.rejects import accepted
from millrace.plans.inputs import build_backlog, read_changes, summarise
from millrace.sources.parquet import read_payloads, read_table


def cdc_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find operations that are invalid in a row's lifecycle, such as an update after a delete."""
    return audits.find_unexpected_operations(read_changes(spark, data_dir))


def cdc_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose changes have an unreliable arrival order."""
    return audits.find_unsafe_keys(read_changes(spark, data_dir))


def cdc_before_image_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find before images that don't match the replica, indicating lost or reordered changes."""
    return audits.find_before_image_conflicts(read_changes(spark, data_dir))


def cdc_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct composite keys that concatenate to the same row key and overwrite each other."""
    routed_changes = routing.route_changes(
        read_payloads(spark, data_dir, "change_log"),
        read_table(spark, data_dir, "table_routes"),
    )
    return routing.find_key_collisions(accepted(routed_changes))


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's columns, including when they appeared and how they are populated."""
    return profiles.profile_columns(read_changes(spark, data_dir))


def cdc_activity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count operations and rejects per source table and hour, updating incrementally from the stream."""
    return summarise(
        spark, build_backlog(spark, data_dir, "change_log"), CHANGE_ACTIVITY
    )


def cdc_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute capture lag percentiles, from source commit to log arrival, per source table and day."""
    return profiles.compute_capture_lag(read_changes(spark, data_dir))


def cdc_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct keys changed per source table."""
    return profiles.estimate_distinct_keys(read_changes(spark, data_dir))


def cdc_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys that account for at least 1% of a partition's changes."""
    return profiles.find_hot_keys(read_changes(spark, data_dir)).withColumnRenamed(
        "changes", "estimated_changes"
    )
