"""Plans that normalize date and time columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    map_contains_key,
    unix_millis,
    when,
)

from millrace.functions import times
from millrace.operators.common.frames import (
    LOG_POSITION_COLUMNS,
    with_column_evaluated_once,
)
from millrace.plans.inputs import read_changes, read_metrics
from millrace.sources.parquet import read_table


def time_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each change record's log time in all seven patterns."""
    formatted = [
        times.format_time(col("log_time"), pattern).alias(name)
        for name, pattern in times.PATTERNS.items()
    ]
    return read_table(spark, data_dir, "change_log").select(
        *LOG_POSITION_COLUMNS, *formatted
    )


def time_localize(
    spark: SparkSession, data_dir: str, zone: str = "America/New_York"
) -> DataFrame:
    """Format each metric's epoch milliseconds as local time in the default time zone and in ``zone``."""
    millis = col("timestamp_op")
    return read_metrics(spark, data_dir).select(
        *LOG_POSITION_COLUMNS,
        millis,
        times.format_millis(millis).alias("default_local"),
        times.format_millis(millis, zone=zone).alias("named_local"),
    )


def time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each metric's time string, in any of the seven patterns, into a timestamp and epoch milliseconds."""
    instant = col("reading.instant")
    return with_column_evaluated_once(
        read_metrics(spark, data_dir), "reading", times.parse_any_time(col("ts"))
    ).select(
        *LOG_POSITION_COLUMNS,
        "ts",
        when(instant.isNotNull(), col("reading.pattern")).alias("pattern"),
        instant.alias("parsed_at"),
        unix_millis(instant).alias("epoch_ms"),
    )


def time_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each change's commit time and opening date are valid under their declared patterns."""
    opened_on = col("image")["opened_on"]
    is_valid_date = times.parse_time(opened_on, times.DAY_PATTERN).isNotNull()
    return read_changes(spark, data_dir).select(
        *LOG_POSITION_COLUMNS,
        "op_ts",
        times.parse_time(col("op_ts"), times.SECOND_PATTERN)
        .isNotNull()
        .alias("op_ts_valid"),
        opened_on.alias("opened_on"),
        when(map_contains_key("image", "opened_on"), is_valid_date).alias(
            "opened_on_valid"
        ),
    )


def time_truncate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate both timestamps of each flight report to seconds and return them as epoch milliseconds."""
    return read_table(spark, data_dir, "flight_reports").select(
        "flight",
        "icao",
        times.whole_second_millis(col("timestamp_verbose")).alias("reported_ms"),
        times.whole_second_millis(col("received_at")).alias("received_ms"),
    )


def time_day_bounds(
    spark: SparkSession, data_dir: str, zone: str = times.DEFAULT_ZONE
) -> DataFrame:
    """Return the first and last second of each check's local day, and of today, as strings for range queries."""
    bounds = [
        *times.day_bounds(col("checked_at"), times.SECOND_PATTERN, zone),
        *times.day_bounds(current_timestamp(), times.PATTERNS["second_compact"], zone),
    ]
    bounds_df = read_table(spark, data_dir, "archive_rows").select(
        "archive_id", *bounds
    )
    return bounds_df.toDF(
        "archive_id", "day_start", "day_end", "today_start", "today_end"
    )
