"""Metric events: decoding, the standard increment transform, and shared filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_millis, when

from millrace.functions.text import has_text
from millrace.functions.times import millis_in_years
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.common.json_rows import decode_rows, query_with_temp_view
from millrace.operators.common.rejects import accepted

# Metric event fields, in the order they are published.
METRIC_SCHEMA = "id string, timestampOp bigint, num bigint, ts string"
METRIC_FIELDS = ("id", "timestampOp", "num", "ts")

METRIC_TABLE = "metrics"

# Counters wrap at 64 bits; a plain ``num + 1`` would overflow and fail the job in ANSI mode.
INCREMENTED_NUM = (
    "CASE WHEN num = 9223372036854775807 THEN -9223372036854775808 ELSE num + 1 END"
)


def decode_metrics(log: DataFrame) -> DataFrame:
    """Decode each log record into metric fields, setting ``reject_reason`` on failure."""
    return decode_rows(log, METRIC_SCHEMA)


def increment_num(metrics: DataFrame) -> DataFrame:
    """Increment ``num`` by 1 through a temp view of batch or streaming metrics, keeping all other columns."""
    return query_with_temp_view(
        metrics,
        METRIC_TABLE,
        f"SELECT * EXCEPT (num), {INCREMENTED_NUM} AS num FROM {METRIC_TABLE}",
    )


def decode_metric_events(log: DataFrame) -> DataFrame:
    """Return successfully decoded metrics, with the event time in epoch milliseconds as ``timestamp_op``."""
    return accepted(decode_metrics(log)).select(
        *LOG_POSITION_COLUMNS,
        "log_time",
        "id",
        "num",
        "ts",
        col("timestampOp").alias("timestamp_op"),
    )


def filter_named_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-empty metric ``id``."""
    return events.filter(has_text(col("id")))


def valued(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``num``."""
    return events.filter(col("num").isNotNull())


def filter_timed_events(events: DataFrame) -> DataFrame:
    """Keep events with a plausible epoch-millisecond timestamp and add ``event_time``. Some producers send seconds, 0 or -1."""
    has_valid_timestamp = millis_in_years(col("timestamp_op"), 2000, 2099)
    return events.filter(has_valid_timestamp).withColumn(
        "event_time", timestamp_millis(when(has_valid_timestamp, col("timestamp_op")))
    )
