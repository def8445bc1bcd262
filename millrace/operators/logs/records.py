"""Operators on raw log records that use only partitions, offsets, timestamps and sizes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc_nulls_last,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from millrace.functions.times import day_of
from millrace.operators.common.skew import broadcast_if_small
from millrace.scratch import materialize

TOPIC_PARTITION_KEY = ("topic", "log_partition")


def payload_bytes() -> Column:
    """Return the payload size in bytes, or 0 for a tombstone."""
    return coalesce(octet_length("payload"), lit(0)).cast("bigint")


def group_positions(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition, even if that commit is a rewind."""
    latest_commit = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("group_name", *TOPIC_PARTITION_KEY).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def compute_consumer_lag(commits: DataFrame, log: DataFrame) -> DataFrame:
    """Compute the lag in records and bytes, and the oldest unread timestamp, per consumer group and partition.

    Each record is counted once, in the segment starting at the nearest committed offset at or below it,
    regardless of the number of groups. A group's lag is the sum of the segments from its own offset onward.
    """
    committed_offsets = materialize(group_positions(commits), "group-positions")
    boundaries = committed_offsets.groupBy(*TOPIC_PARTITION_KEY).agg(
        collect_set("next_offset").alias("stops")
    )
    segment_start = array_max(
        F.filter("stops", lambda offset: offset <= col("log_offset"))
    )
    segments = (
        log.select(
            *TOPIC_PARTITION_KEY,
            "log_offset",
            "log_time",
            payload_bytes().alias("size"),
        )
        .join(broadcast_if_small(boundaries), list(TOPIC_PARTITION_KEY))
        .groupBy(*TOPIC_PARTITION_KEY, segment_start.alias("next_offset"))
        .agg(
            count("*").alias("records"),
            F.sum("size").alias("size"),
            F.min("log_time").alias("oldest"),
        )
    )
    unread_window = Window.partitionBy(*TOPIC_PARTITION_KEY).orderBy(
        desc_nulls_last("next_offset")
    )
    return (
        committed_offsets.unionByName(segments, allowMissingColumns=True)
        .select(
            *committed_offsets.columns,
            coalesce(F.sum("records").over(unread_window), lit(0)).alias("lag_records"),
            coalesce(F.sum("size").over(unread_window), lit(0)).alias("lag_bytes"),
            F.min("oldest").over(unread_window).alias("oldest_unread"),
        )
        .filter(col("group_name").isNotNull())
    )


def offset_for_time(timestamp: Column | datetime) -> Column:
    """Return an aggregate for a partition's lowest offset logged at or after ``timestamp``, or null if none exists."""
    return F.min(when(col("log_time") >= timestamp, col("log_offset")))


def build_replay_plan(
    log: DataFrame,
    timestamps: Sequence[datetime],
    partition_cols: Sequence[str] = TOPIC_PARTITION_KEY,
) -> DataFrame:
    """Compute the replay start offset and record count for each partition and timestamp.

    Producer timestamps can be out of order, so a replay also reads some ``older_records``.
    The log is scanned twice regardless of the number of timestamps, and is never shuffled.
    """
    start_offsets = log.groupBy(*partition_cols).agg(
        *[
            offset_for_time(timestamp).alias(f"start_{n}")
            for n, timestamp in enumerate(timestamps)
        ]
    )
    plan_exprs = []
    for n, timestamp in enumerate(timestamps):
        is_replayed = col("log_offset") >= col(f"start_{n}")
        plan_exprs.append(
            struct(
                lit(timestamp).alias("replay_from"),
                F.min(f"start_{n}").alias("start_offset"),
                count_if(is_replayed).alias("records"),
                count_if(is_replayed & (col("log_time") < timestamp)).alias(
                    "older_records"
                ),
            )
        )
    start_offsets = broadcast_if_small(materialize(start_offsets, "replay-starts"))
    partition_plans = (
        log.join(start_offsets, list(partition_cols))
        .groupBy(*partition_cols)
        .agg(array(*plan_exprs).alias("plans"))
    )
    return partition_plans.select(*partition_cols, inline("plans"))


def build_manifest(log: DataFrame) -> DataFrame:
    """Summarize record counts, payload sizes and offset ranges per topic, UTC day and partition."""
    return log.groupBy(
        "topic", day_of(col("log_time")).alias("log_day"), "log_partition"
    ).agg(
        count("*").alias("records"),
        count_if(col("payload").isNull()).alias("tombstones"),
        count_if(col("msg_key").isNull()).alias("unkeyed"),
        F.sum(payload_bytes()).alias("payload_bytes"),
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
    )
