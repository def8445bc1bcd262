"""Migrate keyed changes and a consumer group's offsets to a topic with different partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from millrace.operators.common.frames import LOG_ORDER
from millrace.operators.common.ordered import OrderedGroups, WindowFrame, total
from millrace.operators.common.skew import broadcast_if_small
from millrace.operators.logs.records import TOPIC_PARTITION_KEY


def with_unread_flag(records: DataFrame, committed_offsets: DataFrame) -> DataFrame:
    """Add an ``unread`` flag for one consumer group. Partitions without a committed offset count as fully read."""
    joined = records.join(
        broadcast_if_small(
            committed_offsets.select(*TOPIC_PARTITION_KEY, "next_offset")
        ),
        list(TOPIC_PARTITION_KEY),
        "left",
    )
    is_unread = coalesce(col("log_offset") >= col("next_offset"), lit(False))
    return joined.withColumn("unread", is_unread).drop("next_offset")


def to_repartitioned_topic(changes: DataFrame, topic: str) -> DataFrame:
    """Convert materialized changes to topic records, assigning offsets from 0 in log order per ``new_partition``.

    Records are keyed by ``row_key`` and retain ``unread`` and their ``old_partition`` and ``old_offset``.
    """
    partitions = OrderedGroups(changes, ["new_partition"], LOG_ORDER)
    return partitions.scan(
        changes, record_no=total(lit(1), WindowFrame.THROUGH)
    ).select(
        (col("record_no") - 1).alias("log_offset"),
        col("new_partition").alias("log_partition"),
        lit(topic).alias("topic"),
        "log_time",
        col("row_key").cast("binary").alias("msg_key"),
        "payload",
        col("log_partition").alias("old_partition"),
        col("log_offset").alias("old_offset"),
        "unread",
    )


def compute_resume_offsets(repartitioned: DataFrame, num_partitions: int) -> DataFrame:
    """Return each new partition's first unread offset, or its end offset, as ``next_offset``, so resuming skips nothing."""
    first_unread_offset = F.min(when(col("unread"), col("log_offset")))
    all_partitions = repartitioned.sparkSession.range(num_partitions).select(
        col("id").cast("int").alias("log_partition")
    )
    records = repartitioned.select("log_partition", "log_offset", "unread").unionByName(
        all_partitions, allowMissingColumns=True
    )
    return records.groupBy("log_partition").agg(
        coalesce(first_unread_offset, count("log_offset")).alias("next_offset")
    )
