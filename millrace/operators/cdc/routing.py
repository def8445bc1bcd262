"""Routing for multi-table logs, where each source table has its own target and key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    forall,
    split,
    to_json,
    transform,
    when,
)

from millrace.operators.cdc.changes import KEY_SEPARATOR, decode_changes, with_row_key
from millrace.operators.common.frames import with_column_evaluated_once
from millrace.operators.common.rejects import reject_where
from millrace.operators.common.skew import broadcast_if_small


def route_changes(
    log: DataFrame, routes: DataFrame, separator: str = KEY_SEPARATOR
) -> DataFrame:
    """Validate each record against its table's route, adding ``target_name``, ``source_key`` and ``row_key``.

    ``routes`` has one row per ``source_table``, with a ``target_name`` and comma-separated
    ``key_columns``. Records from any other table are rejected as ``unrouted``.
    """
    route_config = routes.select(
        "source_table", "target_name", split("key_columns", ",").alias("key_columns")
    )
    joined = decode_changes(log).join(
        broadcast_if_small(route_config), "source_table", "left"
    )
    routed = reject_where(joined, col("target_name").isNull(), "unrouted")
    keyed = with_column_evaluated_once(
        routed, "source_key", transform("key_columns", lambda name: col("image")[name])
    )
    is_key_complete = forall("source_key", lambda part: part.isNotNull())
    return with_row_key(
        keyed, when(is_key_complete, array_join("source_key", separator))
    ).drop("key_columns")


def find_key_collisions(routed: DataFrame) -> DataFrame:
    """Find distinct source keys in accepted changes that concatenate to the same row key within a target."""
    # Window partitions stay small: a row key has at most as many source keys as there are ways to split it.
    row_key_window = Window.partitionBy("target_name", "row_key")
    return (
        routed.groupBy("target_name", "row_key", "source_key")
        .agg(count("*").alias("changes"))
        .withColumn("colliding_keys", count("*").over(row_key_window))
        .filter(col("colliding_keys") > 1)
        .select(
            "target_name",
            "row_key",
            to_json("source_key").alias("key_json"),
            "changes",
            "colliding_keys",
        )
    )
