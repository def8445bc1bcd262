"""Snapshots built from full change logs, all using last-write-wins semantics per cell."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, struct, when

from millrace.functions.json_text import to_sorted_json
from millrace.functions.maps import collect_map, build_map, merge_maps
from millrace.functions.text import NULL_MARKER
from millrace.functions.times import day_of
from millrace.operators.cdc.changes import (
    DELETE,
    DELETE_FLAG,
    INSERT,
    UPDATE,
    explode_cell_writes,
    is_op,
    source_position,
)
from millrace.operators.common.frames import LOG_ORDER, log_seq
from millrace.operators.common.rejects import reject_where


def snapshot(changes: DataFrame, revive_on_insert: bool = False) -> DataFrame:
    """Apply valid changes in log order and return the resulting cells.

    A row's delete flag is permanent unless ``revive_on_insert`` is set, in which case a later insert clears it.
    """
    if not revive_on_insert:
        return _get_latest_values(explode_cell_writes(changes, *LOG_ORDER))
    image = col("image")
    undeleted_image = merge_maps(build_map({DELETE_FLAG: lit(NULL_MARKER)}), image)
    cells = snapshot(
        changes.withColumn(
            "image", when(is_op(INSERT), undeleted_image).otherwise(image)
        )
    )
    return cells.filter(
        (col("qualifier") != DELETE_FLAG) | (col("cell_value") != NULL_MARKER)
    )


def _get_latest_values(writes: DataFrame) -> DataFrame:
    return writes.groupBy("row_key", "qualifier").agg(
        max_by("cell_value", log_seq()).alias("cell_value")
    )


def require_position(changes: DataFrame) -> DataFrame:
    """Add ``source_pos`` to validated changes, rejecting those without a usable position as ``no_position``."""
    with_position = changes.withColumn("source_pos", source_position())
    return reject_where(with_position, col("source_pos").isNull(), "no_position")


def snapshot_by_position(changes: DataFrame) -> DataFrame:
    """Apply changes in source commit order and return the resulting cells, each with its ``source_pos``.

    Unlike log order, commit order doesn't change when a record is delayed, redelivered or repartitioned.
    """
    last_write = F.max(struct("source_pos", *LOG_ORDER, "cell_value"))
    return (
        explode_cell_writes(changes, "source_pos", *LOG_ORDER)
        .groupBy("row_key", "qualifier")
        .agg(
            last_write["cell_value"].alias("cell_value"),
            last_write["source_pos"].cast("string").alias("source_pos"),
        )
    )


def diff_snapshot_as_of(changes: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each cell's current value with its value before log time ``as_of``: added, changed or same."""
    past = col("past_value")
    current = col("current_value")
    return (
        explode_cell_writes(
            changes, *LOG_ORDER, (col("log_time") < as_of).alias("is_past")
        )
        .groupBy("row_key", "qualifier")
        .agg(
            max_by("cell_value", when(col("is_past"), log_seq())).alias("past_value"),
            max_by("cell_value", log_seq()).alias("current_value"),
        )
        .withColumn(
            "status",
            when(past.isNull(), "added")
            .when(past == current, "same")
            .otherwise("changed"),
        )
    )


def net_changes(changes: DataFrame) -> DataFrame:
    """Collapse each row's changes into one equivalent net change per UTC day."""
    lifecycle_event = when(is_op(INSERT, DELETE), struct(*LOG_ORDER, "op_type"))
    cells = (
        explode_cell_writes(
            changes, day_of(col("log_time")).alias("log_day"), "op_type", *LOG_ORDER
        )
        .groupBy("log_day", "row_key", "qualifier")
        .agg(
            max_by("cell_value", log_seq()).alias("cell_value"),
            count("*").alias("writes"),
            F.max(lifecycle_event).alias("life_event"),
        )
    )
    # Every valid change writes its key column, so the highest per-cell write count is the row's change count.
    return cells.groupBy("log_day", "row_key").agg(
        F.max("writes").alias("changes"),
        coalesce(F.max("life_event")["op_type"], lit(UPDATE)).alias("net_op"),
        to_sorted_json(collect_map("qualifier", "cell_value")).alias("cells_json"),
    )
