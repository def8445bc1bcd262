"""Audits that detect missing, duplicate and out-of-order changes by scanning each row's changes in log order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from millrace.functions.text import mark_blank
from millrace.operators.cdc.changes import (
    DELETE,
    INSERT,
    KEY_COLUMN,
    UPDATE,
    explode_cell_writes,
    is_op,
    build_row_key,
    source_position,
)
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, LOG_ORDER
from millrace.operators.common.ordered import (
    OrderedGroups,
    WindowFrame,
    running_max,
    previous_non_null,
)
from millrace.scratch import materialize

# Maps (the row's last insert or delete, current operation) to an anomaly type. Valid transitions are omitted.
ANOMALY_TYPES = {
    (None, UPDATE): "update_without_insert",
    (None, DELETE): "delete_without_insert",
    (INSERT, INSERT): "insert_on_live",
    (DELETE, INSERT): "insert_after_delete",
    (DELETE, UPDATE): "update_after_delete",
    (DELETE, DELETE): "repeated_delete",
}


def find_unexpected_operations(changes: DataFrame) -> DataFrame:
    """Return changes that are inconsistent with their row's lifecycle, with the offset of the conflicting change."""
    changes = materialize(
        changes.select("row_key", *LOG_ORDER, "op_type"), "operations"
    )
    lifecycle_event = when(is_op(INSERT, DELETE), struct("op_type", "log_offset"))
    with_state = OrderedGroups(changes, ["row_key"], LOG_ORDER).scan(
        changes, state=previous_non_null(lifecycle_event)
    )
    anomaly_type = coalesce(
        *[
            when(col("state.op_type").eqNullSafe(previous_op) & is_op(current_op), name)
            for (previous_op, current_op), name in ANOMALY_TYPES.items()
        ]
    )
    return with_state.select(
        *LOG_POSITION_COLUMNS,
        "row_key",
        anomaly_type.alias("finding"),
        col("state.log_offset").alias("state_offset"),
    ).filter(col("finding").isNotNull())


def find_unsafe_keys(changes: DataFrame) -> DataFrame:
    """Return keys whose changes span multiple log partitions or arrive out of source commit order."""
    changes = materialize(
        changes.select("row_key", *LOG_ORDER, source_position().alias("source_pos")),
        "positions",
    )
    position = col("source_pos")
    return (
        OrderedGroups(changes, ["row_key"], LOG_ORDER)
        .scan(changes, reached=running_max(position, WindowFrame.BEFORE))
        .groupBy("row_key", "log_partition")
        .agg(
            count("*").alias("changes"),
            count_if(position < col("reached")).alias("out_of_order"),
            count_if(position.isNull()).alias("without_pos"),
        )
        .groupBy("row_key")
        .agg(
            F.sum("changes").alias("changes"),
            count("*").alias("partition_count"),
            F.sum("out_of_order").alias("out_of_order"),
            F.sum("without_pos").alias("without_pos"),
        )
        .filter((col("partition_count") > 1) | (col("out_of_order") > 0))
    )


def find_before_image_conflicts(
    changes: DataFrame, key_columns: Sequence[str] = (KEY_COLUMN,)
) -> DataFrame:
    """Return before-image values that differ from the previous value written to the same cell."""
    has_before_image = is_op(UPDATE, DELETE) & (
        build_row_key(col("before"), key_columns) == col("row_key")
    )
    before_image = when(has_before_image, col("before")).alias("claimed")
    changes = materialize(
        changes.select("row_key", *LOG_ORDER, "op_type", "image", before_image),
        "images",
    )

    value = col("cell_value")
    is_write = col("is_write")
    before_cells = changes.select(
        "row_key", *LOG_ORDER, explode("claimed").alias("qualifier", "cell_value")
    )
    cell_events = explode_cell_writes(
        changes, *LOG_ORDER, lit(True).alias("is_write")
    ).unionByName(
        before_cells.withColumns(
            {"cell_value": mark_blank(value), "is_write": lit(False)}
        )
    )
    if len(key_columns) == 1:
        # A single key column equals the row key in every before image and write, so it can't conflict.
        cell_events = cell_events.filter(col("qualifier") != key_columns[0])
    return (
        OrderedGroups(changes, ["row_key"], [*LOG_ORDER, "is_write"])
        .scan(
            cell_events,
            per=["qualifier"],
            replica=previous_non_null(when(is_write, struct(value, "log_offset"))),
        )
        .filter(~is_write & (value != col("replica.cell_value")))
        .select(
            *LOG_POSITION_COLUMNS,
            "qualifier",
            "row_key",
            value.alias("before_value"),
            col("replica.cell_value").alias("replica_value"),
            col("replica.log_offset").alias("written_offset"),
        )
    )
