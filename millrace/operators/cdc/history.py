"""Row-level and cell-level change history, in log order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, lit, struct

from millrace.functions.json_text import entries_to_json
from millrace.functions.maps import entry
from millrace.operators.cdc.changes import explode_cell_writes, written_entries
from millrace.operators.common.folding import with_cumulative_entries
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, LOG_ORDER
from millrace.operators.common.ordered import (
    OrderedGroups,
    WindowFrame,
    next_value,
    previous_non_null,
    total,
)
from millrace.scratch import materialize


def build_cell_history(changes: DataFrame) -> DataFrame:
    """Return each cell version with its validity interval (SCD Type 2), collapsing consecutive equal writes."""
    changes = materialize(
        changes.select("row_key", *LOG_ORDER, "log_time", "op_type", "image"), "changes"
    )
    groups = OrderedGroups(changes, ["row_key"], LOG_ORDER)
    value = col("cell_value")
    writes = groups.scan(
        explode_cell_writes(changes, *LOG_ORDER, "log_time"),
        per=["qualifier"],
        previous=previous_non_null(value),
        write_no=total(lit(1), WindowFrame.THROUGH),
        all_writes=total(lit(1), WindowFrame.WHOLE),
    )
    value_changes = writes.filter(~value.eqNullSafe(col("previous"))).drop("previous")
    versions = groups.scan(
        (
            materialize(value_changes, "versions")
            if groups.splits_groups
            else value_changes
        ),
        per=["qualifier"],
        version_no=total(lit(1), WindowFrame.THROUGH),
        successor=next_value(struct("write_no", "log_time")),
    )
    return versions.select(
        "row_key",
        "qualifier",
        "version_no",
        value,
        (coalesce("successor.write_no", col("all_writes") + 1) - col("write_no")).alias(
            "writes"
        ),
        col("log_offset").alias("from_offset"),
        col("log_time").alias("valid_from"),
        col("successor.log_time").alias("valid_to"),
    )


def build_full_row_changelog(changes: DataFrame, initial_cells: DataFrame) -> DataFrame:
    """Return the full row after each change as ``row_json``, starting from one column family's current cells."""
    writes = changes.select(
        "row_key", *LOG_ORDER, "op_type", written_entries().alias("written")
    )
    initial = initial_cells.select(
        "row_key", array(entry(col("qualifier"), col("cell_value"))).alias("written")
    )
    writes = materialize(
        writes.unionByName(initial, allowMissingColumns=True), "changes"
    )
    rows = with_cumulative_entries(writes, "row_key", LOG_ORDER).filter(
        col("op_type").isNotNull()
    )
    return rows.select(
        *LOG_POSITION_COLUMNS,
        "row_key",
        "op_type",
        entries_to_json(col("entries")).alias("row_json"),
    )
