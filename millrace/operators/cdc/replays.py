"""Log compaction and initial loads that bootstrap a new target to the same state as a full replay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    nullif,
    posexplode,
    sort_array,
    struct,
    when,
)

from millrace.functions.json_text import record_json
from millrace.functions.maps import entry, build_map
from millrace.functions.text import NULL_MARKER
from millrace.operators.cdc.changes import (
    DELETE,
    DELETE_FLAG,
    FLAG_SET,
    INSERT,
    KEY_COLUMN,
    explode_cell_writes,
)
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, LOG_ORDER


def select_effective_changes(changes: DataFrame) -> DataFrame:
    """Select the changes a replay needs. ``columns_decided`` counts the columns each is the latest write for.

    Broker-side topic compaction keeps only the last record per key, which loses the columns that a
    partial update omits. This keeps a change if it is its row's latest insert, latest update or
    latest delete to write some column. That preserves the store, an index on any fields and each
    source table's live rows, with at most three changes per column.
    """
    latest_writes = (
        explode_cell_writes(changes, "source_table", "op_type", *LOG_ORDER)
        .groupBy("row_key", "source_table", "op_type", "qualifier")
        .agg(F.max(struct(*LOG_ORDER)).alias("last"))
        .select("last.*", "row_key", "op_type")
    )
    return latest_writes.groupBy(*LOG_POSITION_COLUMNS, "row_key", "op_type").agg(
        count("*").alias("columns_decided")
    )


def compact_log(log: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the raw log records for the effective changes among the log's valid ``changes``."""
    return log.join(select_effective_changes(changes), list(LOG_POSITION_COLUMNS))


def build_initial_load_records(
    cells: DataFrame, source_table: str, key_column: str = KEY_COLUMN
) -> DataFrame:
    """Build keyed change envelopes that recreate a column family's current cells, to publish before live changes.

    Every row becomes an insert into ``source_table``, with null markers converted to null. A soft-deleted
    row also gets a delete with ``step`` 1, meaning it must be published after the insert.
    """
    row_key = col("row_key")
    qualifier = col("qualifier")
    value = col("cell_value")
    is_deleted = (qualifier == DELETE_FLAG) & (value == FLAG_SET)
    cell_entry = when(
        ~is_deleted & (qualifier != key_column),
        entry(qualifier, nullif(value, lit(NULL_MARKER))),
    )
    rows = cells.groupBy("row_key").agg(
        collect_list(cell_entry).alias("columns"), bool_or(is_deleted).alias("deleted")
    )

    def build_envelope(op_type: str, image_field: str, image: Column) -> Column:
        return record_json(
            lit(source_table).alias("table"),
            lit(op_type).alias("op_type"),
            image.alias(image_field),
        )

    after_image = map_from_entries(
        sort_array(array_append("columns", entry(key_column, row_key)))
    )
    insert = build_envelope(INSERT, "after", after_image)
    delete = when(
        col("deleted"),
        build_envelope(DELETE, "before", build_map({key_column: row_key})),
    )
    records = rows.select(
        row_key.alias("record_key"),
        posexplode(array(insert, delete)).alias("step", "record_json"),
    )
    return records.filter(col("record_json").isNotNull())
