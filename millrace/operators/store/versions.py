"""Operators on a store's full cell version history: as-of joins and purging of soft-deleted rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    map_from_arrays,
    size,
    struct,
    unix_micros,
    when,
)

from millrace.functions.json_text import to_sorted_json
from millrace.functions.maps import entry
from millrace.operators.cdc.changes import DELETE_FLAG, FLAG_SET
from millrace.operators.common.folding import with_cumulative_entries
from millrace.operators.common.frames import column
from millrace.operators.common.skew import lookup
from millrace.operators.store.cells import CELL_KEY, DEFAULT_FAMILY
from millrace.scratch import materialize

VERSION_KEY = (*CELL_KEY, "written_at")
PURGED = "purged"


def join_rows_as_of(
    events: DataFrame,
    versions: DataFrame,
    key_col: str,
    time_col: str,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Join events to stored rows on ``key_col`` as of ``time_col``, adding ``version_at`` and ``row_json``.

    Each cell takes its latest version at or before the event time, and ``version_at`` is the latest of
    those write times. Both columns are null if no version matches. Events and writes are unioned into
    one timeline per key, which avoids a many-to-many join.
    """
    is_event = col("is_event")
    has_key_and_time = column(key_col).isNotNull() & column(time_col).isNotNull()
    version_entry = entry(col("qualifier"), struct("cell_value", "written_at"))
    writes = versions.filter(col("cell_family") == family).select(
        "row_key",
        unix_micros("written_at").alias("moment"),
        array(version_entry).alias("written"),
    )
    joinable_events = events.filter(has_key_and_time).select(
        column(key_col).alias("row_key"),
        unix_micros(column(time_col)).alias("moment"),
        struct("*").alias("event"),
    )
    timeline = writes.unionByName(
        joinable_events, allowMissingColumns=True
    ).withColumns(
        {"is_event": col("event").isNotNull(), "written": coalesce("written", array())}
    )
    enriched_events = with_cumulative_entries(
        materialize(timeline, "timeline"), "row_key", ["moment", "is_event"]
    ).filter(is_event)
    row_map = map_from_arrays("entries.key", "entries.value.cell_value")
    return enriched_events.select(
        "event.*",
        array_max("entries.value.written_at").alias("version_at"),
        when(size("entries") > 0, to_sorted_json(row_map)).alias("row_json"),
    ).unionByName(events.filter(~has_key_and_time), allowMissingColumns=True)


def classify_for_purge(
    versions: DataFrame,
    documents: DataFrame,
    pending_changes: DataFrame,
    cutoff: datetime,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Return ``deleted_at``, the purge ``verdict`` and ``versions_removed`` for each stored or indexed ``row_key``.

    The verdict is ``not_deleted`` unless the latest delete flag is set; ``in_use`` if a cell is newer than
    that flag or the key has a pending change; ``too_recent`` if the row was deleted at or after ``cutoff``;
    and ``purged`` otherwise.
    """
    in_family = col("cell_family") == family
    deleted_at = col("deleted_at")
    delete_flag = when(
        in_family & (col("qualifier") == DELETE_FLAG),
        struct("written_at", "cell_value"),
    )
    key_records = (
        versions.select(*VERSION_KEY, delete_flag.alias("flag"))
        .distinct()
        .unionByName(
            documents.select(col("doc_id").alias("row_key")), allowMissingColumns=True
        )
        .unionByName(
            pending_changes.select("row_key", lit(True).alias("pending")),
            allowMissingColumns=True,
        )
    )
    key_states = key_records.groupBy("row_key").agg(
        when(
            F.max("flag")["cell_value"] == FLAG_SET, F.max("flag")["written_at"]
        ).alias("deleted_at"),
        F.max(when(in_family, col("written_at"))).alias("last_written_at"),
        count_if(in_family).alias("versions"),
        bool_or("pending").alias("pending"),
        bool_or(col("pending").isNull()).alias("is_held"),
    )
    purge_status = (
        when(deleted_at.isNull(), "not_deleted")
        .when((col("last_written_at") > deleted_at) | col("pending"), "in_use")
        .when(deleted_at >= cutoff, "too_recent")
        .otherwise(PURGED)
    )
    versions_removed = (
        when(purge_status == PURGED, col("versions"))
        .otherwise(0)
        .alias("versions_removed")
    )
    return key_states.filter("is_held").select(
        "row_key", deleted_at, purge_status.alias("verdict"), versions_removed
    )


def get_purged_keys(classified_keys: DataFrame) -> DataFrame:
    """Return the ``row_key`` of each row classified as ``purged``."""
    return classified_keys.filter(col("verdict") == PURGED).select("row_key")


def exclude_row_keys(
    versions: DataFrame, keys: DataFrame, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Filter out one family's stored cell versions for the given row ``keys``, which must be distinct."""
    flagged_versions = lookup(
        versions, keys.withColumn("_goes", lit(True)), ["row_key"], VERSION_KEY
    )
    return flagged_versions.filter(
        col("_goes").isNull() | (col("cell_family") != family)
    ).drop("_goes")
