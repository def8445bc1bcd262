"""Handling of primary key changes.

Replication writes a rekeyed row under its new key and leaves a stale copy under the old one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, when

from millrace.functions.text import has_text
from millrace.operators.cdc.changes import (
    KEY_COLUMN,
    UPDATE,
    explode_cell_writes,
    is_op,
    build_row_key,
)
from millrace.operators.common.components import connected_components
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, LOG_ORDER
from millrace.operators.common.skew import lookup
from millrace.scratch import materialize

# A new key usually maps to a different log partition, and offsets aren't comparable across partitions.
TIME_ORDER = ("log_time", *LOG_ORDER)


def build_key_lineage(
    changes: DataFrame, key_columns: Sequence[str] = (KEY_COLUMN,)
) -> DataFrame:
    """Map every key involved in a rename to the ``current_key`` of its group of linked keys."""
    return _resolve_lineage(changes.withColumn("old_key", _old_key(key_columns)))


def build_rekeyed_snapshot(
    changes: DataFrame, key_columns: Sequence[str] = (KEY_COLUMN,)
) -> DataFrame:
    """Return the current cells, excluding key columns, with each rekeyed row merged under its current key."""
    changes = materialize(
        changes.select(
            "row_key",
            _old_key(key_columns).alias("old_key"),
            *TIME_ORDER,
            "op_type",
            "image",
        ),
        "changes",
    )
    key_mapping = (
        _resolve_lineage(changes).filter("stale").select("row_key", "current_key")
    )
    rekeyed = lookup(
        changes, key_mapping, ["row_key"], LOG_POSITION_COLUMNS
    ).withColumns(
        {"written_under": col("row_key"), "row_key": coalesce("current_key", "row_key")}
    )
    return (
        explode_cell_writes(rekeyed, "written_under", *TIME_ORDER)
        .filter(~col("qualifier").isin(*key_columns))
        .groupBy("row_key", "qualifier")
        .agg(F.max(struct(*TIME_ORDER, "cell_value", "written_under")).alias("last"))
        .select("row_key", "qualifier", "last.cell_value", "last.written_under")
    )


def _old_key(key_columns: Sequence[str]) -> Column:
    """Return the previous row key if the change is a key rename, otherwise null."""
    before_key = build_row_key(col("before"), key_columns)
    return when(
        is_op(UPDATE) & has_text(before_key) & (before_key != col("row_key")),
        before_key,
    )


def _resolve_lineage(changes: DataFrame) -> DataFrame:
    edges = materialize(
        changes.filter(col("old_key").isNotNull())
        .groupBy("old_key", "row_key")
        .agg(
            count("*").alias("renames"),
            F.max(struct(*TIME_ORDER, "row_key")).alias("last_rename"),
        ),
        "renames",
    )
    aggs = (
        F.sum("renames").alias("renames"),
        F.max("last_rename").alias("last_rename"),
    )
    components = connected_components(
        edges.select(col("old_key").alias("a"), col("row_key").alias("b"))
    )
    linked_keys = materialize(
        components.withColumnRenamed("node", "row_key").join(
            edges.groupBy("row_key").agg(*aggs), "row_key", "left"
        ),
        "linked-keys",
    )
    group_stats = linked_keys.groupBy("component").agg(
        count("*").alias("group_size"), *aggs
    )
    current_key = col("last_rename.row_key")
    return lookup(
        linked_keys.select("row_key", "component"),
        group_stats,
        ["component"],
        ["row_key"],
        "inner",
    ).select(
        "row_key",
        current_key.alias("current_key"),
        "group_size",
        "renames",
        (col("row_key") != current_key).alias("stale"),
    )
