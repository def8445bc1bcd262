"""Converting CDC changes to index actions, and applying those actions to build search documents.

An ``index`` action replaces a document. An ``update`` action merges fields into an existing document
and is skipped if there is none. Both reduce to a document *state*: its latest replacement and the
latest update of each field. Merging is order-independent, so states can be pre-aggregated before
a shuffle and persisted incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    greatest,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    max_by,
    struct,
    transform_values,
    when,
)

from millrace.functions.maps import (
    STRING_MAP_TYPE,
    has_unique_names,
    build_map,
    coalesce_map,
    merge_maps,
)
from millrace.functions.text import mark_blank
from millrace.operators.cdc.changes import DELETE_FLAG, FLAG_SET, INSERT, UPDATE, is_op
from millrace.operators.common.frames import (
    LOG_POSITION_COLUMNS,
    SEQ_TYPE,
    initial_seq,
    log_seq,
)
from millrace.operators.common.json_objects import with_json_object
from millrace.operators.common.skew import lookup

# The default target index and the source columns it contains.
DEFAULT_INDEX = "test_index"
DEFAULT_FIELDS = ("seq_no", "is_hit", "is_hit2")

STATE_SCHEMA = (
    f"doc_id string, replaced_at {SEQ_TYPE}, replacement {STRING_MAP_TYPE}, "
    f"updates map<string,struct<seq:{SEQ_TYPE},value:string>>"
)


def validate_fields(fields: Sequence[str]) -> list[str]:
    """Return the deduplicated index fields. Raise ``ValueError`` for a bare string, empty list or blank name."""
    if (
        isinstance(fields, str)
        or not fields
        or not all(name.strip() for name in fields)
    ):
        raise ValueError(
            f"index fields must be a list of one or more non-blank names, not {fields!r}"
        )
    return list(dict.fromkeys(fields))


def with_delete_flag(fields: Sequence[str]) -> list[str]:
    """Return all fields that actions can write: ``fields`` plus the delete flag."""
    return validate_fields([*validate_fields(fields), DELETE_FLAG])


def is_replacement() -> Column:
    """Return whether an action replaces the whole document."""
    return col("action") == "index"


def build_index_actions(
    changes: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Convert each valid change to a ``doc_id``, an ``action`` and the ``doc`` fields to write.

    Inserts write all ``fields``, updates write those present in the row image, and deletes only set the delete flag.
    """
    image = col("image")
    field_values = build_map(
        {name: mark_blank(image[name]) for name in validate_fields(fields)}
    )
    doc = when(
        is_op(INSERT, UPDATE),
        map_filter(
            field_values, lambda name, _: is_op(INSERT) | map_contains_key(image, name)
        ),
    ).otherwise(build_map({DELETE_FLAG: lit(FLAG_SET)}))
    return changes.select(
        *LOG_POSITION_COLUMNS,
        "op_type",
        col("row_key").alias("doc_id"),
        when(is_op(INSERT), "index").otherwise("update").alias("action"),
        doc.alias("doc"),
    )


def parse_documents(export_df: DataFrame) -> DataFrame:
    """Parse an export's ``doc_json`` into the ``doc`` map. Malformed JSON yields an empty document."""
    parsed_df = with_json_object(
        export_df, "doc", "doc_json", STRING_MAP_TYPE, has_unique_names
    )
    return parsed_df.select("doc_id", coalesce_map(col("doc")).alias("doc"))


def actions_to_states(actions: DataFrame, *keep: str) -> DataFrame:
    """Convert each action to a partial document state."""
    versioned_fields = transform_values(
        "doc", lambda _, value: struct(log_seq().alias("seq"), value.alias("value"))
    )
    return actions.select(
        "doc_id",
        *keep,
        when(is_replacement(), log_seq()).alias("replaced_at"),
        when(is_replacement(), col("doc")).alias("replacement"),
        when(~is_replacement(), versioned_fields).alias("updates"),
    )


def documents_to_states(documents: DataFrame) -> DataFrame:
    """Convert existing documents to initial states that precede all actions."""
    return documents.select(
        "doc_id",
        initial_seq().alias("replaced_at"),
        col("doc").alias("replacement"),
        lit(None).alias("updates"),
    )


def merge_states(
    states: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS, per: Sequence[str] = ()
) -> DataFrame:
    """Merge partial states into one state per document, for an index with the given ``fields``."""
    return states.groupBy("doc_id", *per).agg(
        F.max("replaced_at").alias("replaced_at"),
        max_by("replacement", "replaced_at").alias("replacement"),
        build_map(
            {name: F.max(col("updates")[name]) for name in with_delete_flag(fields)}
        ).alias("updates"),
    )


def get_current_documents(states: DataFrame, *keep: str) -> DataFrame:
    """Return the current ``doc`` for each merged state, skipping documents that were never created."""
    return _with_merged_doc(states.filter(col("replaced_at").isNotNull())).select(
        "doc_id", *keep, "doc"
    )


def compact_actions(
    actions: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Compact each document's actions into one equivalent action with the latest log position.

    Compacted actions are idempotent and order-independent, and a hot document needs only one write.
    """
    replaced_at = col("replaced_at")
    last_seq = greatest(replaced_at, array_max(map_values("updates")["seq"]))
    return _with_merged_doc(merge_states(actions_to_states(actions), fields)).select(
        last_seq["tiebreak"].alias("log_partition"),
        last_seq["position"].alias("log_offset"),
        "doc_id",
        when(replaced_at.isNotNull(), "index").otherwise("update").alias("action"),
        "doc",
    )


def _with_merged_doc(states: DataFrame) -> DataFrame:
    """Add ``doc`` to merged states by applying subsequent updates to the latest replacement, if any."""
    base_seq = coalesce("replaced_at", initial_seq())
    newer_updates = transform_values(
        map_filter("updates", lambda _, update: update["seq"] > base_seq),
        lambda _, update: update["value"],
    )
    return states.withColumn("later", newer_updates).withColumn(
        "doc", merge_maps(coalesce_map(col("replacement")), col("later"))
    )


def apply_actions(
    actions: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS, per: Sequence[str] = ()
) -> DataFrame:
    """Apply actions to an empty index and return its documents, treating each ``per`` group as a separate index."""
    return get_current_documents(
        merge_states(actions_to_states(actions, *per), fields, per), *per
    )


def until_created(actions: DataFrame) -> DataFrame:
    """Filter cached or materialized actions to each document's first insert and the updates preceding it.

    Subsets of a log can be reduced in any order with the same result. An insert without a log position sorts first.
    """
    created_df = (
        actions.filter(is_op(INSERT))
        .groupBy("doc_id")
        .agg(F.min(log_seq()).alias("created_at"))
    )
    at_or_before_creation = coalesce(log_seq() <= col("created_at"), lit(True))
    return (
        lookup(actions, created_df, ["doc_id"], LOG_POSITION_COLUMNS)
        .filter(at_or_before_creation)
        .select(*actions.columns)
    )


def missing_documents(actions: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Find updates to documents that do not exist yet. ``actions`` should be cached or materialized.

    ``existing_df`` holds the ``doc_id`` of each document that existed before the first action.
    ``inserted_later`` distinguishes out-of-order events from documents that were never loaded.
    """
    inserts = actions.filter(is_replacement()).select("doc_id", log_seq().alias("seq"))
    creation_events = inserts.unionByName(
        existing_df.select("doc_id", initial_seq().alias("seq"))
    )
    created_df = creation_events.groupBy("doc_id").agg(F.min("seq").alias("created_at"))
    updates = actions.filter(~is_replacement()).select(
        *LOG_POSITION_COLUMNS, "doc_id", "op_type"
    )
    created_at = col("created_at")
    return (
        lookup(updates, created_df, ["doc_id"], LOG_POSITION_COLUMNS)
        .filter(created_at.isNull() | (created_at > log_seq()))
        .select(*updates.columns, created_at.isNotNull().alias("inserted_later"))
    )
