"""Rebuilding, reconciling and repairing a search index, with the store as the source of truth.

Comparisons treat missing values, nulls and the null marker as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    map_filter,
    max_by,
    nullif,
    size,
    struct,
    to_json,
    transform_values,
    when,
)

from millrace.functions.maps import build_map, merge_maps
from millrace.functions.text import NULL_MARKER, mark_blank
from millrace.operators.cdc.changes import DELETE_FLAG, FLAG_SET
from millrace.operators.index.documents import (
    DEFAULT_FIELDS,
    validate_fields,
    with_delete_flag,
)


def documents_from_cells(
    cell_versions: DataFrame, family: str, fields: Sequence[str]
) -> DataFrame:
    """Build a ``doc`` for each stored row in a column family, treating its cells as a single insert."""
    stored = col("stored")
    field_values = build_map(
        {name: mark_blank(stored[name]) for name in validate_fields(fields)}
    )
    delete_flag = map_filter(
        stored, lambda name, value: (name == DELETE_FLAG) & (value == FLAG_SET)
    )
    store_df = _get_stored_fields(cell_versions, family, fields)
    return store_df.select(
        col("row_key").alias("doc_id"),
        merge_maps(field_values, delete_flag).alias("doc"),
    )


def reconcile(
    cell_versions: DataFrame,
    documents: DataFrame,
    family: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Compare a store with its index and return each ``issue``: missing_document, orphan_document or field mismatch."""
    return _join_store_and_index(cell_versions, documents, family, fields).select(
        "row_key", inline(_detect_issues(fields))
    )


def build_repair_actions(
    cell_versions: DataFrame,
    documents: DataFrame,
    family: str,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Build one action per document with ``issues`` to bring the index in sync with the store.

    Orphan documents are deleted. All others are replaced with their row's fields, exactly as stored.
    Use ``with_bulk_lines`` to convert the actions to bulk request lines.
    """
    stored = col("stored")
    fields_to_write = map_filter(
        stored, lambda name, value: (name != DELETE_FLAG) | value.isNotNull()
    )
    replacement = transform_values(
        fields_to_write, lambda _, value: coalesce(value, lit(NULL_MARKER))
    )
    actions = _join_store_and_index(cell_versions, documents, family, fields).select(
        col("row_key").alias("doc_id"),
        when(stored.isNull(), "delete").otherwise("index").alias("action"),
        to_json(replacement).alias("doc_json"),
        size(_detect_issues(fields)).cast("bigint").alias("issues"),
    )
    return actions.filter(col("issues") > 0)


def _detect_issues(fields: Sequence[str]) -> Column:
    stored, doc = col("stored"), col("doc")

    def build_issue(issue_type: str, field_name: str | None = None) -> Column:
        field = lit(field_name).cast("string")
        store_value, index_value = (
            nullif(field_map[field], lit(NULL_MARKER)) for field_map in (stored, doc)
        )
        return struct(
            field.alias("field"),
            lit(issue_type).alias("issue"),
            store_value.alias("store_value"),
            index_value.alias("index_value"),
        )

    comparisons = array(
        *[build_issue("mismatch", name) for name in with_delete_flag(fields)]
    )
    return (
        when(doc.isNull(), array(build_issue("missing_document")))
        .when(stored.isNull(), array(build_issue("orphan_document")))
        .otherwise(
            F.filter(
                comparisons,
                lambda pair: ~pair["store_value"].eqNullSafe(pair["index_value"]),
            )
        )
    )


def _join_store_and_index(
    cell_versions: DataFrame, documents: DataFrame, family: str, fields: Sequence[str]
) -> DataFrame:
    index_df = documents.withColumnRenamed("doc_id", "row_key")
    return _get_stored_fields(cell_versions, family, fields).join(
        index_df, "row_key", "full"
    )


def _get_stored_fields(
    cell_versions: DataFrame, family: str, fields: Sequence[str]
) -> DataFrame:
    """Build a ``stored`` map of the latest field and delete flag values for each row in a column family."""
    latest_values = {
        name: max_by("cell_value", when(col("qualifier") == name, col("written_at")))
        for name in with_delete_flag(fields)
    }
    return (
        cell_versions.filter(col("cell_family") == family)
        .groupBy("row_key")
        .agg(build_map(latest_values).alias("stored"))
    )
