"""Plans that build and export search documents and reconcile them with the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, map_contains_key, to_json

from millrace.functions.json_text import to_sorted_json
from millrace.operators.cdc.changes import DELETE_FLAG
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.index import bulk, documents, reconciling
from millrace.operators.index.documents import DEFAULT_FIELDS, build_index_actions
from millrace.operators.store.cells import DEFAULT_FAMILY
from millrace.plans.inputs import read_changes
from millrace.scratch import materialize, save_table, scratch_folder
from millrace.sources.parquet import read_table


def cdc_index_actions(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Convert each change to a document replacement or partial update, limited to the indexed fields."""
    actions = build_index_actions(read_changes(spark, data_dir), fields)
    return actions.select(
        *LOG_POSITION_COLUMNS, "doc_id", "action", to_json("doc").alias("doc_json")
    )


def cdc_index_state(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Return the documents produced by applying the full change log to an empty index."""
    doc = col("doc")
    return documents.apply_actions(
        build_index_actions(read_changes(spark, data_dir), fields), fields
    ).select(
        "doc_id",
        *[doc[name].alias(name) for name in fields],
        map_contains_key(doc, DELETE_FLAG).alias("deleted"),
    )


def index_net_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the full log into one net action per document. The actions can be applied in any order."""
    actions = documents.compact_actions(
        build_index_actions(read_changes(spark, data_dir))
    )
    return actions.select(
        *LOG_POSITION_COLUMNS,
        "doc_id",
        "action",
        to_sorted_json(col("doc")).alias("doc_json"),
    )


def index_missing_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates and deletes that the index would reject because the document does not exist yet."""
    actions = materialize(
        build_index_actions(read_changes(spark, data_dir)).drop("doc"), "actions"
    )
    return documents.missing_documents(
        actions, read_table(spark, data_dir, "index_docs")
    )


def index_bulk_export(
    spark: SparkSession, data_dir: str, requests_per_file: int = 1
) -> DataFrame:
    """Write index actions as bulk request files, preserving per-partition order, and return the manifest."""
    output_dir = scratch_folder(spark, "bulk-export")
    requests = save_table(
        bulk.build_bulk_requests(build_index_actions(read_changes(spark, data_dir))),
        f"{output_dir}/manifest",
    )
    bulk.write_bulk_files(
        requests, f"{output_dir}/requests", requests_per_file=requests_per_file
    )
    return requests


def index_rebuild_from_store(
    spark: SparkSession,
    data_dir: str,
    fields: Sequence[str] = (*DEFAULT_FIELDS, "stage"),
) -> DataFrame:
    """Rebuild the index from the store with additional fields, for when the log no longer retains the full history."""
    rebuilt_docs = reconciling.documents_from_cells(
        read_table(spark, data_dir, "store_cells"), DEFAULT_FAMILY, fields
    )
    return save_table(
        rebuilt_docs.select("doc_id", to_json("doc").alias("doc_json")),
        scratch_folder(spark, "rebuilt-index"),
    )


def index_store_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all row and field mismatches between the index and the store."""
    index_docs = documents.parse_documents(read_table(spark, data_dir, "index_docs"))
    return reconciling.reconcile(
        read_table(spark, data_dir, "store_cells"), index_docs, DEFAULT_FAMILY
    )


def index_repair_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the replace and delete actions that sync the index with the store without a full rebuild."""
    index_docs = documents.parse_documents(read_table(spark, data_dir, "index_docs"))
    return reconciling.build_repair_actions(
        read_table(spark, data_dir, "store_cells"), index_docs, DEFAULT_FAMILY
    )
