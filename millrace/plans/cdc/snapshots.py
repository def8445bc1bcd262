"""Batch plans that build snapshots and exports from the full change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.cdc import history, rekeying, snapshots
from millrace.operators.cdc.changelog import changelog_records
from millrace.operators.cdc.changes import KEY_COLUMN, judge_changes
from millrace.operators.cdc.live_rows import SourceTable
from millrace.operators.common.rejects import (
    REJECT_REASON_COLUMN,
    accepted,
    split_and_quarantine,
)
from millrace.operators.store.cells import DEFAULT_FAMILY, get_current_cells
from millrace.plans.inputs import read_changes
from millrace.scratch import save_table, scratch_folder
from millrace.sources.parquet import read_payloads, read_table
from millrace.sources.schemas import LOG_COLUMNS

SCREENINGS = SourceTable(
    "RISK.SCREENING",
    "branch string, holder string, amount decimal(30,3), stage string, is_hit string, is_hit2 string, opened_on date",
)

RESTORE_POINT = datetime(2025, 3, 10, tzinfo=UTC)


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current wide-column snapshot from the latest write to each cell, flagging deleted rows."""
    return snapshots.snapshot(read_changes(spark, data_dir))


def cdc_revived_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current snapshot, clearing delete flags superseded by a later insert, as the index does."""
    return snapshots.snapshot(read_changes(spark, data_dir), revive_on_insert=True)


def cdc_snapshot_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current snapshot using source commit order, quarantining changes without a source position."""
    validated = snapshots.require_position(
        judge_changes(read_payloads(spark, data_dir, "change_log"))
    )
    projected = validated.select(
        *LOG_COLUMNS, "row_key", "op_type", "image", "source_pos", REJECT_REASON_COLUMN
    )
    return snapshots.snapshot_by_position(
        accepted(split_and_quarantine(projected, scratch_folder(spark, "positioned")))
    )


def cdc_snapshot_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = RESTORE_POINT
) -> DataFrame:
    """Compare the point-in-time snapshot at ``moment`` with the current snapshot, cell by cell."""
    return snapshots.diff_snapshot_as_of(read_changes(spark, data_dir), moment)


def cdc_rekeyed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the current snapshot, merging each rekeyed row under its latest key."""
    return rekeying.build_rekeyed_snapshot(read_changes(spark, data_dir))


def cdc_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each renamed key to its row's current key and flag stale keys."""
    return rekeying.build_key_lineage(read_changes(spark, data_dir))


def cdc_live_rows(
    spark: SparkSession, data_dir: str, table: SourceTable = SCREENINGS
) -> DataFrame:
    """Export a source table's non-deleted rows as a typed table for analysis."""
    return save_table(
        table.live_rows(read_changes(spark, data_dir)),
        scratch_folder(spark, "live-rows"),
    )


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily incremental export with one net change per row, partitioned by day."""
    return save_table(
        snapshots.net_changes(read_changes(spark, data_dir)),
        scratch_folder(spark, "net-changes"),
        "log_day",
    )


def cdc_changelog(
    spark: SparkSession, data_dir: str, key_columns: Sequence[str] = (KEY_COLUMN,)
) -> DataFrame:
    """Write each change as a flat, keyed JSON record for downstream consumers."""
    records = changelog_records(read_changes(spark, data_dir), key_columns).drop(
        "row_key"
    )
    return save_table(records, scratch_folder(spark, "changelog"))


def cdc_full_row_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each partial change into a full after-image of its row."""
    initial_cells = get_current_cells(
        read_table(spark, data_dir, "store_cells"), DEFAULT_FAMILY
    )
    return history.build_full_row_changelog(
        read_changes(spark, data_dir), initial_cells
    )


def cdc_cell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell's value history with validity intervals."""
    return history.build_cell_history(read_changes(spark, data_dir))
