"""Plans that build compact change logs for bootstrapping a new store or index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.cdc.replays import compact_log, build_initial_load_records
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.store.cells import DEFAULT_FAMILY, get_current_cells
from millrace.plans.cdc.snapshots import SCREENINGS
from millrace.plans.inputs import read_changes
from millrace.scratch import save_table, scratch_folder
from millrace.sources.parquet import read_table


def cdc_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted copy of the change log and list the records retained for replay."""
    retained = compact_log(
        read_table(spark, data_dir, "change_log"), read_changes(spark, data_dir)
    )
    compacted = save_table(retained, scratch_folder(spark, "compacted-log"))
    return compacted.select(
        *LOG_POSITION_COLUMNS, "row_key", "op_type", "columns_decided"
    )


def cdc_initial_load(
    spark: SparkSession,
    data_dir: str,
    family: str = DEFAULT_FAMILY,
    source_table: str = SCREENINGS.name,
) -> DataFrame:
    """Export stored rows as change records so that replication can backfill a new target."""
    cells = get_current_cells(read_table(spark, data_dir, "store_cells"), family)
    return save_table(
        build_initial_load_records(cells, source_table),
        scratch_folder(spark, "initial-load"),
    )
