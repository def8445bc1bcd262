"""Plans that purge deleted rows from the store and prepare bulk loads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from millrace.jobs.maintenance import BulkLoadTask, PurgeTask
from millrace.scratch import scratch_folder
from millrace.sources.parquet import table_source

PURGE_CUTOFF = datetime(2025, 2, 27, tzinfo=UTC)


def cdc_purge_job(
    spark: SparkSession, data_dir: str, cutoff: datetime = PURGE_CUTOFF
) -> DataFrame:
    """Copy the store and the index without rows deleted before ``cutoff``, and return each key's purge status."""
    task = PurgeTask(
        stored_cells=table_source(data_dir, "store_cells"),
        stored_documents=table_source(data_dir, "index_docs"),
        log=table_source(data_dir, "change_log"),
        cutoff=cutoff,
        output=scratch_folder(spark, "purged"),
    )
    task.run(spark)
    return task.result(spark)


def store_bulk_load_job(
    spark: SparkSession, data_dir: str, num_regions: int = 16
) -> DataFrame:
    """Write the store as evenly sized, sorted regions, and return each row's size and region."""
    cells_source = table_source(data_dir, "store_cells")
    task = BulkLoadTask(
        stored_cells=cells_source,
        regions=num_regions,
        output=scratch_folder(spark, "bulk-load"),
    )
    task.run(spark)
    return task.result(spark)
