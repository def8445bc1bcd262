"""Scans and compaction over a multi-version export of the cell store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.operators.store.cells import (
    compact_versions,
    concatenate_rows,
    get_current_cells,
    filter_key_range,
)
from millrace.operators.store.versions import join_rows_as_of
from millrace.scratch import save_table, scratch_folder
from millrace.sources.parquet import read_table


def store_range_scan(
    spark: SparkSession,
    data_dir: str,
    family: str = "cf1",
    start: str = "100",
    stop: str = "107",
) -> DataFrame:
    """Return the current cells of one column family within a row key range."""
    versions_df = filter_key_range(
        read_table(spark, data_dir, "store_cells"), family, start, stop
    )
    return get_current_cells(versions_df).select(
        "row_key", "qualifier", "cell_value", "written_at"
    )


def store_row_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the current cell values into one string per row key and column family."""
    return concatenate_rows(
        get_current_cells(read_table(spark, data_dir, "store_cells"))
    )


def store_as_of_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each archived check to its store row as of the check time."""
    checks_df = read_table(spark, data_dir, "archive_rows").select(
        "archive_id", "seq_no", "checked_at"
    )
    return join_rows_as_of(
        checks_df, read_table(spark, data_dir, "store_cells"), "seq_no", "checked_at"
    )


def store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a compacted copy of the table with only the latest version of each cell."""
    return save_table(
        compact_versions(read_table(spark, data_dir, "store_cells")),
        scratch_folder(spark, "compacted"),
    )
