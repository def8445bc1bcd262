"""Plans that decode, validate and repair CDC records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from millrace.functions.json_text import to_sorted_json
from millrace.functions.text import decode_utf8
from millrace.operators.cdc.changes import (
    DECODE_FAILURE_REASONS,
    decode_changes,
    judge_changes,
)
from millrace.operators.cdc.repair import repair_changes
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.common.rejects import (
    REJECT_REASON_COLUMN,
    rejected,
    split_and_quarantine,
)
from millrace.scratch import save_table, scratch_folder
from millrace.sources.parquet import read_payloads
from millrace.sources.schemas import LOG_COLUMNS


def cdc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all decodable change records into typed columns, preserving the original text of each value."""
    decoded = decode_changes(read_payloads(spark, data_dir, "change_log"))
    return decoded.filter(
        col(REJECT_REASON_COLUMN).isNull()
        | ~col(REJECT_REASON_COLUMN).isin(*DECODE_FAILURE_REASONS)
    ).select(
        *LOG_POSITION_COLUMNS,
        "topic",
        "log_time",
        decode_utf8(col("msg_key")).alias("msg_key"),
        "source_table",
        "op_type",
        "op_ts",
        "current_ts",
        "pos",
        to_sorted_json(col("before")).alias("before_json"),
        to_sorted_json(col("after")).alias("after_json"),
    )


def cdc_validate(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Validate change records and return each record's row key or reject reason.

    Rejected records are quarantined. If ``strict`` is set, they fail the plan instead.
    """
    validated = judge_changes(read_payloads(spark, data_dir, "change_log")).select(
        *LOG_COLUMNS, "row_key", REJECT_REASON_COLUMN
    )
    return split_and_quarantine(
        validated, scratch_folder(spark, "validation"), strict=strict
    ).select(*LOG_POSITION_COLUMNS, "row_key", REJECT_REASON_COLUMN)


def cdc_quarantine_redrive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to repair quarantined records for replay and return their original and final reject reasons."""
    output_dir = scratch_folder(spark, "redrive")
    validated = judge_changes(read_payloads(spark, data_dir, "change_log"))
    quarantined = save_table(
        rejected(validated).select(*LOG_COLUMNS, REJECT_REASON_COLUMN),
        f"{output_dir}/quarantine",
    )
    return split_and_quarantine(
        repair_changes(quarantined), f"{output_dir}/repaired", shed=()
    ).select(
        *LOG_POSITION_COLUMNS,
        "first_reason",
        col(REJECT_REASON_COLUMN).alias("final_reason"),
        "op_type",
        "row_key",
    )
