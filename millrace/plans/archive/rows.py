"""Archive typed rows in ORC, read them back, and convert them to JSON documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.common.json_rows import to_json_document
from millrace.operators.common.nested import flatten_leaves
from millrace.scratch import scratch_folder
from millrace.sources.orc import read_orc, write_orc
from millrace.sources.parquet import read_table

FLAT_COLUMNS = (
    "archive_id",
    "fee",
    "checked_at",
    "booked_on",
    "remark",
    "digest",
    "exposure",
    "score",
    "bytes_read",
    "attempts",
    "rule_count",
    "risk_band",
    "flagged",
)
NESTED_COLUMNS = ("origin", "rule_codes", "tallies", "hops")


def orc_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``archive_rows`` to ORC and read back ``FLAT_COLUMNS`` in that order, preserving their types."""
    rows = _round_trip_orc(spark, data_dir, FLAT_COLUMNS)
    return rows.withColumn("digest", F.hex("digest")).withColumnRenamed(
        "digest", "digest_hex"
    )


def orc_nested_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``archive_rows`` to ORC and flatten the struct, array and map columns into one row per leaf."""
    return flatten_leaves(
        _round_trip_orc(spark, data_dir, ("archive_id", *NESTED_COLUMNS)),
        keep=["archive_id"],
    )


def row_json_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize selected columns of ``archive_rows`` as JSON documents for indexing."""
    rows = read_table(spark, data_dir, "archive_rows")
    return rows.select(
        "archive_id",
        to_json_document(rows, ["seq_no", "bytes_read", "attempts", "remark"]).alias(
            "doc_json"
        ),
        to_json_document(rows, ["score", "exposure"]).alias("measures_json"),
    )


def _round_trip_orc(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    archive_dir = scratch_folder(spark, "orc-archive")
    write_orc(read_table(spark, data_dir, "archive_rows"), archive_dir)
    return read_orc(spark, archive_dir, columns)
