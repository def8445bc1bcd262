"""Plans that load typed rows, JSON records and delimited lines into the store."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from millrace.jobs.loading import DelimitedLoadJob, StudentLoadJob, TypedUpsertJob
from millrace.operators.common.frames import log_seq, seq, union_all
from millrace.operators.common.rejects import accepted, rejected, split_and_quarantine
from millrace.operators.metrics.events import decode_metrics
from millrace.operators.store.cells import (
    CELL_KEY,
    get_current_cells,
    require_key,
    encode_typed_cells,
    decode_typed_rows,
)
from millrace.operators.store.loaders import (
    POSITIONAL_QUALIFIERS,
    validate_full_rows,
    full_rows_to_cells,
)
from millrace.plans.inputs import DEFAULT_MIN_BATCHES, build_backlog, build_job_paths
from millrace.scratch import save_table, scratch_folder
from millrace.sources.parquet import read_payloads, read_table
from millrace.streaming.targets import CellStore

CHECK_SCHEMA = "seq_no string, attempts int, bytes_read bigint, score float, exposure double, remark string"
CHECK_COLUMNS = ("seq_no", "attempts", "bytes_read", "score", "exposure", "remark")


def store_typed_load(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CHECK_COLUMNS
) -> DataFrame:
    """Upsert archived checks as binary cells keyed by ``seq_no``. Nulls do not overwrite existing cells."""
    return _hex_encode_cells(_load_checks(spark, data_dir, columns))


def store_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load archived checks and decode their binary cells into one typed row per key for analysis."""
    return decode_typed_rows(_load_checks(spark, data_dir, CHECK_COLUMNS), CHECK_SCHEMA)


def store_typed_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream archived checks into two stores, keyed by source row (``seq_no``) and by check (``archive_id``)."""
    target_configs = {
        "by_source": {"key": "seq_no", "family": "info", "columns": CHECK_COLUMNS},
        "by_check": {
            "key": "archive_id",
            "family": "cf1",
            "columns": ("exposure", "archive_id", "seq_no"),
        },
    }

    def run_upsert(target_name: str) -> DataFrame:
        backlog = build_backlog(spark, data_dir, "archive_rows", DEFAULT_MIN_BATCHES)
        settings = target_configs[target_name] | build_job_paths(
            spark, "typed-upsert", "store", "quarantine"
        )
        job = TypedUpsertJob(
            source=backlog.source,
            schema=backlog.source.schema,
            order="archive_id",
            **settings,
        )
        backlog.play(job)
        cells = CellStore(job.store, "binary").read(spark)
        return cells.select(
            lit(target_name).alias("target_name"),
            *CELL_KEY,
            F.hex("cell_value").alias("value_hex"),
        )

    return union_all(map(run_upsert, target_configs))


def store_mapped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metrics by field position: the id is the row key, and the next two fields map to fixed qualifiers."""
    output_dir = scratch_folder(spark, "mapped-load")
    fields = ("id", "num", "ts")
    metrics = decode_metrics(read_payloads(spark, data_dir, "metric_log"))
    validated = split_and_quarantine(
        validate_full_rows(metrics, fields), f"{output_dir}/rows"
    )
    store = CellStore(f"{output_dir}/store", "binary")
    store.load(
        full_rows_to_cells(
            accepted(validated), fields, POSITIONAL_QUALIFIERS, log_seq()
        )
    )
    return _hex_encode_cells(store.read(spark))


def store_json_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of JSON student records as binary cells keyed by student id."""
    backlog = build_backlog(spark, data_dir, "student_json")
    job = StudentLoadJob(
        source=backlog.source,
        **build_job_paths(spark, "json-load", "store", "quarantine"),
    )
    backlog.play(job)
    return _hex_encode_cells(job.cells.read(spark))


def store_delimited_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of ``key,name,age`` lines into a column family with existing student records."""
    backlog = build_backlog(spark, data_dir, "student_lines")
    job = DelimitedLoadJob(
        source=backlog.source,
        **build_job_paths(spark, "delimited-load", "store", "quarantine"),
    )
    job.cells.load_cells(
        get_current_cells(read_table(spark, data_dir, "store_cells"), job.family)
    )
    backlog.play(job)
    return job.cells.read(spark).select(
        "row_key",
        "qualifier",
        "cell_value",
        col("seq.position").isNotNull().alias("loaded"),
    )


def _load_checks(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    output_dir = scratch_folder(spark, "typed-load")
    validated = require_key(read_table(spark, data_dir, "archive_rows"), "seq_no")
    store = CellStore(f"{output_dir}/store", "binary")
    store.load(
        encode_typed_cells(
            accepted(validated), "seq_no", columns, seq(col("archive_id"))
        )
    )
    save_table(rejected(validated), f"{output_dir}/quarantine")
    return store.read(spark)


def _hex_encode_cells(cells: DataFrame) -> DataFrame:
    return cells.select("row_key", "qualifier", F.hex("cell_value").alias("value_hex"))
