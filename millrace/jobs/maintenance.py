"""One-off batch tasks over stored data. Each writes to a new directory without modifying its inputs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, now, posexplode

from millrace.files import escape_glob
from millrace.functions.hashes import partition_for_key
from millrace.operators.cdc.changes import judge_changes, get_valid_changes
from millrace.operators.common.rejects import REJECT_REASON_COLUMN, accepted, rejected
from millrace.operators.common.skew import broadcast_if_small
from millrace.operators.logs import repartitioning
from millrace.operators.logs.records import group_positions
from millrace.operators.store import regions, versions
from millrace.operators.store.cells import DEFAULT_FAMILY
from millrace.scratch import TemporaryFolder, save_table
from millrace.sources.parquet import ParquetSource
from millrace.sources.schemas import LOG_SCHEMA, LOG_COLUMNS, TABLE_SCHEMAS

_SPLIT_KEYS_SCHEMA = "region_no int, region_start string"


@dataclass(frozen=True, kw_only=True)
class Task(ABC):
    """Base class for batch tasks that write their tables under ``output``."""

    output: str

    @abstractmethod
    def run(self, spark: SparkSession) -> None:
        """Run the task and write its output tables."""

    @abstractmethod
    def result(self, spark: SparkSession) -> DataFrame:
        """Build a report from the task's output tables."""

    def _write(
        self, df: DataFrame, table_name: str, *partition_columns: str
    ) -> DataFrame:
        return save_table(df, f"{self.output}/{table_name}", *partition_columns)

    def _read(self, spark: SparkSession, table_name: str, schema: str) -> DataFrame:
        return spark.read.schema(schema).parquet(
            escape_glob(f"{self.output}/{table_name}")
        )


@dataclass(frozen=True, kw_only=True)
class PurgeTask(Task):
    """Copies a store and its index, excluding rows that were soft-deleted before ``cutoff``.

    A row is retained if it was written after its deletion or has pending changes in ``log``.
    The copies are the tables ``cells`` and ``documents``; ``verdicts`` records why each key was purged or retained.
    """

    stored_cells: ParquetSource
    stored_documents: ParquetSource
    log: ParquetSource
    cutoff: datetime
    family: str = DEFAULT_FAMILY

    def __post_init__(self) -> None:
        if self.cutoff.tzinfo is None:
            raise ValueError("the cutoff needs a time zone")

    def run(self, spark: SparkSession) -> None:
        cells_df = self.stored_cells.stored(spark)
        documents_df = self.stored_documents.stored(spark)
        pending_changes_df = get_valid_changes(self.log.to_decode(spark))
        decisions_df = versions.classify_for_purge(
            cells_df, documents_df, pending_changes_df, self.cutoff, self.family
        )
        purged_keys_df = versions.get_purged_keys(self._write(decisions_df, "verdicts"))
        self._write(
            versions.exclude_row_keys(cells_df, purged_keys_df, self.family), "cells"
        )
        self._write(
            documents_df.join(purged_keys_df.toDF("doc_id"), "doc_id", "left_anti"),
            "documents",
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return each key's purge decision, with a ``versions_left`` count and a ``document_left`` flag."""
        schema = "row_key string, deleted_at timestamp, verdict string, versions_removed bigint"
        cells_df = (
            self._read(spark, "cells", TABLE_SCHEMAS["store_cells"])
            .select(*versions.VERSION_KEY)
            .distinct()
        )
        documents_df = self._read(
            spark, "documents", TABLE_SCHEMAS["index_docs"]
        ).withColumn("row_key", col("doc_id"))
        decisions_df = self._read(spark, "verdicts", schema)
        return (
            decisions_df.join(cells_df.groupBy("row_key").count(), "row_key", "left")
            .join(documents_df, "row_key", "left")
            .select(
                *decisions_df.columns,
                coalesce("count", lit(0)).alias("versions_left"),
                col("doc_id").isNotNull().alias("document_left"),
            )
        )


@dataclass(frozen=True, kw_only=True)
class BulkLoadTask(Task):
    """Splits ``stored_cells`` into at most ``regions`` evenly sized regions, sorted in store order for bulk loading.

    The ``cells`` table is partitioned by region and column family, and file names follow the sort order.
    The ``split_keys`` table holds each region's start key.
    """

    stored_cells: ParquetSource
    regions: int = 16

    def __post_init__(self) -> None:
        if self.regions < 1:
            raise ValueError("a table needs at least one region")

    def run(self, spark: SparkSession) -> None:
        with TemporaryFolder(spark, "bulk-load") as temp_dir:
            distinct_cells_df = temp_dir.save(
                self.stored_cells.stored(spark).distinct()
            )
            start_keys = regions.compute_region_start_keys(
                temp_dir.save(regions.compute_row_sizes(distinct_cells_df)),
                self.regions,
            )
            self._write(
                regions.sort_in_store_order(distinct_cells_df, start_keys),
                "cells",
                "region_no",
                "folder",
            )
        split_keys_expr = posexplode(lit(start_keys).cast("array<string>")).alias(
            "region_no", "region_start"
        )
        self._write(
            spark.range(1, numPartitions=1).select(split_keys_expr), "split_keys"
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return each row's size and assigned region."""
        row_sizes_df = regions.compute_row_sizes(
            self._read(
                spark, "cells", f"{TABLE_SCHEMAS['store_cells']}, region_no int"
            ),
            "region_no",
        )
        row_regions_df = row_sizes_df.join(
            broadcast_if_small(self._read(spark, "split_keys", _SPLIT_KEYS_SCHEMA)),
            "region_no",
        )
        return row_regions_df.select(
            "row_key", "versions", "row_bytes", "region_no", "region_start"
        )


@dataclass(frozen=True, kw_only=True)
class RepartitionTask(Task):
    """Repartitions the valid changes in ``log`` by row key into ``new_partitions``, preserving per-key order.

    The ``log`` table is the new topic, which any job can read. ``commits`` holds the resume offsets for ``group``,
    which may reprocess records but never skips any. ``quarantine`` holds the rejected records.
    """

    log: ParquetSource
    group_commits: ParquetSource
    group: str
    new_topic: str
    new_partitions: int

    def __post_init__(self) -> None:
        if self.new_partitions < 1:
            raise ValueError("a topic needs at least one partition")

    def run(self, spark: SparkSession) -> None:
        group_offsets_df = group_positions(
            self.group_commits.stored(spark).filter(col("group_name") == self.group)
        )
        new_partition = partition_for_key(col("row_key"), self.new_partitions).alias(
            "new_partition"
        )
        validated_df = judge_changes(self.log.to_decode(spark)).select(
            *LOG_COLUMNS, "row_key", new_partition, REJECT_REASON_COLUMN
        )
        with TemporaryFolder(spark, "repartition") as temp_dir:
            validated_df = temp_dir.save(
                repartitioning.with_unread_flag(validated_df, group_offsets_df)
            )
            self._write(
                rejected(validated_df).select(*LOG_COLUMNS, REJECT_REASON_COLUMN),
                "quarantine",
            )
            repartitioned_df = self._write(
                repartitioning.to_repartitioned_topic(
                    accepted(validated_df), self.new_topic
                ),
                "log",
            )
        commit_columns = {
            "group_name": lit(self.group),
            "topic": lit(self.new_topic),
            "committed_at": now(),
        }
        self._write(
            repartitioning.compute_resume_offsets(
                repartitioned_df, self.new_partitions
            ).withColumns(commit_columns),
            "commits",
        )

    def result(self, spark: SparkSession) -> DataFrame:
        """Return each change's old and new partition and offset, and the group's resume offset in the new partition."""
        repartitioned_df = self._read(
            spark,
            "log",
            f"{LOG_SCHEMA}, old_partition int, old_offset bigint, unread boolean",
        )
        commits_df = self._read(
            spark, "commits", TABLE_SCHEMAS["group_offsets"]
        ).select("log_partition", "next_offset")
        return repartitioned_df.join(
            broadcast_if_small(commits_df), "log_partition"
        ).select(
            col("old_partition").alias("log_partition"),
            col("old_offset").alias("log_offset"),
            col("msg_key").cast("string").alias("row_key"),
            col("log_partition").alias("new_partition"),
            col("log_offset").alias("new_offset"),
            "unread",
            col("next_offset").alias("resume_offset"),
        )
