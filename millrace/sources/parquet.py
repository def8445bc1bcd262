"""Batch and streaming readers for Parquet files."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession

from millrace.files import HadoopFileSystem, escape_glob
from millrace.sources.positions import Earliest, StartPosition
from millrace.sources.schemas import TABLE_SCHEMAS

# Spark's minimum file split size, which suits plain scans.
_SPARK_MIN_SPLIT_BYTES = 4 << 20

# Decoding this much compressed JSON already outweighs the overhead of launching a task.
_DECODE_TASK_BYTES = 512 << 10


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet file, or a directory that receives new files over time.

    ``files_per_batch`` limits micro-batch size. ``tasks`` repartitions input that has too few files.
    ``options`` are passed to the stream reader.
    """

    path: str
    schema: str
    files_per_batch: int | None = None
    tasks: int | None = None
    options: Mapping[str, str] = field(default_factory=dict)

    name: ClassVar[str] = "files"

    def stored(self, spark: SparkSession) -> DataFrame:
        """Read the existing files as a batch DataFrame."""
        return (
            spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(escape_glob(self.path))
        )

    def to_decode(self, spark: SparkSession) -> DataFrame:
        """Read the files for expensive per-row work, repartitioning only if they are too small to keep cores busy."""
        df = self.stored(spark)
        num_partitions = get_decode_partition_count(spark, self.size(spark))
        return df.repartition(num_partitions) if num_partitions else df

    def size(self, spark: SparkSession) -> int:
        """Return the total file size in bytes."""
        return HadoopFileSystem(spark, self.path).size(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read existing and newly arriving files as a streaming DataFrame."""
        reader = spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        pattern = escape_glob(self.path)
        if HadoopFileSystem(spark, self.path).is_file(self.path):
            # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
            parent_dir, separator, filename = pattern.rpartition("/")
            pattern = f"{parent_dir}{separator}{{{filename}}}"
        df = reader.options(**self.options).parquet(pattern)
        return df.repartition(self.tasks) if self.tasks else df

    def subscribe(
        self, spark: SparkSession, start_at: StartPosition, progress_dir: str
    ) -> DataFrame:
        """Return the input stream for a job. Plain files have no offsets, so only ``Earliest`` is supported."""
        if not isinstance(start_at, Earliest):
            raise ValueError(
                f"{self.path} is not a topic and can't start at {start_at}"
            )
        return self.stream(spark)


def estimate_parallelism(spark: SparkSession, size: int) -> int:
    """Estimate how many of the cluster's cores to use for decoding ``size`` bytes of input."""
    return max(
        1,
        min(
            spark.sparkContext.defaultParallelism, math.ceil(size / _DECODE_TASK_BYTES)
        ),
    )


def get_decode_partition_count(spark: SparkSession, size: int) -> int | None:
    """Return the partition count for decoding ``size`` bytes, or None if it is under twice Spark's split count."""
    num_partitions = estimate_parallelism(spark, size)
    return (
        num_partitions
        if num_partitions >= 2 * max(1, math.ceil(size / _SPARK_MIN_SPLIT_BYTES))
        else None
    )


def table_source(data_dir: str, table_name: str) -> ParquetSource:
    """Return the source for a declared table stored at ``<data_dir>/<table_name>.parquet``."""
    return ParquetSource(
        f"{str(data_dir).rstrip('/')}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return table_source(data_dir, table_name).stored(spark)


def read_payloads(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a declared table, repartitioning it if needed for parallel decoding."""
    return table_source(data_dir, table_name).to_decode(spark)
