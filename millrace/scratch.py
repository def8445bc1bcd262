"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from millrace.files import HadoopFileSystem, escape_glob

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared directory. Only local sessions fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="millrace-"))
        shared_dir = sc.getCheckpointDir()
    return shared_dir.rstrip("/")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory. Output there persists until the directory's owner expires it."""
    return f"{shared_folder(spark)}/millrace/{prefix}-{uuid.uuid4().hex[:16]}"


class TemporaryFolder:
    """A uniquely named temporary directory owned by the current run.

    It is deleted on exit when used as a context manager, and otherwise when the application ends.
    """

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = scratch_folder(spark, prefix)
        fs = HadoopFileSystem(spark, self.path)
        if fs.exists(self.path):
            raise FileExistsError(self.path)
        fs.make_folder(self.path)
        self._system, self._made = fs.system, fs.java_path(self.path)
        self._system.deleteOnExit(self._made)

    def __enter__(self) -> TemporaryFolder:
        return self

    def __exit__(self, *_) -> None:
        self.discard()

    def save(
        self, df: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Materialize ``df`` as a new table in this directory. ``options`` are passed to the Parquet writer."""
        return save_table(df, f"{self.path}/{uuid.uuid4().hex[:16]}", options=options)

    def discard(self) -> None:
        """Delete the directory immediately. Call this only once nothing will read from it again."""
        self._system.delete(self._made, True)


def save_table(
    df: DataFrame,
    path: str,
    *partition_cols: str,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``df`` as a new Parquet table and read it back. Fails if the path already exists."""
    df.write.mode("errorifexists").options(**(options or {})).partitionBy(
        *partition_cols
    ).parquet(path)
    saved_df = df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
    return saved_df.select(*df.columns) if partition_cols else saved_df


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to shared storage so it can be reused without recomputation, even after executor loss."""
    return TemporaryFolder(df.sparkSession, prefix).save(df)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
