"""Export rows to a large number of small text files."""

from __future__ import annotations

import os
import shutil
import uuid
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit

from millrace.files import HadoopFileSystem

# Spark's placeholder for null in partition directory names.
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_text_files(
    df: DataFrame, path: str, partition_cols: Sequence[str], rows_per_file: int
) -> None:
    """Write the ``lines`` column to a new ``path``, partitioned by the integer columns ``partition_cols``.

    Each output partition's rows must be contiguous within one task. All its files except the last contain
    ``rows_per_file`` rows, and file names sort in row order for up to 1000 files.
    ``_SUCCESS`` marks a completed export.
    """
    fs = HadoopFileSystem(df.sparkSession, path)
    mounted_path = fs.mounted_path(path)
    if mounted_path and not fs.exists(path):
        _write_to_shared_mount(df, mounted_path, partition_cols, rows_per_file)
    else:
        # Spark's writer supports every file system and fails if the path already exists.
        writer = df.select(*partition_cols, "lines").write.partitionBy(*partition_cols)
        writer.option("maxRecordsPerFile", rows_per_file).text(path)


def _write_to_shared_mount(
    df: DataFrame, path: str, partition_cols: Sequence[str], rows_per_file: int
) -> None:
    """Write directly from tasks to a file system mounted on every node, and commit the output atomically.

    This avoids Hadoop's per-file overhead: a checksum file and, without its native library, two subprocesses.
    """
    staging_dir = os.path.join(os.path.dirname(path), f"_staging-{uuid.uuid4().hex}")
    committed_dir = f"{staging_dir}/finished"

    def write_partition_dir(partition_path: str, lines: Iterator[bytes]) -> None:
        attempt_dir = f"{staging_dir}/{uuid.uuid4().hex}"
        target_dir = f"{committed_dir}/{partition_path}"
        os.mkdir(attempt_dir)
        for file_index, chunk in enumerate(
            iter(lambda: list(islice(lines, rows_per_file)), [])
        ):
            with open(f"{attempt_dir}/part-{file_index:05d}.txt", "wb") as file:
                file.write(b"\n".join([*chunk, b""]))
        os.makedirs(os.path.dirname(target_dir), exist_ok=True)
        try:
            os.rename(attempt_dir, target_dir)
        except OSError:
            # Another attempt of this task may have already committed the whole directory.
            if not os.path.isdir(target_dir):
                raise

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (
            zip(*[column.to_numpy(zero_copy_only=False) for column in batch.columns])
            for batch in batches
        )
        for partition_path, partition_rows in groupby(
            chain.from_iterable(pairs), itemgetter(0)
        ):
            write_partition_dir(partition_path, map(itemgetter(1), partition_rows))
        yield from ()

    path_segments = [
        concat(
            lit(f"{name}="),
            coalesce(col(name).cast("string"), lit(_NULL_PARTITION_NAME)),
        )
        for name in partition_cols
    ]
    output_df = df.select(
        concat_ws("/", *path_segments).alias("folder"), col("lines").cast("binary")
    )
    os.makedirs(staging_dir)
    try:
        os.mkdir(committed_dir)
        output_df.mapInArrow(write_batches, "unused int").write.format("noop").mode(
            "append"
        ).save()
        open(f"{committed_dir}/_SUCCESS", "x").close()
        os.rename(committed_dir, path)
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
