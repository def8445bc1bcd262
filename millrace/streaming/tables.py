"""Versioned Parquet tables with exactly-once micro-batch writes.

Each batch has a directory named after its version, with one subdirectory per write attempt. An attempt
is committed once Spark writes its ``_SUCCESS`` marker. Replays of committed batches are skipped, and
readers ignore directories left by failed writes. Writers never list the whole table.
Nothing is ever overwritten or deleted, so readers need no locks.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from millrace.files import HadoopFileSystem, escape_glob
from millrace.operators.common.frames import column, empty_dataframe, quoted
from millrace.operators.common.keyed import filter_by_keys
from millrace.streaming.batches import Batch

INITIAL_LOAD = Batch("initial", -1)

_FOLDER_NAME_PATTERN = r"v(\d+)/from(\d+)-\w+"
_SUCCESS_MARKER = "/_SUCCESS"
_STREAMS_FOLDER = "_streams"


class _VersionFolder(NamedTuple):
    """A directory covering versions ``first`` to ``last``. Version 0 is the initial load, version 1 the first batch."""

    last: int
    first: int
    path: str


class BatchTable:
    """An append-only table written one batch at a time."""

    def __init__(self, path: str, schema: StructType | str):
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Append a batch's rows, unless the batch is already committed."""
        if not self.has(rows.sparkSession, batch):
            self._save(rows, batch, batches_covered=1)

    def has(self, spark: SparkSession, batch: Batch) -> bool:
        """Return whether a batch is committed. The first stream to call this claims the table; others get an error."""
        fs = HadoopFileSystem(spark, self.path)
        streams_dir = f"{self.path}/{_STREAMS_FOLDER}"
        if batch != INITIAL_LOAD and not fs.exists(f"{streams_dir}/{batch.stream}"):
            if fs.names(streams_dir, r"\w+"):
                raise RuntimeError(
                    f"{self.path} was written with other saved progress; new progress needs new targets"
                )
            fs.make_folder(f"{streams_dir}/{batch.stream}")
        return bool(self._complete(fs, _version_name(batch.number + 1)))

    def read(self, spark: SparkSession, before: Batch | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot ``before`` a batch, which is what a replay of it must see."""
        return self.read_parts(spark, before)

    def read_parts(self, spark: SparkSession, before: Batch | None = None) -> DataFrame:
        """Read the rows as stored, without merging."""
        return self._rows(
            spark, self._current(HadoopFileSystem(spark, self.path), before)
        )

    def unused_folders(self, spark: SparkSession) -> list[str]:
        """List directories that a retention policy may expire: neither readers nor a restarted writer need them."""
        fs = HadoopFileSystem(spark, self.path)
        current = self._current(fs, None)
        if not current:
            return []
        latest_version = current[0].last
        retained = {*current, *self._between(fs, 0, latest_version - 1)}
        folders = map(
            self._folder, fs.names(self.path, _FOLDER_NAME_PATTERN, "v*/from*")
        )
        return sorted(
            folder.path
            for folder in folders
            if folder.last <= latest_version and folder not in retained
        )

    def _rows(self, spark: SparkSession, folders: list[_VersionFolder]) -> DataFrame:
        if not folders:
            return empty_dataframe(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *[escape_glob(folder.path) for folder in folders]
        )

    def _save(self, rows: DataFrame, batch: Batch, batches_covered: int) -> None:
        version = batch.number + 1
        attempt_dir = f"{_version_name(version)}/from{version - batches_covered + 1}-{uuid.uuid4().hex[:8]}"
        writer = rows.select(*map(quoted, self.schema.names)).write.mode(
            "errorifexists"
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            f"{self.path}/{attempt_dir}"
        )

    def _folder(self, name: str) -> _VersionFolder:
        match = re.match(_FOLDER_NAME_PATTERN, name)
        return _VersionFolder(int(match[1]), int(match[2]), f"{self.path}/{match[0]}")

    def _complete(
        self, fs: HadoopFileSystem, version_glob: str
    ) -> list[_VersionFolder]:
        """List the committed directories of versions matching ``version_glob``, newest first."""
        names = fs.names(
            self.path,
            _FOLDER_NAME_PATTERN + _SUCCESS_MARKER,
            f"{version_glob}/from*{_SUCCESS_MARKER}",
        )
        return sorted(map(self._folder, names), reverse=True)

    def _current(
        self, fs: HadoopFileSystem, before: Batch | None
    ) -> list[_VersionFolder]:
        """Return committed directories that cover each version in the snapshot exactly once, newest first."""
        if before is not None:
            return self._between(fs, 0, before.number)
        selected = []
        for folder in self._complete(fs, "v*"):
            if not selected or folder.last < selected[-1].first:
                selected.append(folder)
        return selected

    def _between(
        self, fs: HadoopFileSystem, min_version: int, max_version: int
    ) -> list[_VersionFolder]:
        """Return non-overlapping committed directories covering a version range, walking back from ``max_version``."""
        selected = []
        while max_version >= min_version:
            committed = self._complete(fs, _version_name(max_version))[:1]
            selected += committed
            max_version = (committed[0].first if committed else max_version) - 1
        return selected


class MergeTable(BatchTable):
    """A merge-on-read table that upserts or sums rows with ``merge``, an aggregation that accepts its own output.

    Each batch writes only its own merged rows, and readers merge across batches. Tiered compaction keeps
    reads cheap: every ``fan_in``-th batch also compacts the batches since the last compaction, and so on for
    higher tiers. Both the directories to read and the rewrites per row grow logarithmically with the batch count.
    Without ``merge``, all rows are kept, and the table differs from a ``BatchTable`` only in its compaction.

    If ``key`` is set, every file is sorted by that column, and the initial load and compacted files are
    range-partitioned by it. Looking up a few keys or a narrow range then reads only a few Parquet pages.
    """

    def __init__(
        self,
        path: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] = lambda df: df,
        fan_in: int = 16,
        key: str | None = None,
    ):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        super().__init__(path, schema)
        self.merge = merge
        self.fan_in = fan_in
        self.key = key

    def load(self, rows: DataFrame) -> None:
        """Write the initial load from already merged rows that predate the stream. Later loads are ignored."""
        super().write(
            rows.select(
                *[column(field.name).cast(field.dataType) for field in self.schema]
            ),
            INITIAL_LOAD,
        )

    def write(self, rows: DataFrame, batch: Batch) -> None:
        spark = rows.sparkSession
        if self.has(spark, batch):
            return
        version, batches_covered = batch.number + 1, 1
        while version and version % (batches_covered * self.fan_in) == 0:
            batches_covered *= self.fan_in
        rows = rows.select(*map(quoted, self.schema.names))
        if to_compact := self._between(
            HadoopFileSystem(spark, self.path),
            version - batches_covered + 1,
            version - 1,
        ):
            rows = rows.unionByName(self._rows(spark, to_compact))
            batches_covered = version - to_compact[-1].first + 1
        self._save(self.merge(rows), batch, batches_covered)

    def read(self, spark: SparkSession, before: Batch | None = None) -> DataFrame:
        folders = self._current(HadoopFileSystem(spark, self.path), before)
        stored_df = self._rows(spark, folders)
        return (
            self.merge(stored_df).select(*map(quoted, self.schema.names))
            if len(folders) > 1
            else stored_df
        )

    def read_keys(self, keys: DataFrame, before: Batch | None = None) -> DataFrame:
        """Return the merged rows matching ``keys``, which must be cached or stored. Filters before merging."""
        return self.merge(self.parts_of(keys, before))

    def parts_of(self, keys: DataFrame, before: Batch | None = None) -> DataFrame:
        """Return the unmerged rows matching ``keys``, for callers that will aggregate them anyway."""
        folders = self._current(HadoopFileSystem(keys.sparkSession, self.path), before)
        stored_df = self._rows(keys.sparkSession, folders)
        return filter_by_keys(stored_df, keys) if folders else stored_df

    def _save(self, rows: DataFrame, batch: Batch, batches_covered: int) -> None:
        if self.key and (batches_covered > 1 or batch == INITIAL_LOAD):
            rows = rows.repartitionByRange(column(self.key))
        super()._save(
            rows.sortWithinPartitions(column(self.key)) if self.key else rows,
            batch,
            batches_covered,
        )


def _version_name(version: int) -> str:
    return f"v{version:09d}"
