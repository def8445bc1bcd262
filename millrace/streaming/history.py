"""Columnar change history tables, one per source table, with automatic schema evolution."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    lit,
    map_contains_key,
    map_keys,
    sort_array,
    to_json,
    when,
)

from millrace.functions.maps import build_map
from millrace.functions.text import mark_blank
from millrace.operators.common.frames import column, empty_dataframe, quoted, union_all
from millrace.streaming.batches import Batch, run_concurrently
from millrace.streaming.tables import BatchTable, MergeTable

# Change metadata stored in every history table alongside the source columns.
_CHANGE_COLUMN_TYPES = {
    "log_partition": "int",
    "log_offset": "bigint",
    "op_type": "string",
}

_MAX_FOLDER_NAME_LENGTH = 120


class HistoryTables:
    """Append-only tables under ``path``, with one string column for every source column seen so far.

    Each batch's files contain only the columns present in that batch, and a catalog tracks the full set, so
    adding a source column requires no rewrite. Unlike stored names, source names may differ only by case or
    contain any character, so they are escaped with ``escape_name``. Metadata columns are prefixed with ``@``,
    which never appears in an escaped name.
    """

    def __init__(self, path: str):
        self.path = path.rstrip("/")
        self._catalog = MergeTable(
            f"{self.path}/catalog", "source_table string, name string", _distinct
        )

    def write(self, changes: DataFrame, batch: Batch) -> None:
        """Append a cached batch of valid changes. Only table and column names are collected to the driver."""
        names_df = changes.select(
            "source_table", explode(map_keys("image")).alias("name")
        )
        self._catalog.write(names_df, batch)
        append_tasks = [
            partial(self._append, changes, batch, *entry)
            for entry in _group_names_by_table(names_df).items()
        ]
        run_concurrently(changes.sparkSession, append_tasks)

    def columns(self, spark: SparkSession) -> dict[str | None, list[str]]:
        """Return each source table's known columns in byte order. Changes with no source table are keyed by None."""
        return _group_names_by_table(self._catalog.read_parts(spark))

    def read(self, spark: SparkSession, source_table: str | None) -> DataFrame:
        """Read one history table with escaped column names. Columns absent from a change are null."""
        return self._table(source_table, self.columns(spark)[source_table]).read(spark)

    def read_as_json(self, spark: SparkSession) -> DataFrame:
        """Read all changes, each with its ``source_table`` and all of that table's columns as ``row_json``."""
        schema = "log_partition int, log_offset bigint, source_table string, op_type string, row_json string"
        table_dfs = [empty_dataframe(spark, schema)]
        for source_table, column_names in self.columns(spark).items():
            projection = {name: column(f"@{name}") for name in _CHANGE_COLUMN_TYPES}
            projection["source_table"] = lit(source_table).cast("string")
            projection["row_json"] = to_json(
                build_map({name: column(escape_name(name)) for name in column_names})
            )
            history_df = self._table(source_table, column_names).read(spark)
            table_dfs.append(
                history_df.select(
                    *[expr.alias(name) for name, expr in projection.items()]
                )
            )
        return union_all(table_dfs)

    def _table(
        self, source_table: str | None, column_names: Sequence[str]
    ) -> BatchTable:
        dir_name = "@none" if source_table is None else escape_name(source_table)
        if len(dir_name) > _MAX_FOLDER_NAME_LENGTH:
            dir_name = f"{dir_name[:_MAX_FOLDER_NAME_LENGTH]}@{hashlib.sha256(dir_name.encode()).hexdigest()}"
        types = {f"@{name}": dtype for name, dtype in _CHANGE_COLUMN_TYPES.items()} | {
            escape_name(name): "string" for name in column_names
        }
        schema = ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
        return BatchTable(f"{self.path}/tables/t-{dir_name}", schema)

    def _append(
        self,
        changes: DataFrame,
        batch: Batch,
        source_table: str | None,
        column_names: Sequence[str],
    ) -> None:
        image = col("image")
        history_df = changes.filter(
            col("source_table").eqNullSafe(source_table)
        ).select(
            *[col(name).alias(f"@{name}") for name in _CHANGE_COLUMN_TYPES],
            *[
                when(map_contains_key(image, name), mark_blank(image[name])).alias(
                    escape_name(name)
                )
                for name in column_names
            ],
        )
        self._table(source_table, column_names).write(history_df, batch)


def escape_name(name: str) -> str:
    """Escape each byte outside ``[a-z0-9_]`` as ``~`` plus two hex digits. An empty name becomes ``~``."""
    return (
        re.sub(
            rb"[^a-z0-9_]", lambda match: b"~%02x" % ord(match[0]), name.encode()
        ).decode()
        or "~"
    )


def _distinct(rows: DataFrame) -> DataFrame:
    return rows.distinct()


def _group_names_by_table(names_df: DataFrame) -> dict[str | None, list[str]]:
    return dict(
        names_df.groupBy("source_table").agg(sort_array(collect_set("name"))).collect()
    )
