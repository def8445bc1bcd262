"""Jobs that replicate a change data capture (CDC) log."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit
from pyspark.sql.streaming import DataStreamWriter

from millrace.jobs.base import ConsumerJob, Job, encode_path_segment
from millrace.operators.cdc.changelog import changelog_records, enrich_with_stored_rows
from millrace.operators.cdc.changes import (
    KEY_COLUMN,
    KEY_SEPARATOR,
    to_store_writes,
    judge_changes,
    get_valid_changes,
)
from millrace.operators.cdc.routing import route_changes
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, union_all
from millrace.operators.common.keyed import filter_by_keys
from millrace.operators.common.rejects import (
    REJECT_REASON_COLUMN,
    clear_accepted_payloads,
)
from millrace.operators.index.documents import (
    DEFAULT_FIELDS,
    validate_fields,
    build_index_actions,
)
from millrace.operators.store.cells import DEFAULT_FAMILY, versions_to_rows
from millrace.sources.parquet import ParquetSource
from millrace.sources.schemas import LOG_COLUMNS
from millrace.streaming.batches import Batch, cached, for_each_batch
from millrace.streaming.history import HistoryTables
from millrace.streaming.sinks import Sink, resolve_sink
from millrace.streaming.targets import (
    CellStore,
    Changelog,
    DocumentIndex,
    EnrichedChanges,
    SkippedUpdates,
)

_VALIDATED_COLUMNS = (*LOG_COLUMNS, "op_type", "image", "row_key", REJECT_REASON_COLUMN)


@dataclass(frozen=True, kw_only=True)
class ReplicationJob(ConsumerJob):
    """Replicates inserts, updates and deletes into a wide-column store, a search index and a changelog.

    Each target is optional and is either a table path or a sink for an external service. Updates that the
    index skips because the document doesn't exist are written to ``missing_documents``. ``enriched``
    receives each change's full stored row as of the end of its batch. The changelog's
    ``op_time`` is the record's ``log_time``, or the processing time if ``wall_clock`` is set.
    """

    store: str | Sink | None = None
    index: str | Sink | None = None
    changelog: str | Sink | None = None
    missing_documents: str | None = None
    enriched: str | None = None
    key_columns: Sequence[str] = (KEY_COLUMN,)
    key_separator: str = KEY_SEPARATOR
    family: str = DEFAULT_FAMILY
    index_fields: Sequence[str] = DEFAULT_FIELDS
    interval: str = "20 seconds"
    wall_clock: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_fields(self.index_fields)
        if self.missing_documents and not isinstance(self.index, str):
            raise ValueError("reporting missing documents needs an index at a path")
        if self.enriched and not isinstance(self.store, str):
            raise ValueError("enriching changes needs a store at a path")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clear_accepted_payloads(
            judge_changes(stream_df, self.key_columns, self.key_separator).select(
                *_VALIDATED_COLUMNS
            )
        )

    def apply_accepted(self, changes_df: DataFrame, batch_id: Batch) -> None:
        spark = changes_df.sparkSession
        writes = {
            "store": self._upsert_cells,
            "index": self._apply_actions,
            "missing_documents": self._report_missing_documents,
            "changelog": self._publish_changelog,
        }
        enabled_writes = {
            name: partial(write, changes_df, batch_id)
            for name, write in writes.items()
            if getattr(self, name)
        }
        self.write_targets(spark, batch_id, **enabled_writes)
        if self.enriched:
            self.write_targets(
                spark, batch_id, enriched=partial(self._enrich, changes_df, batch_id)
            )

    def _upsert_cells(self, changes_df: DataFrame, batch_id: Batch) -> None:
        resolve_sink(self.store, CellStore).write(
            to_store_writes(changes_df, self.family), batch_id
        )

    def _apply_actions(self, changes_df: DataFrame, batch_id: Batch) -> None:
        sink = resolve_sink(
            self.index, partial(DocumentIndex, fields=self.index_fields)
        )
        sink.write(build_index_actions(changes_df, self.index_fields), batch_id)

    def _report_missing_documents(self, changes_df: DataFrame, batch_id: Batch) -> None:
        skipped_updates = SkippedUpdates(self.missing_documents)
        if (
            batch_id.number == 0
            and (
                existing_ids_df := DocumentIndex(self.index).loaded_ids(
                    changes_df.sparkSession
                )
            )
            is not None
        ):
            skipped_updates.load_existing(existing_ids_df)
        skipped_updates.write(
            build_index_actions(changes_df, self.index_fields), batch_id
        )

    def _publish_changelog(self, changes_df: DataFrame, batch_id: Batch) -> None:
        op_time = current_timestamp() if self.wall_clock else None
        records_df = changelog_records(
            changes_df, self.key_columns, op_time, self.key_separator
        )
        resolve_sink(self.changelog, Changelog).write(records_df, batch_id)

    def _enrich(self, changes_df: DataFrame, batch_id: Batch) -> None:
        stored_rows_df = versions_to_rows(
            CellStore(self.store).parts_of(changes_df.select("row_key")), "seq"
        )
        EnrichedChanges(self.enriched).write(
            enrich_with_stored_rows(changes_df, stored_rows_df), batch_id
        )


@dataclass(frozen=True, kw_only=True)
class RoutedReplicationJob(ConsumerJob):
    """Replicates a multi-table CDC log into one store per target, each in a directory under ``stores``.

    The ``routes`` table maps each ``source_table`` to its ``target_name`` and ``key_columns``.
    """

    routes: ParquetSource
    stores: str
    family: str = DEFAULT_FAMILY
    interval: str = "20 seconds"

    def store(self, target_name: str) -> CellStore:
        """Return the cell store for the given target."""
        return CellStore(f"{self.stores}/{encode_path_segment(target_name)}")

    def cells(self, spark: SparkSession) -> DataFrame:
        """Return the current cells of all targets, tagged with their ``target_name``."""
        target_names = _collect_target_names(self.routes.stored(spark)) or [""]
        return union_all(
            self.store(name).read(spark).withColumn("target_name", lit(name))
            for name in target_names
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        routed_df = route_changes(stream_df, self.routes.stored(stream_df.sparkSession))
        return clear_accepted_payloads(
            routed_df.select(*_VALIDATED_COLUMNS, "target_name")
        )

    def apply_accepted(self, changes_df: DataFrame, batch_id: Batch) -> None:
        writes = {
            name: partial(self._upsert, name, changes_df, batch_id)
            for name in _collect_target_names(changes_df)
        }
        self.write_targets(changes_df.sparkSession, batch_id, **writes)

    def _upsert(self, target_name: str, changes_df: DataFrame, batch_id: Batch) -> None:
        target_changes_df = changes_df.filter(col("target_name") == target_name)
        self.store(target_name).write(
            to_store_writes(target_changes_df, self.family), batch_id
        )


@dataclass(frozen=True, kw_only=True)
class HistoryTablesJob(ConsumerJob):
    """Appends each change to its source table's history under ``output``, adding tables and columns as they appear."""

    output: str
    key_columns: Sequence[str] = (KEY_COLUMN,)
    interval: str = "20 seconds"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clear_accepted_payloads(
            judge_changes(stream_df, self.key_columns).select(
                *_VALIDATED_COLUMNS, "source_table"
            )
        )

    def apply_accepted(self, changes_df: DataFrame, batch_id: Batch) -> None:
        write_history = partial(HistoryTables(self.output).write, changes_df, batch_id)
        self.write_targets(changes_df.sparkSession, batch_id, output=write_history)


@dataclass(frozen=True, kw_only=True)
class LookupJob(Job):
    """Looks up each change's row in the read-only ``stored_cells`` table and appends the result to ``output``.

    Each batch reads only the cells for its own keys and collapses their versions into rows.
    """

    stored_cells: ParquetSource
    output: str
    key_columns: Sequence[str] = (KEY_COLUMN,)
    key_separator: str = KEY_SEPARATOR
    interval: str = "20 seconds"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        changes_df = get_valid_changes(stream_df, self.key_columns, self.key_separator)
        return changes_df.select(
            *LOG_POSITION_COLUMNS, "row_key", "topic", "msg_key", "log_time"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        def enrich_batch(changes_df: DataFrame, batch_id: Batch) -> None:
            with cached(changes_df):
                versions_df = filter_by_keys(
                    self.stored_cells.stored(changes_df.sparkSession),
                    changes_df.select("row_key"),
                )
                enriched_df = enrich_with_stored_rows(
                    changes_df, versions_to_rows(versions_df, "written_at")
                )
                EnrichedChanges(self.output).write(enriched_df, batch_id)

        return for_each_batch(stream_df, enrich_batch)


def _collect_target_names(df: DataFrame) -> list[str]:
    """Return the sorted, distinct target names. Safe to collect: bounded by the number of routes, not log size."""
    return sorted(name for (name,) in df.select("target_name").distinct().collect())
