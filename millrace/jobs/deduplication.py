"""Jobs that remove duplicates caused by at-least-once delivery.

Processed records are tracked in tables rather than in streaming state, because a duplicate can arrive
arbitrarily late and state without a TTL would grow unbounded.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame

from millrace.functions.numbers import WIDE_INTEGER
from millrace.jobs.base import FanOutJob, OffsetOrderedJob
from millrace.operators.cdc.changelog import (
    merge_record_writes,
    parse_changelog_records,
    records_to_cell_writes,
)
from millrace.operators.cdc.changes import (
    KEY_COLUMN,
    source_position,
    get_valid_changes,
)
from millrace.operators.cdc.resends import (
    deduplicate_changes,
    find_duplicate_candidates,
)
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, SEQ_TYPE
from millrace.sources.schemas import LOG_SCHEMA, LOG_COLUMNS, RECORD_SCHEMA
from millrace.sources.topics import as_records
from millrace.streaming.batches import Batch
from millrace.streaming.tables import MergeTable

_RECORD_KEY_COLUMNS = ["topic", *LOG_POSITION_COLUMNS]


@dataclass(frozen=True, kw_only=True)
class ChangeDeduplicationJob(OffsetOrderedJob):
    """Copies the first delivery of every valid change, unmodified, to the log at ``output``."""

    output: str
    key_columns: Sequence[str] = (KEY_COLUMN,)

    @property
    def cleaned_log(self) -> MergeTable:
        """Table of deduplicated records, with the decoded columns used to detect duplicates."""
        schema = (
            f"{LOG_SCHEMA}, row_key string, op_type string, source_pos {WIDE_INTEGER}"
        )
        return MergeTable(self.output, schema, key="source_pos")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return get_valid_changes(stream_df, self.key_columns).select(
            *LOG_COLUMNS, "row_key", "op_type", source_position().alias("source_pos")
        )

    def apply_in_order(self, batch_df: DataFrame, batch_id: Batch) -> None:
        history_df = self.cleaned_log.read(batch_df.sparkSession, before=batch_id)
        deduplicated_df = deduplicate_changes(batch_df, history_df)
        self.write_targets(
            batch_df.sparkSession,
            batch_id,
            output=partial(self.cleaned_log.write, deduplicated_df, batch_id),
        )


@dataclass(frozen=True, kw_only=True)
class ChangelogConsumerJob(FanOutJob):
    """Rebuilds ``table`` from changelog records that may be out of order or duplicated.

    The topic, partition and offset of each applied record are tracked in ``ledger``.
    """

    table: str
    ledger: str

    record_schema: ClassVar[str] = RECORD_SCHEMA

    @property
    def cells(self) -> MergeTable:
        """Cell table materialized from the changelog."""
        schema = f"record_key string, qualifier string, cell_value string, seq {SEQ_TYPE}, writes bigint"
        return MergeTable(self.table, schema, merge_record_writes)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return parse_changelog_records(as_records(stream_df))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.dropDuplicates(_RECORD_KEY_COLUMNS)

    def apply(self, batch_df: DataFrame, batch_id: Batch) -> None:
        spark = batch_df.sparkSession
        ledger = MergeTable(
            self.ledger,
            "topic string, log_partition int, log_offset bigint",
            key="log_offset",
        )
        processed_df = find_duplicate_candidates(
            ledger.read(spark, before=batch_id), batch_df, "log_offset"
        )
        new_records_df = batch_df.join(processed_df, _RECORD_KEY_COLUMNS, "left_anti")
        self.write_targets(
            spark,
            batch_id,
            ledger=partial(ledger.write, new_records_df, batch_id),
            table=partial(
                self.cells.write, records_to_cell_writes(new_records_df), batch_id
            ),
        )
