"""Jobs that load rows, JSON records and delimited lines into a wide-column store."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructType

from millrace.functions.cell_bytes import get_primitive_types
from millrace.jobs.base import ValidatingJob
from millrace.operators.common.frames import column, seq
from millrace.operators.common.json_rows import decode_rows
from millrace.operators.common.rejects import clear_accepted_payloads
from millrace.operators.store import loaders
from millrace.operators.store.cells import (
    DEFAULT_FAMILY,
    require_key,
    encode_typed_cells,
)
from millrace.sources.parquet import ParquetSource
from millrace.sources.schemas import LOG_SCHEMA, NUMBERED_TEXT_SCHEMA
from millrace.sources.topics import as_numbered_text
from millrace.streaming.batches import Batch
from millrace.streaming.sinks import Sink, resolve_sink
from millrace.streaming.targets import CellStore


@dataclass(frozen=True, kw_only=True)
class TypedUpsertJob(ValidatingJob):
    """Upserts rows of any ``schema`` by ``key`` into a column ``family`` of ``store``, as binary cells.

    The source is either typed rows or a topic of JSON rows. The selected ``columns`` (all by default) must be
    int, long, float, double or string. Each cell takes its value from the row with the highest integer ``order``
    column, and nulls never overwrite existing cells. Rows without a key are quarantined.
    """

    store: str | Sink
    schema: str
    key: str
    order: str
    columns: Sequence[str] | None = None
    family: str = DEFAULT_FAMILY

    def __post_init__(self) -> None:
        parsed_schema = StructType.fromDDL(self.schema)
        get_primitive_types(parsed_schema, [self.key, *self._stored_columns])
        if self.order not in parsed_schema.names or not isinstance(
            parsed_schema[self.order].dataType, IntegralType
        ):
            raise ValueError(
                f"the order {self.order!r} must be an integer column of the rows"
            )

    @property
    def record_schema(self) -> str:
        return self.schema if isinstance(self.source, ParquetSource) else LOG_SCHEMA

    @property
    def _stored_columns(self) -> Sequence[str]:
        return self.columns or StructType.fromDDL(self.schema).names

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        if isinstance(self.source, ParquetSource):
            return require_key(stream_df, self.key)
        return clear_accepted_payloads(
            require_key(decode_rows(stream_df, self.schema), self.key)
        )

    def apply_accepted(self, accepted_df: DataFrame, batch_id: Batch) -> None:
        cells_df = encode_typed_cells(
            accepted_df,
            self.key,
            self._stored_columns,
            seq(column(self.order)),
            self.family,
        )
        sink = resolve_sink(self.store, partial(CellStore, value_type="binary"))
        self.write_targets(
            accepted_df.sparkSession,
            batch_id,
            store=partial(sink.write, cells_df, batch_id),
        )


@dataclass(frozen=True, kw_only=True)
class StudentLoadJob(ValidatingJob):
    """Upserts JSON student records by ID into a column ``family`` of ``store``, as binary cells."""

    store: str
    family: str = DEFAULT_FAMILY

    record_schema: ClassVar[str] = NUMBERED_TEXT_SCHEMA

    @property
    def cells(self) -> CellStore:
        return CellStore(self.store, "binary")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clear_accepted_payloads(
            loaders.validate_students(as_numbered_text(stream_df)), ["body"]
        )

    def apply_accepted(self, students_df: DataFrame, batch_id: Batch) -> None:
        cells_df = loaders.students_to_cells(students_df, self.family)
        self.write_targets(
            students_df.sparkSession,
            batch_id,
            store=partial(self.cells.write, cells_df, batch_id),
        )


@dataclass(frozen=True, kw_only=True)
class DelimitedLoadJob(ValidatingJob):
    """Upserts delimited lines (a key, then one field per qualifier) into ``family`` of ``store``, as text cells."""

    store: str
    family: str = "cf1"
    qualifiers: Sequence[str] = loaders.POSITIONAL_QUALIFIERS
    delimiter: str = ","

    record_schema: ClassVar[str] = NUMBERED_TEXT_SCHEMA

    @property
    def cells(self) -> CellStore:
        return CellStore(self.store)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return clear_accepted_payloads(
            loaders.validate_lines(
                as_numbered_text(stream_df), self.qualifiers, self.delimiter
            ),
            ["body"],
        )

    def apply_accepted(self, lines_df: DataFrame, batch_id: Batch) -> None:
        cells_df = loaders.lines_to_cells(lines_df, self.family, self.qualifiers)
        self.write_targets(
            lines_df.sparkSession,
            batch_id,
            store=partial(self.cells.write, cells_df, batch_id),
        )
