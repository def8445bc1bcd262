"""Target tables maintained by jobs: a wide-column store, a search index, published records and a quarantine."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit

from millrace.files import HadoopFileSystem
from millrace.operators.cdc.changes import INSERT, is_op
from millrace.operators.common.frames import SEQ_TYPE, initial_seq, latest
from millrace.operators.common.rejects import REJECT_REASON_COLUMN, rejected
from millrace.operators.index import documents
from millrace.operators.logs.records import TOPIC_PARTITION_KEY
from millrace.operators.store.cells import CELL_KEY, filter_key_range
from millrace.sources.schemas import LOG_SCHEMA, RECORD_SCHEMA
from millrace.streaming.batches import Batch
from millrace.streaming.tables import INITIAL_LOAD, BatchTable, MergeTable

_FIELDS_FILE = "_fields.json"


class RejectedRecordError(RuntimeError):
    """Raised when a job in strict mode encounters an invalid record."""


class Quarantine(BatchTable):
    """Stores rejected records in their original form, each with its reject reason."""

    def __init__(
        self, path: str, record_schema: str = LOG_SCHEMA, strict: bool = False
    ):
        super().__init__(path, f"{record_schema}, {REJECT_REASON_COLUMN} string")
        self.strict = strict

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Write the rejected rows of a cached, validated batch, then raise if strict. A clean batch is a no-op."""
        if rejected_count := rejected(rows).count():
            super().write(rejected(rows), batch)
        if rejected_count and self.strict:
            raise RejectedRecordError(
                f"batch {batch.number} has {rejected_count} rejected records; see {self.path}"
            )


@dataclass(frozen=True)
class OffsetCommitLog:
    """Appends offset commits for a consumer ``group``. The latest commit takes precedence, so duplicates are safe."""

    path: str
    group: str

    def write(self, rows: DataFrame, batch: Batch) -> None:
        offsets_df = rows.groupBy(*TOPIC_PARTITION_KEY).agg(
            (F.max("log_offset") + 1).alias("next_offset")
        )
        commits_df = offsets_df.withColumns(
            {"group_name": lit(self.group), "committed_at": current_timestamp()}
        )
        commits_df.write.mode("append").parquet(self.path)


class CellStore(MergeTable):
    """A wide-column table of string or binary cells, with last-write-wins semantics ordered by ``seq``."""

    def __init__(self, path: str, value_type: str = "string"):
        schema = f"row_key string, cell_family string, qualifier string, cell_value {value_type}, seq {SEQ_TYPE}"
        super().__init__(
            path, schema, partial(latest, keys=CELL_KEY, order="seq"), key="row_key"
        )

    def load_cells(self, cells: DataFrame) -> None:
        """Load an initial snapshot of cells, which any later write supersedes."""
        self.load(cells.withColumn("seq", initial_seq()))

    def get(self, keys: DataFrame) -> DataFrame:
        """Look up the current cells for each cached or stored ``row_key``. A missing key yields one row of nulls."""
        keys = keys.select("row_key")
        return keys.distinct().join(self.read_keys(keys), "row_key", "left")

    def scan(
        self,
        spark: SparkSession,
        family: str,
        start: str | None = None,
        stop: str | None = None,
    ) -> DataFrame:
        """Return a column family's current cells with row keys in ``[start, stop)``, compared in byte order."""
        return self.merge(filter_key_range(self.read_parts(spark), family, start, stop))


class DocumentIndex(MergeTable):
    """A search index that supports document replacement and partial updates.

    Updates are merged field by field, so the list of ``fields`` is saved with the index and can't change.
    """

    def __init__(self, path: str, fields: Sequence[str] = documents.DEFAULT_FIELDS):
        self.fields = documents.validate_fields(fields)
        super().__init__(
            path,
            documents.STATE_SCHEMA,
            partial(documents.merge_states, fields=self.fields),
        )

    @classmethod
    def found_at(cls, spark: SparkSession, path: str) -> DocumentIndex:
        """Open a previously written index using its saved fields."""
        return cls(
            path,
            json.loads(
                HadoopFileSystem(spark, path).read_text(f"{path}/{_FIELDS_FILE}")
            ),
        )

    def load_export(self, export_df: DataFrame) -> None:
        """Load an initial snapshot of documents, given as ``doc_id`` and ``doc_json`` with arbitrary fields."""
        self.load(documents.documents_to_states(documents.parse_documents(export_df)))

    def write(self, rows: DataFrame, batch: Batch) -> None:
        """Apply a batch of index actions."""
        spark = rows.sparkSession
        fs = HadoopFileSystem(spark, self.path)
        if not fs.exists(f"{self.path}/{_FIELDS_FILE}"):
            fs.create_text(f"{self.path}/{_FIELDS_FILE}", json.dumps(self.fields))
        elif (saved_fields := self.found_at(spark, self.path).fields) != self.fields:
            raise ValueError(
                f"the index at {self.path} has the fields {saved_fields}; other fields need a rebuilt index"
            )
        super().write(documents.actions_to_states(rows), batch)

    def loaded_ids(self, spark: SparkSession) -> DataFrame | None:
        """Return the ``doc_id`` values from the initial load, or None if there was no initial load."""
        if not self.has(spark, INITIAL_LOAD):
            return None
        return self.read_parts(spark, before=INITIAL_LOAD._replace(number=0)).select(
            "doc_id"
        )

    def documents(self, spark: SparkSession) -> DataFrame:
        """Return all current documents as ``doc_id`` and a ``doc`` map."""
        return documents.get_current_documents(self.read(spark))


class DocumentLog(BatchTable):
    """An append-only search index that stores each document with the ``id`` of the entity it describes."""

    def __init__(self, path: str):
        super().__init__(path, "id string, doc_json string")


class SkippedUpdates(MergeTable):
    """Tracks changes that an index skips because their document doesn't exist yet.

    Each batch records every document's first insert and the updates before it. Merging drops updates preceded
    by an insert from another batch, so batches can arrive in any order and never need to read the index.
    """

    def __init__(self, path: str):
        schema = "log_partition int, log_offset bigint, doc_id string, op_type string"
        super().__init__(path, schema, documents.until_created)

    def load_existing(self, doc_ids: DataFrame) -> None:
        """Load the ``doc_id`` values of documents that existed before the first change."""
        self.load(
            doc_ids.withColumns(
                {
                    "log_partition": lit(None),
                    "log_offset": lit(None),
                    "op_type": lit(INSERT),
                }
            )
        )

    def read(self, spark: SparkSession, before: Batch | None = None) -> DataFrame:
        return (
            super()
            .read(spark, before)
            .filter(~is_op(INSERT))
            .withColumn(REJECT_REASON_COLUMN, lit("document_missing"))
        )


class Changelog(BatchTable):
    """Stores changelog records with the log position and row key of their source change, for auditing."""

    def __init__(self, path: str):
        super().__init__(
            path,
            f"{RECORD_SCHEMA}, log_partition int, log_offset bigint, row_key string",
        )


class EnrichedChanges(BatchTable):
    """Stores the row looked up for each change, as JSON."""

    def __init__(self, path: str):
        super().__init__(
            path,
            "log_partition int, log_offset bigint, row_key string, found boolean, record_json string",
        )


class RecordLog(BatchTable):
    """Stores published key-value records. ``batch_no`` orders records across batches."""

    def __init__(self, path: str):
        super().__init__(path, f"{RECORD_SCHEMA}, batch_no bigint")

    def write(self, rows: DataFrame, batch: Batch) -> None:
        super().write(
            rows.withColumn("batch_no", lit(batch.number).cast("bigint")), batch
        )
