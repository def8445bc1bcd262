"""Flat changelog format: one keyed JSON record per change, with string values and lineage metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    explode,
    from_json,
    lit,
    map_contains_key,
    map_entries,
    max_by,
    when,
)

from millrace.functions.json_text import entries_to_json
from millrace.functions.maps import STRING_MAP_TYPE, entry, coalesce_map
from millrace.functions.text import mark_blank, decode_utf8
from millrace.functions.times import format_time
from millrace.operators.cdc.changes import (
    KEY_COLUMN,
    KEY_SEPARATOR,
    build_row_key,
    written_entries,
)
from millrace.operators.common.frames import (
    LOG_POSITION_COLUMNS,
    log_seq,
    with_column_evaluated_once,
)
from millrace.operators.common.skew import lookup

# Metadata fields that identify a record's origin. They overwrite source columns with the same names.
LINEAGE_FIELDS = ("op_topic", "op_key", "op_offset", "op_partition", "op_time")


def _to_json_with_lineage(entries: Column, op_time: Column) -> Column:
    """Serialize entries to JSON with the current log record's lineage fields and the given ``op_time``."""
    data = F.filter(entries, lambda pair: ~pair["key"].isin(*LINEAGE_FIELDS))
    return entries_to_json(
        concat(
            data,
            array(
                *[
                    entry(name, value)
                    for name, value in _lineage_columns(op_time).items()
                ]
            ),
        )
    )


def _lineage_columns(op_time: Column) -> dict[str, Column]:
    lineage_values = (
        col("topic"),
        decode_utf8(col("msg_key")),
        col("log_offset").cast("string"),
        col("log_partition").cast("string"),
        format_time(op_time),
    )
    return dict(zip(LINEAGE_FIELDS, lineage_values, strict=True))


def changelog_records(
    changes: DataFrame,
    key_columns: Sequence[str] = (KEY_COLUMN,),
    op_time: Column | None = None,
    separator: str = KEY_SEPARATOR,
) -> DataFrame:
    """Convert each valid change to ``record_key`` and ``record_json``, keeping its log position and ``row_key``.

    The record key concatenates the key values as they appear in the record, and is null if ``key_columns``
    is empty. ``op_time`` defaults to ``log_time`` so that replays produce identical records.
    """
    image = col("image")
    key_values = {
        name: when(map_contains_key(image, name), mark_blank(image[name]))
        for name in key_columns
    }
    key = (
        build_row_key(key_values, key_columns, separator)
        if key_columns
        else lit(None).cast("string")
    )
    record_json = _to_json_with_lineage(
        written_entries(), col("log_time") if op_time is None else op_time
    )
    return changes.select(
        *LOG_POSITION_COLUMNS,
        "row_key",
        key.alias("record_key"),
        record_json.alias("record_json"),
    )


def enrich_with_stored_rows(changes: DataFrame, stored_rows: DataFrame) -> DataFrame:
    """Look up each cached or stored change's ``stored`` row and emit it with the change's lineage as ``record_json``.

    The change's own values are not merged in, so the record contains only lineage when ``found`` is false.
    """
    requests = changes.select(
        *LOG_POSITION_COLUMNS, "row_key", "topic", "msg_key", "log_time"
    )
    stored = col("stored")
    return lookup(requests, stored_rows, ["row_key"], LOG_POSITION_COLUMNS).select(
        *LOG_POSITION_COLUMNS,
        "row_key",
        stored.isNotNull().alias("found"),
        _to_json_with_lineage(map_entries(coalesce_map(stored)), col("log_time")).alias(
            "record_json"
        ),
    )


def parse_changelog_records(records: DataFrame) -> DataFrame:
    """Parse changelog records into a ``members`` map and extract the source topic, partition and offset."""
    fields = col("members")
    return with_column_evaluated_once(
        records, "members", from_json("record_json", STRING_MAP_TYPE)
    ).select(
        "record_key",
        fields,
        fields["op_topic"].alias("topic"),
        fields["op_partition"].cast("int").alias("log_partition"),
        fields["op_offset"].cast("bigint").alias("log_offset"),
    )


def records_to_cell_writes(records: DataFrame) -> DataFrame:
    """Explode parsed records into cell writes for ``merge_record_writes``, excluding lineage fields."""
    cell_writes = records.select(
        "record_key",
        explode("members").alias("qualifier", "cell_value"),
        log_seq().alias("seq"),
        lit(1).cast("bigint").alias("writes"),
    )
    return cell_writes.filter(~col("qualifier").isin(*LINEAGE_FIELDS))


def merge_record_writes(writes: DataFrame) -> DataFrame:
    """Return the latest value and the total number of ``writes`` for each key and qualifier."""
    return writes.groupBy("record_key", "qualifier").agg(
        max_by("cell_value", "seq").alias("cell_value"),
        F.max("seq").alias("seq"),
        F.sum("writes").alias("writes"),
    )
