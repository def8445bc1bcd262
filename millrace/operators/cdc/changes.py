"""Decode raw log records into validated, keyed changes.

A change is an insert (``I``), an update (``U``) or a delete (``D``) of one source row. Its row
images are maps rather than structs, because a missing column means "unchanged" while a null
column means "set to null".
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    map_entries,
    transform,
    when,
)

from millrace.functions.maps import (
    STRING_MAP_TYPE,
    entry,
    has_unique_names,
    build_map,
    merge_maps,
)
from millrace.functions.numbers import WIDE_INTEGER, parse_number
from millrace.functions.text import has_text, mark_blank
from millrace.operators.common.frames import log_seq, with_column_evaluated_once
from millrace.operators.common.json_objects import with_json_object
from millrace.operators.common.rejects import REJECT_REASON_COLUMN, accepted

INSERT, UPDATE, DELETE = "I", "U", "D"

# Deletes are soft deletes: they set this flag column to this value instead of removing the target row.
DELETE_FLAG, FLAG_SET = "DELETE_FLAG", "true"

# Default key column for source rows, and the separator for composite keys.
KEY_COLUMN = "seq_no"
KEY_SEPARATOR = "_"

ENVELOPE_SCHEMA = (
    "struct<table:string,op_type:string,op_ts:string,current_ts:string,pos:string,"
    f"before:{STRING_MAP_TYPE},after:{STRING_MAP_TYPE}>"
)
DECODE_FAILURE_REASONS = ("tombstone", "malformed")


def decode_changes(log: DataFrame) -> DataFrame:
    """Decode and validate each log record, adding the envelope fields and the row ``image``.

    The reject reason is the first that applies: ``tombstone``, ``malformed``, ``unknown_op``, ``no_image``.
    """
    envelope = col("_envelope")
    decoded = with_json_object(
        log, "_envelope", "payload", ENVELOPE_SCHEMA, _has_valid_images
    ).select(
        *log.columns,
        envelope["table"].alias("source_table"),
        *[
            f"_envelope.{field}"
            for field in ("op_type", "op_ts", "current_ts", "pos", "before", "after")
        ],
        when(col("payload").isNull(), "tombstone")
        .when(envelope.isNull(), "malformed")
        .alias(REJECT_REASON_COLUMN),
    )
    return with_image(decoded, row_image())


def _has_valid_images(envelope: Column) -> Column:
    return has_unique_names(envelope["before"]) & has_unique_names(envelope["after"])


def row_image() -> Column:
    """Return a change's row image: ``before`` for a delete, otherwise ``after``."""
    return when(is_op(DELETE), col("before")).otherwise(col("after"))


def with_image(envelopes: DataFrame, image: Column) -> DataFrame:
    """Add the ``image`` column and reject envelopes with an unknown operation or a missing image."""
    is_unknown_op = col("op_type").isNull() | ~is_op(INSERT, UPDATE, DELETE)
    reason = when(is_unknown_op, "unknown_op").when(image.isNull(), "no_image")
    return envelopes.withColumns(
        {"image": image, REJECT_REASON_COLUMN: coalesce(REJECT_REASON_COLUMN, reason)}
    )


def is_op(*operations: str) -> Column:
    """Check whether ``op_type`` is one of the given operations."""
    return col("op_type").isin(*operations)


def build_row_key(
    image: Column | Mapping[str, Column],
    key_columns: Sequence[str],
    separator: str = KEY_SEPARATOR,
) -> Column:
    """Concatenate the key column values in order, without escaping. Return null if any is missing or null."""
    if isinstance(key_columns, str) or not key_columns:
        raise ValueError("key columns must be a list of at least one name")
    parts = [part for name in key_columns for part in (lit(separator), image[name])]
    return concat(*parts[1:])


def with_row_key(changes: DataFrame, key: Column) -> DataFrame:
    """Add ``row_key`` to accepted changes, rejecting them as ``missing_key`` if the key is null or empty."""
    keyed = with_column_evaluated_once(
        changes,
        "row_key",
        when(col(REJECT_REASON_COLUMN).isNull() & has_text(key), key),
    )
    return keyed.withColumn(
        REJECT_REASON_COLUMN,
        when(
            col("row_key").isNull(), coalesce(REJECT_REASON_COLUMN, lit("missing_key"))
        ),
    )


def judge_changes(
    log: DataFrame,
    key_columns: Sequence[str] = (KEY_COLUMN,),
    separator: str = KEY_SEPARATOR,
) -> DataFrame:
    """Decode and validate every log record, assigning either a ``row_key`` or a ``reject_reason``."""
    return with_row_key(
        decode_changes(log), build_row_key(col("image"), key_columns, separator)
    )


def get_valid_changes(
    log: DataFrame,
    key_columns: Sequence[str] = (KEY_COLUMN,),
    separator: str = KEY_SEPARATOR,
) -> DataFrame:
    """Return the decoded changes that pass validation."""
    return accepted(judge_changes(log, key_columns, separator))


def written_columns() -> Column:
    """Return the map of columns a change writes: its image, plus the flag for deletes. Blanks are not yet marked."""
    image = col("image")
    return when(
        is_op(DELETE), merge_maps(image, build_map({DELETE_FLAG: lit(FLAG_SET)}))
    ).otherwise(image)


def written_entries() -> Column:
    """Return the columns a change writes as an array of map entries, with blank values marked."""
    return transform(
        map_entries(written_columns()),
        lambda pair: entry(pair["key"], mark_blank(pair["value"])),
    )


def source_position() -> Column:
    """Parse ``pos`` as the source commit position. Return null unless it consists of 1 to 38 digits."""
    return parse_number(col("pos"), "[0-9]{1,38}", WIDE_INTEGER)


def explode_cell_writes(changes: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode changes into one row per cell write, marking blank values and keeping ``extra_columns``."""
    writes = changes.select(
        "row_key",
        *extra_columns,
        explode(written_columns()).alias("qualifier", "cell_value"),
    )
    return writes.withColumn("cell_value", mark_blank(col("cell_value")))


def to_store_writes(changes: DataFrame, column_family: str) -> DataFrame:
    """Convert changes to cell writes for a store, adding the column family and ``seq``."""
    return explode_cell_writes(
        changes, lit(column_family).alias("cell_family"), log_seq().alias("seq")
    )
