"""Convert student records and positional rows into cells of a wide-column table."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, size, split
from pyspark.sql.types import StringType

from millrace.operators.common.frames import column, seq, with_column_evaluated_once
from millrace.operators.common.json_rows import decode_rows
from millrace.operators.common.rejects import reject_where
from millrace.operators.store.cells import (
    DEFAULT_FAMILY,
    cells_from_rows,
    require_key,
    encode_typed_cells,
)

# Fields of a JSON student record; the first is the row key.
STUDENT_SCHEMA = "sid string, name string, age int, sex string"
STUDENT_FIELDS = ("sid", "name", "age", "sex")

# Qualifiers for the fields after the key in delimited lines and positional rows.
POSITIONAL_QUALIFIERS = ("name", "age")


def validate_full_rows(rows: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Validate rows that must populate every cell. The first field is the key, and string fields must be non-null."""
    rows = require_key(rows, fields[0])
    for name in fields[1:]:
        if isinstance(rows.schema[name].dataType, StringType):
            rows = reject_where(rows, column(name).isNull(), "missing_field")
    return rows


def full_rows_to_cells(
    rows: DataFrame,
    fields: Sequence[str],
    qualifiers: Sequence[str],
    order: Column,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Encode valid rows as binary cells, mapping the fields after the key to ``qualifiers`` and numeric nulls to 0."""
    key_col, *value_cols = fields
    return encode_typed_cells(
        rows.fillna(0, value_cols),
        key_col,
        dict(zip(value_cols, qualifiers, strict=True)),
        order,
        family,
    )


def validate_students(records: DataFrame) -> DataFrame:
    """Decode and validate the JSON student record in each ``body``."""
    return validate_full_rows(
        decode_rows(records, STUDENT_SCHEMA, payload="body"), STUDENT_FIELDS
    )


def students_to_cells(students: DataFrame, family: str) -> DataFrame:
    """Encode each student's latest valid record as binary cells."""
    return full_rows_to_cells(
        students, STUDENT_FIELDS, STUDENT_FIELDS[1:], seq(col("arrival_no")), family
    )


def validate_lines(
    records: DataFrame,
    qualifiers: Sequence[str] = POSITIONAL_QUALIFIERS,
    delimiter: str = ",",
) -> DataFrame:
    """Split each ``body`` into ``fields`` and validate it.

    Quotes are treated literally and whitespace is not trimmed. Trailing empty fields are ignored, so a line
    is rejected as ``short_line`` unless it has a non-empty field at or after the last expected position.
    """
    fields = col("fields")
    parsed = with_column_evaluated_once(
        records, "fields", split("body", re.escape(delimiter))
    )
    non_empty_trailing_fields = F.filter(
        fields, lambda field, index: (index >= len(qualifiers)) & (field != "")
    )
    validated = reject_where(parsed, fields.isNull(), "tombstone")
    validated = reject_where(
        validated, size(non_empty_trailing_fields) == 0, "short_line"
    )
    return require_key(validated.withColumn("row_key", get(fields, 0)), "row_key")


def lines_to_cells(
    lines: DataFrame, family: str, qualifiers: Sequence[str] = POSITIONAL_QUALIFIERS
) -> DataFrame:
    """Convert each key's latest valid line to text cells. Fields beyond the qualifiers are ignored."""
    values = {
        qualifier: get("fields", index)
        for index, qualifier in enumerate(qualifiers, start=1)
    }
    return cells_from_rows(lines, "row_key", values, seq(col("arrival_no")), family)
