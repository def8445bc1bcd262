"""Conversion between JSON payloads and typed rows."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import AtomicType, DataType, IntegralType, StringType, StructType

from millrace.functions.cell_bytes import get_primitive_types
from millrace.functions.json_text import record_json
from millrace.functions.numbers import parse_integer
from millrace.operators.common.frames import column, quoted, with_column_evaluated_once
from millrace.operators.common.json_objects import with_json_object
from millrace.operators.common.rejects import REJECT_REASON_COLUMN


def decode_rows(records: DataFrame, schema: str, payload: str = "payload") -> DataFrame:
    """Parse and validate each record's JSON payload against a flat schema, adding the schema's columns.

    Missing fields are null, unknown fields are ignored and numbers may be quoted. A null payload is
    rejected as a ``tombstone``. A payload that isn't a JSON object, or has a value that can't be cast to
    its type, is rejected as ``malformed``. Rejected records get null in all of the schema's columns.
    """
    fields = StructType.fromDDL(schema).fields
    conflicts = {field.name.lower() for field in fields} & {
        name.lower() for name in [*records.columns, REJECT_REASON_COLUMN]
    }
    if conflicts:
        raise ValueError(
            f"the schema's columns {sorted(conflicts)} clash with the records' own"
        )

    raw_schema = (
        "struct<" + ",".join(f"{quoted(field.name)}:string" for field in fields) + ">"
    )
    raw_values = col("_texts")
    typed_values = col("_values")
    cast_expr = struct(
        *[
            _cast_text(raw_values[field.name], field.dataType).alias(field.name)
            for field in fields
        ]
    )
    parsed = with_column_evaluated_once(
        with_json_object(records, "_texts", payload, raw_schema), "_values", cast_expr
    )

    is_valid = raw_values.isNotNull()
    for field in fields:
        if not isinstance(field.dataType, StringType):
            is_valid &= (
                raw_values[field.name].isNull() | typed_values[field.name].isNotNull()
            )
    return parsed.select(
        *map(column, records.columns),
        *[
            when(is_valid, typed_values[field.name]).alias(field.name)
            for field in fields
        ],
        when(col(payload).isNull(), "tombstone")
        .when(~is_valid, "malformed")
        .alias(REJECT_REASON_COLUMN),
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, AtomicType):
        raise TypeError(
            f"a declared column can't be {data_type.simpleString()}; declare it as string to get its JSON"
        )
    return (
        parse_integer(text, data_type)
        if isinstance(data_type, IntegralType)
        else text.try_cast(data_type)
    )


def to_json_document(rows: DataFrame, fields: Sequence[str]) -> Column:
    """Serialize the given columns as a JSON index document, with unquoted numbers and explicit nulls."""
    if not fields:
        raise ValueError("a document needs at least one field")
    return record_json(
        *map(column, get_primitive_types(rows.schema, fields)), keep_nulls=True
    )


def to_unkeyed_records(rows: DataFrame) -> DataFrame:
    """Convert rows to publishable records with a null ``record_key`` and a ``record_json`` that omits null fields."""
    return rows.select(
        lit(None).cast("string").alias("record_key"),
        record_json(*map(column, rows.columns)).alias("record_json"),
    )


def query_with_temp_view(rows: DataFrame, table_name: str, statement: str) -> DataFrame:
    """Run a SQL query on a batch or streaming DataFrame exposed as ``table_name``, leaving existing views intact."""
    spark = rows.sparkSession
    view = f"millrace_{uuid.uuid4().hex}"
    rows.select("*").createTempView(view)
    try:
        query = statement.rstrip().rstrip(";")
        return spark.sql(
            f"WITH {quoted(table_name)} AS (SELECT * FROM {view}) SELECT * FROM (\n{query}\n)"
        )
    finally:
        spark.catalog.dropTempView(view)
