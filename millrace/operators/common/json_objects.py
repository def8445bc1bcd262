"""JSON object parsing that preserves the original text of every value.

Spark parses an unquoted ``1.50`` as a double even when the schema asks for a string, which would
alter amounts and long keys. Numbers are therefore quoted before they reach Spark's parser.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    when,
)
from pyspark.sql.types import DataType, MapType, StringType

from millrace.operators.common.frames import with_column_evaluated_once

# Each payload is wrapped in a two-element array, followed by a sentinel. The array's field name and the sentinel
# use this random token, so a payload can't close the wrapper early or inject another one.
_TOKEN = f"t{secrets.token_hex(8)}"

_STRING = r""""[^"\\]*(?:\\.[^"\\]*)*+"|'[^'\\]*(?:\\.[^'\\]*)*+'"""
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"

# Each match resumes where the previous one ended and skips string literals, so digits inside them are unchanged.
_NEXT_NUMBER_MEMBER = rf"""\G((?>[^"':]*(?:{_STRING}|:))+?(?<=:)\s*)({_NUMBER})"""

# Twice as fast, but can match inside string literals. Inserting a quote there always makes parsing fail.
_APPARENT_NUMBER_MEMBER = rf":\s*+({_NUMBER})(?=\s*+[,}}])"


def with_json_object(
    rows: DataFrame,
    name: str,
    payload: str,
    schema: str,
    predicate: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Parse the single JSON object in the string or UTF-8 binary column ``payload`` into a new column.

    The result is null if the payload is anything else, or if the object fails ``predicate``. ``schema``
    is a struct or map type with string leaves. Scalars keep their original text and invalid bytes become
    U+FFFD. Nearly all payloads take a fast, strict path. The rest fall back to a slower one that also
    allows single quotes and unquoted field names, since some producers emit them.
    """
    text = col(payload).cast("string")
    wrapper = col("_frame")
    path = _first_leaf_path(DataType.fromDDL(schema))
    fast_parse = _parse_wrapped_json(
        regexp_replace(text, _APPARENT_NUMBER_MEMBER, ':"$1"'),
        schema,
        path,
        relaxed=False,
    )
    fallback_parse = _parse_wrapped_json(
        regexp_replace(text, _NEXT_NUMBER_MEMBER, '$1"$2"'), schema, path, relaxed=True
    )
    json_object = get(wrapper[_TOKEN], 0)
    sentinel = get(wrapper[_TOKEN], 1)
    for field_name in path:
        sentinel = sentinel[field_name]
    is_valid = (
        wrapper["unreadable"].isNull()
        & (size(wrapper[_TOKEN]) == 2)
        & (sentinel == _TOKEN)
    )
    parsed = rows.withColumn("_frame", fast_parse).withColumn(
        "_frame", when(is_valid, wrapper).otherwise(fallback_parse)
    )
    return with_column_evaluated_once(
        parsed,
        name,
        when(is_valid & predicate(json_object) if predicate else is_valid, json_object),
    ).drop("_frame")


def _first_leaf_path(schema: DataType) -> list[str]:
    """Return the field names on the path to the schema's first string leaf."""
    if isinstance(schema, StringType):
        return []
    name, child_type = (
        ("end", schema.valueType)
        if isinstance(schema, MapType)
        else (schema[0].name, schema[0].dataType)
    )
    return [name, *_first_leaf_path(child_type)]


def _parse_wrapped_json(
    text: Column, schema: str, path: list[str], relaxed: bool
) -> Column:
    """Parse JSON inside a wrapper to expose trailing content that the parser would otherwise ignore."""
    options = {
        "allowSingleQuotes": relaxed,
        "allowUnquotedFieldNames": relaxed,
        "allowNonNumericNumbers": False,
        "columnNameOfCorruptRecord": "unreadable",
    }
    sentinel = _TOKEN
    for field_name in reversed(path):
        sentinel = {field_name: sentinel}
    wrapped = concat(lit(f'{{"{_TOKEN}":['), text, lit(f",{json.dumps(sentinel)}]}}"))
    return from_json(wrapped, f"{_TOKEN} array<{schema}>, unreadable string", options)
