"""Binary encoding of typed cells: UTF-8 strings, big-endian integers and big-endian IEEE 754 floats."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    conv,
    lit,
    lpad,
    reflect,
    rpad,
    shiftright,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StructType

# Data types supported in typed cells and typed documents.
PRIMITIVE_TYPES = ("int", "bigint", "float", "double", "string")


def get_primitive_types(
    schema: StructType, column_names: Iterable[str]
) -> dict[str, str]:
    """The type of each named column. Refuses unknown columns and types outside ``PLAIN_TYPES``."""
    schema_types = {field.name: field.dataType.simpleString() for field in schema}
    column_types = {}
    for name in column_names:
        if name not in schema_types:
            raise ValueError(
                f"unknown column {name!r}; the rows have {', '.join(schema_types)}"
            )
        if schema_types[name] not in PRIMITIVE_TYPES:
            raise TypeError(
                f"column {name!r} is {schema_types[name]}, not one of {', '.join(PRIMITIVE_TYPES)}"
            )
        column_types[name] = schema_types[name]
    return column_types


def to_cell_bytes(value: Column, primitive_type: str) -> Column:
    """Encode a value as bytes, preserving nulls and the sign of -0.0. NaNs use one canonical bit pattern."""
    if primitive_type == "string":
        return value.cast("binary")
    if primitive_type == "float":
        value = _call_java_method(value, "java.lang.Float", "floatToIntBits")
    elif primitive_type == "double":
        value = _call_java_method(value, "java.lang.Double", "doubleToLongBits")
    byte_width = 4 if primitive_type in ("int", "float") else 8
    return substring(
        unhex(lpad(F.hex(value.cast("bigint")), 16, "0")), -byte_width, byte_width
    )


def from_cell_bytes(cell: Column, primitive_type: str) -> Column:
    """Decode a value encoded by ``to_cell_bytes``."""
    if primitive_type == "string":
        return cell.cast("string")
    bits = conv(rpad(F.hex(cell), 16, "0"), 16, -10).cast("bigint")
    if primitive_type in ("int", "float"):
        bits = shiftright(bits, 32).cast("int")
    if primitive_type == "float":
        return _call_java_method(bits, "java.lang.Float", "intBitsToFloat").cast(
            "float"
        )
    if primitive_type == "double":
        return _call_java_method(bits, "java.lang.Double", "longBitsToDouble").cast(
            "double"
        )
    return bits


def _call_java_method(value: Column, java_class: str, method: str) -> Column:
    return when(value.isNotNull(), reflect(lit(java_class), lit(method), value))
