"""Flattening struct, array and map columns of any depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    inline,
    lit,
    map_entries,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StructField,
    StructType,
)

from millrace.operators.common.frames import column


def flatten_leaves(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Flatten all columns except ``keep`` into one row per leaf: ``leaf_path``, ``leaf_kind`` and ``leaf_text``.

    ``leaf_kind`` is ``value``, ``null`` or ``empty``, which distinguishes null containers from
    empty ones. Paths have the form ``hops[0].waits[1]``.
    """
    leaves = [
        _collect_leaves(column(field.name), field.dataType, lit(field.name))
        for field in df.schema
        if field.name not in keep
    ]
    return df.select(*keep, inline(concat(*leaves)))


def _collect_leaves(value: Column, data_type: DataType, path: Column) -> Column:
    def collect_field(field: StructField) -> Column:
        return _collect_leaves(
            value[field.name], field.dataType, concat(path, lit(f".{field.name}"))
        )

    def collect_item(item: Column, subscript: Column) -> Column:
        item_type = (
            data_type.elementType
            if isinstance(data_type, ArrayType)
            else data_type.valueType
        )
        return _collect_leaves(
            item, item_type, concat(path, lit("["), subscript.cast("string"), lit("]"))
        )

    def flatten_items(leaves_by_item: Column) -> Column:
        return when(size(value) == 0, _build_leaf(path, "empty")).otherwise(
            flatten(leaves_by_item)
        )

    if isinstance(data_type, StructType):
        leaves = concat(*map(collect_field, data_type))
    elif isinstance(data_type, ArrayType):
        leaves = flatten_items(transform(value, collect_item))
    elif isinstance(data_type, MapType):
        leaves = flatten_items(
            transform(
                map_entries(value),
                lambda entry: collect_item(entry["value"], entry["key"]),
            )
        )
    else:
        leaves = _build_leaf(
            path, "value", F.hex(value) if isinstance(data_type, BinaryType) else value
        )
    return when(value.isNull(), _build_leaf(path, "null")).otherwise(leaves)


def _build_leaf(path: Column, kind: str, scalar: Column | None = None) -> Column:
    text = lit(scalar).cast("string")
    return array(
        struct(
            path.alias("leaf_path"),
            lit(kind).alias("leaf_kind"),
            text.alias("leaf_text"),
        )
    )
