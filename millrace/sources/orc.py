"""Read and write ORC archives.

ORC's timestamp type shifts the last second before the Unix epoch to the first second after it. To avoid this,
timestamps are stored losslessly as UTC TIMESTAMP_NTZ, and a sidecar file records the original schema for the reader.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    raise_error,
    struct,
    timestamp_add,
    timestamp_seconds,
    transform,
    transform_keys,
    transform_values,
    unix_micros,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    MapType,
    StructType,
    TimestampType,
)

from millrace.files import HadoopFileSystem, escape_glob
from millrace.operators.common.frames import column

_SCHEMA_FILE = "_schema.json"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Dates skipped by the Gregorian cutover. ORC's calendar lacks them and would store the first date after the gap.
_CALENDAR_GAP_DATES = "1582-10-05", "1582-10-14"

Conversions = dict[DataType, Callable[[Column], Column]]


def write_orc(df: DataFrame, path: str) -> None:
    """Write ``df`` losslessly to a new archive. Fails on the ten dates in October 1582 that ORC can't represent."""
    converted_df = _convert_columns(
        df,
        df.schema,
        {TimestampType(): _to_timestamp_ntz, DateType(): _validate_orc_date},
    )
    converted_df.write.mode("errorifexists").orc(path)
    HadoopFileSystem(df.sparkSession, path).create_text(
        f"{path}/{_SCHEMA_FILE}", df.schema.json()
    )


def read_orc(
    spark: SparkSession, path: str, columns: Sequence[str | int] | None = None
) -> DataFrame:
    """Read an archive with its stored schema, optionally selecting columns by name or index in the given order."""
    df, fs, schema_path = (
        spark.read.orc(escape_glob(path)),
        HadoopFileSystem(spark, path),
        f"{path}/{_SCHEMA_FILE}",
    )
    if not fs.is_file(path) and fs.exists(schema_path):
        schema = StructType.fromJson(json.loads(fs.read_text(schema_path)))
        df = _convert_columns(df, schema, {TimestampType(): _from_timestamp_ntz})
    if columns is None:
        return df
    return df.select(
        *[
            column(df.columns[selector] if isinstance(selector, int) else selector)
            for selector in columns
        ]
    )


def _to_timestamp_ntz(instant: Column) -> Column:
    return timestamp_add("microsecond", unix_micros(instant), expr(_EPOCH))


def _from_timestamp_ntz(utc: Column) -> Column:
    return timestamp_seconds((utc - expr(_EPOCH)).cast("decimal(20,6)"))


def _validate_orc_date(day: Column) -> Column:
    error = raise_error(
        concat(lit("an ORC archive can't hold the date "), day.cast("string"))
    )
    return when(day.between(*_CALENDAR_GAP_DATES), error).otherwise(day)


def _convert_columns(
    df: DataFrame, schema: StructType, conversions: Conversions
) -> DataFrame:
    return df.select(
        *[
            _convert_value(column(f.name), f.dataType, conversions).alias(f.name)
            for f in schema
        ]
    )


def _convert_value(
    value: Column, data_type: DataType, conversions: Conversions
) -> Column:
    """Apply ``conversions`` recursively by data type. Containers with no matching type are returned unchanged."""
    if not any(leaf_type.json() in data_type.json() for leaf_type in conversions):
        return value
    if isinstance(data_type, StructType):
        fields = [
            _convert_value(value[f.name], f.dataType, conversions).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value,
            lambda element: _convert_value(element, data_type.elementType, conversions),
        )
    if isinstance(data_type, MapType):
        rekeyed = transform_keys(
            value, lambda k, _: _convert_value(k, data_type.keyType, conversions)
        )
        return transform_values(
            rekeyed, lambda _, v: _convert_value(v, data_type.valueType, conversions)
        )
    return conversions[data_type](value)
