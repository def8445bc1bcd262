"""Wide-column tables in long format: one row per ``row_key``, ``cell_family`` and ``qualifier``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    count,
    explode,
    lit,
    map_from_arrays,
    max_by,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from millrace.functions.cell_bytes import (
    from_cell_bytes,
    get_primitive_types,
    to_cell_bytes,
)
from millrace.functions.maps import collect_map
from millrace.functions.text import has_text
from millrace.operators.common.frames import column, latest
from millrace.operators.common.rejects import reject_where

CELL_KEY = ("row_key", "cell_family", "qualifier")

# The column family that jobs write to by default.
DEFAULT_FAMILY = "info"


def get_current_cells(versions: DataFrame, family: str | None = None) -> DataFrame:
    """Return the latest version of each cell by ``written_at``, optionally filtered to one column family."""
    if family is not None:
        versions = versions.filter(col("cell_family") == family)
    return latest(versions, CELL_KEY, "written_at")


def compact_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each cell, with the number of older versions as ``versions_dropped``."""
    deduplicated = latest(versions, [*CELL_KEY, "written_at"], "cell_value")
    return deduplicated.groupBy(*CELL_KEY).agg(
        max_by("cell_value", "written_at").alias("cell_value"),
        F.max("written_at").alias("written_at"),
        (count("*") - 1).alias("versions_dropped"),
    )


def filter_key_range(
    cells: DataFrame,
    family: str,
    start_key: str | None = None,
    stop_key: str | None = None,
) -> DataFrame:
    """Keep one family's cells with row keys in ``[start_key, stop_key)``, compared in byte order.

    The bounds are pushed down to the file scan, so apply this before deduplicating versions.
    """
    cells = cells.filter(col("cell_family") == family)
    if start_key is not None:
        cells = cells.filter(col("row_key") >= start_key)
    if stop_key is not None:
        cells = cells.filter(col("row_key") < stop_key)
    return cells


def concatenate_rows(cells: DataFrame, separator: str = "_") -> DataFrame:
    """Concatenate current cell values in qualifier order into ``row_text`` for each row key and family."""
    sorted_cells = sort_array(collect_list(struct("qualifier", "cell_value")))
    return cells.groupBy("row_key", "cell_family").agg(
        array_join(sorted_cells["cell_value"], separator).alias("row_text"),
        count("*").alias("cells"),
    )


def versions_to_rows(versions: DataFrame, order: str) -> DataFrame:
    """Collect each row key's latest cells by ``order`` into the ``stored`` map.

    If several families share a qualifier, the one that sorts last takes precedence.
    """
    latest_value = max_by("cell_value", struct("cell_family", order)).alias(
        "cell_value"
    )
    cells = versions.groupBy("row_key", "qualifier").agg(latest_value)
    return cells.groupBy("row_key").agg(
        collect_map("qualifier", "cell_value").alias("stored")
    )


def require_key(rows: DataFrame, key_col: str) -> DataFrame:
    """Reject rows with a null or empty key as ``missing_key``."""
    return reject_where(rows, ~has_text(column(key_col).cast("string")), "missing_key")


def cells_from_rows(
    rows: DataFrame,
    key_col: str,
    values: Mapping[str, Column],
    order: Column,
    family: str,
) -> DataFrame:
    """Unpivot rows into cells, keeping the last non-null value by ``order`` per key and qualifier.

    Rows are aggregated in wide format, so only the latest values are exploded into cells.
    """
    latest_writes = [
        F.max(
            when(
                value.isNotNull(), struct(order.alias("seq"), value.alias("cell_value"))
            )
        )
        for value in values.values()
    ]
    return (
        rows.groupBy(column(key_col).cast("string").alias("row_key"))
        .agg(map_from_arrays(lit(list(values)), array(*latest_writes)).alias("writes"))
        .select(
            "row_key",
            lit(family).alias("cell_family"),
            explode("writes").alias("qualifier", "write"),
        )
        .filter(col("write").isNotNull())
        .select(*CELL_KEY, "write.cell_value", "write.seq")
    )


def encode_typed_cells(
    rows: DataFrame,
    key_col: str,
    columns: Sequence[str] | Mapping[str, str],
    order: Column,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Encode typed rows as binary cells. Nulls are skipped, so the cell keeps its previous value.

    ``columns`` lists the columns to store under their own names, or maps each to its qualifier.
    """
    qualifiers = (
        columns if isinstance(columns, Mapping) else {name: name for name in columns}
    )
    types = get_primitive_types(rows.schema, qualifiers)
    encoded = rows.select(
        column(key_col).alias("key"),
        order.alias("seq"),
        array(*[to_cell_bytes(column(name), types[name]) for name in qualifiers]).alias(
            "bytes"
        ),
    )
    values = {
        qualifier: col("bytes")[index]
        for index, qualifier in enumerate(qualifiers.values())
    }
    return cells_from_rows(encoded, "key", values, col("seq"), family)


def decode_typed_rows(
    cells: DataFrame, schema: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Decode current binary cells into typed rows of ``row_key`` and the ``schema`` columns. Missing cells are null."""
    parsed_schema = StructType.fromDDL(schema)
    types = get_primitive_types(parsed_schema, parsed_schema.names)
    pivot_exprs = [
        F.max(when(col("qualifier") == name, col("cell_value"))).alias(name)
        for name in types
    ]
    pivoted = (
        cells.filter(col("cell_family") == family).groupBy("row_key").agg(*pivot_exprs)
    )
    return pivoted.select(
        "row_key",
        *[
            from_cell_bytes(column(name), data_type).alias(name)
            for name, data_type in types.items()
        ],
    )
