"""Compact JSON serialization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    to_json,
)


def to_sorted_json(map_col: Column) -> Column:
    """Serialize a map to compact JSON with keys sorted in byte order. Null values are written as null."""
    return entries_to_json(map_entries(map_col))


def entries_to_json(entries: Column) -> Column:
    """Serialize an array of ``key``/``value`` structs, which is cheaper to modify than a map, to key-sorted JSON."""
    return to_json(map_from_entries(sort_array(entries)))


def record_json(*columns: Column | str, keep_nulls: bool = False) -> Column:
    """Serialize columns to a compact JSON object in the given order, with microsecond-precision UTC timestamps."""
    options = {
        "ignoreNullFields": str(not keep_nulls).lower(),
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    }
    return to_json(struct(*columns), options)
