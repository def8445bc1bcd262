"""Helpers for building and merging map columns with string keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    collect_list,
    create_map,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_entries,
    map_keys,
    size,
    struct,
)

STRING_MAP_TYPE = "map<string,string>"


def build_map(entries: Mapping[str, Column]) -> Column:
    """Build a map column with literal keys, in the given order."""
    return create_map(
        *[expr for key, value in entries.items() for expr in (lit(key), value)]
    )


def entry(key: Column | str, value: Column) -> Column:
    """Build a map entry as a ``key``/``value`` struct."""
    return struct(lit(key).alias("key"), value.alias("value"))


def coalesce_map(map_col: Column) -> Column:
    """Replace a null string map with an empty map."""
    return coalesce(map_col, create_map().cast(STRING_MAP_TYPE))


def merge_maps(base: Column, overrides: Column) -> Column:
    """Merge two maps, with ``overrides`` taking precedence on duplicate keys."""
    return map_concat(
        map_filter(base, lambda key, _: ~map_contains_key(overrides, key)), overrides
    )


def has_unique_names(entries: Column) -> Column:
    """Check whether a map is null or has no duplicate keys. Spark's JSON reader does not reject duplicates."""
    return entries.isNull() | (size(array_distinct(map_keys(entries))) == size(entries))


def collect_map(key: Column | str, value: Column | str) -> Column:
    """Aggregate key/value pairs into a map. Keys must be unique within each group."""
    return map_from_entries(collect_list(struct(key, value)))
