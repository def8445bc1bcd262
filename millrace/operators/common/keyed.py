"""Key lookups that avoid a full table scan."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bool_or,
    col,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import TimestampType

from millrace.operators.common.frames import any_of, column

# Up to roughly this many keys are pushed down as an IN list. Larger sets use a min/max range filter.
MAX_LISTED_KEYS = 250


def filter_by_keys(table: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter ``table`` with a null-safe semi join on all columns of the cached or materialized ``keys``.

    The first key column (a string, number or timestamp) is also pushed down as a scan filter. In files
    sorted by that column, statistics let the scan skip every page that can't contain the keys.
    """
    first_key, *_ = key_columns = list(map(column, keys.columns))
    # Timestamps round-trip through Python as epoch microseconds to avoid time zone conversion.
    is_timestamp = isinstance(keys.schema[0].dataType, TimestampType)
    raw_key = unix_micros(first_key) if is_timestamp else first_key

    def to_literal(value: str | float | None) -> Column:
        return (
            timestamp_micros(lit(value).cast("bigint")) if is_timestamp else lit(value)
        )

    min_key, max_key, approx_key_count, has_nulls = keys.agg(
        F.min(raw_key),
        F.max(raw_key),
        approx_count_distinct(raw_key, rsd=0.2),
        bool_or(any_of([key_column.isNull() for key_column in key_columns])),
    ).first()
    scan_filter = first_key.between(to_literal(min_key), to_literal(max_key))
    if approx_key_count <= MAX_LISTED_KEYS:
        collected_keys = (
            keys.select(raw_key.alias("key"))
            .dropna()
            .distinct()
            .take(2 * MAX_LISTED_KEYS)
        )
        if len(collected_keys) < 2 * MAX_LISTED_KEYS:
            scan_filter = first_key.isin(
                [to_literal(value) for (value,) in collected_keys]
            )

    if not has_nulls:
        return table.filter(scan_filter).join(
            keys.distinct(), keys.columns, "left_semi"
        )
    key_structs = keys.select(struct(*key_columns).alias("_key")).distinct()
    return table.filter(scan_filter | first_key.isNull()).join(
        key_structs, struct(*key_columns) == col("_key"), "left_semi"
    )
