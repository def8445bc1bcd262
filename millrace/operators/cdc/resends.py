"""Deduplication of records that were delivered more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, floor, lit, log2, when

from millrace.operators.common.frames import any_of, latest

# Duplicate deliveries of a change have the same values in these columns.
DEDUP_KEY_COLUMNS = ("log_partition", "row_key", "source_pos")


def deduplicate_changes(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Deduplicate cached ``changes``, keeping the lowest offset of each and dropping those already in ``history``.

    Changes with a null ``source_pos`` are all kept. Their offset is part of the key in both the aggregation
    and the anti join, so the two share one shuffle and a hot key's changes are spread across tasks.
    """
    dedup_keys = [*DEDUP_KEY_COLUMNS, "_own_offset"]
    fallback_offset = when(col("source_pos").isNull(), col("log_offset")).otherwise(0)
    seen = find_duplicate_candidates(history, changes, "source_pos").withColumn(
        "_own_offset", fallback_offset
    )
    earliest = latest(
        changes.withColumn("_own_offset", fallback_offset),
        dedup_keys,
        bitwise_not("log_offset"),
    )
    return earliest.join(seen.select(*dedup_keys), dedup_keys, "left_anti").select(
        *changes.columns
    )


def find_duplicate_candidates(
    history: DataFrame, rows: DataFrame, position_column: str
) -> DataFrame:
    """Filter ``history`` to the records that the cached ``rows`` might duplicate.

    ``position_column`` is a part of the deduplication key that increases over time. Only history within
    the rows' position ranges can match, and file statistics let the scan skip the rest. Ranges are
    bucketed by log2 of age, so a few very old rows don't force a scan of all later history.
    """
    position = col(position_column)
    position_type = history.schema[position_column].dataType
    (max_position,) = rows.agg(F.max(position.cast("double"))).first()
    age_bucket = floor(
        log2(lit(max_position).cast("double") - position.cast("double") + 1)
    )
    ranges = (
        rows.filter(position.isNotNull())
        .groupBy(age_bucket)
        .agg(F.min(position), F.max(position))
        .collect()
    )
    bounds = [
        [lit(bound).cast(position_type) for bound in min_max] for _, *min_max in ranges
    ]
    return history.filter(any_of([position.between(*min_max) for min_max in bounds]))
