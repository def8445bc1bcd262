"""Splitting validated rows into accepted and rejected by ``reject_reason``, which is null for valid rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from millrace.scratch import save_table

REJECT_REASON_COLUMN = "reject_reason"


def reject_where(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Set the reject reason on rows matching ``condition``, preserving any existing reason."""
    new_reason = when(condition, reason)
    return df.withColumn(
        REJECT_REASON_COLUMN,
        (
            coalesce(REJECT_REASON_COLUMN, new_reason)
            if REJECT_REASON_COLUMN in df.columns
            else new_reason
        ),
    )


def accepted(df: DataFrame) -> DataFrame:
    """Return the rows without a reject reason."""
    return df.filter(col(REJECT_REASON_COLUMN).isNull()).drop(REJECT_REASON_COLUMN)


def rejected(df: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return df.filter(col(REJECT_REASON_COLUMN).isNotNull())


def fail_on_rejected(df: DataFrame) -> DataFrame:
    """Pass rows through, raising an error that identifies the record when a rejected row is evaluated."""
    position_cols = [
        name
        for name in ("topic", "log_partition", "log_offset", "arrival_no")
        if name in df.columns
    ]
    error_message = concat(
        lit("rejected record: "), to_json(struct(REJECT_REASON_COLUMN, *position_cols))
    )
    return df.filter(
        when(col(REJECT_REASON_COLUMN).isNull(), True).otherwise(
            raise_error(error_message)
        )
    )


def clear_accepted_payloads(
    df: DataFrame, payload_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Set raw payloads to null in accepted rows, since they have already been decoded."""
    return df.withColumns(
        {
            name: when(col(REJECT_REASON_COLUMN).isNotNull(), col(name))
            for name in payload_cols
        }
    )


def split_and_quarantine(
    df: DataFrame, path: str, shed: Sequence[str] = ("payload",), strict: bool = False
) -> DataFrame:
    """Write judged rows, in one pass, to ``verdict=accepted`` and ``verdict=quarantine``, and read both back.

    Only the quarantine keeps the raw columns to ``shed``. With ``strict``, a rejected row fails the write.
    """
    df = clear_accepted_payloads(fail_on_rejected(df) if strict else df, shed)
    status = when(col(REJECT_REASON_COLUMN).isNull(), "accepted").otherwise(
        "quarantine"
    )
    return save_table(df.withColumn("verdict", status), path, "verdict").drop("verdict")
