"""Repairs for change records quarantined because of known producer defects."""

from __future__ import annotations

import re
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    map_keys,
    size,
    transform_keys,
    translate,
    trim,
    when,
)

from millrace.functions.json_text import record_json
from millrace.functions.maps import STRING_MAP_TYPE, has_unique_names
from millrace.operators.cdc.changes import (
    DELETE,
    KEY_COLUMN,
    DECODE_FAILURE_REASONS,
    decode_changes,
    is_op,
    row_image,
    with_image,
    with_row_key,
)
from millrace.operators.common.frames import with_column_evaluated_once
from millrace.operators.common.json_objects import with_json_object
from millrace.operators.common.rejects import REJECT_REASON_COLUMN


def repair_changes(quarantined: DataFrame, key_column: str = KEY_COLUMN) -> DataFrame:
    """Repair and revalidate quarantined records, keeping the original reject reason as ``first_reason``.

    Three defects are repaired: a padded or lowercase operation type, a row image sent under ``data``, and
    a key column name with the wrong case or padding. Column values are never altered. Records that are now
    valid get a corrected ``payload`` and can be replayed normally; the rest keep their raw payload.
    """
    records = quarantined.withColumnRenamed(REJECT_REASON_COLUMN, "first_reason")
    envelopes = (
        decode_changes(records)
        .drop("image")
        .withColumns(
            {
                REJECT_REASON_COLUMN: when(
                    col(REJECT_REASON_COLUMN).isin(*DECODE_FAILURE_REASONS),
                    col(REJECT_REASON_COLUMN),
                ),
                "op_type": translate(
                    trim("op_type"), string.ascii_lowercase, string.ascii_uppercase
                ),
            }
        )
    )
    envelopes = with_json_object(
        envelopes, "other", "payload", f"struct<data:{STRING_MAP_TYPE}>"
    )
    fallback_image = when(has_unique_names(col("other.data")), col("other.data"))
    repaired_image = _with_key_renamed(
        coalesce(row_image(), fallback_image), key_column
    )
    image = col("image")
    validated = with_row_key(
        with_image(
            with_column_evaluated_once(envelopes, "image", repaired_image), image
        ),
        image[key_column],
    )

    corrected_payload = record_json(
        col("source_table").alias("table"),
        "op_type",
        "op_ts",
        "current_ts",
        "pos",
        when(is_op(DELETE), image).otherwise(col("before")).alias("before"),
        when(is_op(DELETE), col("after")).otherwise(image).alias("after"),
    )
    is_valid = col(REJECT_REASON_COLUMN).isNull()
    return validated.withColumns(
        {
            "payload": when(is_valid, corrected_payload.cast("binary")).otherwise(
                col("payload")
            ),
            "op_type": when(is_valid, col("op_type")),
        }
    ).select(*records.columns, REJECT_REASON_COLUMN, "op_type", "row_key")


def _with_key_renamed(image: Column, key_column: str) -> Column:
    def matches_key_column(name: Column) -> Column:
        return name.rlike(rf"(?i)\A *{re.escape(key_column)} *\z")

    renamed = transform_keys(
        image,
        lambda name, _: when(matches_key_column(name), key_column).otherwise(name),
    )
    return when(
        size(F.filter(map_keys(image), matches_key_column)) == 1, renamed
    ).otherwise(image)
