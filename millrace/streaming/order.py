"""Validation that a stream delivers each partition in offset order."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws

from millrace.files import HadoopFileSystem
from millrace.operators.logs.records import TOPIC_PARTITION_KEY
from millrace.streaming.batches import Batch


class OutOfOrderError(RuntimeError):
    """Raised when a batch contains an offset at or below its partition's highest offset from earlier batches."""


def validate_offset_order(df: DataFrame, batch: Batch, state_dir: str) -> None:
    """Check that a cached batch starts after each partition's highest offset so far, then save the new maximums.

    Even and odd batches alternate between two small files in ``state_dir``, so a replayed batch
    can still read the offsets saved by the previous batch.
    """
    fs = HadoopFileSystem(df.sparkSession, state_dir)
    previous_path, current_path = (
        f"{state_dir}/highest-offsets-{number % 2}.json"
        for number in (batch.number - 1, batch.number)
    )
    highest_offsets = (
        json.loads(fs.read_text(previous_path)) if fs.exists(previous_path) else {}
    )
    partition_key = concat_ws(
        "-", *[name for name in TOPIC_PARTITION_KEY if name in df.columns]
    )
    for partition, min_offset, max_offset in (
        df.groupBy(partition_key)
        .agg(F.min("log_offset"), F.max("log_offset"))
        .collect()
    ):
        if partition in highest_offsets and min_offset <= highest_offsets[partition]:
            raise OutOfOrderError(
                f"partition {partition} delivered offset {min_offset} after offset {highest_offsets[partition]}"
            )
        highest_offsets[partition] = max_offset
    fs.write_text(current_path, json.dumps(highest_offsets))
