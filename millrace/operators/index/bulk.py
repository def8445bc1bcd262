"""Serializing index actions as newline-delimited JSON for a search engine's bulk API."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    struct,
    to_json,
    when,
)

from millrace.functions.numbers import floor_div
from millrace.operators.common.frames import LOG_POSITION_COLUMNS
from millrace.operators.common.ordered import OrderedGroups, WindowFrame, total
from millrace.operators.index.documents import DEFAULT_INDEX, is_replacement
from millrace.scratch import materialize
from millrace.text_files import write_text_files

# Maximum number of actions per bulk request.
REQUEST_SIZE = 40

# Each folder is written by one task. Spark uses three-digit file numbers, so more than 1000 wouldn't sort by name.
_FILES_PER_FOLDER = 250


def with_bulk_lines(actions: DataFrame, index_name: str = DEFAULT_INDEX) -> DataFrame:
    """Add the bulk API lines: ``action_line`` identifies the document and ``body_line`` holds its ``doc_json``."""
    metadata = struct(lit(index_name).alias("_index"), col("doc_id").alias("_id"))
    partial_update = concat(lit('{"doc":'), "doc_json", lit("}"))
    return actions.withColumns(
        {
            "action_line": to_json(create_map("action", metadata)),
            "body_line": when(is_replacement(), col("doc_json")).otherwise(
                partial_update
            ),
        }
    )


def build_bulk_requests(
    actions: DataFrame,
    index_name: str = DEFAULT_INDEX,
    request_size: int = REQUEST_SIZE,
) -> DataFrame:
    """Batch each log partition's actions into numbered requests in offset order. Only the last may be partial."""
    actions = materialize(
        actions.select(
            *LOG_POSITION_COLUMNS, "doc_id", "action", to_json("doc").alias("doc_json")
        ),
        "actions",
    )
    partitions = OrderedGroups(actions, ["log_partition"], ["log_offset"])
    numbered_df = partitions.scan(actions, action_no=total(lit(1), WindowFrame.THROUGH))
    action_index = col("action_no") - 1
    return with_bulk_lines(numbered_df, index_name).select(
        *LOG_POSITION_COLUMNS,
        floor_div(action_index, request_size).alias("request_no"),
        (action_index % request_size).cast("int").alias("request_position"),
        "action_line",
        "body_line",
    )


def write_bulk_files(
    requests: DataFrame,
    path: str,
    request_size: int = REQUEST_SIZE,
    requests_per_file: int = 1,
) -> None:
    """Write stored requests under ``log_partition=P/folder_no=N``, where file names sort in offset order.

    Each file is one request, ready to post. A caller who wants fewer files can put several
    consecutive ``requests_per_file`` into each; a sender then posts ``2 * request_size`` lines at a time.
    """
    request_count = max(1, math.ceil(requests.count() / request_size))
    requests_per_folder = requests_per_file * _FILES_PER_FOLDER
    partition_cols = ("log_partition", "folder_no")
    # Write cost depends on file count rather than size, so adaptive query execution must not coalesce partitions.
    num_partitions = min(
        math.ceil(request_count / requests_per_folder),
        4 * requests.sparkSession.sparkContext.defaultParallelism,
    )
    sorted_df = (
        requests.withColumn(
            "folder_no", floor_div(col("request_no"), requests_per_folder)
        )
        .repartition(num_partitions, *partition_cols)
        .sortWithinPartitions(*partition_cols, "log_offset")
        .select(
            *partition_cols, concat_ws("\n", "action_line", "body_line").alias("lines")
        )
    )
    write_text_files(sorted_df, path, partition_cols, request_size * requests_per_file)
