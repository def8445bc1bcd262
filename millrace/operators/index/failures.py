"""Classifying failed index writes and assessing their impact on the index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    format_string,
    greatest,
    lit,
    map_contains_key,
    map_keys,
    raise_error,
    timestamp_seconds,
    to_json,
    transform,
    when,
)

from millrace.functions.maps import build_map
from millrace.functions.times import millis_between
from millrace.operators.cdc.changes import KEY_COLUMN
from millrace.operators.common.frames import LOG_POSITION_COLUMNS, log_seq
from millrace.operators.common.skew import lookup
from millrace.operators.index.documents import (
    DEFAULT_FIELDS,
    apply_actions,
    is_replacement,
    with_delete_flag,
)
from millrace.scratch import materialize

RETRY, DROP, FAIL = "retry", "drop", "fail"

# Error kinds in descending order of precedence. Any other failure must stop the job.
DISPOSITION_BY_ERROR_KIND = {"queue_rejected": RETRY, "socket_timeout": DROP}


def with_disposition(failures: DataFrame) -> DataFrame:
    """Add each failure's ``disposition`` and ``cause_depth``, the zero-based index of the cause that determines it."""
    disposition_cases, depth_cases = [], []
    for error_kind, disposition in DISPOSITION_BY_ERROR_KIND.items():
        position = array_position(col("causes.kind"), error_kind)
        disposition_cases.append(when(position > 0, disposition))
        depth_cases.append(when(position > 0, (position - 1).cast("int")))
    return failures.withColumns(
        {
            "disposition": coalesce(*disposition_cases, lit(FAIL)),
            "cause_depth": coalesce(*depth_cases),
        }
    )


def route_failures(failures: DataFrame, strict: bool = False) -> DataFrame:
    """Return deduplicated failures with their dispositions. With ``strict``, a fatal failure raises an error."""
    routed_df = with_disposition(failures)
    if strict:
        fatal_error = raise_error(
            format_string("index write failed for good: failure %d", "failure_id")
        )
        routed_df = routed_df.filter(
            when(col("disposition") != FAIL, True).otherwise(fatal_error)
        )
    return routed_df.select(
        "failure_id", "doc_id", *LOG_POSITION_COLUMNS, "disposition", "cause_depth"
    ).distinct()


def select_failures_by_disposition(failures: DataFrame, disposition: str) -> DataFrame:
    """Return the distinct IDs and log positions of failures with the given disposition."""
    return (
        with_disposition(failures)
        .filter(col("disposition") == disposition)
        .select("failure_id", *LOG_POSITION_COLUMNS)
        .distinct()
    )


def build_retry_actions(
    actions: DataFrame,
    retries: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
    key_columns: Sequence[str] = (KEY_COLUMN,),
) -> DataFrame:
    """Return the materialized actions referenced by ``retries``, each with its ``failures`` count.

    An action is ``stale`` if replaying it would overwrite a later action: either of the two replaces
    the document, or both write the same non-key field.
    """
    failure_counts = retries.groupBy(*LOG_POSITION_COLUMNS).agg(
        count("*").alias("failures")
    )
    retry_actions = materialize(
        actions.join(failure_counts, list(LOG_POSITION_COLUMNS)), "retried-actions"
    )

    non_key_fields = [
        name for name in with_delete_flag(fields) if name not in key_columns
    ]
    last_seq_by_field = {
        name: F.max(when(map_contains_key("doc", name), log_seq()))
        for name in non_key_fields
    }
    last_writes = actions.groupBy("doc_id").agg(
        F.max(log_seq()).alias("last_action"),
        F.max(when(is_replacement(), log_seq())).alias("last_replacement"),
        build_map(last_seq_by_field).alias("last_of_field"),
    )
    last_overlap_seq = array_max(
        transform(map_keys("doc"), lambda name: col("last_of_field")[name])
    )
    last_conflict_seq = when(is_replacement(), col("last_action")).otherwise(
        greatest("last_replacement", last_overlap_seq)
    )
    return lookup(
        retry_actions, last_writes, ["doc_id"], LOG_POSITION_COLUMNS, "inner"
    ).select(
        *LOG_POSITION_COLUMNS,
        "doc_id",
        "action",
        to_json("doc").alias("doc_json"),
        "failures",
        coalesce(last_conflict_seq > log_seq(), lit(False)).alias("stale"),
    )


def find_unmatched_failures(
    failures: DataFrame, matched_changes: DataFrame
) -> DataFrame:
    """Return the materialized failures whose log position is null or absent from ``matched_changes``."""
    matched_positions = matched_changes.select(
        *LOG_POSITION_COLUMNS, lit(True).alias("found")
    )
    return (
        lookup(failures, matched_positions, LOG_POSITION_COLUMNS, ["failure_id"])
        .filter(col("found").isNull())
        .select(*failures.columns)
    )


def diff_dropped_writes(
    actions: DataFrame,
    dropped_writes: DataFrame,
    fields: Sequence[str] = DEFAULT_FIELDS,
) -> DataFrame:
    """Return field-level differences between an index with all actions applied and one missing ``dropped_writes``."""
    dropped_positions = dropped_writes.select(
        *LOG_POSITION_COLUMNS, lit(True).alias("lost")
    ).distinct()
    target_indexes = when(col("lost"), lit(["expected"])).otherwise(
        lit(["expected", "actual"])
    )
    routed_df = actions.join(
        dropped_positions, list(LOG_POSITION_COLUMNS), "left"
    ).withColumn("index", explode(target_indexes))
    doc_cols = [
        first(when(col("index") == index_name, col("doc")), ignorenulls=True).alias(
            index_name
        )
        for index_name in ("expected", "actual")
    ]
    comparison_df = (
        apply_actions(routed_df, fields, per=["index"]).groupBy("doc_id").agg(*doc_cols)
    )
    field = col("field")
    return (
        comparison_df.withColumn("field", explode(lit(with_delete_flag(fields))))
        .select(
            "doc_id",
            field,
            col("expected")[field].alias("expected_value"),
            col("actual")[field].alias("actual_value"),
            col("actual").isNull().alias("document_lost"),
        )
        .filter(~col("expected_value").eqNullSafe(col("actual_value")))
    )


def join_failure_stream(
    failures: DataFrame,
    changes: DataFrame,
    within_seconds: int = 600,
    watermark_delay: str = "1 day",
) -> DataFrame:
    """Join a stream of failures to the stream of valid changes that caused them up to ``within_seconds`` earlier.

    Both sides are watermarked, so state is evicted once rows are ``watermark_delay`` behind the latest event time.
    """
    failure_events = (
        with_disposition(failures)
        .select("failure_id", "failed_at", "disposition", *LOG_POSITION_COLUMNS)
        .dropna()
    )
    failure_events = _with_watermark(
        failure_events, "failed_at", "failure_time", watermark_delay
    ).dropDuplicates(["failure_id", "failure_time"])
    change_events = changes.select(
        *LOG_POSITION_COLUMNS, "log_time", "row_key", "op_type", "source_table"
    )
    change_events = _with_watermark(
        change_events, "log_time", "change_time", watermark_delay
    )

    def is_within_interval(end_col: str, start_col: str) -> Column:
        return col(end_col).between(
            col(start_col),
            col(start_col) + expr(f"INTERVAL {within_seconds:d} SECONDS"),
        )

    key_conditions = [
        failure_events[name] == change_events[name] for name in LOG_POSITION_COLUMNS
    ]
    return (
        failure_events.join(
            change_events,
            [*key_conditions, is_within_interval("failure_time", "change_time")],
        )
        .filter(is_within_interval("failed_at", "log_time"))
        .select(
            "failure_id",
            *[change_events[name] for name in LOG_POSITION_COLUMNS],
            "row_key",
            "op_type",
            "source_table",
            millis_between(col("log_time"), col("failed_at")).alias("delay_ms"),
            "disposition",
        )
    )


def _with_watermark(
    stream: DataFrame, time_col: str, output_col: str, delay: str
) -> DataFrame:
    """Add a watermarked copy of ``time_col``. Watermarks start at the epoch, so earlier times are clamped just past it."""
    return stream.withColumn(
        output_col, greatest(time_col, timestamp_seconds(lit(1)))
    ).withWatermark(output_col, delay)
