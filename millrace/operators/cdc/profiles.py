"""Change log profiling: activity counts, column statistics, capture lag and key distribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    length,
    lit,
    pmod,
    when,
)

from millrace.functions.numbers import percentile_estimates
from millrace.functions.text import is_blank
from millrace.functions.times import (
    SECOND_PATTERN,
    day_of,
    millis_between,
    parse_time,
    window_start,
)
from millrace.operators.cdc.changes import DELETE, INSERT, UPDATE, is_op
from millrace.operators.common.frames import with_column_evaluated_once
from millrace.operators.common.rejects import REJECT_REASON_COLUMN
from millrace.operators.logs.records import payload_bytes

# Log2 of the number of HyperLogLog sketch buckets. Gives a standard error of 0.6%.
SKETCH_BITS = 15

_KEY_BUCKETS = 1024


def to_activity_counts(validated: DataFrame) -> DataFrame:
    """Map each validated record to its contribution to the counts for its hour and source table."""
    is_valid = col(REJECT_REASON_COLUMN).isNull()
    count_conditions = {
        "inserts": is_valid & is_op(INSERT),
        "updates": is_valid & is_op(UPDATE),
        "deletes": is_valid & is_op(DELETE),
        "rejected": ~is_valid,
    }
    return validated.select(
        window_start(col("log_time"), 3600).alias("hour_start"),
        "source_table",
        *[
            condition.cast("bigint").alias(name)
            for name, condition in count_conditions.items()
        ],
        payload_bytes().alias("payload_bytes"),
    )


def merge_activity(counts: DataFrame) -> DataFrame:
    """Sum activity counts by hour and source table."""
    keys = ("hour_start", "source_table")
    return counts.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in counts.columns if name not in keys]
    )


def profile_columns(changes: DataFrame) -> DataFrame:
    """Profile each source table's columns from its row images: first and last seen times, and value statistics."""
    value = col("value")
    column_stats = (
        changes.select(
            "source_table",
            "op_type",
            "log_time",
            explode("image").alias("column_name", "value"),
        )
        .groupBy("source_table", "column_name")
        .agg(
            F.count("*").alias("occurrences"),
            count_if(is_blank(value)).alias("blanks"),
            count_if(value.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?\z")).alias("numbers"),
            F.max(coalesce(length(value), lit(0))).cast("bigint").alias("max_length"),
            F.min("log_time").alias("first_seen"),
            F.max("log_time").alias("last_seen"),
            count_if(is_op(INSERT)).alias("inserts_with"),
        )
    )
    # Every valid change includes its key column, so that column's statistics cover the whole table.
    table_window = Window.partitionBy("source_table")
    return column_stats.withColumns(
        {
            "inserts_without": F.max("inserts_with").over(table_window)
            - col("inserts_with"),
            "added_later": day_of(col("first_seen"))
            > day_of(F.min("first_seen").over(table_window)),
        }
    ).drop("inserts_with")


def compute_capture_lag(changes: DataFrame) -> DataFrame:
    """Compute the maximum and approximate percentiles of commit-to-log lag per source table and UTC day."""
    lag = millis_between(parse_time(col("op_ts"), SECOND_PATTERN), col("log_time"))
    return (
        with_column_evaluated_once(changes, "lag", lag)
        .filter(col("lag").isNotNull())
        .groupBy("source_table", day_of(col("log_time")).alias("log_day"))
        .agg(
            F.count("*").alias("changes"),
            F.max("lag").alias("max_ms"),
            *percentile_estimates(col("lag"), (50, 95, 99), "_ms"),
        )
    )


def estimate_distinct_keys(changes: DataFrame) -> DataFrame:
    """Estimate the daily and cumulative number of distinct changed keys per source table and UTC day.

    Only fixed-size sketches are shuffled. The cumulative estimate comes from the union of the daily sketches.
    """
    daily_sketches = changes.groupBy(
        "source_table", day_of(col("log_time")).alias("log_day")
    ).agg(
        F.count("*").alias("changes"),
        hll_sketch_agg("row_key", SKETCH_BITS).alias("sketch"),
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("source_table").orderBy("log_day")
    )
    return daily_sketches.select(
        "source_table",
        "log_day",
        "changes",
        hll_sketch_estimate("sketch").alias("day_keys"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def find_hot_keys(changes: DataFrame, percent: int = 1) -> DataFrame:
    """Return keys with at least ``percent`` of a log partition's changes, with exact key and partition counts.

    A hot key also has at least that share of its hash bucket within the partition. Each bucket therefore
    emits only its few candidates plus one total for the other keys, so no task processes a whole partition.
    """
    count = col("changes")
    bucket = pmod(F.hash("row_key"), lit(_KEY_BUCKETS))
    is_candidate = (
        count * 100
        >= F.sum(count).over(Window.partitionBy("log_partition", bucket)) * percent
    )
    return (
        changes.groupBy("log_partition", "row_key")
        .agg(F.count("*").alias("changes"))
        .select(
            "log_partition", when(is_candidate, col("row_key")).alias("row_key"), count
        )
        .groupBy("log_partition", "row_key")
        .agg(F.sum(count).alias("changes"))
        .withColumn(
            "partition_changes", F.sum(count).over(Window.partitionBy("log_partition"))
        )
        .filter(
            col("row_key").isNotNull()
            & (count * 100 >= col("partition_changes") * percent)
        )
    )
