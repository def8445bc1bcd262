"""DataFrame and Column helpers shared by most operators."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_json,
    get,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.types import StructType

LOG_POSITION_COLUMNS = ("log_partition", "log_offset")
LOG_ORDER = ("log_offset", "log_partition")
SEQ_TYPE = "struct<position:bigint,tiebreak:int>"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots or backticks."""
    return col(quoted(name))


def quoted(name: str) -> str:
    """Quote and escape a name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def seq(position: Column, tiebreak: Column | None = None) -> Column:
    """Build the sequence key that orders writes. Rows carry it because shuffles don't preserve row order."""
    return struct(
        position.cast("bigint").alias("position"),
        lit(tiebreak).cast("int").alias("tiebreak"),
    )


def log_seq() -> Column:
    """Return the sequence key for log order: by offset, then by partition."""
    return seq(col("log_offset"), col("log_partition"))


def initial_seq() -> Column:
    """Return the sequence key for pre-existing data, which sorts before every other ``seq``."""
    return seq(lit(None))


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that is evaluated exactly once per row.

    Catalyst inlines an ordinary column's expression into every filter that it pushes down.
    Wrapping the value in a generator blocks that predicate pushdown.
    """
    return rows.select("*", explode(array(value)).alias(name))


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR as a balanced tree, since a long chain would overflow Catalyst's stack."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    return any_of(conditions[: len(conditions) // 2]) | any_of(
        conditions[len(conditions) // 2 :]
    )


def with_range_bucket(
    rows: DataFrame,
    name: str,
    value: Column,
    splits: Sequence,
    split_type: str = "double",
) -> DataFrame:
    """Add a bucket index: the number of ascending ``splits`` less than ``value``, or 0 for null.

    Each binary search step is a separate projection, which keeps the search within codegen.
    """
    split_array = from_json(lit(json.dumps(list(splits))), f"array<{split_type}>")
    bucket = col(name)
    rows = rows.withColumns({"_sought": value, name: lit(0)})
    for step in (2**power for power in reversed(range(len(splits).bit_length()))):
        is_above_split = get(split_array, bucket + step - 1) < col("_sought")
        rows = rows.withColumn(
            name, when(is_above_split, bucket + step).otherwise(bucket)
        )
    return rows.drop("_sought")


def latest(rows: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the highest ``order`` for each key, using partial aggregation before the shuffle."""
    non_keys = [column(name) for name in rows.columns if name not in keys]
    return (
        rows.groupBy(*keys)
        .agg(max_by(struct(*non_keys), order).alias("_winner"))
        .select(*keys, "_winner.*")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by name. All must have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .limit(0)
        .select(lit(None).cast(struct_type).alias("row"))
        .select("row.*")
    )
