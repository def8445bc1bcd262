"""Hot key detection and skew-tolerant joins.

Skew statistics only affect how rows are distributed across tasks. Results never depend on them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from millrace.functions.numbers import double_array_literal

# Groups up to this size are never split: processing them in one task is faster than planning a split.
MIN_ROWS_SETTING = "spark.millrace.skew.minGroupRows"
DEFAULT_MIN_ROWS = 20_000

# Maximum size of a broadcast table, measured with its rows serialized as JSON.
BROADCAST_BYTES = 8 << 20

_BUCKETS_PER_TASK = 4
_MAX_BUCKETS = 4096
_SAMPLES_PER_BUCKET = 200


@dataclass(frozen=True)
class SkewProfile:
    """Key distribution statistics for a table.

    The table is modeled as a few equal-sized buckets per shuffle partition, and a key is hot if
    its rows exceed one bucket. The bucket count therefore bounds the length of ``heavy_hashes`` and ``cuts``.
    """

    keys: Sequence[str]
    heavy_hashes: Sequence[int] = ()
    heaviest_shares: int = 1
    cuts: Sequence[float] = ()

    def is_heavy(self) -> Column:
        return (
            xxhash64(*self.keys).isin(*self.heavy_hashes)
            if self.heavy_hashes
            else lit(False)
        )


def measure_skew(
    df: DataFrame, keys: Sequence[str], position: str | None = None
) -> SkewProfile:
    """Detect hot keys and estimate bucket boundaries from quantiles of the numeric ``position`` column.

    This triggers Spark jobs, so ``df`` should be cached or materialized.
    """
    conf = df.sparkSession.conf
    min_rows = int(conf.get(MIN_ROWS_SETTING, str(DEFAULT_MIN_ROWS)))
    num_buckets = min(
        _BUCKETS_PER_TASK * int(conf.get("spark.sql.shuffle.partitions")), _MAX_BUCKETS
    )
    row_count = df.count()
    if row_count <= min_rows:
        return SkewProfile(keys)

    fraction = min(1.0, _SAMPLES_PER_BUCKET * num_buckets / row_count)
    hashed_df = df.select(
        xxhash64(*keys).alias("key"),
        (col(position) if position else lit(0)).alias("position"),
    )
    top_keys, boundaries = (
        hashed_df.sample(fraction, seed=0)
        .agg(
            expr(f"approx_top_k(key, {num_buckets}, {16 * num_buckets})"),
            percentile_approx(
                "position",
                double_array_literal(
                    [bucket / num_buckets for bucket in range(1, num_buckets)]
                ),
                16 * num_buckets,
            ),
        )
        .first()
    )
    estimated_counts = {entry["item"]: entry["count"] / fraction for entry in top_keys}
    hot_hashes = sorted(
        key
        for key, count in estimated_counts.items()
        if count > max(row_count / num_buckets, min_rows)
    )
    if not hot_hashes:
        return SkewProfile(keys)
    return SkewProfile(
        keys,
        hot_hashes,
        math.ceil(max(estimated_counts.values()) * num_buckets / row_count),
        sorted(set(boundaries or ())),
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join a cached or materialized ``df`` to a ``lookup_df`` of any size with one row per join key.

    Hot keys are salted with a hash of ``salt_cols`` to spread them across tasks, and only the
    lookup rows for those keys are replicated. ``how`` must be ``left`` or ``inner``.
    """
    skew = measure_skew(df, keys)
    if not skew.heavy_hashes:
        return df.join(lookup_df, list(keys), how)
    num_salts = when(
        skew.is_heavy(), _BUCKETS_PER_TASK * skew.heaviest_shares
    ).otherwise(1)
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_cols), num_salts))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is at most ``max_bytes``.

    Larger DataFrames use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    (size_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return broadcast(df) if (size_bytes or 0) <= max_bytes else df
