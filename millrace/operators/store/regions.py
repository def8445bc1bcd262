"""Split a wide-column table into regions: row key ranges of roughly equal size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    desc,
    greatest,
    lit,
    octet_length,
    pmod,
    url_encode,
    xxhash64,
)

from millrace.operators.common.frames import with_range_bucket
from millrace.operators.store.cells import CELL_KEY

# Sampling this many rows per region gives a region size error of about two percent.
_SAMPLES_PER_REGION = 2500


def compute_row_sizes(versions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each row's ``versions`` count and UTF-8 size (``row_bytes``) from deduplicated cell versions."""
    cell_size = sum(
        octet_length(name).cast("bigint") for name in (*CELL_KEY, "cell_value")
    )
    return versions.groupBy("row_key", *group_cols).agg(
        count("*").alias("versions"), F.sum(cell_size).alias("row_bytes")
    )


def compute_region_start_keys(row_sizes: DataFrame, num_regions: int) -> list[str]:
    """Return the start keys of up to ``num_regions`` non-empty regions from materialized ``compute_row_sizes`` output.

    Split points come from a bounded sample weighted by row size. A region exceeds its target
    size by at most its last row plus the sampling error.
    """
    min_key, total_bytes = row_sizes.agg(F.min("row_key"), F.sum("row_bytes")).first()
    if not total_bytes:
        return [] if min_key is None else [min_key]
    bytes_per_sample = total_bytes / (_SAMPLES_PER_REGION * num_regions)
    is_sampled = pmod(xxhash64("row_key"), lit(1 << 40)) / (
        1 << 40
    ) * bytes_per_sample < col("row_bytes")
    samples = (
        row_sizes.filter(is_sampled)
        .select("row_key", greatest("row_bytes", lit(bytes_per_sample)))
        .collect()
    )

    target_weight = sum(weight for _, weight in samples) / num_regions
    cumulative_weight = 0.0
    start_keys = {0: min_key}
    for key, weight in sorted(samples):
        start_keys.setdefault(
            min(int(cumulative_weight / target_weight), num_regions - 1), key
        )
        cumulative_weight += weight
    return list(start_keys.values())


def sort_in_store_order(versions: DataFrame, start_keys: Sequence[str]) -> DataFrame:
    """Add ``region_no`` and the column family's ``folder`` to cell versions, and sort them in storage order.

    Versions are sorted by region, family, key and qualifier, newest first. A large region spans several tasks.
    """
    # Append NUL to make start keys inclusive: key >= start if and only if key + NUL > start.
    successor_key = concat("row_key", lit("\0"))
    bucketed = with_range_bucket(
        versions, "region_no", successor_key, start_keys[1:], "string"
    )
    sort_cols = "region_no", "folder", "row_key", "qualifier", desc("written_at")
    versions_with_folder = bucketed.withColumn(
        "folder", concat(lit("family-"), url_encode("cell_family"))
    )
    return versions_with_folder.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
