"""Build hash-partitioned n-gram count tables and join them back to the documents' n-grams.

A corpus has about as many distinct n-grams as words, so one row per n-gram would shuffle many times
the corpus size. Each row is instead a chunk: a sorted run of 64-bit n-gram keys and their counts, at about
seven bytes per entry. A chunk covers one partition (``part``) of the hash range, and is a slice of an
``owner``'s count list for a wider ``shard`` of that range. Each n-gram appears once per owner, so even the most
frequent is not a hot key. Chunks get smaller as the corpus grows, so they are always packed and read in bulk.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from millrace.llm.common.words import from_byte_buffer, to_byte_buffer

# Maximum chunks per count list, so that the payload outweighs the per-row overhead at any corpus size.
FAN_OUT = 4096

# Each aggregation group holds about as much data as this many count lists, regardless of corpus size.
_LISTS_PER_GROUP = 3

# ``narrow`` holds integers of a few bytes each. Its maximum value is an escape code for the next 8-byte ``wide`` value.
_PACKED_RUN_TYPE = "struct<narrow: binary, wide: binary>"
_STEP_BYTES, _COUNT_BYTES = 6, 1

TOTAL_COUNTS_SCHEMA = (
    f"owner bigint, shard bigint, part bigint, counts {_PACKED_RUN_TYPE}"
)
_CHUNKS_SCHEMA = f"{TOTAL_COUNTS_SCHEMA}, steps {_PACKED_RUN_TYPE}"


class SortedKeys:
    """A stable ascending sort ``order`` of hashes. ``is_first`` marks where each ``distinct`` key starts in it."""

    def __init__(self, keys: np.ndarray):
        # Sorting values is several times faster than an argsort, so store each key's index in its low bits.
        index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
        indexed_keys = keys & ~index_mask
        indexed_keys |= np.arange(len(keys), dtype=np.uint64)
        indexed_keys.sort()
        indexed_keys &= index_mask
        self.order = indexed_keys.view(np.int64)
        keys = keys[self.order]
        # The few keys that differ only in those low bits may still be out of order.
        if (keys[1:] < keys[:-1]).any():
            corrected_order = np.argsort(keys, kind="stable")
            self.order = self.order[corrected_order]
            keys = keys[corrected_order]
        self.is_first = is_run_start(keys)
        self.distinct = keys[self.is_first]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which are aligned with the input keys, by distinct key."""
        is_run_end = np.roll(self.is_first, -1)
        return np.diff(
            np.cumsum(values[self.order])[is_run_end], prepend=values.dtype.type(0)
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct key to one value per input key, in input order."""
        expanded = np.empty(len(self.order), values.dtype)
        expanded[self.order] = values[assign_run_ids(self.is_first)]
        return expanded


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def assign_run_ids(is_start: np.ndarray) -> np.ndarray:
    """Return the zero-based run id of each element, given a mask of run starts."""
    run_ids = is_start.astype(np.int64)
    run_ids[:1] = 0
    return np.cumsum(run_ids, out=run_ids)


def compute_total_counts(
    df: DataFrame,
    extract_counts: Callable[[pa.StructScalar], tuple[np.ndarray, np.ndarray]],
    n_owners: int,
    fan_out: int = FAN_OUT,
) -> DataFrame:
    """Return the total count across all owners for each owner's keys, as ``TOTAL_COUNTS_SCHEMA`` rows.

    ``df`` has one row per ``owner``, from which ``extract_counts`` returns distinct, ascending keys and their
    counts. An owner's totals, when sorted by ``part``, are aligned with its keys.
    """
    n_partitions = _num_chunks(n_owners, fan_out)

    def build_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                yield _split_into_chunks(
                    row["owner"].as_py(), 0, *extract_counts(row), n_partitions
                )

    return _compute_chunk_totals(
        df.mapInArrow(build_chunks, _CHUNKS_SCHEMA), n_owners, n_partitions, fan_out
    )


def unpack_total_counts(totals: pa.Table) -> np.ndarray:
    """Decode the totals in one count list's ``TOTAL_COUNTS_SCHEMA`` rows, in key order."""
    return _unpack_runs(totals.sort_by("part")["counts"], _COUNT_BYTES)[0]


def pack(values: np.ndarray) -> bytes:
    """Compress unsigned integers with zstd, grouping bytes of equal significance into byte planes."""
    width = max((int(values.max(initial=0)).bit_length() + 7) // 8, 1)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    stream = zstandard.ZstdCompressor(level=1).compressobj(planes.size)
    blocks = [
        stream.compress(plane.tobytes())
        + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join([bytes([width]), *blocks, stream.flush()])


def unpack(packed: bytes) -> np.ndarray:
    """Decompress integers written by ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed[1:]), np.uint8).reshape(
        packed[0], -1
    )
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_idx, plane in enumerate(planes):
        values[:, byte_idx] = plane
    return values.view("<u8").ravel()


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress ascending keys."""
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_keys(packed: bytes) -> np.ndarray:
    """Decode keys written by ``pack_keys``."""
    return np.cumsum(unpack(packed))


def _num_chunks(n_owners: int, fan_out: int) -> int:
    """Return the number of chunks to split each owner's count list into."""
    return min(math.ceil(max(n_owners, 1) / _LISTS_PER_GROUP), fan_out)


def _compute_chunk_totals(
    parcels: DataFrame, n_owners: int, n_partitions: int, fan_out: int
) -> DataFrame:
    """Compute each chunk's totals. Oversized partitions are pre-aggregated by hash bucket of owners (``team``)."""
    n_buckets = math.ceil(n_owners / (fan_out * _LISTS_PER_GROUP))
    if n_buckets <= 1:
        return parcels.groupBy("part").applyInArrow(
            _sum_and_join_partition, TOTAL_COUNTS_SCHEMA
        )
    grouped = parcels.withColumn(
        "team", pmod(xxhash64("owner"), lit(n_buckets))
    ).groupBy("team", "part")
    n_subpartitions = n_partitions * _num_chunks(n_buckets, fan_out)
    partial_counts = grouped.applyInArrow(
        lambda group: _merge_chunks(group, n_subpartitions), _CHUNKS_SCHEMA
    )
    totals = _compute_chunk_totals(partial_counts, n_buckets, n_subpartitions, fan_out)
    return grouped.cogroup(totals.groupBy("owner", "shard")).applyInArrow(
        _join_chunk_totals, TOTAL_COUNTS_SCHEMA
    )


def _sum_and_join_partition(parcels: pa.Table) -> pa.Table:
    """Aggregate one partition of the count table and join the totals to its chunks while both are in memory."""
    keys, counts, offsets = _entries(parcels)
    return _build_total_rows(parcels, keys.spread(keys.sums(counts)), offsets)


def _merge_chunks(parcels: pa.Table, n_partitions: int) -> pa.Table:
    """Aggregate a bucket's chunks into one count list and split it into new chunks."""
    keys, counts, _ = _entries(parcels)
    bucket = parcels["team"][0].as_py()
    shard = parcels["part"][0].as_py()
    return pa.table(
        _split_into_chunks(
            bucket, shard, keys.distinct, keys.sums(counts), n_partitions
        )
    )


def _join_chunk_totals(parcels: pa.Table, totals: pa.Table) -> pa.Table:
    """Join a bucket's chunks to the totals for its pre-aggregated count list."""
    keys, _, offsets = _entries(parcels)
    return _build_total_rows(parcels, keys.spread(unpack_total_counts(totals)), offsets)


def _build_total_rows(
    parcels: pa.Table, counts: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return parcels.select(["owner", "shard", "part"]).append_column(
        "counts", _pack_runs(counts, offsets, _COUNT_BYTES)
    )


def _split_into_chunks(
    owner: int, shard: int, keys: np.ndarray, counts: np.ndarray, n_partitions: int
) -> pa.RecordBatch:
    """Split a count list by equal-width partitions of the hash range. Each chunk's keys are delta-encoded from 0."""
    partition_ids = ((keys >> 32) * np.uint64(n_partitions) >> 32).view(np.int64)
    starts = np.flatnonzero(is_run_start(partition_ids))
    deltas = np.diff(keys, prepend=np.uint64(0))
    offsets = np.append(starts, len(keys))
    deltas[starts] = keys[starts]
    return pa.record_batch(
        {
            "owner": np.full(len(starts), owner),
            "shard": np.full(len(starts), shard),
            "part": partition_ids[starts],
            "counts": _pack_runs(counts, offsets, _COUNT_BYTES),
            "steps": _pack_runs(deltas, offsets, _STEP_BYTES),
        }
    )


def _entries(parcels: pa.Table) -> tuple[SortedKeys, np.ndarray, np.ndarray]:
    """Decode chunks into their concatenated keys and counts, plus the chunk offsets."""
    deltas, offsets = _unpack_runs(parcels["steps"], _STEP_BYTES)
    deltas[offsets[1:-1]] -= np.add.reduceat(deltas, offsets[:-1])[:-1]
    return (
        SortedKeys(np.cumsum(deltas, out=deltas)),
        _unpack_runs(parcels["counts"], _COUNT_BYTES)[0],
        offsets,
    )


def _pack_runs(values: np.ndarray, offsets: np.ndarray, width: int) -> pa.StructArray:
    """Pack unsigned integers into one ``_PACKED_RUN_TYPE`` per offset range. Most should fit in ``width`` bytes."""
    values = values.astype("<u8", copy=False)
    escape = np.uint64((1 << 8 * width) - 1)
    escaped = np.flatnonzero(values >= escape)
    low_bytes = np.ndarray(
        len(values), f"V{width}", np.minimum(values, escape), strides=8
    ).copy()
    narrow = from_byte_buffer(low_bytes.view(np.uint8), offsets * width)
    wide = from_byte_buffer(
        values[escaped].view(np.uint8), np.searchsorted(escaped, offsets) * 8
    )
    return pa.StructArray.from_arrays([narrow, wide], ["narrow", "wide"])


def _unpack_runs(runs: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Decode the values and offsets written by ``_pack_runs``."""
    (narrow, offsets), (wide, _) = (
        to_byte_buffer(field.combine_chunks()) for field in runs.flatten()
    )
    escape = np.uint64((1 << 8 * width) - 1)
    values = (
        np.ndarray(len(narrow) // width, "<u8", np.pad(narrow, (0, 8)), strides=width)
        & escape
    )
    values[values == escape] = wide.view("<u8")
    return values, offsets // width
