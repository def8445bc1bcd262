"""Near-duplicate detection with SimHash fingerprints and bit-sliced comparison.

Fingerprints are deduplicated, then bucketed so that any two within the Hamming radius share at least
one bucket. Buckets too large for one task are split into tiles. Each task runs a bit-sliced comparison
on its tiles and emits a spanning forest instead of all matching pairs, which preserves connectivity.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from millrace.llm.common.blocks import map_text_blocks
from millrace.llm.common.columns import doc_id, doc_key, doc_text, id_sort_key
from millrace.llm.common.key_filter import KeyBloomFilter
from millrace.llm.common.words import (
    WordSpans,
    byte_slices,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
)
from millrace.llm.dedup.bit_planes import find_close_pairs
from millrace.operators.common.components import connected_components, union_components
from millrace.operators.common.skew import broadcast_if_small, lookup
from millrace.scratch import TemporaryFolder, materialize

SHINGLE_WORDS = 4
HAMMING_RADIUS = 4
TILE_ROWS = 2048

_SEED = 42

# Limit on hash tables (buckets per fingerprint) when adding tables to reduce bucket size.
_MAX_TABLES = 128


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash: the bits that are set in over half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    return map_text_blocks(
        text, partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits. ``component_id``
    is the smallest id in the connected component, and is null only if all of its ids are null. Texts
    with no words are connected to each other, as are duplicate rows.
    """
    members = _assign_components(docs, shingle_words, radius)
    return members.select(
        "doc_key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = HAMMING_RADIUS
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicates`` component: the one with the smallest id, nulls last."""
    temp_folder = TemporaryFolder(docs.sparkSession, "keepers")
    members = _assign_components(docs, shingle_words, radius)
    members = temp_folder.save(
        members.select(
            "doc_key", "size", (col("doc_key") == col("keeper")).alias("stays")
        )
    )
    candidate_filter = KeyBloomFilter(
        members.filter(col("size") > 1), col("doc_key.doc_id"), temp_folder
    )
    candidates, unique_docs = candidate_filter.split(
        docs.select(doc_id(), doc_key(), struct("*").alias("row")), doc_id()
    )
    deduplicated = candidates.join(
        members.filter("stays"), "doc_key", "left_semi"
    ).dropDuplicates(["doc_key"])
    return unique_docs.select("row").union(deduplicated.select("row")).select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, radius: int = HAMMING_RADIUS, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges ``(a, b)`` that give the same connected components as all pairs within ``radius``.

    The input must be materialized and have distinct ``fingerprint`` values.
    """
    if not 0 <= radius < 64:
        raise ValueError(f"the radius must be from 0 to 63, not {radius}")
    fingerprint_col = col("fingerprint")
    masks = bucket_masks(fingerprints.count(), radius, tile_rows)
    bucket_keys = [
        xxhash64(lit(table), fingerprint_col.bitwiseAND(mask))
        for table, mask in enumerate(masks)
    ]
    bucketed = fingerprints.select(
        fingerprint_col, explode(array(*bucket_keys)).alias("bucket")
    )
    salt_counts = bucketed.groupBy("bucket").agg(
        ceil(2 * count("*") / tile_rows).alias("parts")
    )
    skewed_buckets = broadcast_if_small(
        materialize(salt_counts.filter(col("parts") > 2), "buckets")
    )

    # Salt skewed buckets and create one tile per pair of salts. Other buckets get two salts, and so a single tile.
    num_salts = coalesce("parts", lit(2))
    salt = pmod(xxhash64(fingerprint_col), num_salts)
    other_salt = pmod(salt + col("step"), num_salts)
    return (
        bucketed.join(skewed_buckets, "bucket", "left")
        .withColumn("step", explode(sequence(lit(1), num_salts - 1)))
        .select(
            xxhash64(
                "bucket", least(salt, other_salt), greatest(salt, other_salt)
            ).alias("tile"),
            fingerprint_col,
        )
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(partial(_find_tile_edges, radius=radius), "a bigint, b bigint")
    )


def bucket_masks(num_rows: int, radius: int, tile_rows: int) -> list[int]:
    """Return bit masks, as signed integers, such that any two fingerprints within ``radius`` match under at least one.

    The bits are split into bands. At most ``radius`` bands can differ, so each mask excludes that many.
    More bands give more masks but smaller buckets, so the band count grows with ``num_rows``.
    """
    bands = radius + 1
    while (
        num_rows / 2 ** (64 - 64 * radius / bands) > tile_rows / 2
        and math.comb(bands + 1, radius) <= _MAX_TABLES
    ):
        bands += 1
    band_masks = [
        (1 << 64 * (band + 1) // bands) - (1 << 64 * band // bands)
        for band in range(bands)
    ]
    unsigned_masks = [
        sum(combination)
        for combination in itertools.combinations(band_masks, bands - radius)
    ]
    return np.array(unsigned_masks, np.uint64).view(np.int64).tolist()


def _assign_components(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """Return each row's ``doc_key`` and ``fingerprint`` with its component's ``size`` and canonical key (``keeper``)."""
    fingerprints = docs.select(
        doc_key(), fingerprint(doc_text(), shingle_words).alias("fingerprint")
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    canonical_key = min_by(
        "keeper", id_sort_key(col("keeper.doc_id"), col("keeper.text_hash"))
    )
    agg_exprs = canonical_key.alias("keeper"), F.sum("size").alias("size")
    with TemporaryFolder(docs.sparkSession, "links") as temp_folder:
        singletons = fingerprints.select(
            "fingerprint", col("doc_key").alias("keeper"), lit(1).alias("size")
        )
        distinct_fingerprints = temp_folder.save(
            singletons.groupBy("fingerprint").agg(*agg_exprs)
        )
        # Materialize the edges. Otherwise each task starts a second Python worker, which its executor keeps alive.
        edges = temp_folder.save(build_fingerprint_edges(distinct_fingerprints, radius))
        labels = connected_components(edges).toDF("fingerprint", "component")
        duplicates = temp_folder.save(
            distinct_fingerprints.join(labels, "fingerprint", "left")
            .filter(col("component").isNotNull() | (col("size") > 1))
            .withColumn("component", coalesce("component", "fingerprint"))
        )
        components = duplicates.groupBy("component").agg(*agg_exprs)
        assignments = lookup(
            duplicates.select("fingerprint", "component"),
            components,
            ["component"],
            ["fingerprint"],
        )
        assignments = materialize(assignments.drop("component"), "classes")
    return lookup(fingerprints, assignments, ["fingerprint"], ["doc_key"]).withColumns(
        {"keeper": coalesce("keeper", "doc_key"), "size": coalesce("size", lit(1))}
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = WordSpans(pc.ascii_lower(texts))
    buffer, word_offsets = words.spaced()
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    shingle_starts = concat_ranges(words.offsets[:-1], shingle_counts)
    shingle_ends = np.minimum(
        shingle_starts + shingle_words,
        words.offsets[1:][lengths_to_run_ids(shingle_counts)],
    )
    shingles = byte_slices(
        buffer, word_offsets[shingle_starts], word_offsets[shingle_ends] - 1
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(_SEED)),
        np.uint64,
        len(shingles),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(shingle_counts)
    hash_offsets = lengths_to_offsets(shingle_counts)[non_empty]
    threshold = (shingle_counts[non_empty] // 2).astype(np.uint64)
    for bit in range(32):
        # Count two bit positions per pass, one in each 32-bit half of the sum.
        packed_counts = np.add.reduceat(hashes >> bit & 0x1_0000_0001, hash_offsets)
        low_bit = (packed_counts & 0xFFFF_FFFF) > threshold
        high_bit = (packed_counts >> 32) > threshold
        fingerprints[non_empty] |= (low_bit | high_bit.astype(np.uint64) << 32) << bit
    return pa.array(fingerprints.view(np.int64))


def _find_tile_edges(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in _rebatch_by_tile(batches):
        tiles = batch["tile"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        roots = np.arange(len(batch))
        for a, b in find_close_pairs(
            fingerprints.view(np.uint64), np.searchsorted(tiles, tiles, "right"), radius
        ):
            roots = union_components(roots, a, b)
        is_non_root = fingerprints != fingerprints[roots]
        yield pa.record_batch(
            {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
        )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile spans two batches. The input must be sorted by tile."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        if last_tile_start:
            yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending
