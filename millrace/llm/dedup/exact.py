"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length, then by prefix hash. Only documents that still share a group are read
again to hash their full text. The first two stages process 20 bytes per document. Each is
pre-aggregated and passes its candidate groups on as a broadcast Bloom filter of bounded size, so a
very large group of duplicates is never shuffled to a single task.

Two texts are duplicates if they are identical after collapsing each whitespace run to a single space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from millrace.llm.common.columns import (
    doc_id,
    doc_text,
    id_sort_key,
    normalise_whitespace,
)
from millrace.llm.common.key_filter import KeyBloomFilter
from millrace.operators.common.skew import lookup
from millrace.scratch import TemporaryFolder, materialize

PREFIX_CHARS = 256


def text_digest(text: Column) -> Column:
    """Return the SHA-256 hex digest of the whitespace-normalised text."""
    return sha2(normalise_whitespace(text), 256)


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS, **extra_cols: Column
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and any ``extra_cols`` for every row.

    Exactly one row per duplicate group is marked as kept: the one with the smallest id (nulls last),
    even if that row is itself duplicated. Null and empty texts belong to the same group.
    """
    df = docs.select(
        doc_id(),
        doc_text(),
        *[column.alias(name) for name, column in extra_cols.items()],
    )
    df = build_duplicate_candidate_filter(docs, prefix_chars).mark(
        df, doc_id(), "_survives"
    )
    digest = when(col("_survives"), unhex(text_digest(col("text")))).alias("_digest")
    row_id = monotonically_increasing_id().alias("_row")
    hashed = materialize(df.select("doc_id", row_id, digest, *extra_cols), "digests")

    row_key = struct("doc_id", "_row")
    candidates = hashed.filter(col("_digest").isNotNull())
    groups = candidates.groupBy("_digest").agg(
        min_by(row_key, id_sort_key(col("doc_id"), col("_row"))).alias("_keeper"),
        count("*").alias("_size"),
    )
    unique_docs = hashed.filter(col("_digest").isNull()).withColumns(
        {"_keeper": row_key, "_size": lit(1).cast("bigint")}
    )
    # Materialize before joining: on a direct join with the aggregation, AQE can't split groups too small to be salted.
    return (
        lookup(
            candidates, materialize(groups, "groups"), ["_digest"], ["_row"], "inner"
        )
        .unionByName(unique_docs)
        .select(
            "doc_id",
            col("_keeper.doc_id").alias("keep_id"),
            col("_size").alias("group_size"),
            (col("_keeper._row") == col("_row")).alias("kept"),
            *extra_cols,
        )
    )


def drop_exact_duplicates(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept.

    Only duplicate candidates are shuffled, one row per group per task.
    """
    df = docs.select(doc_id(), doc_text(), struct("*").alias("row"))
    candidates, unique_docs = build_duplicate_candidate_filter(
        docs, prefix_chars
    ).split(df, doc_id())
    deduplicated = candidates.groupBy(text_digest(col("text"))).agg(
        min_by("row", id_sort_key(doc_id())).alias("row")
    )
    return unique_docs.select("row").union(deduplicated.select("row")).select("row.*")


def build_duplicate_candidate_filter(
    docs: DataFrame, prefix_chars: int = PREFIX_CHARS
) -> KeyBloomFilter:
    """Build a Bloom filter over the ids of documents with the same length and prefix as another document."""
    spark = docs.sparkSession
    text = normalise_whitespace(doc_text())
    length = octet_length(text).alias("length")
    prefix_hash = xxhash64(substring(text, 1, prefix_chars))
    with TemporaryFolder(spark, "refinement") as temp_folder:
        candidates = temp_folder.save(
            docs.select(doc_id(), length, prefix_hash.alias("prefix"))
        )
        for key_cols in (["length"], ["length", "prefix"]):
            duplicate_keys = (
                candidates.groupBy(*key_cols).count().filter(col("count") > 1)
            )
            candidates, _ = KeyBloomFilter(
                duplicate_keys, struct(*key_cols), temp_folder
            ).split(candidates, struct(*key_cols))
        return KeyBloomFilter(candidates, doc_id(), TemporaryFolder(spark, "survivors"))
