"""Training corpus pipeline: quality filtering, exact and near deduplication, data mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage except
the last preserves all input columns, including any extra ones. Null text is treated as empty, null ids
rank last when choosing which duplicate to keep, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from millrace.llm.dedup.exact import drop_exact_duplicates
from millrace.llm.dedup.simhash import drop_near_duplicates
from millrace.llm.plans.inputs import (
    load_byte_vocabulary,
    train_quality_model,
    read_table,
    fit_training_mixture,
)
from millrace.llm.quality.classifier import drop_low_quality
from millrace.llm.tokens.bpe import round_trip
from millrace.scratch import TemporaryFolder


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a classifier trained on the labelled documents in ``sf_dir``. Keep all rows if none are labelled."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the row with the smallest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the smallest id in each cluster of similar SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the target language and source weights. Rows without a source keep their share."""
    return fit_training_mixture(docs).resample(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return ``doc_id``, ``n_tokens``, ``ids`` and the SHA-256 of the decoded text."""
    return round_trip(docs, load_byte_vocabulary()).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the documents in ``sf_dir``, materializing intermediate results in shared storage."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    previous_dir = None
    for name, stage in intermediate_stages:
        stage_dir = TemporaryFolder(spark, name)
        docs = stage_dir.save(stage(spark, docs, sf_dir))
        if previous_dir:
            previous_dir.discard()
        previous_dir = stage_dir
    return final_stage(spark, docs, sf_dir)
