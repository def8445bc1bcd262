"""Queries that run each corpus operator on a full table, reducing long outputs to digests for easy comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat_ws,
    crc32,
    element_at,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from millrace.llm.common.columns import doc_text
from millrace.llm.dedup.exact import find_exact_duplicates, text_digest
from millrace.llm.dedup.simhash import find_near_duplicates
from millrace.llm.dedup.substrings import remove_repeated_passages
from millrace.llm.plans import inputs
from millrace.llm.quality.backoff import compute_backoff_scores
from millrace.llm.quality.classifier import classify
from millrace.llm.quality.rules import evaluate_quality_rules
from millrace.llm.tokens.bpe import round_trip
from millrace.llm.tokens.token_store import TokenStore
from millrace.llm.tokens.tokenizer import SharedTokenizer
from millrace.scratch import TemporaryFolder

END_ID = 1


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of the token ids and decoded text."""
    return round_trip(
        _read_documents(spark, data_dir), inputs.load_byte_vocabulary(tokenizer_dir)
    ).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate cluster."""
    clusters_df = find_near_duplicates(_read_documents(spark, data_dir))
    return clusters_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it is an outlier for its language and source."""
    return evaluate_quality_rules(_read_documents(spark, data_dir)).withColumn(
        "distance", F.round("distance", 4)
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, with the retained document and the shared text digest."""
    return find_exact_duplicates(
        _read_documents(spark, data_dir), text_sha256=text_digest(doc_text())
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in repeated passages and a digest of the remaining text."""
    cleaned_df = remove_repeated_passages(_read_documents(spark, data_dir))
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def mixture_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's most likely language, and its sampling rate and copy count in the production mixture."""
    docs = _read_documents(spark, data_dir)
    mixture = inputs.fit_training_mixture(docs)
    max_posterior = array_max("posteriors")
    domain = element_at(
        lit(list(mixture.classifier.domains)),
        array_position("posteriors", max_posterior).cast("int"),
    )
    rounded_columns = F.round(max_posterior, 6).alias("posterior"), F.round(
        "rate", 6
    ).alias("rate")
    return mixture.report(docs).select(
        "doc_id",
        "source",
        "n_tokens",
        domain.alias("domain"),
        *rounded_columns,
        "copies",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality classifier score and whether its label was held out of training."""
    scores_df = classify(
        _read_documents(spark, data_dir), inputs.train_quality_model(spark, data_dir)
    )
    return scores_df.select(
        "doc_id", inputs.is_held_out().alias("held_out"), "score", "predicted"
    )


def packed_token_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, read it back, and return each document's offset and checksum."""
    tokenizer = SharedTokenizer(
        spark,
        inputs.resolve_tokenizer_path(inputs.WORD_TOKENIZER_FILE, tokenizer_dir),
        by_word=True,
    )
    store = TokenStore(TemporaryFolder(spark, "tokens").path)
    store.write(_read_documents(spark, data_dir), tokenizer, END_ID)
    return store.read(spark).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def trigram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stupid-backoff score, using trigram counts from all other documents (leave-one-out)."""
    scores_df = compute_backoff_scores(_read_documents(spark, data_dir))
    return scores_df.withColumns(
        {"log_score": F.round("log_score", 4), "perplexity": F.round("perplexity", 2)}
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.read_table(spark, data_dir, "documents")
