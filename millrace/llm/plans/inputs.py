"""Tables, tokenizers and models used by the predefined queries and pipeline stages."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, lit

from millrace.llm.mixing.domains import DomainClassifier
from millrace.llm.mixing.mixture import Mixture, fit_mixture, temperature_weights
from millrace.llm.quality.additive_model import AdditiveModel
from millrace.llm.quality.classifier import train_classifier
from millrace.llm.tokens.merge_replay import Vocabulary
from millrace.sources.parquet import ParquetSource

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"

# Target share of training tokens per language. Sources are weighted by the square root of their token count.
LANGUAGE_WEIGHTS = {"en": 0.45, "de": 0.2, "fr": 0.2, "es": 0.15}
SOURCE_EXPONENT = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of a table listed in ``TABLE_SCHEMAS``."""
    return ParquetSource(
        f"{str(data_dir).rstrip('/')}/{name}.parquet", TABLE_SCHEMAS[name]
    ).to_decode(spark)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not tokenizer_dir:
        raise RuntimeError(
            f"set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {filename}"
        )
    return Path(tokenizer_dir, filename)


def load_byte_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the byte-level vocabulary of 50,256 tokens."""
    return Vocabulary.from_rank_file(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )


def is_held_out() -> Column:
    """Return whether a document is in the holdout set: the third of documents whose labels are excluded from training."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_quality_model(spark: SparkSession, data_dir: str) -> AdditiveModel:
    """Train the quality classifier on the documents and labels in ``data_dir``, excluding the holdout set."""
    labels_df = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .withColumnRenamed("quality", "label")
    )
    return train_classifier(read_table(spark, data_dir, "documents"), labels_df)


def fit_training_mixture(docs: DataFrame) -> Mixture:
    """Fit sampling rates for ``docs`` using the production weights.

    The domains are languages. Rows with a ``lang`` train the classifier, but every document's membership
    is predicted from its text, so unlabelled and mixed-language documents are counted by their content.
    """
    classifier = DomainClassifier.fit(docs.select("text", col("lang").alias("domain")))
    return fit_mixture(
        docs, classifier, LANGUAGE_WEIGHTS, temperature_weights(SOURCE_EXPONENT)
    )
