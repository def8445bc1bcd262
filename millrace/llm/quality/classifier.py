"""A quality classifier: an additive model that uses only features extracted from the text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, struct, xxhash64

from millrace.llm.common.blocks import map_text_blocks
from millrace.llm.common.columns import doc_id, doc_text, sample_by_key
from millrace.llm.quality.additive_model import AdditiveModel
from millrace.llm.quality.features import FEATURES, extract_text_features

MAX_EXAMPLES = 30_000
THRESHOLD = 0.5


def train_classifier(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> AdditiveModel:
    """Train on a sample of at most ``max_examples`` documents, given a ``label`` of 0 or 1 per ``doc_id``.

    Only the sampled labels are broadcast, and only the sampled documents' features are collected. The sample
    depends only on the ids. Null labels and labels without a matching document are ignored. An id with both
    labels yields one example for each, and duplicate examples are removed.
    """
    sort_keys = xxhash64("doc_id"), "label"
    valid_labels = (
        labels.select(doc_id(), col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .dropna()
    )
    sampled_labels = (
        sample_by_key(valid_labels, max_examples, col("doc_id"))
        .orderBy(*sort_keys)
        .limit(max_examples)
    )
    examples = (
        docs.select(doc_id(), doc_text())
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "label",
            map_text_blocks(col("text"), _extract_feature_lists, "array<double>").alias(
                "features"
            ),
        )
        .distinct()
        .orderBy(*sort_keys, "features")
        .limit(max_examples)
        .toArrow()
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return AdditiveModel.fit(feature_matrix, examples["label"].to_numpy())


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the probability of label 1 for the full text. Null and empty texts are scored with all-zero features."""
    return map_text_blocks(
        text,
        lambda texts: pa.array(model.probabilities(extract_text_features(texts))),
        "double",
    )


def classify(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and the ``predicted`` label (1 if ``score >= threshold``) for every row."""
    scored = docs.select(doc_id(), quality_score(doc_text(), model).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows for which ``classify`` predicts 1, without a shuffle."""
    scored = docs.select(
        struct("*").alias("row"), quality_score(doc_text(), model).alias("score")
    )
    return scored.filter(col("score") >= threshold).select("row.*")


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * len(FEATURES), extract_text_features(texts).ravel()
    )
