"""Estimate a text's domain probabilities from its words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, lit

from millrace.llm.common.blocks import iter_text_blocks
from millrace.llm.common.columns import doc_text, draw
from millrace.llm.common.words import WordSpans

MAX_EXAMPLES = 20_000
MAX_DOMAINS = 256

# Fallback domain for a classifier fitted without any labelled text.
UNKNOWN = "unknown"

_SLOT_BITS = 15


@dataclass(frozen=True)
class DomainClassifier:
    """Naive Bayes over hashed words, with one row of ``log_likelihoods`` for each of the ``domains``."""

    domains: tuple[str, ...]
    log_priors: np.ndarray
    log_likelihoods: np.ndarray

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> DomainClassifier:
        """Train to predict ``domain`` from ``text``, sampling about ``max_examples`` rows split evenly across domains.

        Priors are computed from all labelled rows, not just the sample. Rows with a null domain are ignored.
        """
        examples_df = labelled_df.select(
            doc_text(), col("domain").cast("string")
        ).dropna(subset="domain")
        domain_sizes = dict(
            sorted(
                examples_df.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect()
            )
        ) or {UNKNOWN: 1}
        if len(domain_sizes) > MAX_DOMAINS:
            raise ValueError(f"the labels name more than {MAX_DOMAINS} domains")

        domain_size = create_map(
            *[lit(part) for entry in domain_sizes.items() for part in entry]
        )[col("domain")]
        observed_counts = (
            examples_df.filter(
                draw(0, col("text")) * domain_size < max_examples / len(domain_sizes)
            )
            .mapInArrow(
                partial(_count_words, domains=list(domain_sizes)),
                "cell bigint, count bigint",
            )
            .groupBy("cell")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        smoothed_counts = np.ones((len(domain_sizes), 1 << _SLOT_BITS))
        smoothed_counts.flat[observed_counts["cell"].to_numpy()] += observed_counts[
            "count"
        ].to_numpy()
        likelihoods = smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True)
        return cls(
            tuple(domain_sizes),
            np.log(list(domain_sizes.values())),
            np.log(likelihoods).astype(np.float32),
        )

    def posteriors(self, words: WordSpans) -> np.ndarray:
        """Return one row of domain probabilities per text, summing to 1. A text with no words gets the priors.

        Words are far from independent, so the log-likelihood of n words is divided by sqrt(n).
        This gives a text that falls between two domains partial membership in both.
        """
        slots = _hash_to_slots(words)
        num_texts = len(words.counts)
        text_log_likelihoods = np.column_stack(
            [
                np.bincount(words.owner, row[slots], num_texts)
                for row in self.log_likelihoods
            ]
        )
        scores = (
            self.log_priors
            + text_log_likelihoods / np.sqrt(np.maximum(words.counts, 1))[:, None]
        )
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return exp_scores / exp_scores.sum(axis=1, keepdims=True)


def _hash_to_slots(words: WordSpans) -> np.ndarray:
    return (words.hashes() >> (64 - _SLOT_BITS)).view(np.int64)


def _count_words(
    batches: Iterator[pa.RecordBatch], domains: list[str]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(len(domains) << _SLOT_BITS, np.int64)
    for block in iter_text_blocks(batches):
        words = WordSpans(block["text"])
        domain_idx = pc.index_in(block["domain"], pa.array(domains)).to_numpy()
        np.add.at(
            counts, domain_idx[words.owner] << _SLOT_BITS | _hash_to_slots(words), 1
        )
    cells = np.flatnonzero(counts)
    yield pa.record_batch({"cell": cells, "count": counts[cells]})
