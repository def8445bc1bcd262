"""Soft-membership mixing: fit per-document sampling rates to match target domain and source weights.

A document's tokens (here, its words) count towards each domain in proportion to the classifier's posterior,
and fully towards its source. The rates minimise the squared errors of the expected token totals, each divided
by the corresponding corpus total. They are initialised to 1 and fitted by projected gradient descent.

Each step is one aggregation over a narrow table. A document's gradient is its memberships times that step's
residuals, so the residual history defines the whole model: any rate can be recomputed from it, and no table
of rates has to be rewritten. Source residuals are stored in a table, so the number of sources is unbounded.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    struct,
    when,
    zip_with,
)

from millrace.functions.numbers import double_array_literal
from millrace.llm.common.blocks import map_text_blocks
from millrace.llm.common.columns import doc_id, doc_key, doc_text, draw
from millrace.llm.common.words import WordSpans
from millrace.llm.mixing.domains import DomainClassifier
from millrace.operators.common.skew import BROADCAST_BYTES, lookup
from millrace.scratch import TemporaryFolder, materialize

MAX_RATE = 4.0

# Target weights by name, or a function that maps a token count (a number or a Column) to a weight.
Weights = Mapping[str, float] | Callable[[Any], Any]

# Domains and sources each contribute at most 1 to the curvature, so any step size below 1 reduces the loss.
_STEP_SIZE = 2 / 3

# Broadcast overhead per source, excluding its name and steps.
_SOURCE_BYTES = 64


def temperature_weights(exponent: float) -> Weights:
    """Weight by token count raised to ``exponent``: 1 keeps the original proportions and 0 makes them uniform."""
    return lambda tokens: tokens**exponent


@dataclass(frozen=True)
class Mixture:
    """A fitted model of per-document sampling rates.

    ``targets``, ``expected`` and each array in ``steps`` have one entry per classifier domain.
    ``sources`` is a materialized table with the ``target``, ``expected`` and ``steps`` of each ``origin.source``.
    It is broadcast if it has at most ``broadcast_steps`` steps, a threshold derived from its measured size.
    """

    classifier: DomainClassifier
    sources: DataFrame
    targets: np.ndarray
    expected: np.ndarray
    broadcast_steps: int
    max_rate: float = MAX_RATE
    steps: tuple[np.ndarray, ...] = ()

    def report(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Return ``doc_id``, ``source``, ``n_tokens``, ``posteriors``, ``rate`` and ``copies`` for each row.

        ``copies`` is the stochastically rounded rate. The rounding depends only on the seed, id and text,
        so duplicate rows get the same result. A null or empty text has no tokens but still gets a rate.
        Rates for a source not seen during fitting depend only on its documents' domains.
        """
        rated_df = self.with_rate(
            docs.select(
                doc_id(), _random_draw(seed), *_membership_columns(self.classifier)
            ),
            "draw",
        )
        return rated_df.select(
            "doc_id", "origin.source", "member.*", "rate", _copy_count().alias("copies")
        )

    def resample(self, docs: DataFrame, seed: int = 0) -> DataFrame:
        """Emit each row ``copies`` times, as computed by ``report``. No shuffle is needed if the sources can be broadcast."""
        memberships_df = docs.select(
            struct("*").alias("row"),
            _random_draw(seed),
            *_membership_columns(self.classifier),
        )
        repeats = explode(array_repeat(lit(0), _copy_count()))
        return (
            self.with_rate(memberships_df, "draw")
            .select("row", repeats)
            .select("row.*")
        )

    def with_rate(self, memberships_df: DataFrame, salt_column: str) -> DataFrame:
        """Add ``rate`` to rows with ``origin`` and ``member``. A shuffle join salts skewed sources by ``salt_column``."""
        source_steps_df = self.sources.select("origin", "steps")
        if len(self.steps) <= self.broadcast_steps:
            joined_df = memberships_df.join(
                broadcast(source_steps_df), "origin", "left"
            )
        else:
            joined_df = lookup(
                memberships_df, source_steps_df, ["origin"], [salt_column]
            )

        def compute_rate_update(domain_steps: Column, source_step: Column) -> Column:
            terms = zip_with(
                "member.posteriors",
                domain_steps,
                lambda posterior, step: posterior * step,
            )
            return aggregate(
                terms, coalesce(source_step, lit(0.0)), lambda acc, term: acc + term
            )

        def apply_projected_update(rate: Column, update: Column) -> Column:
            return least(greatest(rate + update, lit(0.0)), lit(float(self.max_rate)))

        steps = array(
            *[double_array_literal(step.tolist()) for step in self.steps]
        ).cast("array<array<double>>")
        updates = zip_with(
            steps, coalesce("steps", double_array_literal([])), compute_rate_update
        )
        return joined_df.withColumn(
            "rate", aggregate(updates, lit(1.0), apply_projected_update)
        )


def fit_mixture(
    docs: DataFrame,
    classifier: DomainClassifier,
    domain_weights: Weights,
    source_weights: Weights | None = None,
    total_tokens: float | None = None,
    max_rate: float = MAX_RATE,
    tolerance: float = 0.001,
    max_steps: int = 200,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> Mixture:
    """Fit sampling rates in [0, ``max_rate``] that yield ``total_tokens``, by default the corpus token count.

    Weighted domains split their combined share of the tokens by weight, and unweighted domains keep their
    original shares. Sources work the same way, and a null source is never weighted. Weights for names with
    no tokens are ignored. Fitting stops when every total is within ``tolerance`` of its target, relative
    to its original corpus total, or as close as the rate bounds allow.
    If the sources table exceeds ``broadcast_bytes``, a salted shuffle join is used, with the same result.
    """
    num_domains = len(classifier.domains)
    with TemporaryFolder(docs.sparkSession, "memberships") as temp_dir:
        memberships_df = temp_dir.save(
            docs.select(
                *_membership_columns(classifier),
                monotonically_increasing_id().alias("place"),
            )
        )
        baseline_df = temp_dir.save(
            _source_totals(memberships_df.withColumn("rate", lit(1.0)), num_domains)
        )
        source_bytes = F.sum(
            coalesce(octet_length("origin.source"), lit(0)) + _SOURCE_BYTES
        )
        domain_tokens, num_sources, size_bytes = baseline_df.agg(
            _domain_totals(num_domains), count("*"), source_bytes
        ).first()

        domain_tokens = np.array(domain_tokens)
        scale = (
            1.0
            if total_tokens is None
            else total_tokens / max(float(domain_tokens.sum()), 1.0)
        )
        mixture = Mixture(
            classifier,
            sources=_compute_source_targets(baseline_df, source_weights or {}, scale),
            targets=scale
            * _compute_domain_targets(
                classifier.domains, domain_tokens, domain_weights
            ),
            expected=domain_tokens,
            broadcast_steps=(broadcast_bytes - (size_bytes or 0))
            // (8 * max(num_sources, 1)),
            max_rate=max_rate,
        )
        domain_sizes, previous_loss = np.maximum(domain_tokens, 1), np.inf
        for _ in range(max_steps):
            mixture, loss, max_residual = _run_descent_step(
                mixture, memberships_df, domain_sizes, temp_dir
            )
            if max_residual <= tolerance or loss >= previous_loss * (1 - tolerance):
                break
            previous_loss = loss
        return replace(
            mixture, sources=materialize(mixture.sources.drop("by_domain"), "sources")
        )


def _run_descent_step(
    mixture: Mixture,
    memberships_df: DataFrame,
    domain_sizes: np.ndarray,
    temp_dir: TemporaryFolder,
) -> tuple[Mixture, float, float]:
    """Run one gradient descent step and return the updated mixture, its loss and its largest relative residual."""
    source_residual = (col("target") - col("expected")) / col("size")
    source_steps = array_append("steps", _STEP_SIZE * source_residual).alias("steps")
    sources_df = mixture.sources.select("origin", "size", "target", source_steps)
    domain_step = _STEP_SIZE * (mixture.targets - mixture.expected) / domain_sizes
    mixture = replace(mixture, sources=sources_df, steps=(*mixture.steps, domain_step))

    sources_df = temp_dir.save(
        _source_totals(
            mixture.with_rate(memberships_df, "place"), len(domain_sizes)
        ).join(sources_df, "origin")
    )
    metrics = (
        _domain_totals(len(domain_sizes)),
        F.sum(source_residual * source_residual * col("size")),
        F.max(F.abs(source_residual)),
    )
    expected, loss, max_residual = sources_df.agg(*metrics).first()
    domain_residuals = (mixture.targets - expected) / domain_sizes
    mixture = replace(mixture, sources=sources_df, expected=np.array(expected))
    return (
        mixture,
        (loss or 0) + float(domain_residuals**2 @ domain_sizes),
        max(max_residual or 0, float(abs(domain_residuals).max())),
    )


def _membership_columns(classifier: DomainClassifier) -> list[Column]:
    """Build the ``origin`` column (the source as a non-null join key) and ``member`` (token count and posteriors)."""

    def classify(texts: pa.Array) -> pa.Array:
        words = WordSpans(texts)
        posteriors = classifier.posteriors(words)
        posterior_lists = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * posteriors.shape[1], posteriors.ravel()
        )
        return pa.StructArray.from_arrays(
            [words.counts, posterior_lists], ["n_tokens", "posteriors"]
        )

    membership = map_text_blocks(
        doc_text(), classify, "struct<n_tokens:bigint,posteriors:array<double>>"
    )
    return [
        struct(col("source").cast("string").alias("source")).alias("origin"),
        membership.alias("member"),
    ]


def _random_draw(seed: int) -> Column:
    return draw(seed, doc_key()).alias("draw")


def _copy_count() -> Column:
    return floor(col("rate") + col("draw")).cast("int")


def _source_totals(rated_df: DataFrame, domains: int) -> DataFrame:
    """Sum the rate-weighted token counts for each ``origin``, in total (``expected``) and ``by_domain``."""
    tokens_df = rated_df.select(
        "origin",
        "member.posteriors",
        (col("member.n_tokens") * col("rate")).alias("tokens"),
    )
    by_domain = array(
        *[expr(f"sum(tokens * posteriors[{domain}])") for domain in range(domains)]
    )
    return tokens_df.groupBy("origin").agg(
        F.sum("tokens").alias("expected"), by_domain.alias("by_domain")
    )


def _domain_totals(domains: int) -> Column:
    return array(
        *[expr(f"coalesce(sum(by_domain[{domain}]), 0d)") for domain in range(domains)]
    )


def _compute_domain_targets(
    names: tuple[str, ...], tokens: np.ndarray, weights: Weights
) -> np.ndarray:
    """Compute target token counts by redistributing the weighted domains' tokens in proportion to their weights."""
    weighted_idx = [
        i
        for i, name in enumerate(names)
        if tokens[i] >= 1 and (callable(weights) or name in weights)
    ]
    weight_values = np.array(
        [
            weights(tokens[i]) if callable(weights) else weights[names[i]]
            for i in weighted_idx
        ],
        float,
    )
    _require_non_negative_weight(weight_values.min(initial=0))
    targets = tokens.copy()
    targets[weighted_idx] = (
        tokens[weighted_idx].sum() * weight_values / (weight_values.sum() or 1)
    )
    return targets


def _compute_source_targets(
    baseline_df: DataFrame, weights: Weights, scale: float
) -> DataFrame:
    """Redistribute the weighted sources' tokens by weight, adding ``target``, ``size`` and empty ``steps`` columns."""
    tokens = col("expected")
    sources_df = baseline_df.withColumn("source", col("origin.source"))
    if callable(weights):
        sources_df = sources_df.withColumn(
            "weight", lit(weights(tokens)).cast("double")
        )
    else:
        schema = pa.schema({"source": pa.string(), "weight": pa.float64()})
        weights_table = pa.table([list(weights), list(weights.values())], schema=schema)
        sources_df = sources_df.join(
            baseline_df.sparkSession.createDataFrame(weights_table), "source", "left"
        )
    weight = when(col("source").isNotNull() & (tokens >= 1), col("weight"))
    pooled_tokens, total_weight, min_weight = sources_df.agg(
        F.sum(when(weight.isNotNull(), tokens)), F.sum(weight), F.min(weight)
    ).first()
    _require_non_negative_weight(min_weight or 0)
    return sources_df.select(
        "origin",
        "expected",
        (
            scale
            * coalesce(weight * ((pooled_tokens or 0) / (total_weight or 1)), tokens)
        ).alias("target"),
        greatest(tokens, lit(1.0)).alias("size"),
        double_array_literal([]).alias("steps"),
    )


def _require_non_negative_weight(min_weight: float) -> None:
    if min_weight < 0:
        raise ValueError("weights can't be negative")
