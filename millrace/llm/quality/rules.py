"""Quality rules: fixed base rules, then robust multivariate outlier detection, using only built-in Spark functions.

Document statistics vary by language and source, so each combination gets its own minimum covariance
determinant (MCD) estimate, and documents far from that estimate are rejected as outliers.
"""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    asin,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    length,
    lit,
    log,
    min_by,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from millrace.llm.common.columns import WHITESPACE_CHARS, doc_id, doc_text, split_words
from millrace.llm.quality.robust_covariance import RobustCovariance, chi_square_quantile
from millrace.operators.common.frames import with_column_evaluated_once
from millrace.scratch import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL_PATTERN = "[#*$%&|<>]"

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 3

# Baseline variation of good-quality prose in any corpus, as standard deviations of the four outlier features.
_MIN_STDDEVS = (0.05, 0.04, 0.14, 0.14)


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the following counts for every row, without a shuffle.

    ``n_words``; ``word_chars`` (code points in words); ``n_symbols``; ``n_lines`` (non-blank lines);
    ``n_dup_lines`` (non-blank lines that duplicate an earlier one); and ``n_repeat_words`` (words covered
    by trigrams that occur more than once in the text).
    """
    group_cols = [col(name).cast("string").alias(name) for name in ("lang", "source")]
    lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(f"[^{WHITESPACE_CHARS}]")
    )
    df = with_column_evaluated_once(
        docs.select(doc_id(), *group_cols, doc_text()), "lines", lines
    )
    df = with_column_evaluated_once(df, "words", split_words(col("text")))
    counts = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL_PATTERN)),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
    }
    df = df.withColumns({name: value.cast("bigint") for name, value in counts.items()})
    df = with_column_evaluated_once(df, "windows", _sorted_windows(col("words")))
    n_repeat_words = (
        _count_repeated_words(col("windows")).cast("bigint").alias("n_repeat_words")
    )
    return df.select("doc_id", "lang", "source", *counts, n_repeat_words)


def evaluate_quality_rules(
    docs: DataFrame,
    confidence: float = 0.9999,
    support: float = 0.75,
    min_group_docs: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and the Mahalanobis ``distance`` for every row.

    A text fails the base rules if it has too few words (including null or empty text) or too many repeated
    words. It then has a null distance and is excluded from fitting. Any other text is kept if it lies
    within the region expected to contain a ``confidence`` fraction of normally distributed documents.

    A (language, source) group with fewer than ``min_group_docs`` texts passing the base rules falls back to the
    language-level estimate, then to the corpus-level one. If the corpus also has too few, those texts are kept.
    A null language or source forms its own group, and rows are not deduplicated.
    """
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    statistics = materialize(compute_text_statistics(docs), "statistics")
    statistics = statistics.withColumn(
        "base_failed", (col("n_words") < MIN_WORDS) | too_repetitive
    )
    base_passed = ~col("base_failed")
    points = statistics.withColumns(
        {
            f"x{i}": when(base_passed, value)
            for i, value in enumerate(_outlier_features())
        }
    )
    group_keys = _grouping_levels(col("lang"), col("source"))

    estimator = RobustCovariance(_MIN_STDDEVS, support)
    estimates = estimator.fit(
        points.filter(base_passed).withColumn("group", explode(group_keys))
    )
    selected = _select_most_specific_estimates(estimates, min_group_docs)
    distances = estimator.with_distance(
        points.withColumn("group", group_keys[0]), selected, estimates.count()
    )
    is_inlier = coalesce("distance", lit(0.0)) <= chi_square_quantile(
        confidence, len(_MIN_STDDEVS)
    )
    result_cols = [
        (base_passed & is_inlier).alias("kept"),
        sqrt("distance").alias("distance"),
    ]
    return distances.select("doc_id", *STATISTICS, "base_failed", *result_cols)


def _sorted_windows(words: Column) -> Column:
    """Return each sliding window's words and start position ``at``, sorted so that duplicates are adjacent."""
    n_windows = size(words) - (_WINDOW_WORDS - 1)
    shifted = [
        F.slice(words, offset + 1, n_windows).alias(f"word{offset}")
        for offset in range(_WINDOW_WORDS)
    ]
    return when(
        n_windows > 1,
        sort_array(arrays_zip(*shifted, sequence(lit(1), n_windows).alias("at"))),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by duplicate windows in the sorted ``windows`` array."""

    def equals_next(idx: Column) -> Column:
        fields = [f"word{offset}" for offset in reversed(range(_WINDOW_WORDS))]
        return reduce(
            operator.and_,
            [windows[idx][field] == windows[idx + 1][field] for field in fields],
        )

    def get_word_positions(idx: Column) -> Column:
        return array(
            *[
                windows[idx + shift]["at"] + offset
                for shift in (0, 1)
                for offset in range(_WINDOW_WORDS)
            ]
        )

    duplicate_indices = F.filter(sequence(lit(0), size(windows) - 2), equals_next)
    covered_positions = array_distinct(
        flatten(transform(duplicate_indices, get_word_positions))
    )
    return when(windows.isNull(), 0).otherwise(size(covered_positions))


def _outlier_features() -> list[Column]:
    """Return the log of the mean word length, and three ratios with the variance-stabilizing arcsine square root applied.

    Text length is deliberately excluded: an unusually long text does not indicate low quality.
    """
    ratio_cols = [
        ("n_symbols", "word_chars"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
    ]
    log_word_length = log(try_divide("word_chars", "n_words"))
    return [
        log_word_length,
        *[asin(sqrt(try_divide(count, total))) for count, total in ratio_cols],
    ]


def _grouping_levels(lang: Column, source: Column) -> Column:
    """Return a document's group keys, most specific first: (language, source), language, and the whole corpus."""
    wildcard = lit(None).cast("string")
    return array(
        *[
            struct(
                lit(level).alias("level"),
                lang_key.alias("lang"),
                source_key.alias("source"),
            )
            for level, (lang_key, source_key) in enumerate(
                [(lang, source), (lang, wildcard), (wildcard, wildcard)]
            )
        ]
    )


def _select_most_specific_estimates(
    estimates: DataFrame, min_group_docs: int
) -> DataFrame:
    """For each language and source, select the estimate from the most specific level with enough documents."""
    scopes = explode(_grouping_levels(col("group.lang"), col("group.source"))).alias(
        "scope"
    )
    estimate = struct(*[name for name in estimates.columns if name != "group"]).alias(
        "estimate"
    )
    eligible = estimates.filter(col("size") >= min_group_docs).select(
        col("group").alias("scope"), estimate
    )
    return (
        estimates.filter(col("group.level") == 0)
        .select("group", scopes)
        .join(eligible, "scope")
        .groupBy("group")
        .agg(min_by("estimate", "scope.level").alias("estimate"))
        .select("group", "estimate.*")
    )
