import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from millrace.llm.quality import robust_covariance
from millrace.llm.quality.robust_covariance import RobustCovariance, chi_square_quantile
from millrace.llm.quality.rules import (
    STATISTICS,
    evaluate_quality_rules,
    compute_text_statistics,
)
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    edge_case_rows,
    generate_text,
    row_multiset,
    with_clashing_columns,
    words_of,
)


def reference_statistics(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
    )


def test_statistics_match_brute_force(spark):
    texts = [
        "a b c",
        "a a a a",
        "a b c d a b c",
        "ab c d a bc d",
        "x\n \n \nx\nx \n\r\nx",
        "<#é😀>|&%$*!",
        "a b",
        "a",
    ]
    statistics = compute_text_statistics(documents(spark, enumerate(texts)))
    expected = Counter(
        (doc_id, *reference_statistics(text)) for doc_id, text in enumerate(texts)
    )
    assert row_multiset(statistics, "doc_id", *STATISTICS) == expected
    assert_no_python_udfs(statistics)


def test_chi_square_quantiles_match_reference_values():
    expected = {(0.95, 1): 3.841, (0.975, 4): 11.143, (0.5, 2): 1.386}
    assert {case: round(chi_square_quantile(*case), 3) for case in expected} == expected


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_estimates_are_robust_to_20_percent_outliers(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(robust_covariance, "_BROADCAST_ROWS", broadcast_rows)
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 1.6], [1.6, 4]])
    means, frames = {"a": (0, 0), "b": (50, -3)}, []
    for group, mean in means.items():
        inliers = rng.multivariate_normal(mean, covariance, 4000)
        outliers = rng.normal((5, -6), 0.5, (1000, 2))
        frames.append(
            pd.DataFrame(
                np.vstack([inliers, outliers + mean]), columns=["x0", "x1"]
            ).assign(group=group)
        )
    estimates = (
        RobustCovariance((0.01, 0.01))
        .fit(spark.createDataFrame(pd.concat(frames)))
        .collect()
    )

    assert len(estimates) == 2
    for row in estimates:
        cholesky_factor = np.array([[row.l0_0, 0], [row.l1_0, row.l1_1]])
        assert (row.m0, row.m1) == pytest.approx(means[row.group], abs=0.12)
        assert cholesky_factor @ cholesky_factor.T == pytest.approx(
            covariance, rel=0.15
        )


def test_outliers_are_detected_per_language_and_source(spark):
    long_words = "kalomiter ansoru depinost terkami"
    rows = [(i, generate_text(i, 150), "en", "web") for i in range(80)]
    rows += [
        (100 + i, generate_text(i, 150, long_words + " ruansode ostkapin"), "de", "web")
        for i in range(80)
    ]
    outliers = {
        1000: (generate_text(1, 150, long_words + " ruansode ostkapin"), "en", "web"),
        1001: (generate_text(2, 150).replace(" ", " | "), "en", "web"),
        1002: (
            generate_text(3, 150).replace(" ", "### "),
            "en",
            "a source with one text",
        ),
        1003: (generate_text(4, 150) + "\nMenu" * 60, "en", "web"),
    }
    rows += [(doc_id, *row) for doc_id, row in outliers.items()]
    rows += [
        (2000, generate_text(5, 3000), "en", "web"),
        (2001, generate_text(6, 150), "en", None),
    ]
    report = evaluate_quality_rules(documents(spark, rows))
    assert row_multiset(report.where("NOT kept"), "doc_id", "base_failed") == Counter(
        (doc_id, False) for doc_id in outliers
    )
    assert_no_python_udfs(report)


def test_only_base_rules_apply_when_edge_case_rows_are_too_few_to_fit(spark):
    half_repeated = " ".join([*map(str, range(25)), *["x"] * 25])
    rows = [
        *edge_case_rows(),
        (20, half_repeated),
        (21, half_repeated + " x"),
        (22, generate_text(22, 49)),
    ]
    expected = Counter()
    for doc_id, text, *_ in rows:
        statistics = reference_statistics(text)
        failed = statistics[0] < 50 or 100 * statistics[4] > 50 * statistics[0]
        expected[doc_id, *statistics, failed, not failed, None] += 1
    assert (
        row_multiset(
            evaluate_quality_rules(with_clashing_columns(documents(spark, rows)))
        )
        == expected
    )


def test_keeps_source_with_only_identical_documents(spark):
    report = evaluate_quality_rules(
        documents(
            spark, [(doc_id, generate_text(1, 80), "en", "web") for doc_id in range(60)]
        )
    )
    assert row_multiset(report, "kept") == {(True,): 60}


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality_rules(documents(spark, [])).collect() == []
