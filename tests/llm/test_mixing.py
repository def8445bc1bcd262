from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from millrace.llm.common.words import WordSpans
from millrace.llm.mixing.domains import DomainClassifier
from millrace.llm.mixing.mixture import fit_mixture, temperature_weights
from tests.llm.corpora import (
    documents,
    collect_filtered_documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)

SYLLABLES = {
    "code": "def int ret var fn",
    "law": "lex jur act sub par",
    "news": "day may re port tow",
}


def generate_domain_text(seed, domain):
    return generate_text(seed, 30 + seed % 90, SYLLABLES[domain])


@pytest.fixture(scope="module")
def classifier(spark):
    labelled = [
        (generate_domain_text(seed, domain), domain)
        for domain in SYLLABLES
        for seed in range(60)
    ]
    return DomainClassifier.fit(
        spark.createDataFrame(
            [*labelled, (None, "law"), ("text", None)], ["text", "domain"]
        )
    )


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus skewed toward the news domain and the web source."""
    domains = ["news"] * 5 + ["code", "law"]
    sources = ["web", "web", "web", "books", None]
    return documents(
        spark,
        [
            (n, generate_domain_text(n, domains[n % 7]), None, sources[n % 5])
            for n in range(100, 2200)
        ],
    )


def token_shares(mixture, docs, column="rate"):
    """Return the tokens allocated per domain and source as fractions of the corpus total, along with the report."""
    report = mixture.report(docs).toPandas()
    shares = report.n_tokens * report[column] / report.n_tokens.sum()
    domain_shares = dict(
        zip(
            mixture.classifier.domains, shares.to_numpy() @ np.vstack(report.posteriors)
        )
    )
    return (
        domain_shares | shares.groupby(report.source.fillna("none")).sum().to_dict(),
        report,
    )


def test_posteriors_are_confident_for_single_domain_texts_and_uncertain_for_mixed(
    classifier,
):
    texts = [
        generate_domain_text(500, "code"),
        generate_domain_text(501, "news"),
        "def int lex jur",
        "",
    ]
    code, news, mixed, empty = classifier.posteriors(WordSpans(pa.array(texts)))
    assert classifier.domains == ("code", "law", "news")
    assert code[0] > 0.99 and news[2] > 0.99 and min(mixed[:2]) > 0.3
    assert empty == pytest.approx(np.array([60, 61, 60]) / 181)


def test_mixture_matches_both_domain_and_source_weights(classifier, corpus):
    mixture = fit_mixture(
        corpus, classifier, {"code": 3, "law": 2, "news": 5}, temperature_weights(0)
    )
    target_shares = {
        "code": 0.3,
        "law": 0.2,
        "news": 0.5,
        "web": 0.4,
        "books": 0.4,
        "none": 0.2,
    }
    shares, report = token_shares(mixture, corpus)
    assert shares == pytest.approx(target_shares, abs=0.01)
    assert token_shares(mixture, corpus, "copies")[0] == pytest.approx(
        target_shares, abs=0.04
    )
    assert (abs(report.copies - report.rate) < 1).all()
    resampled = Counter(row.doc_id for row in mixture.resample(corpus).collect())
    assert resampled == +Counter(dict(zip(report.doc_id, report.copies)))


def test_token_budget_scales_targets_and_unlisted_domains_keep_their_share(
    classifier, corpus
):
    corpus_tokens = sum(len(words_of(row.text)) for row in corpus.collect())
    mixture = fit_mixture(
        corpus,
        classifier,
        {"code": 1, "law": 0, "poems": 9},
        total_tokens=corpus_tokens / 2,
    )
    shares, report = token_shares(mixture, corpus)
    assert [shares[name] for name in SYLLABLES] == pytest.approx(
        [1 / 7, 0, 2.5 / 7], abs=0.005
    )
    assert report.rate.min() >= 0


def test_rates_are_capped_at_max_rate_for_infeasible_targets(classifier, corpus):
    mixture = fit_mixture(
        corpus, classifier, {"code": 8, "law": 1, "news": 1}, max_rate=2
    )
    shares, report = token_shares(mixture, corpus)
    assert report.rate.max() == 2 and shares["code"] == pytest.approx(2 / 7, abs=0.005)
    assert mixture.expected[0] < mixture.targets[0] / 2 and len(mixture.steps) < 20


def test_high_cardinality_sources_are_weighted_individually(spark, classifier):
    rows = [(n, "day may " * (3 + n % 5), None, f"host-{n}") for n in range(12_000)]
    docs = documents(spark, rows)
    rates = (
        fit_mixture(docs, classifier, {}, temperature_weights(0))
        .report(docs)
        .toPandas()
    )
    assert (rates.n_tokens * rates.rate).to_numpy() == pytest.approx(
        np.full(len(rows), 10), abs=0.1
    )


def test_rates_are_unchanged_when_sources_exceed_broadcast_threshold(
    classifier, corpus, eager_splitting
):
    def compute_rates(**kwargs):
        mixture = fit_mixture(
            corpus,
            classifier,
            {"code": 1, "law": 2},
            {"web": 1, "books": 1},
            max_steps=3,
            **kwargs,
        )
        return dict(mixture.report(corpus).select("doc_id", "rate").collect())

    non_broadcast_rates = compute_rates(broadcast_bytes=0)
    assert len(
        non_broadcast_rates
    ) == corpus.count() and non_broadcast_rates == pytest.approx(compute_rates())


def test_unseen_source_falls_back_to_domain_rates(spark, classifier, corpus):
    mixture = fit_mixture(corpus, classifier, {"code": 1, "news": 1}, max_steps=2)
    unseen_docs = documents(
        spark,
        [
            (1, generate_domain_text(1, "code"), None, "new"),
            (2, generate_domain_text(2, "news"), None, "new"),
        ],
    )
    code, news = mixture.report(unseen_docs).orderBy("doc_id").collect()
    assert code.rate > 2 and 0 < news.rate < 1


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    language_classifier = DomainClassifier.fit(docs.withColumn("domain", docs.lang))
    mixture = fit_mixture(
        docs,
        language_classifier,
        temperature_weights(1),
        temperature_weights(1),
        total_tokens=2.0 * 43_540,
        max_steps=30,
    )
    report = mixture.report(docs).collect()
    assert Counter((row.doc_id, row.n_tokens) for row in report) == Counter(
        (row[0], len(words_of(row[1]))) for row in edge_case_rows()
    )
    assert all(
        0 <= row.rate <= 4 and sum(row.posteriors) == pytest.approx(1) for row in report
    )
    resampled = collect_filtered_documents(mixture.resample(docs))
    assert set(resampled) <= set(edge_case_rows()) and resampled.total() == sum(
        row.copies for row in report
    ) > len(report)


def test_handles_empty_inputs(spark):
    empty_df = documents(spark, [])
    empty_classifier = DomainClassifier.fit(
        empty_df.withColumnRenamed("lang", "domain")
    )
    assert empty_classifier.domains == ("unknown",)
    assert (
        fit_mixture(empty_df, empty_classifier, {"en": 1}, temperature_weights(0.5))
        .report(empty_df)
        .collect()
        == []
    )


def test_rejects_negative_weights(classifier, corpus):
    with pytest.raises(ValueError, match="negative"):
        fit_mixture(corpus, classifier, {"code": -1})
