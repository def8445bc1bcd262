"""Validate the built-in queries on the sample tables against equivalent SQL, reference tokenizers and labels."""

import hashlib
import itertools
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm.plans import inputs, queries
from millrace.plans.equivalent_sql import equivalent_sql
from tests.comparing import assert_same_result, run_sql
from tests.llm import test_simhash
from tests.llm.corpora import row_multiset
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.llm.test_quality_rules import reference_statistics
from tests.llm.test_token_store import reference_token_ids


@pytest.fixture(scope="module")
def corpus(small_tables):
    return (
        pq.read_table(f"{small_tables}/documents.parquet")
        .sort_by("doc_id")
        .to_pandas()
        .set_index("doc_id")
    )


@pytest.fixture(scope="module")
def quality(small_tables):
    return (
        pq.read_table(f"{small_tables}/labels.parquet")
        .to_pandas()
        .set_index("doc_id")
        .quality
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.repeated_passages, queries.trigram_scores]
)
def test_query_matches_equivalent_sql(spark, small_tables, query):
    assert_same_result(
        query(spark, small_tables), run_sql(equivalent_sql(query), small_tables)
    )


def test_bpe_digests(spark, small_tables, corpus):
    encoded = corpus.text.map(make_tiktoken_encoder(inputs.load_byte_vocabulary()))
    assert row_multiset(queries.bpe_round_trip(spark, small_tables)) == Counter(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(corpus.text[doc_id]))
        for doc_id, ids in encoded.items()
    )


def test_simhash_components(spark, small_tables, corpus):
    expected = test_simhash.expected_report(list(corpus.text.items()))
    assert row_multiset(queries.simhash_components(spark, small_tables)) == Counter(
        (doc_id, f"{fingerprint % 2**64:016x}", component)
        for doc_id, fingerprint, component in expected
    )


def test_token_checksums(spark, small_tables, corpus):
    encoded = reference_token_ids(inputs.WORD_TOKENIZER_FILE, list(corpus.text))
    offsets = itertools.accumulate(map(len, encoded), initial=0)
    assert row_multiset(queries.packed_token_ids(spark, small_tables)) == Counter(
        (doc_id, offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, offset, ids in zip(corpus.index, offsets, encoded)
    )


def test_quality_rules_match_quality_labels(spark, small_tables, corpus, quality):
    report = (
        queries.quality_outliers(spark, small_tables)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert report.iloc[:, :5].values.tolist() == [
        list(reference_statistics(text)) for text in corpus.text
    ]
    labelled = report.join(quality, how="inner").query("not base_failed")
    assert (labelled.kept == (labelled.quality == 1)).all()


def test_classifier_accuracy_on_held_out_documents(
    spark, small_tables, corpus, quality
):
    scores = (
        queries.quality_scores(spark, small_tables)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert list(scores.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in corpus.index
    ]
    held_out = scores.join(quality, how="inner").query("held_out")
    assert (held_out.predicted == held_out.quality).mean() >= 0.95


def test_mixture_matches_production_weights(spark, small_tables, corpus):
    rates = (
        queries.mixture_rates(spark, small_tables)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    assert (rates.domain == corpus.lang).mean() > 0.95
    token_shares = (rates.n_tokens * rates.rate).groupby(
        corpus.lang
    ).sum() / rates.n_tokens.sum()
    assert token_shares.to_dict() == pytest.approx(inputs.LANGUAGE_WEIGHTS, abs=0.01)
