import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.llm.quality import backoff
from millrace.llm.quality.backoff import compute_backoff_scores
from millrace.llm.quality.ngram_counts import (
    SortedKeys,
    unpack_total_counts,
    pack,
    pack_keys,
    compute_total_counts,
    unpack,
    unpack_keys,
)
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)


def ngrams(texts, order):
    """Count all n-grams up to ``order``, counting the empty n-gram once per word."""
    return Counter(
        tuple(words[i : i + length])
        for words in map(words_of, texts)
        for length in range(order + 1)
        for i in range(len(words) - max(length, 1) + 1)
    )


def brute_force_scores(rows, order=3, training=None):
    corpus_counts = ngrams(
        [row[1] for row in (rows if training is None else training)], order
    )
    scores = []
    for doc_id, text, *_ in rows:
        held_out_counts, words = ngrams(
            [text] if training is None else [], order
        ), words_of(text)

        def score(ngram):
            count, context_count = (
                corpus_counts[key] - held_out_counts[key] for key in (ngram, ngram[:-1])
            )
            return (
                count / context_count
                if count
                else 0.4
                * (score(ngram[1:]) if ngram[1:] else 1 / max(context_count, 1))
            )

        log_scores = [
            math.log(score(tuple(words[max(i + 1 - order, 0) : i + 1])))
            for i in range(len(words))
        ]
        scores.append(
            (
                doc_id,
                len(words),
                sum(log_scores),
                math.exp(-sum(log_scores) / len(log_scores)) if log_scores else None,
            )
        )
    return scores


def assert_same_scores(actual, expected):
    actual, expected = (
        sorted(map(tuple, rows), key=lambda row: repr(row[:2]))
        for rows in (actual.collect(), expected)
    )
    assert actual == [
        (*row[:2], *[value and pytest.approx(value, rel=1e-9) for value in row[2:]])
        for row in expected
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.uint64))).tolist() == values
    assert unpack_keys(
        pack_keys(np.array(sorted(values), np.uint64))
    ).tolist() == sorted(values)


def test_scores_back_off_to_lower_order_ngrams(spark):
    training = documents(spark, [(1, "a b c a b d"), (2, "b c e")])
    (row,) = compute_backoff_scores(
        documents(spark, [(7, "a b c e a z")]), training
    ).collect()
    word_scores = [2 / 9, 2 / 2, 1 / 2, 1 / 2, 0.4 * 0.4 * 2 / 9, 0.4 * 0.4 * 0.4 / 9]
    assert tuple(row) == pytest.approx(
        (7, 6, math.log(math.prod(word_scores)), math.prod(word_scores) ** (-1 / 6))
    )


@pytest.mark.parametrize(("order", "fan_out"), [(4, 512), (2, 4)])
def test_multi_block_scores_match_brute_force_at_any_fan_out(spark, order, fan_out):
    rows = [
        (doc_id, generate_text(doc_id % 70, 3 * doc_id, "ka lo mi"))
        for doc_id in range(90)
    ]
    actual = compute_backoff_scores(
        documents(spark, rows), order=order, block_bytes=3000, fan_out=fan_out
    )
    assert_same_scores(actual, brute_force_scores(rows, order))


def test_each_block_is_exploded_once_even_with_multi_level_aggregation(
    spark, monkeypatch
):
    explode_calls = spark.sparkContext.accumulator(0)
    original_explode = backoff._explode

    def counting_explode(*args, **kwargs):
        explode_calls.add(1)
        return original_explode(*args, **kwargs)

    monkeypatch.setattr(backoff, "_explode", counting_explode)
    rows = [(doc_id, generate_text(doc_id, 40, "ka lo mi")) for doc_id in range(30)]
    call_counts = []
    for fan_out in (512, 2):
        explode_calls.value = 0
        actual = compute_backoff_scores(
            documents(spark, rows), order=1, block_bytes=1, fan_out=fan_out
        )
        assert_same_scores(actual, brute_force_scores(rows, 1))
        call_counts.append(explode_calls.value)
    assert call_counts[0] == call_counts[1] > 0


@pytest.mark.parametrize("fan_out", [512, 2])
def test_total_counts_of_any_size_align_with_input_keys(spark, fan_out):
    def make_counts(owner):
        keys = [0, 1, 2**48 - 1, 2**48, 2**63, 2**64 - 1, *range(2, 2**64, 2**59 + 1)]
        counts = [0, 1, 254, 255, 256, 2**40]
        return {
            key: counts[i % 6]
            for i, key in enumerate(sorted(keys))
            if owner and (i * owner + i // 5) % 3
        }

    def get_keys_and_counts(row):
        local_counts = make_counts(row["owner"].as_py())
        return np.array(list(local_counts), np.uint64), np.array(
            list(local_counts.values()), np.uint64
        )

    expected_totals = sum(
        (Counter(make_counts(owner)) for owner in range(40)), Counter()
    )
    actual = compute_total_counts(
        spark.range(40).toDF("owner"), get_keys_and_counts, 40, fan_out
    ).toArrow()
    for owner in range(40):
        owner_totals = actual.filter(actual["owner"].to_numpy() == owner)
        assert unpack_total_counts(owner_totals).tolist() == [
            expected_totals[key] for key in make_counts(owner)
        ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_key_sort_is_stable_and_uses_all_64_bits(values):
    keys = SortedKeys(np.array(values, np.uint64))
    counts = Counter(values)
    assert keys.order.tolist() == sorted(range(len(values)), key=values.__getitem__)
    assert keys.distinct.tolist() == sorted(counts)
    assert keys.spread(keys.sums(np.ones(len(values), np.uint64))).tolist() == [
        counts[value] for value in values
    ]


def test_leave_one_out_scoring_excludes_own_ngrams(spark):
    # The spam text is synthetic.
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(30)] + [
        (99, "buy these pills now " * 100)
    ]
    scores = compute_backoff_scores(documents(spark, rows), order=2).collect()
    assert max(scores, key=lambda row: row.perplexity).doc_id == 99


def test_handles_edge_case_rows(spark):
    assert_same_scores(
        compute_backoff_scores(
            with_clashing_columns(documents(spark, edge_case_rows()))
        ),
        brute_force_scores(edge_case_rows()),
    )


def test_handles_empty_inputs(spark):
    rows = [(1, "a b"), (2, None)]
    empty_df = documents(spark, [])
    assert compute_backoff_scores(empty_df).collect() == []
    assert_same_scores(
        compute_backoff_scores(documents(spark, rows), empty_df),
        brute_force_scores(rows, training=[]),
    )
