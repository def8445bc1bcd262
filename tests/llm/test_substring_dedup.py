import itertools
import random
from collections import Counter

import pytest

from millrace.llm.dedup.substrings import remove_repeated_passages
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    words_of,
)


def brute_force_dedup(rows, length):
    tokenized_docs = [words_of(row[1]) for row in rows]
    windows = [
        [tuple(words[i : i + length]) for i in range(len(words) - length + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(itertools.chain(*windows))
    results = Counter()
    for row, words, doc_windows in zip(rows, tokenized_docs, windows):
        removed_indices = {
            i + offset
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(length)
        }
        boundaries = sorted(removed_indices ^ {i + 1 for i in removed_indices})
        spans = zip(boundaries[0::2], boundaries[1::2])
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[
            row[0], len(words), len(removed_indices), tuple(spans), deduplicated_text
        ] += 1
    return results


def collect_deduplicated(docs, *args):
    rows = remove_repeated_passages(docs, *args).collect()
    return Counter((*row[:3], tuple(map(tuple, row.removed)), row.text) for row in rows)


def test_removes_repeated_passage_only_if_it_spans_a_full_window(spark):
    passage = words_of(generate_text(100, 35))
    rows = [
        (1, " ".join(["first", *passage, "last"])),
        (2, "\n\t".join(["other", *passage])),
        (3, " ".join(["nearly", *passage[:34], "enough"])),
        (
            4,
            " ".join(
                [
                    *words_of(generate_text(4, 40)),
                    "between",
                    *words_of(generate_text(4, 40)),
                ]
            ),
        ),
    ]
    actual = {
        doc_id: (spans, text)
        for doc_id, _, _, spans, text in collect_deduplicated(documents(spark, rows))
    }
    assert actual == {
        1: (((1, 36),), "first last"),
        2: (((1, 36),), "other"),
        3: ((), rows[2][1]),
        4: (((0, 40), (41, 81)), "between"),
    }


def test_common_and_overlapping_passages_match_brute_force(spark):
    rng = random.Random(2)
    source_words = words_of(generate_text(0, 600))
    rows = []
    for doc_id in range(150):
        start = rng.randrange(550) if doc_id % 3 else 100
        passage = source_words[start : start + rng.randrange(20, 70)]
        prefix = generate_text(doc_id + 1, rng.randrange(60))
        suffix = generate_text(doc_id + 1000, doc_id % 50)
        rows.append((doc_id, " ".join([prefix, *passage, suffix])))
    assert collect_deduplicated(
        documents(spark, rows, partitions=5)
    ) == brute_force_dedup(rows, 35)


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(1, 1 << 20), (3, 1 << 20), (12, 400)]
)
def test_small_vocabulary_texts_match_brute_force_even_if_buckets_overflow(
    spark, length, bucket_bytes
):
    rng = random.Random(length)
    alphabet = "ab" if length > 3 else "abcdefghijklmnopqrstuvwxyz"
    rows = [
        (doc_id, " ".join(rng.choices(alphabet, k=rng.randrange(60))))
        for doc_id in range(50)
    ]
    assert collect_deduplicated(
        documents(spark, rows), length, bucket_bytes
    ) == brute_force_dedup(rows, length)


def test_handles_edge_case_rows(spark):
    assert collect_deduplicated(
        with_clashing_columns(documents(spark, edge_case_rows()))
    ) == brute_force_dedup(edge_case_rows(), 35)


def test_empty_input_returns_no_rows(spark):
    assert not collect_deduplicated(documents(spark, []))
