import re
from collections import Counter, defaultdict

from pyspark.sql.functions import col

from millrace.llm.dedup.exact import (
    drop_exact_duplicates,
    find_exact_duplicates,
    build_duplicate_candidate_filter,
)
from tests.llm.corpora import (
    assert_no_python_udfs,
    documents,
    collect_filtered_documents,
    edge_case_rows,
    row_multiset,
    with_clashing_columns,
)


def group_duplicates(rows):
    """Group rows by whitespace-normalized text, with the row to keep first in each group."""
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row[1] or "")].append(row)
    return groups.values()


def expected_report(rows):
    return Counter(
        (row[0], group[0][0], len(group), i == 0)
        for group in group_duplicates(rows)
        for i, row in enumerate(group)
    )


def test_normalization_only_collapses_whitespace(spark):
    texts = [
        "a b",
        "a \t\n b",
        "a\x0bb",
        " a b",
        "a b ",
        "A b",
        "a\u00a0b",
        "\r\na  b",
        "a b\n",
        "ab",
    ]
    report = find_exact_duplicates(documents(spark, enumerate(texts)))
    assert [
        keep_id for _, keep_id in sorted(row_multiset(report, "doc_id", "keep_id"))
    ] == [0, 0, 0, 3, 4, 5, 6, 3, 4, 9]
    assert_no_python_udfs(report)


def test_candidate_filter_prunes_texts_with_unique_length_or_prefix(spark):
    texts = [
        "a length of its own",
        "abcd same",
        "wxyz same",
        "pref differs",
        "pref deviant",
        "a copy",
        "a  copy",
    ]
    docs = documents(spark, enumerate(texts))
    candidates, _ = build_duplicate_candidate_filter(docs, prefix_chars=4).split(
        docs, col("doc_id")
    )
    assert sorted(row_multiset(candidates, "doc_id")) == [(3,), (4,), (5,), (6,)]
    assert row_multiset(find_exact_duplicates(docs, prefix_chars=4)) == expected_report(
        list(enumerate(texts))
    )


def test_splits_skewed_duplicate_group(spark, eager_splitting):
    rows = [
        (doc_id, "hot" if doc_id % 3 == 2 else f"text {doc_id % 700}")
        for doc_id in range(3000)
    ]
    assert row_multiset(
        find_exact_duplicates(documents(spark, rows))
    ) == expected_report(rows)


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    assert row_multiset(find_exact_duplicates(docs)) == expected_report(
        edge_case_rows()
    )
    deduplicated_df = drop_exact_duplicates(docs)
    assert collect_filtered_documents(deduplicated_df) == Counter(
        group[0] for group in group_duplicates(edge_case_rows())
    )
    assert_no_python_udfs(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
