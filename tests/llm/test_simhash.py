import itertools
import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from millrace.llm.dedup.bit_planes import find_close_pairs
from millrace.llm.dedup.simhash import (
    bucket_masks,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicates,
)
from tests.llm.corpora import (
    documents,
    collect_filtered_documents,
    edge_case_rows,
    generate_text,
    row_multiset,
    with_clashing_columns,
    words_of,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in words_of(text)]
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def classes(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def cluster_by_hamming_distance(radius, fingerprints):
    pairs = itertools.combinations(set(fingerprints), 2)
    return classes(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= radius],
    )


def expected_report(rows):
    fingerprints = [
        (row[0], to_signed_int64(reference_fingerprint(row[1]))) for row in rows
    ]
    clusters = cluster_by_hamming_distance(4, [value for _, value in fingerprints])
    return Counter(
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, value in fingerprints
                    if value in clusters[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in fingerprints
    )


def make_clustered_fingerprints(seed, clusters, members, flips):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(clusters)]
    noise_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, flips)))
        for _ in range(members)
    ]
    return [rng.choice(centres) ^ mask for mask in noise_masks]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 8, 31])
def test_bit_sliced_comparison_matches_brute_force_within_each_group(radius):
    fingerprints = make_clustered_fingerprints(radius, clusters=4, members=400, flips=6)
    group_ends = np.repeat([1, 64, 65, 300, 400], [1, 63, 1, 235, 100])
    actual = [
        pair
        for a, b in find_close_pairs(
            np.array(fingerprints, np.uint64), group_ends, radius
        )
        for pair in zip(a, b)
    ]
    assert sorted(actual) == [
        (a, b)
        for a in range(400)
        for b in range(a + 1, group_ends[a])
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


@pytest.mark.parametrize(("count", "tables"), [(10**5, 5), (10**8, 15), (10**11, 35)])
def test_close_fingerprints_share_a_bucket_at_any_corpus_size(count, tables):
    masks = bucket_masks(count, 4, 2048)
    rng = random.Random(count)
    assert len(masks) == tables
    for _ in range(2000):
        differing_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(differing_bits & mask == 0 for mask in masks)


def test_tiling_skewed_buckets_preserves_connected_components(spark):
    fingerprints = {
        to_signed_int64(value)
        for value in make_clustered_fingerprints(1, clusters=2, members=900, flips=7)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    edges = build_fingerprint_edges(fingerprints_df, tile_rows=32).collect()
    assert classes(fingerprints, edges) == cluster_by_hamming_distance(4, fingerprints)


def test_near_duplicates_are_clustered_transitively(spark, eager_splitting):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(40)]
    words = words_of(generate_text(0, 300))
    for step in range(40):
        words[7 * step] = "EDITED"
        rows += [
            (100 + step, " ".join(words)),
            (200 + step, generate_text(1, 300).upper()),
        ]
    report = row_multiset(find_near_duplicates(documents(spark, rows)))
    assert report == expected_report(rows)
    assert {component for doc_id, _, component in report if doc_id >= 200} == {1}
    assert (
        len({component for doc_id, _, component in report if 100 <= doc_id < 200}) < 20
    )


def test_handles_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, edge_case_rows()))
    expected = expected_report(edge_case_rows())
    assert row_multiset(find_near_duplicates(docs)) == expected
    dropped_indices = (1, 4, 5, 6, 8)
    expected_retained = Counter(
        row for i, row in enumerate(edge_case_rows()) if i not in dropped_indices
    )
    assert collect_filtered_documents(drop_near_duplicates(docs)) == expected_retained


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
