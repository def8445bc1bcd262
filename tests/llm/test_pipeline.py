from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from millrace.llm.plans.inputs import load_byte_vocabulary
from tests.llm.corpora import (
    documents,
    collect_filtered_documents,
    edge_case_rows,
    with_clashing_columns,
)
from tests.llm.test_bpe import make_tiktoken_encoder
from tests.llm.test_simhash import cluster_by_hamming_distance, reference_fingerprint

STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_filters_deduplicates_resamples_and_encodes_documents(
    spark, small_tables
):
    texts = (
        pq.read_table(f"{small_tables}/documents.parquet")
        .to_pandas()
        .set_index("doc_id")
        .text
    )
    low_quality_ids = set(
        pq.read_table(f"{small_tables}/labels.parquet")
        .to_pandas()
        .query("quality == 0")
        .doc_id
    )
    rows = corpus_pipeline.run(spark, small_tables).collect()
    encode = make_tiktoken_encoder(load_byte_vocabulary())

    copies = Counter(row.doc_id for row in rows)
    assert all(
        row.ids == encode(texts[row.doc_id]) and row.n_tokens == len(row.ids)
        for row in rows
    )
    assert (
        len(low_quality_ids & set(copies)) <= 1
        and len(copies) > len(texts) / 2
        and max(copies.values()) > 1
    )
    clusters = cluster_by_hamming_distance(
        4, [reference_fingerprint(texts[doc_id]) for doc_id in copies]
    )
    assert [len(members) for members in clusters.values()] == [1] * len(copies)


@pytest.mark.parametrize("name", list(STAGES)[:-1])
def test_filter_stage_does_not_modify_edge_case_rows(spark, small_tables, name):
    retained_rows = collect_filtered_documents(
        STAGES[name](
            spark,
            with_clashing_columns(documents(spark, edge_case_rows())),
            small_tables,
        )
    )
    assert retained_rows and set(retained_rows) <= set(edge_case_rows())


def test_bpe_stage_encodes_all_edge_case_rows(spark, small_tables):
    encoded = STAGES["bpe_encoding"](
        spark, with_clashing_columns(documents(spark, edge_case_rows())), small_tables
    )
    actual = Counter((row.doc_id, row.n_tokens > 0) for row in encoded.collect())
    assert actual == Counter(
        (doc_id, bool(text)) for doc_id, text, *_ in edge_case_rows()
    )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, small_tables, name):
    assert STAGES[name](spark, documents(spark, []), small_tables).collect() == []
