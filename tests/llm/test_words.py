import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.llm.common.blocks import iter_text_blocks
from millrace.llm.common.columns import split_words
from millrace.llm.common.key_filter import KeyBloomFilter
from millrace.llm.common.words import (
    WordSpans,
    byte_slices,
    window_hashes,
    window_starts,
)
from millrace.scratch import TemporaryFolder
from tests.llm.corpora import documents, edge_case_rows, words_of

TEXTS = st.lists(st.text("ab é\t\n\x0b\x00\u00a0", max_size=40), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_spans_handle_sliced_arrays(texts):
    spans = WordSpans(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert byte_slices(spans.data, spans.starts, spans.ends) == expected
    assert spans.counts.tolist() == [len(words_of(text)) for text in texts]
    assert spans.spaced()[0].tobytes() == b"".join(word + b" " for word in expected)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_windows_are_equal(texts, window_size):
    spans = WordSpans(pa.array(texts, pa.string()))
    all_words = [word for text in texts for word in words_of(text)]
    starts = window_starts(spans.counts, window_size)
    hashes = window_hashes(spans.hashes(), window_size)[starts]
    windows = [tuple(all_words[start : start + window_size]) for start in starts]
    assert len(set(zip(hashes, windows))) == len(set(hashes)) == len(set(windows))


def test_long_word_hashes_are_sensitive_to_single_byte_and_order_changes():
    words = ["a" * position + "b" + "a" * (40 - position) for position in range(41)] + [
        "a" * size for size in range(1, 42)
    ]
    assert len(np.unique(WordSpans(pa.array(words)).hashes())) == len(words)


def test_text_blocks_preserve_rows_and_have_bounded_size():
    texts = ["x" * size for size in (0, 500, 30, 2000, 0, 0, 700, 700, 1)]
    batches = [
        pa.record_batch({"text": texts[start : start + 2]})
        for start in range(0, len(texts), 2)
    ]
    blocks = [block["text"].to_pylist() for block in iter_text_blocks(batches, 1000)]
    assert [text for block in blocks for text in block] == texts
    assert len(blocks) == 3 and all(
        sum(map(len, block[:-1])) < 1000 for block in blocks
    )


def test_split_words_matches_python_reference(spark):
    rows = (
        documents(spark, edge_case_rows())
        .dropna(subset="text")
        .select("text", split_words(col("text")))
        .collect()
    )
    assert all(words == words_of(text) for text, words in rows)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    with TemporaryFolder(spark, "test") as temp_dir:
        bloom_filter = KeyBloomFilter(spark.range(0, 30_000, 3), col("id"), temp_dir)
        matched_keys, unmatched_keys = (
            {key for (key,) in df.collect()}
            for df in bloom_filter.split(spark.range(30_000), col("id"))
        )
    assert matched_keys >= set(range(0, 30_000, 3)) and len(matched_keys) < 10_010
    assert unmatched_keys == set(range(30_000)) - matched_keys
