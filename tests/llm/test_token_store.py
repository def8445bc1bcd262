import itertools
import random
import string

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from millrace.llm.plans.inputs import WORD_TOKENIZER_FILE, resolve_tokenizer_path
from millrace.llm.tokens import simple8b
from millrace.llm.tokens.token_store import TokenStore
from millrace.llm.tokens.tokenizer import SharedTokenizer
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 130)), max_size=12)


def reference_token_ids(tokenizer_file, texts):
    encodings = Tokenizer.from_file(
        str(resolve_tokenizer_path(tokenizer_file))
    ).encode_batch(texts, add_special_tokens=False)
    return [[*encoding.ids, 1] for encoding in encodings]


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@settings(deadline=None, database=None)
@given(RUNS, st.sampled_from([1, 7, 128, 1024]), st.randoms(use_true_random=True))
def test_simple8b_blocks_unpack_independently(runs, block_size, rng):
    values = [rng.getrandbits(bits) for bits, count in runs for _ in range(count)]
    words, offsets = simple8b.pack(np.array(values, np.uint64), block_size)
    assert simple8b.unpack(words).tolist() == values
    blocks = [
        simple8b.unpack(words[start:end]).tolist()
        for start, end in itertools.pairwise(offsets)
    ]
    assert blocks == [
        values[start : start + block_size]
        for start in range(0, len(values), block_size)
    ]


def test_simple8b_uses_densest_selector_and_escapes_wide_values():
    values = [0] * 120 + [1] * 60 + [2**15 - 1] * 4 + [2**15] * 3 + [2**64 - 1, 5]
    words, offsets = simple8b.pack(np.array(values, np.uint64))
    assert (words >> 60).tolist() == [
        0,
        1,
        11,
        12,
        14,
        15,
        14,
    ] and offsets.tolist() == [0, 7]
    assert words[3:].tolist() == [
        0xC080_0008_0000_8000,
        0xEFFF_FFFF_FFFF_FFFF,
        0xF << 60 | 0xF,
        0xE << 60 | 5,
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [(WORD_TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_rows_round_trip_in_order_with_reference_token_ids(
    spark, tmp_path, name, by_word
):
    rows = edge_case_rows() + [(1000 - i, generate_text(i, i)) for i in range(200)]
    store = TokenStore(str(tmp_path / "tokens"))
    store.write(
        with_clashing_columns(documents(spark, rows)),
        SharedTokenizer(spark, resolve_tokenizer_path(name), by_word),
        1,
    )
    actual = sorted(store.read(spark).collect(), key=lambda row: row.start)

    expected = zip(
        [row[0] for row in rows],
        reference_token_ids(name, [row[1] or "" for row in rows]),
    )
    assert sorted(((row.doc_id, ids_of(row)) for row in actual), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in actual] == [None] * 3 + sorted(
        row[0] for row in rows if row[0] is not None
    )
    assert [row.start + row.n_tokens for row in actual] == list(
        itertools.accumulate(map(len, map(ids_of, actual)))
    )


def test_read_range_spans_blocks_segments_and_shards(spark, tmp_path):
    texts = [generate_text(i, 900) for i in range(40)]
    store = TokenStore(str(tmp_path / "tokens"))
    tokenizer = SharedTokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER_FILE), by_word=True
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        store.write(
            documents(spark, enumerate(texts)), tokenizer, 1, segment_bytes=10_000
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert spark.read.parquet(f"{store.path}/shards").count() > 1
    token_ids = list(itertools.chain(*reference_token_ids(WORD_TOKENIZER_FILE, texts)))
    for start, end in [
        (0, 1),
        (1023, 2049),
        (5000, 50_000),
        (len(token_ids) - 3, len(token_ids) + 9),
        (7, 7),
    ]:
        chunks = sorted(store.read_range(spark, start, end).collect())
        assert list(itertools.chain(*map(ids_of, chunks))) == token_ids[start:end]


def test_by_word_encoding_matches_reference_on_edge_case_texts(spark):
    rng = random.Random(1)
    latin1_chars = [chr(code) for code in range(0xA0, 0x100)]
    fragments = [
        *string.punctuation,
        *latin1_chars,
        *"aJsZ " * 20,
        *"1İẞΣ漢😀\x85\x1c\x00\u0301\u030c\n",
        "'s",
        "'LL",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(20_000)
    ]
    ids, offsets = SharedTokenizer(
        spark, resolve_tokenizer_path(WORD_TOKENIZER_FILE), by_word=True
    ).encode(pa.array(texts))
    assert [
        [*ids[start:end], 1] for start, end in itertools.pairwise(offsets)
    ] == reference_token_ids(WORD_TOKENIZER_FILE, texts)


def test_by_word_rejects_whitespace_preserving_tokenizer(spark):
    with pytest.raises(ValueError, match="word by word"):
        SharedTokenizer(
            spark, resolve_tokenizer_path("byte_bpe_50k.json"), by_word=True
        )


def test_empty_store_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    store = TokenStore(str(tmp_path / "tokens"))
    tokenizer = SharedTokenizer(spark, resolve_tokenizer_path(WORD_TOKENIZER_FILE))
    store.write(documents(spark, []), tokenizer, 1)
    assert store.read(spark).collect() == []
    with pytest.raises(AnalysisException):
        store.write(documents(spark, [(1, "text")]), tokenizer, 1)
