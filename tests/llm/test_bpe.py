import random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from millrace.llm.plans.inputs import load_byte_vocabulary, resolve_tokenizer_path
from millrace.llm.tokens.bpe import decode, encode, round_trip
from millrace.llm.tokens.merge_replay import MergeReplay, Vocabulary
from millrace.llm.tokens.splitting import SPLIT_PATTERN
from tests.llm.corpora import documents, edge_case_rows, with_clashing_columns

BYTE_VOCABULARY = {bytes([byte]): byte for byte in range(256)}


def make_tiktoken_encoder(vocabulary):
    ranks = {
        token: rank
        for rank, token in enumerate(vocabulary.tokens.to_pylist())
        if token is not None
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def vocabulary():
    return load_byte_vocabulary()


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.lists(st.text("ab", min_size=1, max_size=24), min_size=1, max_size=8),
)
def test_merge_replay_matches_tiktoken_for_any_rank_order(tokens, words):
    shuffled_vocabulary = Vocabulary(
        BYTE_VOCABULARY
        | {token.encode(): 256 + rank for rank, token in enumerate(tokens)}
    )
    actual = (
        MergeReplay(shuffled_vocabulary, pa.array(words, pa.binary()))
        .token_ids()
        .to_pylist()
    )
    assert actual == list(map(make_tiktoken_encoder(shuffled_vocabulary), words))


def test_vocabulary_requires_every_byte():
    with pytest.raises(ValueError, match="every byte"):
        Vocabulary({b"a": 0})


@pytest.mark.parametrize(
    "ranks", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encode_matches_tiktoken_on_edge_case_texts(spark, ranks):
    vocabulary = Vocabulary.from_rank_file(resolve_tokenizer_path(ranks))
    rng = random.Random(1)
    parts = [
        *" \t\n\r\u00a0\u3000\x85\x1c'aZé1٣.!漢😀",
        " ",
        " ",
        "'s",
        "'ll",
        " the",
        "====",
        "aaaa",
        "e\u0301",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    texts += [f"a{chr(code)}1 {chr(code)}{chr(code)}  b" for code in range(0x800)]
    ids = encode(col("text"), vocabulary, replay_bytes=60_000)
    actual = documents(spark, enumerate(texts)).select("doc_id", ids).collect()
    assert dict(actual) == dict(
        enumerate(map(make_tiktoken_encoder(vocabulary), texts))
    )


def test_word_boundaries_match_tiktoken_for_every_character(spark, vocabulary):
    # An apostrophe starts a new token after a letter or digit, but attaches to any other visible character.
    code_points = [*range(0xD800), *range(0xE000, 0x40000), *range(0xE0000, 0xE0200)]
    texts = [
        "".join(f"{chr(code)}'s " for code in code_points[start : start + 64])
        for start in range(0, len(code_points), 64)
    ]
    actual = dict(
        documents(spark, enumerate(texts), 8)
        .select("doc_id", encode(col("text"), vocabulary))
        .collect()
    )
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    assert [
        hex(ord(text[0]))
        for doc_id, text in enumerate(texts)
        if actual[doc_id] != tiktoken_encode(text)
    ] == []


def test_edge_case_rows_round_trip(spark, vocabulary):
    actual = round_trip(
        with_clashing_columns(documents(spark, edge_case_rows())), vocabulary
    ).collect()
    tiktoken_encode = make_tiktoken_encoder(vocabulary)
    expected = [
        (doc_id, tiktoken_encode(text or ""), (text or "").encode())
        for doc_id, text, *_ in edge_case_rows()
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_unknown_ids_decode_to_the_replacement_character(spark):
    small_vocabulary = Vocabulary(BYTE_VOCABULARY | {b"ab": 257})
    ids_df = spark.createDataFrame(
        [([257, 99],), (None,), ([],), ([256, None, -1, 9999],)], "ids array<int>"
    )
    actual = [
        text
        for (text,) in ids_df.select(
            decode(col("ids"), small_vocabulary).cast("string")
        ).collect()
    ]
    assert actual == ["abc", "", "", "\ufffd" * 4]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert round_trip(documents(spark, []), vocabulary).collect() == []
