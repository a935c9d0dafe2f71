import hashlib
import random
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from retail_marts.llm.bpe import (
    Codec,
    RankQueue,
    Vocabulary,
    decode_documents,
    encode_documents,
    token_round_trip,
)
from retail_marts.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    read_texts,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def reference_encoder(vocabulary: Vocabulary):
    ranks = {token: rank for rank, token in vocabulary.tokens.items()}
    encoding = tiktoken.Encoding(
        "own", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_rank_file(resolve_tokenizer_path("byte_bpe_50k.tiktoken"))


@given(st.lists(st.tuples(st.integers(0, 9999), st.integers(0, 20))))
@settings(deadline=None)
def test_rank_queue_drains_in_sorted_order(entries):
    queue = RankQueue(10_000)
    for entry in entries:
        queue.push(*entry)
    assert list(queue.drain()) == sorted(entries)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=40),
)
@settings(deadline=None)
def test_merges_match_tiktoken_for_any_rank_order(merged_tokens, text):
    tokens = [*(bytes([byte]) for byte in range(256)), *map(str.encode, merged_tokens)]
    vocabulary = Vocabulary(dict(enumerate(tokens)))
    assert Codec(vocabulary).merge(text.encode()) == reference_encoder(vocabulary)(text)


def test_unicode_tokenization_matches_tiktoken(vocabulary):
    characters = map(chr, range(0x20000))
    characters = [c for c in characters if unicodedata.category(c) not in ("Cs", "Cn")]
    texts = [f"a{c}1{c}!{c} {c}{c} 's" for c in characters]
    actual = Codec(vocabulary).encode(pa.array(texts)).to_pylist()
    assert actual == list(map(reference_encoder(vocabulary), texts))


def test_edge_case_rows_and_long_pre_tokens_round_trip(spark, vocabulary):
    letters = "".join(random.Random(0).choices("etaoinshr", k=100_000))
    texts = [
        *EDGE_CASE_TEXTS,
        prose(1),
        prose(1),
        letters,
        "a" * 50_001,
        "-" * 9000,
        " " * 3000 + "x",
    ]
    ids = [None, 4, 4, *range(len(texts) - 3)]
    encoded = encode_documents(
        with_conflicting_columns(documents(spark, texts, ids)), vocabulary
    )
    encode = reference_encoder(vocabulary)
    assert_rows_equal(
        decode_documents(encoded, vocabulary),
        [
            (doc_id, encode(text or ""), (text or "").encode())
            for doc_id, text in zip(ids, texts)
        ],
    )


def test_full_word_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr("retail_marts.llm.word_memory.MOST_WORDS", 10)
    text = prose(1, 2000)
    (ids,) = Codec(vocabulary).encode(pa.array([text])).to_pylist()
    assert ids == reference_encoder(vocabulary)(text)


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    encoded = make_df(spark, "doc_id long, ids array<int>", [(1, None), (2, [64])])
    assert_rows_equal(
        decode_documents(encoded, vocabulary), [(1, None, b""), (2, [64], b"a")]
    )
    assert encode_documents(documents(spark, []), vocabulary).collect() == []


def test_decode_rejects_unknown_token_id():
    with pytest.raises(ValueError, match="vocabulary"):
        Codec(Vocabulary({0: b"a", 2: b"b"})).decode(pa.array([[1]]))


def test_query_digests_match_tiktoken_reference(spark, small_shop, vocabulary):
    def digest(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    encode = reference_encoder(vocabulary)
    expected = [
        (
            doc_id,
            len(ids := encode(text)),
            digest(" ".join(map(str, ids))),
            digest(text),
        )
        for doc_id, text in read_texts(small_shop).items()
    ]
    assert_rows_equal(token_round_trip(spark, small_shop), expected)
