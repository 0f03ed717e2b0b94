import hashlib
import random
import struct

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from reelstats.llm import bpe, queries
from reelstats.llm.words import WordCache, encode_by_word
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    make_random_text,
    read_document_texts,
)

EDGE_CASE_CHARS = " \n\t\r'stlea.!19é漢😀 \u0085  　’\x1c"


@pytest.fixture(scope="module")
def word_ids(ranks):
    return WordCache(bpe.BacktrackingEncoder(ranks).encode_words, capacity=50)


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARS, max_size=30)
        | st.text(st.characters(max_codepoint=0x52F))
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(word_ids, merging_encoder, texts):
    actual = encode_by_word(
        pa.array([text.encode() for text in texts], pa.binary()), word_ids
    )
    assert actual.to_pylist() == list(map(merging_encoder, texts))


@pytest.mark.parametrize("seed", range(20))
def test_backtracking_matches_tiktoken_for_random_ranks(seed):
    rng = random.Random(seed)
    multibyte_tokens = {
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))): None for _ in range(40)
    }
    tokens = [bytes([value]) for value in range(256)] + list(multibyte_tokens)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "ab", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    encoder = bpe.BacktrackingEncoder(ranks)
    for length in range(1, 120):
        text = "".join(rng.choices("ab", k=length))
        assert encoder.encode_piece(text.encode()) == reference.encode_ordinary(text)


def test_edge_case_and_long_documents_round_trip(spark, ranks, merging_encoder):
    texts = [*EDGE_CASE_TEXTS, "a" * 5000, "=-" * 3000, make_random_text(1, 60_000)]
    rows = [*enumerate(texts), (3, "x"), (None, "no id")]
    encoded_df = bpe.encode_documents(make_corpus_df(spark, rows), ranks)
    actual = encoded_df.withColumn(
        "bytes", bpe.decode_token_ids(spark, "ids", ranks)
    ).collect()
    filled_rows = [(doc_id, text or "") for doc_id, text in rows]
    assert actual == [
        (doc_id, merging_encoder(text), text.encode()) for doc_id, text in filled_rows
    ]


def test_encodes_one_megabyte_without_whitespace(ranks):
    tokens = {rank: token for token, rank in ranks.items()}
    data = b"thethenthe" * 100_000
    assert (
        b"".join(map(tokens.get, bpe.BacktrackingEncoder(ranks).encode_piece(data)))
        == data
    )


def test_empty_input_returns_no_rows(spark, ranks):
    assert bpe.encode_documents(make_corpus_df(spark, []), ranks).collect() == []


def test_query_hashes_token_ids_and_decoded_bytes(spark, small_dir, merging_encoder):
    expected = []
    for doc_id, text in read_document_texts(small_dir).items():
        ids = merging_encoder(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (doc_id, len(ids), *(hashlib.sha256(data).hexdigest() for data in payloads))
        )
    assert sorted(queries.bpe_round_trip(spark, small_dir).collect()) == sorted(
        expected
    )
