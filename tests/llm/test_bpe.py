import base64
import hashlib
from functools import cache, reduce

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfscope.llm import bpe, queries
from shelfscope.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
)
from tests.support import read_raw_rows, table

TEXTS = st.text("aabel'rvst  \n\t19.=é語🙂 \x1c", max_size=120)


@cache
def ranks() -> dict[bytes, int]:
    lines = tokenizer_file("byte_bpe_50k.tiktoken").read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


def make_reference_encoder(vocabulary: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={}
    )
    return lambda text: np.array(encoding.encode_ordinary(text or ""), "<u4").tobytes()


@pytest.fixture(scope="module")
def expected_ids():
    return make_reference_encoder(ranks())


@settings(deadline=None, max_examples=300)
@given(text=TEXTS, leaf_chars=st.integers(1, 9), leaf_bytes=st.integers(1, 5))
def test_encoding_matches_tiktoken_for_any_leaf_size(
    expected_ids, text, leaf_chars, leaf_bytes
):
    codec = _make_codec(leaf_chars, leaf_bytes)
    assert codec.encode(text) == expected_ids(text)
    assert codec.decode(codec.encode(text)) == text.encode()


@settings(deadline=None)
@given(parts=st.lists(TEXTS, max_size=4))
def test_join_is_associative_with_empty_text_as_identity(expected_ids, parts):
    codec = _make_codec(9, 2)
    leaves = [codec.encode_leaf(part) for part in parts]
    identity = codec.encode_leaf("")
    left_fold = reduce(codec.join, leaves, identity)
    right_fold = reduce(
        lambda right, left: codec.join(left, right), reversed(leaves), identity
    )
    assert left_fold == right_fold
    assert b"".join(left_fold[1]) == expected_ids("".join(parts))


@settings(deadline=None, max_examples=200)
@given(
    tokens=st.lists(st.text("abc", min_size=2, max_size=5), unique=True, max_size=30),
    text=st.text("abc", max_size=80),
)
def test_leaf_boundaries_match_tiktoken_for_any_merge_order(tokens, text):
    token_bytes = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    vocabulary = {token: rank for rank, token in enumerate(token_bytes)}
    assert bpe.BytePairCodec(vocabulary, 5, 2).encode(text) == make_reference_encoder(
        vocabulary
    )(text)


def test_edge_case_and_duplicate_rows_round_trip(spark, expected_ids):
    codec = bpe.BytePairCodec(ranks())
    docs = documents(spark, EDGE_CASE_TEXTS)
    encoded = bpe.encode(docs.union(docs), codec)
    assert encoded.columns == ["doc_id", *CONFLICTING_COLUMNS, "token_ids"]
    assert [row.token_ids for row in collect_sorted_by_id(encoded)][::2] == [
        *map(expected_ids, EDGE_CASE_TEXTS)
    ]
    decoded = [
        row.decoded.decode() for row in collect_sorted_by_id(bpe.decode(encoded, codec))
    ]
    assert decoded[::2] == decoded[1::2] == [text or "" for text in EDGE_CASE_TEXTS]
    assert (
        bpe.decode(table(spark, "token_ids binary", [(None,)]), codec).first().decoded
        == b""
    )


def test_bpe_round_trips_query_hashes_every_document(spark, sample_data, expected_ids):
    def digest(content: bytes) -> str:
        return hashlib.sha256(content).hexdigest()

    expected = [
        (row["doc_id"], len(ids) // 4, digest(ids), digest(row["text"].encode()))
        for row in read_raw_rows(sample_data, "documents")
        for ids in [expected_ids(row["text"])]
    ]
    assert collect_sorted_by_id(queries.bpe_round_trips(spark, sample_data)) == sorted(
        expected
    )


@cache
def _make_codec(leaf_chars: int, leaf_bytes: int) -> bpe.BytePairCodec:
    return bpe.BytePairCodec(ranks(), leaf_chars, leaf_bytes)
