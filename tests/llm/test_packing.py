import zlib
from collections import defaultdict
from itertools import chain
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfscope.llm import queries
from shelfscope.llm.bin_search import best_fit, improve_packing, pack_lengths
from shelfscope.llm.packing import split_into_pieces, pack_pieces, assemble_sequences
from shelfscope.llm.tokenizing import tokenize
from shelfscope.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    with_conflicting_columns,
)
from tests.support import read_raw_rows, rows, table


def packed(ids) -> bytes:
    return np.array(ids, "<u4").tobytes()


def get_reference_token_ids(filename: str, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(str(tokenizer_file(filename)))
    tokenizer.encode_special_tokens = True
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def count_gapless_sequences(pieces: list, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@given(st.lists(st.integers(1, 30), max_size=60))
def test_local_search_preserves_items_and_never_decreases_squared_fill(lengths):
    baseline = best_fit(sorted(lengths, reverse=True), 30)
    result = pack_lengths(lengths, 30)
    assert sorted(chain(*result)) == sorted(lengths)
    assert all(0 < sum(items) <= 30 for items in result) and len(result) <= len(
        baseline
    )
    assert sum(sum(items) ** 2 for items in result) >= sum(
        sum(items) ** 2 for items in baseline
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    assert len(improve_packing([[4], [3], [2]], 10)) == 1
    assert len(best_fit([4, 4, 3, 3, 3, 3], 10)) == 3
    assert len(pack_lengths([4, 4, 3, 3, 3, 3], 10)) == 2
    rng = Random(0)
    lengths = [rng.randint(200, 500) for _ in range(3_000)]
    lower_bound = sum(lengths) / 1024
    assert len(best_fit(sorted(lengths, reverse=True), 1024)) > 1.05 * lower_bound
    assert len(pack_lengths(lengths, 1024)) < 1.03 * lower_bound


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_tokenization_matches_full_text_tokenization(spark, name):
    rng = Random(0)
    texts = ["".join(rng.choices("ab's  \n\n\t1.é語  \x85", k=60)) for _ in range(300)]
    texts += EDGE_CASE_TEXTS
    encoded = collect_sorted_by_id(
        tokenize(documents(spark, texts), tokenizer_file(name))
    )
    assert [row.token_ids for row in encoded] == [
        *map(packed, get_reference_token_ids(name, texts))
    ]


def test_long_documents_are_split_from_the_end_and_assembled_into_sequences(spark):
    records = [
        (1, packed(range(10, 19))),
        (2, packed([7, 8, 9])),
        (None, None),
        (None, None),
    ]
    encoded_df = with_conflicting_columns(
        table(spark, "doc_id long, token_ids binary", records)
    )
    packed_df = pack_pieces(
        split_into_pieces(encoded_df, end_id=2, capacity=4), capacity=4
    )
    assert rows(packed_df, "doc_id", "piece", "start", "token_ids") == [
        (None, 0, 0, packed([2])),
        (None, 0, 0, packed([2])),
        (1, 0, 0, packed([10, 11])),
        (1, 1, 2, packed([12, 13, 14, 15])),
        (1, 2, 6, packed([16, 17, 18, 2])),
        (2, 0, 0, packed([7, 8, 9, 2])),
    ]
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert [len(ids) for ids in sequences.values()] == [16] * 4
    for piece in packed_df.collect():
        assert sequences[piece.sequence_id][4 * piece.offset :].startswith(
            piece.token_ids
        )


def test_sharding_adds_few_sequences_when_a_third_of_rows_are_identical(spark):
    rng = Random(0)
    lengths = [rng.randint(1, 100) for _ in range(4_000)] + [30] * 2_000
    pieces = pack_pieces(
        table(spark, "length int", zip(lengths)), 100, shard_pieces=1_000
    ).collect()
    assert sorted(piece.length for piece in pieces) == sorted(lengths)
    assert count_gapless_sequences(pieces, 100) <= len(pack_lengths(lengths, 100)) + 12


def test_pack_pieces_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(table(spark, "length int", [(0,), (None,), (5,), (4,)]), capacity=4)


def test_packed_pieces_query_packs_all_tokens_with_little_padding(spark, sample_data):
    docs = read_raw_rows(sample_data, "documents")
    all_ids = get_reference_token_ids(
        "byte_bpe_50k.json", [row["text"] for row in docs]
    )
    ids_by_doc = {
        row["doc_id"]: [*token_ids, 2] for row, token_ids in zip(docs, all_ids)
    }
    pieces = queries.packed_pieces(spark, sample_data).collect()
    for piece in pieces:
        assert piece.length == 1024 or piece.piece == 0
        token_ids = ids_by_doc[piece.doc_id][piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(packed(token_ids))
    total_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert count_gapless_sequences(pieces, 1024) <= 1.02 * total_tokens / 1024
