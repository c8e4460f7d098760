import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from shelfscope.llm import queries
from shelfscope.llm.token_counts import (
    PieceAutomaton,
    count_tokens,
    sentencepiece_vocabulary,
)
from shelfscope.llm.vocabularies import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    split_words,
)
from tests.support import read_raw_rows

PIECES = st.sets(st.text("abé", min_size=1, max_size=5), max_size=14)


def count_tokens_greedy(
    text: str | None, start_pieces: set[str], continuation_pieces: set[str]
) -> tuple:
    max_piece_len = max(map(len, start_pieces | continuation_pieces), default=0)
    n_tokens = n_unknown = 0
    for word in split_words(text):
        pos = count = 0
        while pos < len(word):
            pieces = continuation_pieces if pos else start_pieces
            candidates = (
                word[pos : pos + size] for size in range(max_piece_len, 0, -1)
            )
            if not (
                piece := next(
                    (candidate for candidate in candidates if candidate in pieces), None
                )
            ):
                count, n_unknown = 1, n_unknown + 1
                break
            pos, count = pos + len(piece), count + 1
        n_tokens += count
    return len(split_words(text)), n_tokens, n_unknown


@settings(deadline=None, max_examples=300)
@given(PIECES, PIECES, st.sets(st.sampled_from("abé")), st.text("aabbé ", max_size=40))
def test_automaton_counts_match_greedy_tokenization(
    start_pieces, continuation_pieces, single_chars, text
):
    start_pieces, continuation_pieces = (
        start_pieces | single_chars,
        continuation_pieces | single_chars,
    )
    texts = [text, "", text.replace(" ", "") * 9]
    actual = (
        PieceAutomaton(start_pieces, continuation_pieces)
        .count(pa.array(texts))
        .to_pylist()
    )
    expected = [
        count_tokens_greedy(sample, start_pieces, continuation_pieces)
        for sample in texts
    ]
    assert [tuple(counts.values()) for counts in actual] == expected


def test_counts_all_tokens_in_edge_case_rows(spark):
    automaton = PieceAutomaton.from_pieces(["a", "ec", "x", "##a", "##aaa", "##ho"])
    actual = collect_sorted_by_id(
        count_tokens(documents(spark, EDGE_CASE_TEXTS * 2), automaton)
    )
    expected = [
        count_tokens_greedy(text, {"a", "ec", "x"}, {"a", "aaa", "ho"})
        for text in EDGE_CASE_TEXTS
    ]
    assert [
        (row.n_words, row.n_tokens, row.n_unknown) for row in actual
    ] == expected * 2


def test_word_piece_counts_query_matches_tokenizers_library(spark, sample_data):
    pieces = ["[UNK]", *sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model"))]
    vocabulary = {piece: token_id for token_id, piece in enumerate(pieces)}
    model = WordPiece(vocabulary, unk_token="[UNK]", max_input_chars_per_word=10**6)
    expected = {
        row["doc_id"]: sum(
            len(model.tokenize(word)) for word in split_words(row["text"])
        )
        for row in read_raw_rows(sample_data, "documents")
    }
    counts_df = queries.word_piece_counts(spark, sample_data)
    assert dict(counts_df.select("doc_id", "n_tokens").collect()) == expected
