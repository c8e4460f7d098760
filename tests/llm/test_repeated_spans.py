from random import Random

import pytest
from pyspark.sql import functions as F

from shelfscope.llm.repeated_spans import remove_repeated_spans, repeated_spans
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, rows, table


def deduplicate_spans_brute_force(records: list[tuple], width: int) -> list[tuple]:
    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]

    first_doc_by_ngram, results = {}, []
    for doc_id, text in sort_rows(records):
        words, removed_positions = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words) if doc_id is not None else []):
            if first_doc_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed_positions.update(range(i, i + width))
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append((doc_id, len(words), len(removed_positions), remaining_words))
    return sort_rows(results)


def outcome(spark, records: list[tuple], width: int) -> list[tuple]:
    deduplicated = remove_repeated_spans(
        with_conflicting_columns(table(spark, DOCUMENT_SCHEMA, records)), width
    ).collect()
    assert all(row["a.b"] == row.cuts == "extra" for row in deduplicated)
    return sort_rows(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduplicated
    )


@pytest.mark.parametrize("width", [1, 8])
def test_matches_brute_force_on_graph_with_branches_and_cycles(spark, width):
    rng = Random(width)
    texts = [" ".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(40)]
    records = [(rng.randrange(-(2**63), 2**63), text) for text in texts]
    assert outcome(spark, records, width) == deduplicate_spans_brute_force(
        records, width
    )


def test_matches_brute_force_on_skewed_passages_and_edge_cases(spark, as_large_data):
    passage = generate_text(0, 70)
    texts = [
        f"{generate_text(seed, seed)}\n{passage} {generate_text(-seed - 100, 30)}"
        for seed in range(1, 40)
    ]
    texts += [
        generate_text(50, 49),
        generate_text(50, 49),
        generate_text(51, 50),
        generate_text(51, 50),
        passage.upper(),
    ]
    records = [*enumerate(texts + EDGE_CASE_TEXTS * 2), (3, texts[3]), (None, passage)]
    records += [
        (900, generate_text(60, 80)),
        (900, generate_text(60, 90)),
        (901, generate_text(60, 100)),
    ]
    assert outcome(spark, records, 50) == deduplicate_spans_brute_force(records, 50)


def test_row_key_collisions_do_not_mix_spans_across_documents(spark, monkeypatch):
    monkeypatch.setattr(
        "shelfscope.llm.repeated_spans.row_key", lambda: F.col("doc_id") % 2
    )
    passage = generate_text(0, 60)
    texts = [
        passage,
        f"{generate_text(1, 200)} {passage}",
        generate_text(2, 70),
        "short",
        f"{passage} end",
    ]
    records = list(enumerate(texts))
    assert outcome(spark, records, 50) == deduplicate_spans_brute_force(records, 50)


def test_duplicate_passage_is_reported_as_one_span_with_its_source(spark):
    passage = generate_text(0, 500)
    docs = documents(
        spark,
        [
            f"{generate_text(1, 7)} {passage} end",
            f"{generate_text(2, 20)} {passage} other",
        ],
    )
    spans = rows(
        repeated_spans(docs), "doc_id", "start", "end", "source_doc_id", "source_start"
    )
    assert spans == [(1, 20, 520, 0, 7)]


def test_passage_variants_do_not_fragment_exact_duplicate_spans(spark):
    words = split_words(generate_text(0, 120))
    variants = [" ".join([*words[:i], "typo", *words[i + 1 :]]) for i in range(120)]
    docs = documents(spark, [" ".join(words), *variants, " ".join(words)])
    assert rows(repeated_spans(docs).filter("doc_id = 121"), "start", "end") == [
        (0, 120)
    ]


def test_long_cycle_is_removed_as_a_single_span(spark):
    docs = documents(spark, ["to fro " * 30, "start " + "to fro " * 5_000 + "end"])
    assert repeated_spans(docs).count() == 1
    assert rows(remove_repeated_spans(docs).filter("doc_id = 1"), "text") == [
        ("start end",)
    ]


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(
        spark, ["a b c", " x\n\na  b\tc \ny\nz ", "a b c", "w a b c", None]
    )
    actual = rows(remove_repeated_spans(docs, 3), "doc_id", "text")
    assert actual == [(0, "a b c"), (1, " x\n\ny\nz "), (2, ""), (3, "w "), (4, None)]
