import corpus_pipeline
from shelfscope.sources.scratch import materialize
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import read_raw_rows, table

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score int, n_words int"
)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, sample_data):
    labels = {
        row["doc_id"]: row["quality"] for row in read_raw_rows(sample_data, "labels")
    }
    sample_rows = read_raw_rows(sample_data, "documents")
    clean_rows = [row for row in sample_rows if labels.get(row["doc_id"]) == 1]
    long_texts = [
        row["text"]
        for row in clean_rows
        if row["lang"] == "en" and row["n_chars"] > 3_000
    ]
    # Reversing word order preserves quality while avoiding passage overlap with other documents.
    unique_text, base_text = (
        " ".join(text.split(" ")[::-1]) for text in long_texts[:2]
    )
    overlapping_text = f"{base_text} {' '.join(split_words(unique_text)[:60])}"
    extra_texts = {
        5000: unique_text,
        5001: unique_text,
        5002: f"{unique_text} the end.",
        5003: overlapping_text,
    }
    extra_texts |= dict(enumerate(EDGE_CASE_TEXTS, 6000))
    extra_rows = [
        dict(doc_id=doc_id, text=text, score=7, n_words=7)
        for doc_id, text in extra_texts.items()
    ]
    docs = with_conflicting_columns(
        table(
            spark,
            DOCUMENT_SCHEMA,
            [*sample_rows, *extra_rows, extra_rows[0], dict(text=unique_text)],
        )
    )

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = materialize(stage(spark, docs, sample_data))
        assert result.dtypes == docs.dtypes
        docs, rows_by_stage[name] = result, result.collect()
    ids = {
        name: [row.doc_id for row in stage_rows]
        for name, stage_rows in rows_by_stage.items()
    }

    assert sum(labels.get(doc_id) == 0 for doc_id in ids["quality"]) <= 2
    assert sum(labels.get(doc_id) == 1 for doc_id in ids["language"]) >= 0.98 * len(
        clean_rows
    )
    assert all(any(map(str.isalpha, row.text)) for row in rows_by_stage["language"])
    retained_extra_ids = [
        doc_id
        for doc_id in ids["near_duplicates"]
        if doc_id in (None, *range(5000, 5004))
    ]
    assert sorted(retained_extra_ids) == [5000, 5003]
    final_docs = {row.doc_id: row for row in rows_by_stage["repeated_passages"]}
    assert final_docs[5000].text == unique_text and split_words(
        final_docs[5003].text
    ) == split_words(base_text)
    assert final_docs[5003].n_chars == len(final_docs[5003].text)
    assert (final_docs[5003].score, final_docs[5003].n_words) == (7, 7)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, sample_data)
    assert {row.doc_id for row in pieces.collect()} == final_docs.keys()
