"""Test the named queries against their reference SQL and on empty tables."""

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from shelfscope.llm import definitions, queries
from shelfscope.llm.fingerprints import compute_fingerprints
from tests.llm.corpus import documents
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_groups, definitions.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.repeated_passage_removals, definitions.REPEATED_PASSAGE_REMOVALS_SQL),
    ],
    ids=["near duplicates", "repeated passages"],
)
def test_query_matches_reference_sql(spark, sample_data, query, sql):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_data}/documents.parquet").create_view("documents")
        expected = conn.sql(sql)
        actual = query(spark, sample_data)
        assert actual.columns == expected.columns
        assert_same_rows(actual.collect(), expected.fetchall())


@pytest.fixture(scope="module")
def empty_corpus(sample_data, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    for name in "documents.parquet", "labels.parquet", "embeddings.parquet":
        pq.write_table(
            pq.read_schema(f"{sample_data}/{name}").empty_table(), corpus_dir / name
        )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.bpe_round_trips,
        queries.document_languages,
        queries.word_piece_counts,
        queries.near_duplicate_groups,
        queries.embedding_neighbors,
        corpus_pipeline.run,
    ],
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_empty_input_produces_no_fingerprints(spark):
    assert compute_fingerprints(documents(spark, [])).collect() == []
