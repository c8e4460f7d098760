import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfscope.llm import queries
from shelfscope.llm.neighbors import build_index, nearest_neighbors
from shelfscope.llm.pruned_graph import GraphSettings, robust_prune
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_raw_rows, rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def recall_at_k(neighbors: list, vectors: np.ndarray, k: int) -> float:
    """Check scores and return recall@k against brute force. Vector ids must be row indices."""
    inner_products = vectors.astype(float) @ vectors.T.astype(float)
    np.fill_diagonal(inner_products, -np.inf)
    kth_scores = np.sort(inner_products, axis=1)[:, -k]
    true_scores = [inner_products[row.query_id, row.vec_id] for row in neighbors]
    assert [row.score for row in neighbors] == pytest.approx(true_scores, rel=1e-12)
    return np.mean(
        [
            score >= kth_scores[row.query_id]
            for row, score in zip(neighbors, true_scores)
        ]
    )


@pytest.mark.parametrize("kind", ["even", "varied lengths", "one tight cluster"])
def test_recall_across_multiple_shards_and_query_blocks(spark, kind):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 32)).astype(np.float32)
    if kind == "varied lengths":
        vectors *= rng.lognormal(sigma=0.7, size=(3_000, 1))
    if kind == "one tight cluster":
        vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0").toDF("query_id", "embedding")
    index = build_index(vectors_df, shard_vectors=1_500)
    neighbors = nearest_neighbors(index, queries_df, k=10, block_queries=100).collect()
    assert len(neighbors) == 150 * 10 and recall_at_k(neighbors, vectors, 10) >= 0.95


def test_shard_search_results_are_independent_of_shard_count(spark):
    vectors = np.random.default_rng(0).normal(size=(2_000, 64)).astype(np.float32)
    vectors_df = table(spark, VECTOR_SCHEMA, enumerate(vectors.tolist()))
    queries_df = vectors_df.filter("vec_id % 20 = 0").toDF("query_id", "embedding")
    base_index = build_index(vectors_df)
    shifted_index = base_index.withColumn("shard", F.col("shard") + 99)
    results = [
        rows(nearest_neighbors(index, queries_df, k=20))
        for index in (base_index, shifted_index)
    ]
    assert len(results[0]) == 100 * 20 and results[0] == results[1]


def test_robust_prune_keeps_diverse_directions_and_applies_relaxation():
    angles = np.radians([0, 10, 12, -40, 90])
    points = np.column_stack([np.cos(angles), np.sin(angles)]).astype(np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 5]])
    for relaxation, expected in (1.0, [1, 3, 5]), (1.2, [1, 3, 4]):
        settings = GraphSettings(degree=3, relaxation=relaxation)
        assert robust_prune(points, node, candidates, settings).tolist() == [expected]


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [np.inf, 1.0]]
    records = [
        *enumerate(invalid_vectors),
        (None, [9.0, 9.0]),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
    ]
    records += [(11, [3.0, 1.0]), (12, [1.0, 2.0, 3.0]), (13, [-1.0, 0.0, 0.0])]
    records += [(vec_id, [2.0, 0.0]) for vec_id in range(100, 400)]
    vectors_df = with_conflicting_columns(table(spark, VECTOR_SCHEMA, records))
    queries_df = vectors_df.withColumnRenamed("vec_id", "query_id")
    queries_df = queries_df.filter("query_id <= 10 OR query_id IN (12, 100)")
    assert rows(nearest_neighbors(build_index(vectors_df), queries_df, k=3)) == [
        (10, 1, 11, 3.0),
        (10, 2, 100, 2.0),
        (10, 3, 101, 2.0),
        (12, 1, 13, -1.0),
        (100, 1, 11, 6.0),
        (100, 2, 101, 4.0),
        (100, 3, 102, 4.0),
    ]


def test_embedding_neighbors_query_has_high_recall(spark, sample_data):
    records = sorted(
        read_raw_rows(sample_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in records])
    neighbors = queries.embedding_neighbors(spark, sample_data).collect()
    assert (
        len(neighbors) == 20 * len(vectors[::20])
        and recall_at_k(neighbors, vectors, 20) >= 0.95
    )
