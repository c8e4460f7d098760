"""Tests that the dense core (k-core) matches an iterative pruning reference implementation."""

from collections import Counter

import pytest

from shelfscope.operators.dense_core import core_reviews
from shelfscope.plans.jobs import dense_review_core
from tests.sql import run_reference_query
from tests.support import recorded_writes, rows, table


@pytest.mark.parametrize(("data", "k"), [("sample_data", 5), ("odd_data", 3)])
def test_dense_core_matches_reference(spark, request, data, k):
    dataset_dir = request.getfixturevalue(data)
    reviews = run_reference_query(dataset_dir, "dated_reviews").dropna(
        subset=["reviewerID", "asin"]
    )
    edges, previous_size = Counter(zip(reviews.reviewerID, reviews.asin)), None
    while previous_size != len(edges):
        reviewer_degree, product_degree = (
            Counter(edge[side] for edge in edges) for side in range(2)
        )
        previous_size = len(edges)
        edges = {
            (r, a): n
            for (r, a), n in edges.items()
            if min(reviewer_degree[r], product_degree[a]) >= k
        }
    expected = sorted(
        (r, a, n, reviewer_degree[r], product_degree[a]) for (r, a), n in edges.items()
    )
    assert expected and rows(dense_review_core(spark, dataset_dir, k)) == expected


def test_prunes_low_degree_chain_attached_to_large_core(spark, as_large_data):
    # Reviewer and product IDs overlap here but must be treated as distinct nodes.
    core_rows = [
        (str(reviewer), str(asin)) for reviewer in range(30) for asin in range(30)
    ]
    chain_rows = [
        ("a", "0"),
        ("a", "x"),
        ("b", "x"),
        ("b", "y"),
        (None, "y"),
        ("b", None),
    ]
    reviews = table(
        spark, "reviewerID string, asin string", core_rows + chain_rows + core_rows[:1]
    )
    assert rows(core_reviews(reviews, k=2)) == sorted(core_rows + core_rows[:1])


def test_stores_each_edge_once_and_preserves_review_columns(spark, as_large_data):
    core_rows = [
        (5, str(asin), str(reviewer)) for reviewer in range(10) for asin in range(10)
    ]
    leaf_rows = [(1, "0", f"loner{index}") for index in range(20)] + [
        (1, "", "0"),
        (1, "0", ""),
    ]
    reviews = table(
        spark, "stars int, asin string, reviewerID string", core_rows + leaf_rows
    )
    with recorded_writes() as written_dfs:
        assert rows(core_reviews(reviews)) == sorted(core_rows)
    assert max(df.count() for df in written_dfs) == len(core_rows + leaf_rows)
