"""Check distributed ranks and running totals against reference implementations."""

import random

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.ranking import (
    ranking_order,
    top_k,
    top_n_per_group,
    with_row_number,
    with_rank,
    with_cumulative_weight,
)
from tests.support import sort_rows, plan_of, rows, table

SCHEMA = "group string, name string, count bigint"


@pytest.fixture(scope="module")
def counts() -> list[tuple]:
    rng = random.Random(1)
    return [(rng.choice("aab"), f"n{i:03d}", rng.randrange(9)) for i in range(200)]


def test_top_k_breaks_ties_by_ascending_key_with_nulls_last(spark):
    expected = [
        ("a", "x", 2),
        ("a", "y", 2),
        ("a", None, 2),
        ("a", "a", 1),
        ("a", "a", None),
    ]
    top = top_k(table(spark, SCHEMA, expected[::-1]), ranking_order("count", "name"), 5)
    assert list(map(tuple, top.collect())) == expected


def test_top_n_per_group_applies_limit_before_shuffle(spark, counts):
    top = top_n_per_group(
        table(spark, SCHEMA, counts), ["group"], ranking_order("count", "name"), 3
    )
    assert "WindowGroupLimit" in plan_of(top).partition("Exchange")[2]
    assert rows(top, "group", "place") == [
        (group, rank) for group in "ab" for rank in (1, 2, 3)
    ]


def test_row_numbers_are_consecutive_across_partitions(spark, counts, any_size):
    numbered = with_row_number(
        table(spark, SCHEMA, counts), ranking_order("count", "name"), "rank"
    )
    sorted_counts = sorted(counts, key=lambda row: (-row[2], row[1]))
    assert rows(numbered, "rank", "name") == [
        (rank, row[1]) for rank, row in enumerate(sorted_counts, 1)
    ]


def test_row_number_handles_empty_input(spark):
    assert (
        with_row_number(table(spark, SCHEMA, []), [F.asc("name")], "rank").collect()
        == []
    )


def test_tied_rows_get_same_rank(spark, counts, any_size):
    ranked = with_rank(table(spark, SCHEMA, counts), ["group"], "count")
    expected = [
        (name, 1 + sum(other[0] == group and other[2] > count for other in counts))
        for group, name, count in counts
    ]
    assert rows(ranked, "name", "place") == expected


def test_cumulative_weight_handles_extreme_values(spark, any_size):
    values = [1e-300, 0.5, 1.0, 1.001, 1.002, 2.0, 1e300, float("inf")]
    histogram = [
        (group, value, weight)
        for group in "ab"
        for weight, value in enumerate(values, 1)
    ]
    weighted = table(spark, "group string, value double, weight bigint", histogram)
    cumulative = with_cumulative_weight(weighted, ["group"], "value", "weight")
    expected = [
        (group, value, sum(range(weight)), 36) for group, value, weight in histogram
    ]
    assert rows(cumulative, "group", "value", "below", "total") == sort_rows(expected)
