"""Test that the pair searches exactly match a brute-force all-pairs comparison."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations, permutations

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import co_reviews, similarity, skew
from shelfscope.operators.co_reviews import co_reviewed_products
from shelfscope.operators.similarity import similar_reviewers
from tests.support import assert_same_rows, rows, table

EVENT_SCHEMA = "reviewerID string, asin string, reviewTime date"


@pytest.mark.parametrize(
    ("threshold", "min_products"), [(0.5, 5), (0.2, 1), (0.8, 3), (1, 2)]
)
def test_similar_reviewers_match_brute_force_jaccard(spark, threshold, min_products):
    rng = random.Random(1)
    product_pools = [rng.sample(range(400), size) for size in (4, 7, 12, 30, 300)]
    histories = {
        f"R{i:02d}": {
            0,
            *(asin for asin in rng.choice(product_pools) if rng.random() < 0.75),
        }
        for i in range(70)
    }
    records = [
        (reviewer, str(asin), None)
        for reviewer, asins in histories.items()
        for asin in asins
    ]
    records += records[:50] + [(None, "0", None), ("R00", None, None)]
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(histories.items(), 2)
        if min(len(left), len(right)) >= min_products
        and len(left & right) / len(left | right) >= threshold
    ]
    assert expected
    result_df = similar_reviewers(
        table(spark, EVENT_SCHEMA, records), threshold, min_products
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("busy_from", [10**6, 8, 0])
def test_co_reviews_match_brute_force_for_any_hot_key_threshold(
    spark, monkeypatch, busy_from
):
    monkeypatch.setattr(co_reviews, "BUSY_REVIEWS_PER_SPAN", busy_from)
    rng = random.Random(2)
    reviewers = (
        ["bot1"] * 12 + ["bot2"] * 9 + ["bot3"] * 6 + [f"R{i}" for i in range(25)]
    )
    days = [date(1969, 10, 1) + timedelta(offset) for offset in range(150)]
    events = [
        (rng.choice(reviewers), f"P{rng.randrange(70)}", rng.choice(days))
        for _ in range(350)
    ]
    to_copy = [event for event in events if event[1] < "P13"]
    events += [
        (reviewer, prefix + asin, day)
        for reviewer, asin, day in to_copy
        for prefix in "AZ"
    ]
    pairs = {
        (reviewer, asin, other_asin)
        for (reviewer, asin, day), (
            other_reviewer,
            other_asin,
            other_day,
        ) in permutations(events, 2)
        if reviewer == other_reviewer
        and asin != other_asin
        and abs((day - other_day).days) <= 30
    }
    neighbors = defaultdict(list)
    for (asin, other_asin), reviewer_count in Counter(
        pair[1:] for pair in pairs
    ).items():
        if reviewer_count >= 2:
            neighbors[asin].append((-reviewer_count, other_asin))
    expected = [
        (asin, rank, other_asin, -negated_count)
        for asin, candidates in neighbors.items()
        for rank, (negated_count, other_asin) in enumerate(sorted(candidates), 1)
    ]
    for n in 2, 100:
        result_df = co_reviewed_products(table(spark, EVENT_SCHEMA, events), n)
        assert_same_rows(result_df.collect(), [row for row in expected if row[1] <= n])


@pytest.fixture
def joined_pairs(monkeypatch) -> list[int]:
    """Record the output row count of each `pair_join` call."""
    row_counts = []

    def pair_join_spy(*args):
        joined_df = skew.pair_join(*args)
        row_counts.append(joined_df.count())
        return joined_df

    for module in co_reviews, similarity:
        monkeypatch.setattr(module, "pair_join", pair_join_spy)
    return row_counts


def test_many_high_volume_reviewers_do_not_cause_join_explosion(spark, joined_pairs):
    # Every product is reviewed by one bot and by one person, who reviews two products.
    asin, bot_id, person_id = (
        F.expr(f"string(id div {divisor})") for divisor in (1, 1_000, 2)
    )
    reviewer_ids = F.explode(F.array(F.concat(F.lit("bot"), bot_id), person_id))
    reviews_df = spark.range(50_000).select(reviewer_ids, asin, F.lit(date(2018, 1, 1)))
    assert (
        co_reviewed_products(table(spark, EVENT_SCHEMA, []).union(reviews_df)).count()
        == 50_000
    )
    assert sum(joined_pairs) < 10 * 50_000


def test_bots_with_identical_products_do_not_cause_join_explosion(spark, joined_pairs):
    bot_ids = F.explode(F.lit(["bot1", "bot2"]))
    reviews_df = spark.range(20_000).select(
        bot_ids, F.col("id").cast("string"), F.lit(date(2018, 1, 1))
    )
    result_df = co_reviewed_products(
        table(spark, EVENT_SCHEMA, []).union(reviews_df), n=2
    )
    assert rows(result_df.filter("asin = '1'")) == [("1", 1, "0", 2), ("1", 2, "10", 2)]
    assert result_df.count() == 2 * 20_000 and sum(joined_pairs) < 10


def test_candidate_pairs_are_bounded_when_all_products_are_popular(spark, joined_pairs):
    rng = random.Random(3)
    histories = (rng.sample(range(200), 5) for _ in range(50_000))
    records = [
        (str(i), str(asin), None) for i, asins in enumerate(histories) for asin in asins
    ]
    assert similar_reviewers(table(spark, EVENT_SCHEMA, records)).count() > 0
    assert sum(joined_pairs) < 3_000_000


def test_single_day_bot_burst_is_counted_without_join_explosion(spark):
    day = date(2018, 1, 1)
    bot_df = spark.range(200_000).select(
        F.lit("bot"), F.col("id").cast("string"), F.lit(day)
    )
    reviews_df = table(spark, EVENT_SCHEMA, [("R", "1", day), ("R", "2", day)]).union(
        bot_df
    )
    assert rows(co_reviewed_products(reviews_df)) == [
        ("1", 1, "2", 2),
        ("2", 1, "1", 2),
    ]


def test_bestseller_does_not_cause_join_explosion(spark):
    unique_asins = [F.concat_ws("-", "id", F.lit(i)) for i in range(4)]
    reviews_df = spark.range(100_000).select(
        F.col("id").cast("string").alias("reviewerID"),
        F.explode(F.array(F.lit("bestseller"), *unique_asins)).alias("asin"),
    )
    assert similar_reviewers(reviews_df).collect() == []
