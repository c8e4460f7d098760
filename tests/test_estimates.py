"""Tests that approximate counts stay within their stated error bounds."""

from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import pytest
from pyspark.sql import functions as F

from shelfscope.operators.sketches import (
    audience_overlap,
    distinct_reviewers,
    frequent_phrases,
    monthly_reviewer_sketches,
)
from shelfscope.plans import audience, opinions
from tests.sql import run_reference_query
from tests.support import catalog, product, read_raw_rows


@pytest.fixture(params=["sample_data", "odd_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_reviewers_for_all_grouping_sets(spark, data):
    groups = defaultdict(list)
    for row in (
        run_reference_query(data, "purchases").dropna(subset="reviewerID").itertuples()
    ):
        for category in (row.main_cat, None):
            for year in (row.reviewYear, None):
                groups[category, year].append(row.reviewerID)
    estimates = audience.approx_distinct_reviewers(spark, data).collect()
    assert {row[:2]: row[2:] for row in estimates} == {
        group: (len(ids), pytest.approx(len(set(ids)), rel=0.05, abs=2))
        for group, ids in groups.items()
    }


def test_audience_overlap_for_all_category_pairs(spark, data):
    purchases = run_reference_query(data, "purchases").dropna(subset="reviewerID")
    audiences = purchases.groupby("main_cat").reviewerID.agg(set).to_dict()
    estimates = sorted(audience.approx_audience_overlap(spark, data).collect())
    assert [row[:2] for row in estimates] == list(combinations(sorted(audiences), 2))
    for first, second, *sizes in estimates:
        exact_sizes = [
            len(audiences[first] | audiences[second]),
            len(audiences[first] & audiences[second]),
        ]
        assert sizes == pytest.approx(exact_sizes, abs=max(2, 0.04 * exact_sizes[0]))


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    def make_reviews(asin: str, start: int, end: int):
        literals = {
            "reviewYear": F.lit(2018),
            "reviewMonth": F.lit(1),
            "asin": F.lit(asin),
        }
        return (
            spark.range(start, end)
            .selectExpr("string(id) AS reviewerID")
            .withColumns(literals)
        )

    reviews = make_reviews("A", 0, 600_000).union(make_reviews("B", 400_000, 1_000_000))
    products = catalog(spark, product("A", "Cars"), product("B", "Toys"))
    sketches = monthly_reviewer_sketches(reviews, products)
    assert all(len(row.sketch) < 20_000 for row in sketches.collect())
    assert max(
        row.reviewers for row in distinct_reviewers(sketches).collect()
    ) == pytest.approx(1_000_000, rel=0.05)
    (overlap,) = audience_overlap(reviews, products).collect()
    assert overlap[2:] == pytest.approx((1_000_000, 200_000), abs=40_000)


def assert_frequent_phrases(actual_df, reviews):
    exact_counts = defaultdict(Counter)
    for review in reviews:
        stars, text = review["overall"], (review["reviewText"] or "").lower()
        if stars is not None and (stars >= 4 or stars <= 3):
            words = [
                "".join(chars)
                for is_word, chars in groupby(text, str.isalpha)
                if is_word
            ]
            exact_counts["high" if stars >= 4 else "low"].update(
                map(" ".join, pairwise(words))
            )
    estimates = {(row.band, row.phrase): row for row in actual_df.collect()}
    assert estimates
    for (band, phrase), row in estimates.items():
        assert row.total == exact_counts[band].total()
        count = exact_counts[band][phrase]
        assert abs(row.occurrences - count) <= 0.0005 * row.total <= count
    for band, counts in exact_counts.items():
        threshold = 0.001 * counts.total()
        assert all(
            (band, phrase) in estimates
            for phrase, count in counts.items()
            if count >= threshold
        )


def test_frequent_phrases(spark, data):
    assert_frequent_phrases(
        opinions.approx_frequent_phrases(spark, data),
        read_raw_rows(data, "raw_reviews"),
    )


def test_frequent_phrases_when_cardinality_exceeds_sketch_capacity(spark):
    # Generate synthetic words with a Zipf-like frequency distribution, as in natural language.
    word_id = F.floor(F.pow(1e9, F.rand(1))).cast("string")
    text = F.concat(F.lit("very "), F.translate(word_id, "0123456789", "abcdefghij"))
    reviews = spark.range(0, 300_000, 1, 3).select(
        text.alias("reviewText"), F.lit(5.0).alias("overall")
    )
    assert_frequent_phrases(frequent_phrases(reviews), reviews.toArrow().to_pylist())
