"""Test the market queries against hand-computed results for seven synthetic reviews."""

from datetime import date

import pytest

from shelfscope.plans import audience, market
from tests.odd_dataset import write_dataset
from tests.support import assert_same_rows, product, review

PRODUCTS = [
    product("A", price="$10", category=["Toys", " Dolls "]),
    product("B", price="$30", category=["Toys", "", "Cars &amp; Trucks"]),
    *[product("C", brand="Bolt", price="$5")] * 2,
    product("D", brand="Bolt", price="$1,299", category=["Toys"]),
]
REVIEWS = [
    review("A", "R", "12 5, 2016", 5.0, verified=True, vote="3", style={"Size:": " S"}),
    review("B", "R", "12 9, 2017", 4.0, verified=True, vote="1,200", reviewText="Fine"),
    review("A", "S", "12 1, 2017", 2.0, verified=False, vote="2", style={"size": "s"}),
    review("C", "S", "11 1, 2017", 3.0),
    review("A", None, "12 2, 2017", 4.0, vote="3"),
    review("D", "T", "12 3, 2017", 0.0, verified=True),
    review("A", "U", "undated", 1.0, style={"Size:": "L"}),
]
ACME = ("Toys", "Acme")
BOLT = ("Toys", "Bolt")
TOYS = ("Toys",)

# Dashboard rows as (brand, year, *totals), identical for the single category and its rollup.
EXPECTED_DASHBOARD = [
    ("Acme", 2016, 1, 1, 10.0, 5.0),
    ("Acme", 2017, 3, 2, 50.0, 10 / 3),
    ("Acme", None, 4, 2, 60.0, 15 / 4),
    ("Bolt", 2017, 3, 2, 10.0, 3.0),
    ("Bolt", None, 3, 2, 10.0, 3.0),
    (None, 2016, 1, 1, 10.0, 5.0),
    (None, 2017, 6, 3, 60.0, 16 / 5),
    (None, None, 7, 3, 70.0, 21 / 6),
]

EXPECTED = {
    market.category_growth: [
        (*TOYS, date(2016, 12, 1), 1, 1, 10.0, None),
        *((*TOYS, date(2017, month, 1), 0, 1, 10.0, None) for month in range(1, 11)),
        (*TOYS, date(2017, 11, 1), 2, 3, 20.0, None),
        (*TOYS, date(2017, 12, 1), 4, 6, 60.0, 3.0),
    ],
    market.brand_share_trend: [
        (*ACME, 2016, 1, 1.0, 1.0, 1, None),
        (*ACME, 2017, 3, 0.5, 50 / 60, 1, 1.0),
        (*BOLT, 2017, 3, 0.5, 10 / 60, 1, None),
    ],
    market.brand_loyalty_rates: [(*ACME, 2, 1, 1, 0.5), (*BOLT, 2, 0, 0, 0.0)],
    market.dashboard_totals: [
        (category, *totals)
        for category in ("Toys", None)
        for totals in EXPECTED_DASHBOARD
    ],
    market.verified_review_metrics: [
        (*TOYS, 2016, 1, 1.0, 1, 1, 5.0, None),
        (*TOYS, 2017, 6, 2 / 6, 3, 2, 4.0, 3.0),
    ],
    market.price_band_ratings: [
        (*TOYS, 1, 2, 5.0, 5.0, 2, 3.0),
        (*TOYS, 3, 1, 10.0, 10.0, 3, 11 / 3),
        (*TOYS, 4, 1, 30.0, 30.0, 1, 4.0),
    ],
    market.product_scorecard: [
        (*TOYS, "A", 1, 1, 10.0, 3, date(2017, 12, 2), 11 / 3, 4.0, 1),
        (*TOYS, "B", 1, 1, 30.0, 1, date(2017, 12, 9), 4.0, 4.0, 2),
        (*TOYS, "C", 2, 1, 5.0, 1, date(2017, 11, 1), 3.0, 3.0, 2),
        (*TOYS, "D", 1, 1, None, 1, date(2017, 12, 3), None, None, 2),
    ],
    market.most_helpful_reviews: [
        ("A", "high", 3, date(2017, 12, 2), None, None, 4.0),
        ("A", "low", 2, date(2017, 12, 1), "S", None, 2.0),
        ("B", "high", 1200, date(2017, 12, 9), "R", "Fine", 4.0),
    ],
    market.variant_ratings: [
        ("A", "size", "s", 2, 3.5, 3.0),
        ("A", "size", "l", 1, 1.0, 3.0),
    ],
    market.category_tree_ratings: [
        (1, "Toys", 3, 6, 16 / 5),
        (2, "Toys > Dolls", 1, 4, 3.0),
        (2, "Toys > Cars & Trucks", 1, 1, 4.0),
    ],
    audience.reviewer_cohort_retention: [
        (date(2016, 12, 1), 0, 1, 1, 1.0),
        (date(2016, 12, 1), 12, 1, 1, 1.0),
        (date(2017, 11, 1), 0, 1, 1, 1.0),
        (date(2017, 11, 1), 1, 1, 1, 1.0),
        (date(2017, 12, 1), 0, 1, 1, 1.0),
    ],
}


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_computed_results(spark, tmp_path, query):
    data_path = write_dataset(tmp_path, raw_products=PRODUCTS, raw_reviews=REVIEWS)
    assert_same_rows(query(spark, data_path).collect(), EXPECTED[query])
