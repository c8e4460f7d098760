"""Tests for trend and audit operators, using hand-calculated expected results."""

from datetime import date

import pytest

from shelfscope.operators.audits import date_consistency
from shelfscope.operators.brands import brand_spellings, brand_switching
from shelfscope.operators.cleaning import clean_reviews
from shelfscope.operators.deliveries import delivered_products
from shelfscope.operators.prices import (
    price_change_effects,
    price_history,
    sales_at_historic_prices,
)
from shelfscope.operators.products import rating_shifts, review_bursts
from shelfscope.operators.reviewers import reviewer_profiles
from shelfscope.schemas import RAW_REVIEW
from tests.support import (
    catalog,
    make_dated_reviews,
    lines,
    product,
    review,
    rows,
    table,
)


def on(day: str, **fields) -> dict:
    return review(reviewTime=f"{date.fromisoformat(day):%m %d, %Y}", **fields)


@pytest.fixture
def history(spark):
    prices = [
        ("01-10", "$5"),
        ("01-12", "$9"),
        ("01-12", "$5"),
        ("01-15", ""),
        ("01-20", "$7"),
    ]
    versions = (
        (n, f"2018-{day}", product(price=price))
        for n, (day, price) in enumerate(prices)
    )
    return price_history(delivered_products(lines(spark, *versions)))


def test_price_history_uses_last_non_null_price_per_day(history):
    assert rows(history) == [
        ("A", date(2018, 1, 10), date(2018, 1, 20), 5.0, None),
        ("A", date(2018, 1, 20), None, 7.0, 5.0),
    ]


def test_sales_use_price_as_of_review_date(spark, history):
    reviews = make_dated_reviews(
        spark, *map(on, ["2018-01-09", "2018-01-10", "2018-01-19", "2018-01-20"])
    )
    sales = sales_at_historic_prices(reviews, catalog(spark, product()), history)
    assert rows(sales, "count", "repriced", "sales") == [(4, 3, 10.0 + 5 + 5 + 7)]


def test_price_change_effects_compare_equal_length_windows(spark, history):
    ratings_by_day = {"14": 1.0, "15": 5.0, "19": 4.0, "20": 2.0, "24": 0.0, "25": 5.0}
    reviews = make_dated_reviews(
        spark,
        *(
            on(f"2018-01-{day}", overall=rating)
            for day, rating in ratings_by_day.items()
        ),
    )
    effects = price_change_effects(reviews, history, days=5)
    assert rows(effects) == [("A", date(2018, 1, 20), 5.0, 7.0, 2, 4.5, 2, 2.0)]


def test_rating_shifts_detect_sustained_drop_and_ignore_stable_product(spark):
    reviews = [
        on(
            f"2018-{month:02d}-01",
            asin=asin,
            overall=1.0 if asin == "A" and month > 4 else 5.0,
        )
        for asin in "AB"
        for month in list(range(1, 9)) * 8
    ]
    shifts = rating_shifts(make_dated_reviews(spark, *reviews))
    assert rows(shifts) == [("A", date(2018, 5, 1), 32, 5.0, 32, 1.0, -8.0)]


def test_review_bursts_use_thirty_day_lookback(spark):
    reviewer_counts = {"2018-01-01": 16, "2018-01-31": 5, "2018-02-01": 5}
    reviews = [
        on(day, reviewerID=str(n))
        for day, count in reviewer_counts.items()
        for n in range(count)
    ]
    assert rows(
        review_bursts(make_dated_reviews(spark, *reviews)),
        "review_date",
        "prior_reviewers",
    ) == [
        (date(2018, 1, 1), 0),
        (date(2018, 2, 1), 5),
    ]


def test_longest_streak_spans_year_boundary(spark):
    days = (
        "2017-09-30",
        "2017-11-30",
        "2017-12-01",
        "2017-12-02",
        "2018-01-31",
        "2018-03-01",
    )
    assert rows(
        reviewer_profiles(make_dated_reviews(spark, *map(on, days))), "longest_streak"
    ) == [(3,)]


def test_brand_switching_excludes_same_day_transitions(spark):
    review_events = [
        ("2018-01-01", "x"),
        ("2018-01-01", "y"),
        ("2018-06-01", "x"),
        ("2018-07-01", "z"),
    ]
    reviews = make_dated_reviews(
        spark, *(on(day, asin=brand) for day, brand in review_events)
    )
    transitions = brand_switching(
        reviews, catalog(spark, *(product(name, brand=name) for name in "xyz"))
    )
    expected = [("x", "x", 0.5), ("x", "z", 0.5), ("y", "x", 1.0)]
    assert rows(transitions, "from_brand", "to_brand", "share") == expected


def test_brand_spellings_map_to_most_frequent_variant(spark):
    brands = [
        "Acme Co.",
        "Acme Co.",
        "ACME CO",
        "by\n  Acme Co.",
        "Bylo",
        "Lo",
        " ",
        "?",
    ]
    products = catalog(spark, *(product(brand, brand=brand) for brand in brands))
    assert rows(
        brand_spellings(make_dated_reviews(spark, review("ACME CO")), products)
    ) == [
        ("ACME CO", "Acme Co.", 1, 1),
        ("Acme Co.", "Acme Co.", 2, 0),
        ("by\n  Acme Co.", "Acme Co.", 1, 0),
    ]


def test_date_consistency_classifies_date_strings_against_unix_timestamps(spark):
    noon = 1_516_017_600
    timestamps = [
        noon,
        noon * 1000,
        noon + 86_400,
        noon - 2 * 86_400,
        0,
        -1,
        2**63 - 1,
        None,
    ]
    raw = [review(unixReviewTime=ts) for ts in timestamps]
    raw += [review(reviewTime="unknown", unixReviewTime=ts) for ts in (noon, 0)]
    assert rows(date_consistency(clean_reviews(table(spark, RAW_REVIEW, raw)))) == [
        (None, "undatable", 1),
        (2018, "confirmed", 2),
        (2018, "conflicting", 1),
        (2018, "one_day_off", 1),
        (2018, "recoverable", 1),
        (2018, "unconfirmed", 4),
    ]
