"""Tests that sums of synthetic tiny, high-precision and huge amounts match Python's Decimal."""

from decimal import Decimal, localcontext

import pytest

from shelfscope.operators import reports
from shelfscope.operators.purchases import purchases_by_product, purchases_by_reviewer
from tests.support import catalog, make_dated_reviews, product, review, rows

AMOUNTS = {
    "tiny": ["0.0000004"] * 10,
    "seven places": ["1.2345678"],
    "tenths": ["0.1", "0.2", "0.3"],
    "26 digits": ["12345678901234567000000000", "1"],
    "41 digits": ["1" + "0" * 40, "2.5"],
    "twenty places": ["0.00000000000000000025"] * 2,
}


def total(amounts: list[str]) -> float:
    with localcontext(prec=100):
        return float(sum(map(Decimal, amounts)))


@pytest.mark.parametrize("partitions", [1, 5])
def test_sums_do_not_round_or_drop_amounts(spark, any_size, partitions):
    prices = {(name, amount) for name, amounts in AMOUNTS.items() for amount in amounts}
    products = catalog(
        spark, *(product(name + x, name, price=f"${x}") for name, x in prices)
    )
    records = [
        review(name + x, name, vote=x)
        for name, amounts in AMOUNTS.items()
        for x in amounts
    ]
    reviews = make_dated_reviews(spark, *records).repartition(partitions)
    expected = sorted((name, total(amounts)) for name, amounts in AMOUNTS.items())

    monthly_df = purchases_by_product(
        reviews, products, "main_cat", "reviewYear", "reviewMonth"
    )
    assert rows(reports.category_sales(monthly_df), "main_cat", "sales") == expected
    assert (
        rows(reports.top_spenders(purchases_by_reviewer(reviews, products))) == expected
    )
    assert rows(reports.helpful_reviewers(reports.reviewer_totals(reviews))) == expected


def test_signed_votes_cancel_exactly(spark):
    votes = ["99999999999999999999999999", "-99999999999999999999999998.75", "-0.1"]
    reviews = make_dated_reviews(spark, *(review(vote=vote) for vote in votes))
    assert rows(reports.reviewer_totals(reviews), "votes") == [(0.15,)]
