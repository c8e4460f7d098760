"""Business rules and publishing behavior of the dashboard reports."""

import json
from pathlib import Path

import pytest

from shelfscope.jobs.reports import REPORT_NAMES, publish_reports
from shelfscope.operators import reports
from shelfscope.operators.purchases import (
    purchases_by_product,
    purchases_by_reviewer,
    with_products,
)
from shelfscope.schemas import BRAND_KEY, MONTH_KEY
from tests.support import (
    catalog,
    make_dated_reviews,
    product,
    review,
    rows,
    stop_at_move,
    write_test_tables,
)


def read_report(output_dir: Path, name: str) -> list[dict]:
    return [
        json.loads(line)
        for line in (output_dir / f"{name}.json").read_bytes().splitlines()
    ]


def test_product_join_fans_out_duplicates_and_drops_unmatched_reviews(spark, any_size):
    reviews = make_dated_reviews(
        spark, review(), review(), review("orphan"), review(None), review("empty")
    )
    products = catalog(
        spark, *[product()] * 3, product(None), product("empty", main_cat="")
    )
    assert rows(with_products(reviews, products), "asin") == [("A",)] * 6
    purchases = purchases_by_product(reviews, products, "main_cat", *MONTH_KEY)
    assert rows(reports.category_months(purchases)) == [("Toys", 2018, 1, 6, 60.0)]


def test_sales_are_exact_and_null_for_unparseable_prices(spark):
    reviews = make_dated_reviews(spark, *[review()] * 3, review("B"))
    products = catalog(
        spark, product(price="$0.10"), product("B", "Cars", price="$1,299.00")
    )
    sales = reports.category_sales(
        purchases_by_product(reviews, products, "main_cat", *MONTH_KEY)
    )
    assert rows(sales, "main_cat", "sales") == [("Cars", None), ("Toys", 0.3)]


def test_top_brands_removes_newlines_after_ranking(spark):
    brands = ["a\nb", "ab", "c", "d", "e", "f"]
    products = catalog(spark, *(product(brand, brand=brand) for brand in brands))
    purchases = purchases_by_product(
        make_dated_reviews(spark, *map(review, brands)), products, *BRAND_KEY
    )
    top = reports.top_brands(purchases)
    assert rows(top, "brand") == [("ab",), ("ab",), ("c",), ("d",), ("e",)]


def test_top_reviewer_has_one_row_per_distinct_name(spark):
    reviews = make_dated_reviews(
        spark, *(review(reviewerName=name, vote="2") for name in ("B", "A", "A", None))
    )
    ranked = reports.helpful_reviewers(reports.reviewer_totals(reviews))
    expected = [("R", name, 8.0) for name in (None, "A", "B")]
    assert rows(reports.with_reviewer_names(ranked, reviews)) == expected
    assert rows(reports.with_reviewer_names(ranked, reviews, one_name=True)) == [
        ("R", "A", 8.0)
    ]
    activity = reports.reviewer_activity(ranked, reviews)
    assert rows(reports.monthly_trend(activity, one_name=True)) == [
        ("R", 2018, 1, 4, "A")
    ]


def test_null_reviewer_counts_toward_top_k_but_is_dropped_from_output(spark):
    reviews = make_dated_reviews(
        spark,
        *(review(reviewerID=reviewer_id) for reviewer_id in (None, None, "x", "y")),
    )
    purchases = purchases_by_reviewer(reviews, catalog(spark, product()))
    ranked = reports.top_spenders(purchases, k=2)
    assert rows(reports.with_reviewer_names(ranked, reviews)) == [("x", None, 10.0)]


def test_loyal_reviewer_can_rank_for_multiple_brands(spark):
    reviews = make_dated_reviews(
        spark, review("A"), review("A"), review("B"), review("orphan", reviewerName="N")
    )
    purchases = purchases_by_reviewer(
        reviews, catalog(spark, product(), product("B", brand="Z")), *BRAND_KEY
    )
    named_reviewers = reports.with_reviewer_names(
        reports.loyal_reviewers(purchases), reviews
    )
    assert rows(named_reviewers, "brand", "count", "reviewerName") == [
        ("Acme", 2, None),
        ("Acme", 2, "N"),
        ("Z", 1, None),
        ("Z", 1, "N"),
    ]


def test_parsing_votes_with_thousands_separators_is_opt_in(spark):
    reviews = make_dated_reviews(
        spark, review(vote="12"), review(vote="1,234"), review()
    )
    assert rows(reports.reviewer_totals(reviews), "votes") == [(12.0,)]
    assert rows(reports.reviewer_totals(reviews, thousands=True), "votes") == [
        (1246.0,)
    ]


def test_each_report_is_one_sorted_file_without_null_fields(
    spark, odd_tables_stored, tmp_path
):
    (tmp_path / "unrelated").mkdir()
    (tmp_path / "unrelated" / "part-0").write_text("keep")
    publish_reports(spark, *odd_tables_stored, str(tmp_path))

    output_names = {path.name for path in tmp_path.iterdir() if path.suffix != ".crc"}
    assert output_names == {"unrelated", *(f"{name}.json" for name in REPORT_NAMES)}
    assert (tmp_path / "unrelated" / "part-0").read_text() == "keep"
    sort_key_by_report = {
        "top_5_brands_per_category": lambda row: (row["main_cat"], -row["count"]),
        "top_5_loyal_reviewers_by_category": lambda row: (
            row["main_cat"],
            -row["count"],
        ),
        "sales_per_category_year_month": lambda row: [
            row[key] for key in (*MONTH_KEY, "main_cat")
        ],
        "top_5_brand_with_5_4_rating": lambda row: -row["count"],
        "top_5_brand_with_1_2_3_rating": lambda row: -row["count"],
    }
    for name, sort_key in sort_key_by_report.items():
        keys = [sort_key(row) for row in read_report(tmp_path, name)]
        assert len(keys) > 1 and keys == sorted(keys), name
    trend = read_report(tmp_path, "top_5_reviewers_trend")
    assert any("reviewerName" not in row for row in trend)
    assert all(None not in row.values() for row in trend)


def test_publish_fails_on_existing_report_unless_replace_is_set(spark, tmp_path):
    table_paths = write_test_tables(tmp_path, catalog(spark), make_dated_reviews(spark))
    output_dir = tmp_path / "out"
    output_dir.mkdir()
    (output_dir / "top_10_helpful_reviewers.json").write_text("old")
    with pytest.raises(FileExistsError):
        publish_reports(spark, *table_paths, str(output_dir))
    assert [path.name for path in output_dir.iterdir()] == [
        "top_10_helpful_reviewers.json"
    ]

    publish_reports(spark, *table_paths, str(output_dir), replace=True)
    assert all(read_report(output_dir, name) == [] for name in REPORT_NAMES)
    assert [path.read_text() for path in output_dir.glob("_replaced/*.json")] == ["old"]


def test_publish_failure_raises_and_leaves_no_output(
    spark, odd_tables_stored, tmp_path
):
    with stop_at_move(1), pytest.raises(OSError):
        publish_reports(
            spark, *odd_tables_stored, str(tmp_path), names=["category_count"]
        )
    assert list(tmp_path.iterdir()) == []
