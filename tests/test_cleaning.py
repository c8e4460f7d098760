"""Tests for the cleaning rules, using synthetic edge-case inputs."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfscope.functions.catalog import category_name, price_amount
from shelfscope.functions.numbers import exact_to_double, to_exact_amount
from shelfscope.functions.reviews import (
    rating_band,
    review_date,
    vote_count,
    extract_vote_digits,
)
from shelfscope.operators.cleaning import (
    filter_categorized,
    clean_products,
    clean_reviews,
    dated_reviews,
)
from shelfscope.schemas import PRODUCT, RAW_PRODUCT, RAW_REVIEW, REVIEW, SchemaError
from tests.support import RAW_REVIEWS_SCHEMA, product, review, rows, settings, table


def assert_parses_to(spark, parser, expected: dict, input_type="string", **options):
    input_df = table(spark, f"value {input_type}", [(value,) for value in expected])
    actual = input_df.select(parser(F.col("value"), **options)).collect()
    assert dict(zip(expected, (row[0] for row in actual))) == expected


def test_parses_category_with_default_options(spark):
    expected = {
        "Home &amp; Garden": "Home & Garden",
        "A &amp;amp; B &lt;": "A &amp; B &lt;",
        '<img src="x.png" alt="Digital Music"/>': "Digital Music",
        '<img src="x.png" alt="Home &amp; Garden"/>': "Home ",
        '<img alt="3D" alt="Other">': "",
        '<img src="x.png"/>': "",
        ' <img alt="Toys">': ' <img alt="Toys">',
        "alternative": "alternative",
        None: None,
    }
    assert_parses_to(spark, category_name, expected)


def test_parses_category_with_full_alt_text(spark):
    expected = {
        '<img alt="Home &amp; Garden"/>': "Home & Garden",
        '<img alt="3D\nx': "3D\nx",
    }
    assert_parses_to(spark, category_name, expected, full_alt=True)


def test_parses_price_with_default_options(spark):
    expected = {
        "$12.99": 12.99,
        " +.5\t": 0.5,
        "$10.00 - $15.50": 12.75,
        "$1.00-$1.01": 1.01,
        "$1-$2-$9": 1.5,
        **dict.fromkeys([None, "", "$", ".box{margin-top:0}", "1e3", "NaN"], 0.0),
        **dict.fromkeys(["$1,299.00", "-5", "$5 -", " ", "1.2.3", ".", "١٢", "1 2"]),
    }
    assert_parses_to(spark, price_amount, expected)


def test_parses_price_with_thousands_separators(spark):
    expected = {"$1,299.00": 1299.0, "$1,000 - $2,000.01": 1500.01, ",": 0.0}
    assert_parses_to(spark, price_amount, expected, thousands=True)


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_date_parsing_is_independent_of_parser_policy(spark, policy):
    expected = {
        **dict.fromkeys(["09 3, 2015", "9 03, 2015"], date(2015, 9, 3)),
        "02 29, 2016": date(2016, 2, 29),
        "10 10, 1582": date(1582, 10, 10),
        **dict.fromkeys(
            ["02 30, 2018", "02 29, 1900", "13 1, 2015", "1 1, 0000", "2015-09-03"]
        ),
        **dict.fromkeys(
            [" 09 3, 2015", "09 3, 2015\n", "09 3, 20155", "09 3,2015", "", None]
        ),
    }
    with settings(spark, {"spark.sql.legacy.timeParserPolicy": policy}):
        assert_parses_to(spark, review_date, expected)


def test_rating_band_is_null_between_thresholds(spark):
    expected = {0.0: "low", 3.0: "low", 4.0: "high", math.inf: "high"}
    assert_parses_to(
        spark, rating_band, expected | dict.fromkeys([3.5, math.nan, None]), "double"
    )


def test_parses_votes_as_numbers_and_counts(spark):
    def parse_vote(vote, **options):
        return exact_to_double(to_exact_amount(extract_vote_digits(vote, **options)))

    unparseable = dict.fromkeys(["n/a", "", "1e3", None])
    assert_parses_to(
        spark, parse_vote, {" 7 ": 7, "-3": -3, "2.5": 2.5, "1,234": None} | unparseable
    )
    assert_parses_to(spark, parse_vote, {"1,234": 1234}, thousands=True)
    invalid_counts = dict.fromkeys([*unparseable, "-3", "2.5", "\t8", "1234567890"], 0)
    assert_parses_to(spark, vote_count, {" 7 ": 7, "1,234": 1234} | invalid_counts)


def test_clean_products_requires_category_and_brand(spark):
    valid_products = [
        product("blank", brand=" "),
        product("empty", main_cat=""),
        product(None),
        product(None),
    ]
    invalid_products = [product(main_cat=None), product(brand=""), product(brand=None)]
    cleaned_df = clean_products(
        table(spark, RAW_PRODUCT, valid_products + invalid_products)
    )
    assert cleaned_df.columns == PRODUCT.names
    assert rows(cleaned_df, "asin") == [(None,), (None,), ("blank",), ("empty",)]
    assert rows(filter_categorized(cleaned_df), "asin") == [
        (None,),
        (None,),
        ("blank",),
    ]


def test_clean_reviews_preserves_rows_and_extra_columns_except_style(spark):
    raw_df = table(
        spark,
        RAW_REVIEWS_SCHEMA,
        [review(unixReviewTime=0), review(reviewTime="unknown")],
    )
    raw_df = raw_df.withColumn("odd.name", F.lit(1))
    assert clean_reviews(raw_df).columns == [*REVIEW.names, "image", "odd.name"]
    assert rows(clean_reviews(raw_df), "reviewYear", "reviewMonth") == [
        (None, None),
        (2018, 1),
    ]
    assert dated_reviews(raw_df).count() == 1


def test_narrower_types_are_widened(spark):
    raw_df = table(spark, RAW_REVIEW, [review()])
    cleaned_df = clean_reviews(
        raw_df.withColumns({"overall": F.lit(4), "vote": F.lit(None)})
    )
    assert cleaned_df.dtypes == clean_reviews(raw_df).dtypes


def test_schema_error_reports_all_mismatches(spark):
    products = (
        table(spark, RAW_PRODUCT, []).drop("brand").withColumn("price", F.lit([1]))
    )
    with pytest.raises(
        SchemaError, match="brand is missing.*price is array<int>, expected string"
    ):
        clean_products(products)
    with pytest.raises(SchemaError, match="raw reviews: column overall is string"):
        clean_reviews(table(spark, RAW_REVIEW, []).withColumn("overall", F.lit("five")))
