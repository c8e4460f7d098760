"""Tests for product family matching, brand extracts and their output layout."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from shelfscope.jobs.extracts import (
    extract_brand,
    extract_device_families,
    extract_requested_brands,
)
from shelfscope.operators.brand_extracts import brand_reviews
from shelfscope.operators.families import (
    DEVICE_BRAND,
    DEVICE_CATEGORY,
    Family,
    device_members,
    device_products,
    rule_members,
)
from shelfscope.schemas import EXTRACT_REQUEST, FAMILY_RULE, REVIEW
from tests.support import (
    catalog,
    list_data_files,
    make_dated_reviews,
    product,
    review,
    rows,
    write_test_tables,
    table,
)


def device(title: str | None, asin: str = "A", **fields) -> dict:
    return product(asin, DEVICE_CATEGORY, DEVICE_BRAND, title=title, **fields)


def test_assigns_all_families_matching_title(spark):
    expected = {
        "Fire TV Stick + Echo": ["echo", "fire_tv_stick"],
        "Fire TV Cube": ["fire_tv"],
        "Fire HD Fire Tablet": ["fire_tablets"],
        "Amazon Tap Security": ["security_cameras", "tap"],
        "Kindle Voyage E-reader": ["kindle"],
        "Kindle sleeve": [],
        "echo bracket": [],
        None: [],
    }
    products = catalog(spark, *map(device, expected), product(title="Echo"))
    assert dict(rows(device_products(products), "title", "families")) == expected


def test_deduplicates_only_families_with_exclusions(spark):
    products = catalog(
        spark, *[device("Echo Fire TV")] * 3, device("Echo Fire TV", price="$1")
    )
    assert rows(device_members(products)) == [("echo", "A", 4), ("fire_tv", "A", 2)]
    assert rows(device_members(products, [Family("fire", ("Fire",))])) == [
        ("fire", "A", 4)
    ]


def test_rules_match_literally_within_scope_without_double_counting(spark, any_size):
    products = catalog(
        spark,
        *[product("A", title="50% off a.c")] * 2,
        *[product("B", "Cars", title="50% off abc")] * 2,
    )
    rules = [
        ("both", None, None, "include", "50%"),
        ("both", None, None, "include", "50%"),
        ("both", "Toys", "Acme", "include", "off"),
        ("dot", None, "Acme", "include", "a.c"),
        ("no toys", None, None, "include", "off"),
        ("no toys", "Toys", None, "exclude", "50"),
        ("ignored", None, None, "boost", "off"),
    ]
    assert rows(rule_members(products, table(spark, FAMILY_RULE, rules))) == [
        ("both", "A", 2),
        ("both", "B", 2),
        ("dot", "A", 2),
        ("no toys", "B", 1),
    ]


@pytest.mark.parametrize(
    ("brand", "found"), [("12\" O'Q", 1), ("12\" o'q", 0), ('x" OR "1" = "1', 0)]
)
def test_brand_filter_matches_quotes_literally(spark, brand, found):
    products = catalog(spark, product(brand="12\" O'Q"))
    assert (
        brand_reviews(
            make_dated_reviews(spark, review()), products, "Toys", brand
        ).count()
        == found
    )


def test_writes_review_columns_partitioned_by_family(spark, tmp_path):
    products = catalog(spark, device("Echo"), device("Amazon Tap", "unreviewed"))
    table_paths = write_test_tables(
        tmp_path, products, make_dated_reviews(spark, review())
    )
    output_dir = tmp_path / "out"
    extract_device_families(spark, *table_paths, str(output_dir))
    (data_file,) = list_data_files(output_dir)
    assert data_file.startswith("family=echo/") and data_file.endswith(
        ".snappy.parquet"
    )
    assert pq.read_schema(output_dir / data_file).names == REVIEW.names
    with pytest.raises(FileExistsError):
        extract_device_families(spark, *table_paths, str(output_dir))


def test_writes_empty_extract_for_brand_without_reviews(
    spark, odd_tables_stored, tmp_path
):
    output_dir = str(tmp_path / "out")
    extract_brand(spark, *odd_tables_stored, "Toys", "Nobody", output_dir)
    assert spark.read.parquet(output_dir).count() == 0
    with pytest.raises(FileExistsError):
        extract_brand(spark, *odd_tables_stored, "Toys", "Acme", output_dir)


def test_deduplicates_requests_by_category_and_brand(spark, tmp_path):
    requests = [
        (7, "Toys", "Acme"),
        (3, "Toys", "Acme"),
        (1, "Toys", None),
        (2, "Toys", "Other"),
    ]
    input_dfs = make_dated_reviews(spark, review()), catalog(spark, product())
    extract_requested_brands(
        *input_dfs, table(spark, EXTRACT_REQUEST, requests), str(tmp_path / "out")
    )
    assert [Path(name).parent.name for name in list_data_files(tmp_path / "out")] == [
        "request_id=3"
    ]
