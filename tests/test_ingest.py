"""Test ingestion of JSON Lines files into partitioned tables. Malformed lines are synthetic."""

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfscope.jobs.ingest import (
    ingest_products,
    ingest_review_year,
    ingest_reviews,
    quarantine_lines,
)
from shelfscope.jobs.upsert import upsert_products
from shelfscope.schemas import IMAGE, PRODUCT, REVIEW, SchemaError
from shelfscope.sources.json_lines import read_lines
from shelfscope.sources.tables import (
    REVIEW_TABLE,
    read_products,
    read_reviews,
    write_table,
)
from tests.support import (
    list_data_files,
    make_dated_reviews,
    write_json_lines,
    lines,
    plan_of,
    product,
    review,
    rows,
)


def folders(table: Path) -> set[str]:
    return {str(Path(name).parent) for name in list_data_files(table)}


def test_ingests_plain_and_gzip_files_as_partitioned_snappy_parquet(spark, tmp_path):
    write_json_lines(
        tmp_path / "in" / "a.json", product("A", "Home &amp; Garden"), "cut off {", ""
    )
    write_json_lines(
        tmp_path / "in" / "b.json.gz", product("B", details={"Size": 1, "size": 2})
    )
    table = tmp_path / "products"
    ingest_products(spark, str(tmp_path / "in"), str(table))
    assert folders(table) == {"main_cat=Home & Garden", "main_cat=Toys"}
    for name in list_data_files(table):
        assert (
            pq.read_metadata(table / name).row_group(0).column(0).compression
            == "SNAPPY"
        )
    assert rows(read_products(spark, str(table)), "asin", "price") == [
        ("A", 10.0),
        ("B", 10.0),
    ]


@pytest.mark.parametrize(
    "categories",
    [
        ["007", "1.50"],
        ["2018-01-01"],
        [""],
        ["Home ", " ", "a/b:c%20=d", "Bücher", "_x", "*?[x]"],
    ],
)
def test_categories_round_trip_as_partition_values(spark, tmp_path, categories):
    source = write_json_lines(
        tmp_path / "in.json", *(product(main_cat=name) for name in categories)
    )
    ingest_products(spark, source, str(tmp_path / "products"))
    products_df = read_products(spark, str(tmp_path / "products"))
    assert rows(products_df, "main_cat") == [
        (name or None,) for name in sorted(categories)
    ]


def test_ingests_and_upserts_categories_unsafe_for_partition_paths(spark, tmp_path):
    categories = {
        "A": "x" * 300,
        "B": "__HIVE_DEFAULT_PARTITION__",
        "C": "sha256-",
        "D": "/" * 90,
    }
    categories |= {"E": "a\0b", "F": "Toys"}
    source = write_json_lines(
        tmp_path / "in.json", *(product(*entry) for entry in categories.items())
    )
    table = str(tmp_path / "products")
    ingest_products(spark, source, table)
    assert read_products(spark, table).columns == PRODUCT.names
    assert dict(rows(read_products(spark, table), "asin", "main_cat")) == categories
    plan = plan_of(read_products(spark, table).filter("main_cat = 'Toys'"))
    assert re.search(r"PartitionFilters: \[[^\]]*= Toys", plan)

    upsert_products(lines(spark, (1, "2018-01-01", product("A", "y" * 300))), table)
    assert rows(read_products(spark, table), "asin", "main_cat") == sorted(
        (categories | {"A": "y" * 300}).items()
    )


def test_large_gzip_among_small_files_is_repartitioned_across_cores(spark, tmp_path):
    num_cores = spark.sparkContext.defaultParallelism
    write_json_lines(
        tmp_path / "large.json.gz", *(review(str(i)) for i in range(5_000))
    )
    for i in range(3 * num_cores):
        write_json_lines(tmp_path / f"{i}.json.gz", "{}")
    records = (
        read_lines(spark, str(tmp_path))
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert len(records) == 5_000 + 3 * num_cores
    assert len({row.task for row in records if row.line != "{}"}) == num_cores


def test_single_gzip_file_is_repartitioned_across_cores(spark, tmp_path):
    (tmp_path / "dump.json.gz").write_bytes(gzip.compress(b"{}\r\n" * 100))
    lines_df = read_lines(spark, str(tmp_path / "dump.json.gz"))
    assert lines_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert lines_df.count() == 100


def test_keeps_only_requested_extra_fields(spark, tmp_path):
    record = review(image=["a.jpg"], style={"Size:": "S"}, mood="fine")
    source = write_json_lines(tmp_path / "in.json", record, review(reviewTime=""))
    table = tmp_path / "out"
    ingest_reviews(spark, source, str(table), extra_fields=[IMAGE])
    assert folders(table) == {"reviewYear=2018/reviewMonth=1"}
    reviews_df = read_reviews(spark, str(table))
    assert reviews_df.columns == [*REVIEW.names, "image"]
    assert rows(reviews_df, "image") == [(["a.jpg"],)]


@pytest.mark.parametrize("job", [ingest_products, ingest_reviews])
def test_overwrite_requires_replace_and_backs_up_existing_table(spark, tmp_path, job):
    source = write_json_lines(tmp_path / "in.json", product() | review())
    table = tmp_path / "table"
    job(spark, source, str(table))
    original_files = list_data_files(table)
    with pytest.raises(FileExistsError):
        job(spark, source, str(table))
    assert list_data_files(table) == original_files
    job(spark, source, str(table), replace=True)
    (backup_dir,) = (tmp_path / "_replaced").iterdir()
    assert list_data_files(backup_dir) == original_files != list_data_files(table)


def test_validates_schema_before_writing(spark, tmp_path):
    with pytest.raises(SchemaError, match="vote"):
        write_table(
            make_dated_reviews(spark, review()).drop("vote"),
            str(tmp_path / "table"),
            REVIEW_TABLE,
        )
    assert list(tmp_path.iterdir()) == []


def test_read_rejects_table_with_missing_partition_column(spark, tmp_path):
    make_dated_reviews(spark, review()).drop("reviewMonth").write.parquet(
        str(tmp_path / "table")
    )
    with pytest.raises(SchemaError, match="reviewMonth is missing"):
        read_reviews(spark, str(tmp_path / "table"))


def test_read_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_reviews(spark, str(tmp_path / "missing"))


def test_year_reload_overwrites_all_partitions_of_that_year_only(spark, tmp_path):
    table = tmp_path / "reviews"
    days = "12 31, 2017", "01 1, 2018", "02 1, 2018"
    old_source = write_json_lines(
        tmp_path / "first.json", *(review("old", reviewTime=day) for day in days)
    )
    new_source = write_json_lines(
        tmp_path / "second.json", *(review("new", reviewTime=day) for day in days[:2])
    )
    ingest_review_year(spark, old_source, str(table), 2017)
    files_2017 = list_data_files(table)
    ingest_review_year(spark, old_source, str(table), 2018)
    ingest_review_year(spark, new_source, str(table), 2018)
    assert files_2017 < list_data_files(table)
    reviews_df = read_reviews(spark, str(table))
    assert rows(reviews_df, "reviewYear", "asin") == [(2017, "old"), (2018, "new")]


def test_year_filter_matches_unicode_escaped_digits(spark, tmp_path):
    escaped = '{"asin": "escaped", "reviewTime": "1 1, 201\\u0038"}'
    other_year = review(reviewTime="1 1, 2017", reviewText="better than 2018")
    source = write_json_lines(
        tmp_path / "in.json", escaped, review("plain"), other_year
    )
    ingest_review_year(spark, source, str(tmp_path / "out"), 2018)
    assert rows(read_reviews(spark, str(tmp_path / "out")), "asin") == [
        ("escaped",),
        ("plain",),
    ]


def test_quarantine_is_partitioned_by_source_and_reason(spark, tmp_path):
    lines_df = lines(spark, (1, "2018-01-01", "{}"), (2, "2018-01-01", ""))
    quarantine_lines(lines_df, lines_df, str(tmp_path / "quarantine"))
    assert folders(tmp_path / "quarantine") == {
        "source=products/reason=malformed",
        "source=products/reason=no_category",
        "source=reviews/reason=malformed",
        "source=reviews/reason=no_date",
    }
