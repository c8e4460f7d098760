"""Upserts, consolidation and compaction, including atomicity and failure recovery."""

import itertools
import shutil

import pytest
from pyspark.sql import functions as F

from shelfscope.jobs import maintenance
from shelfscope.jobs.maintenance import (
    FileSizeError,
    RowCountError,
    compact_reviews,
    consolidate_reviews,
)
from shelfscope.jobs.upsert import upsert_products, upsert_reviews
from shelfscope.plans.dataset import Dataset
from shelfscope.schemas import MONTH_KEY, REVIEW
from shelfscope.sources.partitions import append_once, replace_partitions
from shelfscope.sources.tables import (
    PRODUCT_TABLE,
    REVIEW_TABLE,
    UnfinishedChangeError,
    read_products,
    read_reviews,
    write_table,
)
from tests.support import (
    catalog,
    list_data_files,
    make_dated_reviews,
    lines,
    product,
    review,
    rows,
    stop_at_move,
)

JANUARY, FEBRUARY, MARCH, APRIL = (f"{month} 1, 2018" for month in (1, 2, 3, 4))


@pytest.fixture
def table(spark, tmp_path):
    records = [review("A", "R", JANUARY)] * 2 + [
        review("B", "R", FEBRUARY),
        review(None, "R", MARCH),
    ]
    write_table(
        make_dated_reviews(spark, *records), str(tmp_path / "reviews"), REVIEW_TABLE
    )
    return tmp_path / "reviews"


def read_table_rows(spark, table) -> list[tuple]:
    return rows(read_reviews(spark, str(table)), "reviewMonth", "asin")


def assert_atomic_and_recoverable(spark, table, apply_change, expected):
    """Fail `apply_change` at each rename; assert no partial state is read and a retry recovers."""
    rows_before = read_table_rows(spark, table)
    for rename_number in itertools.count(1):
        table_copy = shutil.copytree(table, table.with_name(f"stopped-{rename_number}"))
        try:
            with stop_at_move(rename_number):
                apply_change(str(table_copy))
            break
        except OSError:
            pass
        if rename_number == 1:
            assert read_table_rows(spark, table_copy) == rows_before
        else:
            with pytest.raises(UnfinishedChangeError):
                read_reviews(spark, str(table_copy))
        apply_change(str(table_copy))
        assert read_table_rows(spark, table_copy) == expected
        assert (table_copy / "_SUCCESS").exists()
    assert rename_number > 3 and read_table_rows(spark, table_copy) == expected


def test_replace_partitions_is_atomic_and_recoverable(spark, table):
    new_reviews = make_dated_reviews(
        spark, review("C", "R", FEBRUARY), review("D", "R", APRIL)
    )

    def apply_change(path):
        replace_partitions(new_reviews, path, REVIEW_TABLE, clear=[("2018", "1")])

    assert_atomic_and_recoverable(
        spark, table, apply_change, [(2, "C"), (3, None), (4, "D")]
    )


def test_append_is_atomic_and_recoverable(spark, table):
    new_reviews = make_dated_reviews(spark, review("C", "R", MARCH))
    expected = [*read_table_rows(spark, table), (3, "C")]
    assert_atomic_and_recoverable(
        spark,
        table,
        lambda path: append_once(new_reviews, path, REVIEW_TABLE, "load"),
        expected,
    )


def test_upsert_is_atomic_and_recoverable(spark, table):
    updates = lines(spark, (1, "2018-05-01", review("A", "R", FEBRUARY)))
    expected = [(2, "A"), (2, "B"), (3, None)]
    assert_atomic_and_recoverable(
        spark, table, lambda path: upsert_reviews(updates, path), expected
    )


def test_upsert_moves_redated_review_without_rewriting_other_partitions(spark, table):
    unaffected_files = {
        name for name in list_data_files(table) if "reviewMonth=1" not in name
    }
    updates = lines(
        spark,
        (1, "2018-05-01", review("A", "R", APRIL)),
        (2, "2018-05-01", review(None, "R", APRIL)),
    )
    upsert_reviews(updates, str(table))
    assert read_table_rows(spark, table) == [(2, "B"), (3, None), (4, "A")]
    files_after = list_data_files(table)
    assert unaffected_files < files_after
    upsert_reviews(updates, str(table))
    assert list_data_files(table) == files_after


@pytest.mark.parametrize("order", ["012", "210", "1021"])
def test_upsert_keeps_latest_product_version_regardless_of_order(
    spark, tmp_path, order
):
    path = str(tmp_path / "products")
    write_table(
        catalog(spark, product(main_cat=""), product(), product("B")),
        path,
        PRODUCT_TABLE,
    )
    versions = [
        (9, "2018-01-01", product(main_cat="Cars", title="first")),
        (1, "2018-01-02", product(main_cat="a/b", title="second")),
        (2, "2018-01-02", product(main_cat="Books")),
    ]
    for index in order:
        upsert_products(lines(spark, versions[int(index)]), path)
    actual = rows(read_products(spark, path), "asin", "main_cat", "title")
    assert actual == [("A", "Books", None), ("B", "Toys", None)]


@pytest.mark.parametrize("target", ["years/all", "elsewhere"])
def test_consolidation_unions_by_name_and_preserves_sources(spark, tmp_path, target):
    source_dir = tmp_path / "years"
    target_dir = tmp_path / target
    reviews_2014 = make_dated_reviews(spark, *[review(reviewTime="01 1, 2014")] * 2)
    reviews_2018 = make_dated_reviews(spark, review()).withColumn(
        "image", F.lit(["a.jpg"])
    )
    write_table(reviews_2014, str(source_dir / "reviews_2014"), REVIEW_TABLE)
    write_table(
        reviews_2018.select(reviews_2018.columns[::-1]),
        str(source_dir / "reviews_2018"),
        REVIEW_TABLE,
    )
    source_files = list_data_files(source_dir)
    for _ in range(2):
        consolidate_reviews(spark, str(source_dir), str(target_dir))
        actual = rows(read_reviews(spark, str(target_dir)), "reviewYear", "image")
        assert actual == [(2014, None), (2014, None), (2018, ["a.jpg"])]
    assert source_files <= list_data_files(source_dir)


def test_consolidation_writes_success_marker_only_on_completion(
    spark, table, tmp_path_factory
):
    target_dir = tmp_path_factory.mktemp("merged")
    with stop_at_move(4), pytest.raises(OSError):
        consolidate_reviews(spark, str(table.parent), str(target_dir))
    assert list_data_files(target_dir) and not (target_dir / "_SUCCESS").exists()
    consolidate_reviews(spark, str(table.parent), str(target_dir))
    assert (target_dir / "_SUCCESS").exists() and read_table_rows(
        spark, target_dir
    ) == read_table_rows(spark, table)


def test_consolidation_rejects_source_dir_as_target(spark, table):
    files_before = list_data_files(table.parent)
    with pytest.raises(FileExistsError):
        consolidate_reviews(spark, str(table.parent), str(table.parent))
    assert list_data_files(table.parent) == files_before


def test_consolidation_rejects_partially_written_source(spark, table, tmp_path_factory):
    (table.with_name("stopped") / "_temporary").mkdir(parents=True)
    with pytest.raises(UnfinishedChangeError, match="stopped"):
        consolidate_reviews(
            spark, str(table.parent), str(tmp_path_factory.mktemp("merged"))
        )


def test_consolidation_fails_without_sources(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        consolidate_reviews(spark, str(tmp_path), str(tmp_path / "merged"))


def test_compaction_balances_file_sizes_and_preserves_rows(
    spark, sample_data, tmp_path
):
    target_bytes, path = 60_000, tmp_path / "reviews"
    month = (
        F.when(F.col("reviewYear") == 2009, 1)
        .when(F.col("reviewYear") < 2018, 2)
        .otherwise(3)
    )
    reviews = Dataset(spark, sample_data).reviews.select(*REVIEW.names)
    reviews = reviews.withColumns({"reviewMonth": month, "reviewYear": F.lit(2018)})
    small_files_df = reviews.filter("reviewMonth < 3").repartition(40)
    for df in (small_files_df, reviews.filter("reviewMonth = 3").coalesce(1)):
        df.write.parquet(str(path), "append", list(MONTH_KEY))

    small, fragmented, oversized = sorted(
        compact_reviews(spark, str(path), target_bytes).collect()
    )
    assert small.files_before > small.files_after == 1
    assert fragmented.files_before > fragmented.files_after > 1
    assert oversized.files_before == 1 < oversized.files_after
    files = list_data_files(path)
    assert max((path / name).stat().st_size for name in files) <= 2 * target_bytes
    assert rows(read_reviews(spark, str(path))) == rows(reviews)
    compact_reviews(spark, str(path), target_bytes)
    assert list_data_files(path) == files


def test_compaction_keeps_original_files_on_row_count_mismatch(
    spark, table, monkeypatch
):
    append_once(
        make_dated_reviews(spark, review("C", "R", JANUARY)),
        str(table),
        REVIEW_TABLE,
        "second",
    )
    files_before = list_data_files(table)

    def replace_with_missing_rows(df, *args, **kwargs):
        replace_partitions(df.filter("asin != 'C'"), *args, **kwargs)

    monkeypatch.setattr(maintenance, "replace_partitions", replace_with_missing_rows)
    with pytest.raises(RowCountError):
        compact_reviews(spark, str(table))
    assert list_data_files(table) == files_before


def test_compaction_raises_when_target_file_size_is_not_met(spark, table):
    rows_before = rows(read_reviews(spark, str(table)))
    with pytest.raises(FileSizeError):
        compact_reviews(spark, str(table), target_bytes=1_000)
    assert rows(read_reviews(spark, str(table))) == rows_before
