"""Full refresh and incremental report updates, including failure recovery and reruns."""

import pytest

from shelfscope.jobs import extracts
from shelfscope.jobs.incremental import (
    read_report,
    initialize_report,
    apply_incremental_batch,
)
from shelfscope.jobs.refresh import full_refresh, output_row_counts
from shelfscope.schemas import LEXICON
from shelfscope.sources import steps
from tests.support import (
    catalog,
    list_data_files,
    make_dated_reviews,
    write_json_lines,
    lines,
    product,
    review,
    rows,
    stop_at_move,
    table,
)


def test_resumed_refresh_reruns_only_incomplete_steps(spark, tmp_path, monkeypatch):
    echo = product("E", "Amazon Devices", "Amazon", title="Echo")
    input_paths = (
        write_json_lines(tmp_path / "products.json.gz", product(), echo),
        write_json_lines(
            tmp_path / "reviews.json", review(), review("E", reviewText="Great!")
        ),
    )
    lexicon = table(spark, LEXICON, [("great", 2)])
    output_dir = tmp_path / "resumed"

    def run_refresh(root):
        full_refresh(spark, *input_paths, lexicon, "Toys", "Acme", str(root))
        return dict(output_row_counts(spark, str(root)).collect())

    def fail_after_partial_write(*_):
        (output_dir / "brand_extract").mkdir()
        (output_dir / "brand_extract" / "part-0.parquet").write_text(
            "half a file, made up for the test"
        )
        raise OSError("stopped by the test")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(extracts, "extract_brand", fail_after_partial_write)
        run_refresh(output_dir)
    (output_dir / "reports" / "category_count.json").unlink()
    completed_files = {
        name
        for name in list_data_files(output_dir)
        if not name.startswith("brand_extract")
    }

    counts = run_refresh(output_dir)
    assert completed_files < list_data_files(output_dir)
    assert counts == run_refresh(tmp_path / "unbroken")
    assert len(counts) == 20
    expected = {
        "reviews": 2,
        "category_count": 2,
        "echo": 1,
        "tap": 0,
        "brand_extract": 1,
    }
    assert expected.items() <= counts.items()


@pytest.fixture
def store(spark, tmp_path) -> str:
    reviews = make_dated_reviews(
        spark, review(), review(), review(reviewerID="S"), review("unlisted")
    )
    initialize_report(reviews, catalog(spark, product()), str(tmp_path))
    return str(tmp_path)


@pytest.mark.parametrize("steps_per_fold", [2, 50])
def test_incremental_batches_restate_historical_counts_and_sales(
    spark, monkeypatch, store, steps_per_fold
):
    monkeypatch.setattr(steps, "STEPS_PER_FOLD", steps_per_fold)
    assert rows(read_report(spark, store)) == [("Toys", 2018, 1, 3, 30.0)]

    review_updates = lines(spark, (5, "2018-03-01", review(reviewTime="02 1, 2018")))
    apply_incremental_batch(
        review_updates, lines(spark, (5, "2018-03-01", product(price="$2"))), store
    )
    assert rows(read_report(spark, store)) == [
        ("Toys", 2018, 1, 1, 2.0),
        ("Toys", 2018, 2, 1, 2.0),
    ]

    recategorized = product(main_cat="Cars", price="$1,299")
    product_updates = lines(
        spark,
        (6, "2018-03-02", recategorized),
        (7, "2018-03-02", product("unlisted", price="")),
    )
    expected = [
        ("Cars", 2018, 1, 1, None),
        ("Cars", 2018, 2, 1, None),
        ("Toys", 2018, 1, 1, 0.0),
    ]
    apply_incremental_batch(lines(spark), product_updates, store)
    assert rows(read_report(spark, store)) == expected

    apply_incremental_batch(
        review_updates, lines(spark, (9, "2018-01-01", product(price="$99"))), store
    )
    assert rows(read_report(spark, store)) == expected


def test_retried_batch_is_applied_exactly_once(spark, store):
    batch = lines(spark, (1, "2018-03-01", review(reviewerID="new"))), lines(spark)
    with stop_at_move(1), pytest.raises(OSError):
        apply_incremental_batch(*batch, store)
    assert rows(read_report(spark, store), "count") == [(3,)]
    apply_incremental_batch(*batch, store)
    assert rows(read_report(spark, store), "count") == [(4,)]


def test_report_must_be_initialized_exactly_once_before_updates(spark, store):
    with pytest.raises(FileExistsError):
        initialize_report(make_dated_reviews(spark), catalog(spark), store)
    with pytest.raises(FileNotFoundError):
        apply_incremental_batch(lines(spark), lines(spark), f"{store}/elsewhere")
