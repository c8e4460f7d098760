"""I/O and storage cost of small incremental updates to a large state store."""

import pyarrow.dataset as ds
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.jobs.incremental import (
    read_report,
    initialize_report,
    apply_incremental_batch,
)
from shelfscope.sources import steps
from shelfscope.sources.steps import StepStore, consolidate_changes, with_weight
from tests.support import (
    catalog,
    make_dated_reviews,
    lines,
    product,
    review,
    rows,
    table,
)


def rows_scanned(df: DataFrame) -> int:
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_single_review_update_reads_and_writes_small_fraction_of_state(
    spark, tmp_path, monkeypatch
):
    num_reviews, store = 600_000, str(tmp_path)
    asins = spark.range(num_reviews, numPartitions=1).select(
        F.col("id").cast("string").alias("asin")
    )
    reviews = asins.join(F.broadcast(make_dated_reviews(spark, review()).drop("asin")))
    initialize_report(reviews, catalog(spark, product("7")), store)

    ledger_reads = []
    original_ledger = StepStore.ledger

    def record_ledger_read(*args) -> DataFrame:
        ledger_reads.append(df := original_ledger(*args))
        return df

    monkeypatch.setattr(StepStore, "ledger", record_ledger_read)
    updates = lines(spark, (1, "2018-03-01", review("7", reviewTime="02 1, 2018")))
    apply_incremental_batch(updates, lines(spark), store)
    assert rows(read_report(spark, store)) == [("Toys", 2018, 2, 1, 10.0)]
    assert sum(map(rows_scanned, ledger_reads)) < 0.05 * num_reviews
    assert ds.dataset(tmp_path / "step-0000000001" / "reviews").count_rows() == 2


def test_superseded_steps_are_deleted_only_if_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(steps, "STEPS_PER_FOLD", 2)
    for run_steps in range(2), range(2, 6):
        store = StepStore(spark, str(tmp_path))
        for number in run_steps:
            with store.step() as step:
                numbers = table(spark, "n int", [(number,)])
                step.add_to_ledger("numbers", with_weight(numbers, 1), ["n"])
    assert rows(consolidate_changes(store.ledger("numbers"))) == [
        (number, 1) for number in range(6)
    ]
    assert sorted(int(step_dir.name[-1]) for step_dir in tmp_path.glob("step-*")) == [
        0,
        4,
        5,
    ]
    assert [step_dir.name[-1] for step_dir in (tmp_path / "_replaced").iterdir()] == [
        "1"
    ]
