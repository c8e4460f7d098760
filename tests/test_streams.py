"""Micro-batch processing and failure recovery in the streaming jobs."""

import itertools
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfscope.schemas import LEXICON, RAW_REVIEW
from shelfscope.sources.tables import read_reviews
from shelfscope.streaming import (
    alerts,
    enrichment,
    ingest,
    lateness,
    ratings,
    sales,
    sessions,
)
from shelfscope.streaming.arrivals import read_landing_stream, replay, run_streams
from tests.support import catalog, lines, product, review, rows, stop_at_move, table


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture(
    params=["no stop", "stop before the output", "stop before the checkpoint"]
)
def deliver(request, spark, tmp_path):
    """Return a helper that lands and processes one micro-batch, optionally failing and resuming."""
    landing_path = str(tmp_path / "landing")

    def process_batch(batch, job):
        batch.coalesce(1).write.parquet(landing_path, mode="append")
        run = partial(
            run_streams, read_landing_stream(spark, landing_path, batch.schema), job
        )
        if request.param == "stop before the output":
            with stop_at_move(1), pytest.raises(StreamingQueryException):
                run()
        elif request.param == "stop before the checkpoint":
            run()
            last_commit = max(
                (tmp_path / "out" / "_checkpoint" / "commits").glob("[0-9]*")
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink()
        run()

    return process_batch


def test_ingest_deduplicates_redelivered_lines(spark, deliver, out):
    job = partial(ingest.review_ingest, table=out)
    record = review()
    reordered = dict(reversed(record.items()))
    deliver(lines(spark, (1, "2018-01-16", record), (2, "2018-01-16", record)), job)
    second_batch = enumerate(
        [record, reordered, review(reviewTime="01 1, 2009"), "null"], 3
    )
    deliver(
        lines(
            spark,
            *((line_id, "2030-01-01", payload) for line_id, payload in second_batch),
        ),
        job,
    )
    assert rows(read_reviews(spark, out), "reviewYear") == [(2009,), (2018,), (2018,)]


def test_sales_accumulate_across_batches(spark, deliver, out):
    job = partial(
        sales.category_sales, products=catalog(spark, *[product()] * 2), store=out
    )
    deliver(table(spark, RAW_REVIEW, [review()]), job)
    assert rows(sales.read_category_sales(spark, out)) == [("Toys", 2018, 1, 2, 20.0)]
    deliver(table(spark, RAW_REVIEW, [review(), review(reviewTime="05 1, 2009")]), job)
    report = sales.read_category_sales(spark, out)
    assert rows(report, "reviewYear", "count", "sales") == [
        (2009, 2, 20.0),
        (2018, 4, 40.0),
    ]


def test_stream_restart_fails_when_committed_steps_are_missing(spark, tmp_path, out):
    landing_path = str(tmp_path / "landing")
    job = partial(sales.category_sales, products=catalog(spark, product()), store=out)

    def process_batch():
        table(spark, RAW_REVIEW, [review()]).write.parquet(landing_path, mode="append")
        run_streams(read_landing_stream(spark, landing_path, RAW_REVIEW), job)

    process_batch()
    (step_dir,) = (tmp_path / "out").glob("step-*")
    step_dir.rename(tmp_path / "elsewhere")
    with pytest.raises(StreamingQueryException, match="lacks the steps"):
        process_batch()


def test_product_ratings_use_latest_record_per_reviewer(spark, deliver, out):
    def make_batch(*versions):
        records = (
            (line_id, day, review("A", reviewer_id, overall=rating))
            for line_id, day, reviewer_id, rating in versions
        )
        return lines(spark, *records)

    job = partial(ratings.product_ratings, store=out)
    deliver(make_batch((1, "2018-02-01", "R", 5), (2, "2018-02-01", "S", 2)), job)
    assert rows(ratings.read_product_ratings(spark, out)) == [("A", 2, 2, 3.5)]
    deliver(make_batch((3, "2018-01-31", "R", 1), (4, "2018-02-01", "S", None)), job)
    assert rows(ratings.read_product_ratings(spark, out)) == [("A", 2, 1, 5.0)]


def test_late_review_merges_two_sessions(spark, deliver, out):
    def make_reviews_on_days(*days):
        return table(
            spark, RAW_REVIEW, [review(reviewTime=f"01 {day}, 2018") for day in days]
        )

    def read_sessions():
        session_rows = sessions.read_reviewer_sessions(spark, out).collect()
        return sorted(
            (row.first_date.day, row.last_date.day, row.reviews) for row in session_rows
        )

    job = partial(sessions.reviewer_sessions, store=out)
    deliver(make_reviews_on_days(1, 15, 23), job)
    assert read_sessions() == [(1, 1, 1), (15, 15, 1), (23, 23, 1)]
    deliver(make_reviews_on_days(8, 1), job)
    assert read_sessions() == [(1, 15, 4), (23, 23, 1)]


def test_weekly_window_closes_fourteen_days_after_start(spark, deliver, out):
    job = partial(lateness.weekly_lateness, store=out)
    deliver(lines(spark, (1, "2018-01-29T00:00", review())), job)
    deliver(
        lines(spark, (2, "2018-01-28T23:59", review()), (3, "2018-01-01", review())),
        job,
    )
    assert rows(lateness.read_weekly_lateness(spark, out)) == [
        (date(2018, 1, 15), 2, 1, 14)
    ]


def test_late_records_are_routed_to_side_table(spark, tmp_path, out):
    batch = lines(
        spark, (1, "2018-01-29T00:00", review()), (2, "2018-01-28T23:59", review())
    )
    batch.write.parquet(str(tmp_path / "landing"))
    for _ in range(2):
        stream = read_landing_stream(spark, str(tmp_path / "landing"), batch.schema)
        run_streams(stream, partial(lateness.late_lines, table=out))
    assert rows(spark.read.parquet(out).drop("week_start")) == rows(
        batch.filter("line_id = 1")
    )


def test_alert_triggers_and_clears_based_on_negative_review_ratio(spark, deliver, out):
    members = table(
        spark, "family string, asin string, copies bigint", [("echo", "A", 2)]
    )
    lexicon = table(spark, LEXICON, [("bad", -1)])
    job = partial(alerts.sentiment_alerts, members=members, lexicon=lexicon, store=out)
    window_starts = [
        date(2017, 12, 25),
        date(2018, 1, 1),
        date(2018, 1, 8),
        date(2018, 1, 15),
    ]

    deliver(
        table(spark, RAW_REVIEW, [review(reviewText="Bad")] * 3 + [review()] * 7), job
    )
    assert rows(alerts.read_sentiment_alerts(spark, out)) == [
        ("echo", start, 20, 6, True) for start in window_starts
    ]
    deliver(table(spark, RAW_REVIEW, [review(reviewTime="01 7, 2018")]), job)
    active_alerts = alerts.read_sentiment_alerts(spark, out).filter("alert")
    assert rows(active_alerts, "window_start") == [
        (start,) for start in window_starts[2:]
    ]


def test_alerts_support_large_lexicon(spark, out):
    words = [
        "".join(letters) for letters in itertools.product("abcdefghijkl", repeat=4)
    ]
    lexicon = table(spark, LEXICON, [(word, -1) for word in words])
    members = table(
        spark, "family string, asin string, copies bigint", [("echo", "A", 1)]
    )
    reviews = [review(reviewText=text) for text in (words[0], words[-1], "unlisted")]
    job = partial(alerts.sentiment_alerts, members=members, lexicon=lexicon, store=out)
    replay(table(spark, RAW_REVIEW, reviews), job, loads=2)
    assert len(words) > 20_000
    assert (
        rows(alerts.read_sentiment_alerts(spark, out), "reviews", "negative")
        == [(3, 2)] * 4
    )


def test_enrichment_waits_for_product_and_applies_late_arriving_version(
    spark, deliver, out
):
    def enrich_batch(reviews, product_versions):
        products = catalog(spark, product("C"))
        job = partial(enrichment.review_enrichment, products=products, store=out)
        deliver(
            enrichment.both_streams(
                lines(spark, *reviews), lines(spark, *product_versions)
            ),
            job,
        )
        enriched = enrichment.read_enriched_reviews(spark, out)
        return [
            row[1:] for row in rows(enriched, "line_id", "status", "product_line_id")
        ]

    reviews = [(1, "2018-01-01", review()), (2, "2018-03-01", review())]
    reviews += [(3, "2018-03-01", review("C"))]
    first_result = enrich_batch(reviews, [(7, "2018-04-01T00:01", product())])
    assert first_result == [("unmatched", None), ("waited", 7), ("catalog", None)]
    second_result = enrich_batch(
        [], [(8, "2018-03-01", product()), (9, "2018-03-02", product("C"))]
    )
    assert second_result == [("waited", 8), ("current", 8), ("catalog", None)]


def test_stream_failure_stops_other_streams(spark, tmp_path, out):
    batch = lines(spark, (1, "2018-01-29", review()))
    batch.write.parquet(str(tmp_path / "landing"))
    stream = read_landing_stream(spark, str(tmp_path / "landing"), batch.schema)
    healthy_job = partial(lateness.late_lines, table=str(tmp_path / "late"))
    with stop_at_move(1), pytest.raises(StreamingQueryException):
        run_streams(
            stream,
            healthy_job,
            partial(lateness.weekly_lateness, store=out),
            every="1 second",
        )
    assert spark.streams.active == []
