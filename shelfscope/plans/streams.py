"""Streaming jobs backfilled from a dataset directory. Each returns its final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfscope.plans.dataset import Dataset
from shelfscope.sources.scratch import scratch_path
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
from shelfscope.streaming.arrivals import replay, replay_tables


def stream_review_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the delivered lines into a review table, deduplicating redelivered lines."""
    table_path = scratch_path(spark, "reviews")
    job = partial(ingest.review_ingest, table=table_path)
    replay(Dataset(spark, data_dir).review_lines, job)
    return read_reviews(spark, table_path)


def stream_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly review counts and sales per category."""
    data = Dataset(spark, data_dir)
    store_path = scratch_path(spark, "sales")
    job = partial(sales.category_sales, products=data.products, store=store_path)
    replay(data.raw_reviews.select(sales.FIELDS.names), job)
    return sales.read_category_sales(spark, store_path)


def stream_product_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's star rating from the latest version of each review."""
    store_path = scratch_path(spark, "ratings")
    job = partial(ratings.product_ratings, store=store_path)
    replay(Dataset(spark, data_dir).review_lines, job)
    return ratings.read_product_ratings(spark, store_path)


def stream_late_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late reviews per week, and write late lines to a side table."""
    store_path = scratch_path(spark, "weeks")
    weekly_counts_job = partial(lateness.weekly_lateness, store=store_path)
    late_lines_job = partial(
        lateness.late_lines, table=scratch_path(spark, "late-lines")
    )
    replay(Dataset(spark, data_dir).review_lines, weekly_counts_job, late_lines_job)
    return lateness.read_weekly_lateness(spark, store_path)


def stream_reviewer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each reviewer's activity."""
    store_path = scratch_path(spark, "sessions")
    job = partial(sessions.reviewer_sessions, store=store_path)
    replay(Dataset(spark, data_dir).raw_reviews.select(sessions.FIELDS.names), job)
    return sessions.read_reviewer_sessions(spark, store_path)


def stream_device_sentiment_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate four-week windows per device family and flag those with many negative reviews."""
    data = Dataset(spark, data_dir)
    store_path = scratch_path(spark, "alerts")
    job = partial(
        alerts.sentiment_alerts,
        members=data.devices,
        lexicon=data.lexicon,
        store=store_path,
    )
    replay(data.raw_reviews.select(alerts.INPUT_SCHEMA.names), job)
    return alerts.read_sentiment_alerts(spark, store_path)


def stream_review_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each delivered review with its point-in-time product version."""
    data = Dataset(spark, data_dir)
    store_path = scratch_path(spark, "enriched")
    job = partial(
        enrichment.review_enrichment, products=data.products, store=store_path
    )
    replay_tables([data.review_lines, data.product_lines], enrichment.both_streams, job)
    return enrichment.read_enriched_reviews(spark, store_path)
