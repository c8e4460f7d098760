"""CLI commands. Each function's name, docstring and parameters define a subcommand."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from shelfscope.jobs import (
    extracts,
    incremental,
    ingest,
    labeling,
    maintenance,
    refresh,
    upsert,
)
from shelfscope.jobs.reports import publish_reports
from shelfscope.jobs.search import index_reviews, search_reviews
from shelfscope.operators.families import device_members
from shelfscope.operators.sentiment import SENTIMENT_YEARS
from shelfscope.plans.catalog import named_queries
from shelfscope.schemas import DELIVERED_LINE
from shelfscope.sources.files import Location
from shelfscope.sources.scratch import scratch_scope
from shelfscope.sources.tables import read_products, read_reviews
from shelfscope.streaming import alerts, enrichment, lateness, ratings, sales, sessions
from shelfscope.streaming.arrivals import read_landing_stream, run_streams
from shelfscope.streaming.ingest import review_ingest

RESULT_READERS = {
    "sales-report": incremental.read_report,
    "stream-ratings": ratings.read_product_ratings,
    "stream-lateness": lateness.read_weekly_lateness,
    "stream-sales": sales.read_category_sales,
    "stream-sessions": sessions.read_reviewer_sessions,
    "stream-alerts": alerts.read_sentiment_alerts,
    "stream-enrichment": enrichment.read_enriched_reviews,
}

_MEGABYTE = 1024**2


def ingest_products(
    spark: SparkSession,
    source: str,
    out: str,
    full_alt: bool = False,
    thousands: bool = False,
    replace: bool = False,
) -> None:
    """Clean and load product JSON lines into a table partitioned by category."""
    ingest.ingest_products(
        spark, source, out, full_alt=full_alt, thousands=thousands, replace=replace
    )


def ingest_reviews(
    spark: SparkSession,
    source: str,
    out: str,
    year: int | None = None,
    extra_fields: str = "image array<string>",
    replace: bool = False,
) -> None:
    """Clean and load review JSON lines for one or all years into a table partitioned by month."""
    extras = list(DataType.fromDDL(extra_fields)) if extra_fields else []
    if year is None:
        ingest.ingest_reviews(spark, source, out, extra_fields=extras, replace=replace)
    else:
        ingest.ingest_review_year(spark, source, out, year, extra_fields=extras)


def consolidate(spark: SparkSession, parent: str, out: str) -> None:
    """Merge the yearly review datasets in a directory into one table."""
    maintenance.consolidate_reviews(spark, parent, out)


def compact(
    spark: SparkSession,
    reviews: str,
    file_mb: int = maintenance.TARGET_FILE_BYTES // _MEGABYTE,
) -> None:
    """Compact a review table's fragmented monthly partitions into fewer, evenly sized files."""
    maintenance.compact_reviews(spark, reviews, file_mb * _MEGABYTE)


def reports(
    spark: SparkSession, products: str, reviews: str, out: str, replace: bool = False
) -> None:
    """Publish the nine dashboard reports, each as one JSON-lines file."""
    publish_reports(spark, products, reviews, out, replace=replace)


def device_extracts(
    spark: SparkSession, products: str, reviews: str, out: str, replace: bool = False
) -> None:
    """Write review extracts for the seven device families."""
    extracts.extract_device_families(spark, products, reviews, out, replace=replace)


def rule_extracts(
    spark: SparkSession,
    products: str,
    reviews: str,
    rules: str,
    out: str,
    replace: bool = False,
) -> None:
    """Write review extracts for the product families defined by a table of title rules."""
    tables = read_reviews(spark, reviews), read_products(spark, products)
    extracts.extract_rule_families(
        *tables, spark.read.parquet(rules), out, replace=replace
    )


def brand_extract(
    spark: SparkSession,
    products: str,
    reviews: str,
    category: str,
    brand: str,
    out: str,
    replace: bool = False,
) -> None:
    """Write the reviews for one category and brand, joined with their product columns."""
    extracts.extract_brand(
        spark, products, reviews, category, brand, out, replace=replace
    )


def requested_extracts(
    spark: SparkSession,
    products: str,
    reviews: str,
    requests: str,
    out: str,
    replace: bool = False,
) -> None:
    """Write a brand extract for each row of the requests table."""
    tables = read_reviews(spark, reviews), read_products(spark, products)
    extracts.extract_requested_brands(
        *tables, spark.read.parquet(requests), out, replace=replace
    )


def dense_core(
    spark: SparkSession,
    reviews: str,
    out: str,
    partners: int = 5,
    replace: bool = False,
) -> None:
    """Write the reviews in the k-core of the reviewer-product graph."""
    extracts.extract_k_core(
        read_reviews(spark, reviews), out, partners, replace=replace
    )


def build_index(spark: SparkSession, reviews: str, out: str) -> None:
    """Build an inverted index of all review texts."""
    index_reviews(read_reviews(spark, reviews), out)


def search(
    spark: SparkSession,
    index: str,
    searches: str,
    matches: int = 20,
    out: str | None = None,
) -> None:
    """Write or show the reviews that best match each keyword search."""
    with scratch_scope(spark):
        _write_or_show(
            search_reviews(index, spark.read.parquet(searches), matches), out
        )


def summarize_sentiment(
    spark: SparkSession,
    extract: str,
    lexicon: str,
    out: str,
    by: Sequence[str] = ("family",),
    years: Sequence[int] = SENTIMENT_YEARS,
    replace: bool = False,
) -> None:
    """Write the shares of positive, neutral and negative reviews in a family or brand extract."""
    extracts.summarize_sentiment(
        spark,
        extract,
        spark.read.parquet(lexicon),
        out,
        by=by,
        years=tuple(years),
        replace=replace,
    )


def train_sentiment(
    spark: SparkSession, reviews: str, out: str, model_name: str = "ratings"
) -> None:
    """Train a sentiment model on a review table, using star ratings as labels."""
    labeling.train_sentiment_model(read_reviews(spark, reviews), out, model_name)


def label_sentiment(
    spark: SparkSession,
    extract: str,
    model: str,
    out: str,
    years: Sequence[int] = SENTIMENT_YEARS,
) -> None:
    """Label the reviews of a family or brand extract with a trained or pretrained model."""
    labeling.label_extract(
        read_reviews(spark, extract), model, tuple(years)
    ).write.parquet(out)


def label_extracts(
    spark: SparkSession,
    families: str,
    extract: str,
    model: str,
    out: str,
    years: Sequence[int] = SENTIMENT_YEARS,
) -> None:
    """Label the family extracts and a brand extract with a saved model, one directory for each."""
    labeling.label_extracts(spark, families, extract, model, out, tuple(years))


def full_refresh(
    spark: SparkSession,
    product_dump: str,
    review_dump: str,
    lexicon: str,
    category: str,
    brand: str,
    out: str,
) -> None:
    """Run the full pipeline from the two JSON dumps to sentiment analysis; rerun to resume."""
    lexicon_df = spark.read.parquet(lexicon)
    refresh.full_refresh(
        spark, product_dump, review_dump, lexicon_df, category, brand, out
    )


def quarantine(
    spark: SparkSession,
    product_lines: str,
    review_lines: str,
    out: str,
    replace: bool = False,
) -> None:
    """Quarantine the input lines that ingestion rejects, with the rejection reason."""
    batches = spark.read.parquet(product_lines), spark.read.parquet(review_lines)
    ingest.quarantine_lines(*batches, out, replace=replace)


def upsert_products(spark: SparkSession, product_lines: str, products: str) -> None:
    """Upsert incoming product versions into the product table."""
    upsert.upsert_products(spark.read.parquet(product_lines), products)


def upsert_reviews(spark: SparkSession, review_lines: str, reviews: str) -> None:
    """Upsert new, edited and late-arriving reviews into the review table."""
    upsert.upsert_reviews(spark.read.parquet(review_lines), reviews)


def start_sales_report(
    spark: SparkSession, products: str, reviews: str, out: str
) -> None:
    """Initialize the report of monthly category counts and sales for incremental updates."""
    incremental.initialize_report(
        read_reviews(spark, reviews), read_products(spark, products), out
    )


def update_sales_report(
    spark: SparkSession, product_lines: str, review_lines: str, out: str
) -> None:
    """Apply an incremental batch to a stored sales report."""
    batches = spark.read.parquet(review_lines), spark.read.parquet(product_lines)
    incremental.apply_incremental_batch(*batches, out)


def stream_ingest(
    spark: SparkSession, landing: str, out: str, every: str | None = None
) -> None:
    """Append a stream of review lines to a review table, dropping redelivered duplicates."""
    lines = read_landing_stream(spark, landing, DELIVERED_LINE)
    run_streams(lines, partial(review_ingest, table=out), every=every)


def stream_ratings(
    spark: SparkSession, landing: str, out: str, every: str | None = None
) -> None:
    """Update each product's star rating from a stream of review lines."""
    lines = read_landing_stream(spark, landing, DELIVERED_LINE)
    run_streams(lines, partial(ratings.product_ratings, store=out), every=every)


def stream_lateness(
    spark: SparkSession,
    landing: str,
    late_lines: str,
    out: str,
    every: str | None = None,
) -> None:
    """Count streamed review lines per week and route late-arriving lines to a separate table."""
    weekly_job = partial(lateness.weekly_lateness, store=out)
    late_job = partial(lateness.late_lines, table=late_lines)
    run_streams(
        read_landing_stream(spark, landing, DELIVERED_LINE),
        weekly_job,
        late_job,
        every=every,
    )


def stream_sales(
    spark: SparkSession, landing: str, products: str, out: str, every: str | None = None
) -> None:
    """Update monthly category counts and sales from a stream of raw reviews."""
    job = partial(
        sales.category_sales, products=read_products(spark, products), store=out
    )
    run_streams(read_landing_stream(spark, landing, sales.FIELDS), job, every=every)


def stream_sessions(
    spark: SparkSession, landing: str, out: str, every: str | None = None
) -> None:
    """Sessionize a stream of raw reviews by reviewer."""
    job = partial(sessions.reviewer_sessions, store=out)
    run_streams(read_landing_stream(spark, landing, sessions.FIELDS), job, every=every)


def stream_alerts(
    spark: SparkSession,
    landing: str,
    products: str,
    lexicon: str,
    out: str,
    every: str | None = None,
) -> None:
    """Monitor a stream of raw reviews for periods of negative sentiment per device family."""
    members = device_members(read_products(spark, products))
    lexicon_df = spark.read.parquet(lexicon)
    job = partial(
        alerts.sentiment_alerts, members=members, lexicon=lexicon_df, store=out
    )
    run_streams(
        read_landing_stream(spark, landing, alerts.INPUT_SCHEMA), job, every=every
    )


def stream_enrichment(
    spark: SparkSession,
    landing: str,
    product_landing: str,
    products: str,
    out: str,
    every: str | None = None,
) -> None:
    """Enrich streamed review lines with a point-in-time join to streamed product versions."""
    streams = (
        read_landing_stream(spark, path, DELIVERED_LINE)
        for path in (landing, product_landing)
    )
    job = partial(
        enrichment.review_enrichment, products=read_products(spark, products), store=out
    )
    run_streams(enrichment.both_streams(*streams), job, every=every)


def export(spark: SparkSession, kind: str, store: str, out: str | None = None) -> None:
    """Write or show the current result of a streaming job or a stored sales report."""
    _write_or_show(RESULT_READERS[kind](spark, store), out)


def query(spark: SparkSession, name: str, data: str, out: str | None = None) -> None:
    """Run a named query on a dataset; write the result as Parquet or show its first rows."""
    if out:
        Location.of(spark, out).require_absent()
    with scratch_scope(spark):
        _write_or_show(named_queries()[name](spark, data), out)


def _write_or_show(result: DataFrame, out: str | None) -> None:
    if out:
        result.write.parquet(out)
    else:
        result.show()
