"""End-to-end pipeline from the two JSON dumps to tables, reports, extracts and sentiment."""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.jobs import extracts, ingest, reports
from shelfscope.jobs.concurrency import run_concurrently
from shelfscope.operators.families import DEVICE_FAMILIES
from shelfscope.schemas import IMAGE
from shelfscope.sources.files import Location, join_path
from shelfscope.sources.tables import PRODUCT_TABLE, REVIEW_TABLE, read_table

# Subdirectories of the output directory.
PRODUCTS = "products"
REVIEWS = "reviews"
REPORTS = "reports"
FAMILIES = "device_families"
BRAND_EXTRACT = "brand_extract"
SENTIMENT = "device_sentiment_summary"


def load_tables(
    spark: SparkSession, product_dump: str, review_dump: str, output_dir: str
) -> None:
    """Ingest each table unless it is already complete. This is the first stage of `full_refresh`."""
    products_path = join_path(output_dir, PRODUCTS)
    reviews_path = join_path(output_dir, REVIEWS)
    load_products = partial(ingest.ingest_products, spark, product_dump)
    load_reviews = partial(
        ingest.ingest_reviews, spark, review_dump, extra_fields=[IMAGE]
    )
    run_concurrently(
        spark,
        partial(_write_if_incomplete, spark, products_path, load_products),
        partial(_write_if_incomplete, spark, reviews_path, load_reviews),
    )


def full_refresh(
    spark: SparkSession,
    product_dump: str,
    review_dump: str,
    lexicon: DataFrame,
    category: str,
    brand: str,
    output_dir: str,
) -> None:
    """Run all jobs, writing under `output_dir`. Rerun to resume an interrupted refresh.

    `category` and `brand` filter the brand extract. New dumps require a new output directory.
    """
    load_tables(spark, product_dump, review_dump, output_dir)
    job_args = spark, join_path(output_dir, PRODUCTS), join_path(output_dir, REVIEWS)

    def publish_missing_reports() -> None:
        published = Location.of(spark, join_path(output_dir, REPORTS)).files()
        missing = [
            name for name in reports.REPORT_NAMES if f"{name}.json" not in published
        ]
        if missing:
            reports.publish_reports(
                *job_args, join_path(output_dir, REPORTS), names=missing
            )

    def extract_and_summarize_devices() -> None:
        families_path = join_path(output_dir, FAMILIES)
        _write_if_incomplete(
            spark, families_path, partial(extracts.extract_device_families, *job_args)
        )
        summarize = partial(extracts.summarize_sentiment, spark, families_path, lexicon)
        _write_if_incomplete(spark, join_path(output_dir, SENTIMENT), summarize)

    def extract_brand() -> None:
        extract = partial(extracts.extract_brand, *job_args, category, brand)
        _write_if_incomplete(spark, join_path(output_dir, BRAND_EXTRACT), extract)

    run_concurrently(
        spark, publish_missing_reports, extract_and_summarize_devices, extract_brand
    )


def _write_if_incomplete(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    output = Location.of(spark, path)
    if not output.is_complete():
        output.set_aside()
        write(path)


def output_row_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read back each `output` of a completed refresh and return its `row_count`."""
    layouts = {
        PRODUCTS: PRODUCT_TABLE,
        REVIEWS: REVIEW_TABLE,
        BRAND_EXTRACT: extracts.BRAND_EXTRACT,
        SENTIMENT: extracts.SENTIMENT_SUMMARY,
    }
    outputs = [
        reports.read_reports(spark, join_path(output_dir, REPORTS)).select("report"),
        extracts.read_family_extracts(spark, join_path(output_dir, FAMILIES)).select(
            "family"
        ),
        *(
            read_table(spark, join_path(output_dir, name), layouts[name]).select(
                F.lit(name)
            )
            for name in layouts
        ),
    ]
    counts = reduce(DataFrame.union, outputs).toDF("output").groupBy("output").count()
    expected_outputs = [
        *layouts,
        *reports.REPORT_NAMES,
        *(family.name for family in DEVICE_FAMILIES),
    ]
    return (
        spark.tvf.explode(F.lit(expected_outputs))
        .toDF("output")
        .join(counts, "output", "left")
        .select("output", F.coalesce("count", F.lit(0)).alias("row_count"))
    )
