"""Entry points that run the batch jobs on a dataset directory.

Each writes to new paths in the shared scratch directory, then reads back and returns its output.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.jobs import (
    extracts,
    incremental,
    ingest,
    labeling,
    refresh,
    reports,
    search,
    upsert,
)
from shelfscope.jobs.concurrency import run_concurrently
from shelfscope.operators.cleaning import filter_before_year
from shelfscope.operators.dense_core import pair_degrees
from shelfscope.operators.sentiment import SENTIMENT_YEARS, sentiment_summary
from shelfscope.plans.dataset import Dataset
from shelfscope.schemas import DELIVERED_LINE, IMAGE, PRODUCT, REVIEW
from shelfscope.sources import json_lines
from shelfscope.sources.files import join_path
from shelfscope.sources.scratch import scratch_path
from shelfscope.sources.tables import (
    PRODUCT_TABLE,
    REVIEW_TABLE,
    TableLayout,
    read_products,
    read_reviews,
    read_table,
    write_table,
)

# Default category and brand for the brand extract.
DEFAULT_CATEGORY = "All Electronics"
DEFAULT_BRAND = "Voltrembe"

_LINE_ID = DELIVERED_LINE["line_id"]


def _export_lines(lines: DataFrame) -> str:
    """Export delivered lines unchanged to a directory of plain and gzip JSON-lines files."""
    spark = lines.sparkSession
    output_dir = scratch_path(spark, "lines")
    should_compress = F.xxhash64("line_id") < 0
    export_tasks = [
        partial(
            lines.filter(condition).select("line").write.text,
            join_path(output_dir, codec),
            codec,
        )
        for codec, condition in {
            "gzip": should_compress,
            "none": ~should_compress,
        }.items()
    ]
    run_concurrently(spark, *export_tasks)
    return output_dir


def _export_dump(raw: DataFrame) -> str:
    output_dir = scratch_path(raw.sparkSession, "dump")
    raw.write.json(output_dir)
    return output_dir


def _write_scratch_table(rows: DataFrame, layout: TableLayout) -> str:
    table_path = scratch_path(rows.sparkSession, "table")
    write_table(rows, table_path, layout)
    return table_path


def _write_scratch_tables(data: Dataset) -> list[str]:
    """Write new product and review tables and return their paths."""
    return run_concurrently(
        data.spark,
        partial(_write_scratch_table, data.products, PRODUCT_TABLE),
        partial(_write_scratch_table, data.reviews, REVIEW_TABLE),
    )


def scan_json_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered product lines with the declared schema, without cleaning."""
    return json_lines.read_raw_products(
        spark, _export_lines(Dataset(spark, data_dir).product_lines)
    )


def scan_json_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered review lines with the declared schema, without cleaning."""
    return json_lines.read_raw_reviews(
        spark, _export_lines(Dataset(spark, data_dir).review_lines)
    )


def product_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered product lines into a product table."""
    table_path = scratch_path(spark, "products")
    ingest.ingest_products(
        spark, _export_lines(Dataset(spark, data_dir).product_lines), table_path
    )
    return read_products(spark, table_path)


def review_ingest_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered review lines, including image URLs, into a review table."""
    source_path = _export_lines(Dataset(spark, data_dir).review_lines)
    table_path = scratch_path(spark, "reviews")
    ingest.ingest_reviews(spark, source_path, table_path, extra_fields=[IMAGE])
    return read_reviews(spark, table_path, extra_fields=[IMAGE])


def review_ingest_one_year(
    spark: SparkSession, data_dir: str, years: tuple[int, ...] = (2018, 2017, 2018)
) -> DataFrame:
    """Load `years` sequentially into one table; a repeated year is reloaded."""
    source_path = _export_lines(Dataset(spark, data_dir).review_lines)
    table_path = scratch_path(spark, "reviews")
    for year in years:
        ingest.ingest_review_year(spark, source_path, table_path, year)
    return read_reviews(spark, table_path)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the delivered lines that the ingest jobs drop."""
    data = Dataset(spark, data_dir)
    table_path = scratch_path(spark, "quarantine")
    ingest.quarantine_lines(data.product_lines, data.review_lines, table_path)
    return read_table(spark, table_path, ingest.QUARANTINE_TABLE)


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the product dump to a table and upsert the delivered versions."""
    data = Dataset(spark, data_dir)
    table_path = _write_scratch_table(data.products, PRODUCT_TABLE)
    upsert.upsert_products(data.product_lines, table_path)
    return read_products(spark, table_path, [_LINE_ID]).select(
        *PRODUCT.names, "line_id"
    )


def review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the review dump to a table and upsert new, edited and late-arriving reviews."""
    data = Dataset(spark, data_dir)
    table_path = _write_scratch_table(data.reviews, REVIEW_TABLE)
    upsert.upsert_reviews(data.review_lines, table_path)
    return read_reviews(spark, table_path, [_LINE_ID]).select(*REVIEW.names, "line_id")


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, second_delivery: datetime = datetime(2018, 1, 1)
) -> DataFrame:
    """Initialize the report from the dumps, then apply the delivered lines in two batches."""
    data = Dataset(spark, data_dir)
    store_path = scratch_path(spark, "report")
    incremental.initialize_report(data.reviews, data.products, store_path)
    is_first_batch = F.col("delivered_at") < second_delivery.isoformat()
    for batch_filter in (is_first_batch, ~is_first_batch):
        lines = data.review_lines.filter(batch_filter), data.product_lines.filter(
            batch_filter
        )
        incremental.apply_incremental_batch(*lines, store_path)
    return incremental.read_report(spark, store_path)


def report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the nine dashboard reports as JSON files."""
    output_dir = scratch_path(spark, "reports")
    reports.publish_reports(
        spark, *_write_scratch_tables(Dataset(spark, data_dir)), output_dir
    )
    return reports.read_reports(spark, output_dir)


def device_family_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write review extracts for the seven device families."""
    output_dir = scratch_path(spark, "families")
    extracts.extract_device_families(
        spark, *_write_scratch_tables(Dataset(spark, data_dir)), output_dir
    )
    return extracts.read_family_extracts(spark, output_dir)


def device_sentiment_summary(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = SENTIMENT_YEARS
) -> DataFrame:
    """Compute the share of each sentiment class per device family from the written extracts."""
    family_extracts = device_family_extracts(spark, data_dir)
    return sentiment_summary(
        family_extracts, Dataset(spark, data_dir).lexicon, years=years
    )


def rule_family_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write review extracts for the families defined by the dataset's title rules."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "families")
    extracts.extract_rule_families(
        data.reviews, data.products, data.table("family_rules"), output_dir
    )
    return extracts.read_family_extracts(spark, output_dir)


def brand_extract(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Write a review extract for one category and brand."""
    output_dir = scratch_path(spark, "brand")
    extracts.extract_brand(
        spark,
        *_write_scratch_tables(Dataset(spark, data_dir)),
        category,
        brand,
        output_dir,
    )
    return read_table(spark, output_dir, extracts.BRAND_EXTRACT)


def brand_extract_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an extract for each of the dataset's extract requests."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "brands")
    requests = data.table("extract_requests")
    extracts.extract_requested_brands(data.reviews, data.products, requests, output_dir)
    return read_table(spark, output_dir, extracts.REQUESTED_EXTRACTS)


def extract_sentiment_labels(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = SENTIMENT_YEARS
) -> DataFrame:
    """Train and save a model on ratings before `years`, then label the extracts for those years."""
    products_path, reviews_path = table_paths = _write_scratch_tables(
        Dataset(spark, data_dir)
    )
    families_path, brand_path, model_path, output_dir = (
        scratch_path(spark, name) for name in ("families", "brand", "model", "labels")
    )
    training_reviews = filter_before_year(read_reviews(spark, reviews_path), years[0])
    labeling.train_sentiment_model(
        training_reviews, model_path, name=f"ratings_before_{years[0]}"
    )
    extracts.extract_device_families(spark, products_path, reviews_path, families_path)
    extracts.extract_brand(
        spark, *table_paths, DEFAULT_CATEGORY, DEFAULT_BRAND, brand_path
    )
    labeling.label_extracts(
        spark, families_path, brand_path, model_path, output_dir, years
    )
    return read_table(spark, output_dir, labeling.LABELED_EXTRACTS)


def dense_review_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Write the reviews in the k-core (minimum degree `k`) of the reviewer-product graph."""
    output_dir = scratch_path(spark, "core")
    extracts.extract_k_core(Dataset(spark, data_dir).reviews, output_dir, k)
    return pair_degrees(read_reviews(spark, output_dir))


def review_search(spark: SparkSession, data_dir: str, matches: int = 20) -> DataFrame:
    """Index all review texts and return the top matches for each aspect's terms."""
    data = Dataset(spark, data_dir)
    index_path = scratch_path(spark, "index")
    search.index_reviews(data.reviews, index_path)
    return search.search_reviews(index_path, data.table("aspect_terms"), matches)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    category: str = DEFAULT_CATEGORY,
    brand: str = DEFAULT_BRAND,
) -> DataFrame:
    """Load both JSON dumps, resume with the remaining jobs, and return row counts per output."""
    data = Dataset(spark, data_dir)
    output_dir = scratch_path(spark, "refresh")
    dump_paths = run_concurrently(
        spark,
        partial(_export_dump, data.raw_products),
        partial(_export_dump, data.raw_reviews),
    )
    refresh.load_tables(spark, *dump_paths, output_dir)
    refresh.full_refresh(spark, *dump_paths, data.lexicon, category, brand, output_dir)
    return refresh.output_row_counts(spark, output_dir)
