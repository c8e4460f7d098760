"""Jobs that ingest JSON lines into the product and review tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfscope.operators.cleaning import clean_products, dated_reviews, filter_years
from shelfscope.operators.deliveries import rejected_lines
from shelfscope.operators.parsing import prefilter_lines, well_formed_records
from shelfscope.schemas import RAW_REVIEW, struct_of
from shelfscope.sources.json_lines import (
    read_lines,
    read_raw_products,
    read_raw_reviews,
)
from shelfscope.sources.partitions import replace_partitions
from shelfscope.sources.tables import (
    PRODUCT_TABLE,
    REVIEW_TABLE,
    TableLayout,
    write_table,
)

QUARANTINE_TABLE = TableLayout(
    "quarantine table",
    struct_of(
        source=StringType(), line_id=LongType(), reason=StringType(), line=StringType()
    ),
    ("source", "reason"),
)


def ingest_products(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    full_alt: bool = False,
    thousands: bool = False,
    replace: bool = False,
) -> None:
    """Clean and load product JSON lines into a new table partitioned by category."""
    raw = read_raw_products(spark, source)
    products = clean_products(raw, full_alt=full_alt, thousands=thousands)
    write_table(products, target, PRODUCT_TABLE, replace=replace)


def ingest_reviews(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    extra_fields: Sequence[StructField] = (),
    replace: bool = False,
) -> None:
    """Clean and load all years of review JSON lines into a new table partitioned by year/month."""
    reviews = dated_reviews(read_raw_reviews(spark, source, extra_fields))
    write_table(reviews, target, REVIEW_TABLE, replace=replace)


def ingest_review_year(
    spark: SparkSession,
    source: str,
    target: str,
    year: int,
    *,
    extra_fields: Sequence[StructField] = (),
) -> None:
    """Load or overwrite one year's partitions in a shared review table, preserving other years."""
    lines = prefilter_lines(read_lines(spark, source), year)
    raw = well_formed_records(lines, StructType([*RAW_REVIEW, *extra_fields]))
    reviews = filter_years(dated_reviews(raw), year)
    replace_partitions(reviews, target, REVIEW_TABLE, clear=[(str(year),)])


def quarantine_lines(
    product_lines: DataFrame,
    review_lines: DataFrame,
    target: str,
    *,
    replace: bool = False,
) -> None:
    """Write lines rejected by ingestion to a quarantine table partitioned by source and reason."""
    rejected = rejected_lines(product_lines, review_lines)
    write_table(rejected, target, QUARANTINE_TABLE, replace=replace)
