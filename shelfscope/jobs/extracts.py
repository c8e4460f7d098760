"""Jobs that write review extracts by product family or brand and summarize their sentiment."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from shelfscope.operators.brand_extracts import brand_reviews, requested_reviews
from shelfscope.operators.dense_core import core_reviews
from shelfscope.operators.families import device_members, family_reviews, rule_members
from shelfscope.operators.sentiment import SENTIMENT_YEARS, sentiment_summary
from shelfscope.schemas import PRODUCT, REVIEW, struct_of
from shelfscope.sources.scratch import scratch_scope
from shelfscope.sources.tables import (
    REVIEW_TABLE,
    TableLayout,
    read_products,
    read_reviews,
    read_table,
    write_table,
)

_PURCHASE_FIELDS = [*REVIEW, *(field for field in PRODUCT if field.name != "asin")]

FAMILY_EXTRACTS = TableLayout(
    "family extracts",
    StructType([StructField("family", StringType()), *REVIEW]),
    ("family",),
)
BRAND_EXTRACT = TableLayout("brand extract", StructType(_PURCHASE_FIELDS))
REQUESTED_EXTRACTS = TableLayout(
    "requested extracts",
    StructType([StructField("request_id", LongType()), *_PURCHASE_FIELDS]),
    ("request_id",),
)
SENTIMENT_SUMMARY = TableLayout(
    "sentiment summary",
    struct_of(sentiment=StringType(), count=LongType(), share=DoubleType()),
)


def extract_device_families(
    spark: SparkSession, products: str, reviews: str, out: str, *, replace: bool = False
) -> None:
    """Write each device family's reviews to its own partition, `<out>/family=<name>`."""
    with scratch_scope(spark):
        members = device_members(read_products(spark, products))
        df = family_reviews(read_reviews(spark, reviews), members)
        write_table(df, out, FAMILY_EXTRACTS, replace=replace)


def extract_rule_families(
    reviews: DataFrame,
    products: DataFrame,
    rules: DataFrame,
    out: str,
    *,
    replace: bool = False,
) -> None:
    """Write reviews partitioned by the product families defined in a table of title rules."""
    with scratch_scope(reviews.sparkSession):
        df = family_reviews(reviews, rule_members(products, rules))
        write_table(df, out, FAMILY_EXTRACTS, replace=replace)


def read_family_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read all family partitions into one DataFrame."""
    # An empty partition value is stored as null, so restore the empty family name.
    return read_table(spark, path, FAMILY_EXTRACTS).fillna("", subset="family")


def extract_brand(
    spark: SparkSession,
    products: str,
    reviews: str,
    category: str,
    brand: str,
    out: str,
    *,
    replace: bool = False,
) -> None:
    """Write the reviews for one category and brand, joined with their product columns."""
    with scratch_scope(spark):
        products_df = read_products(spark, products)
        df = brand_reviews(read_reviews(spark, reviews), products_df, category, brand)
        write_table(df, out, BRAND_EXTRACT, replace=replace)


def extract_requested_brands(
    reviews: DataFrame,
    products: DataFrame,
    requests: DataFrame,
    out: str,
    *,
    replace: bool = False,
) -> None:
    """Write one partition per requested category and brand, scanning the reviews only once."""
    with scratch_scope(reviews.sparkSession):
        df = requested_reviews(reviews, products, requests)
        write_table(df, out, REQUESTED_EXTRACTS, replace=replace)


def extract_k_core(
    reviews: DataFrame, out: str, k: int = 5, *, replace: bool = False
) -> None:
    """Write the k-core reviews as a standard review table that all other jobs can read."""
    with scratch_scope(reviews.sparkSession):
        write_table(core_reviews(reviews, k), out, REVIEW_TABLE, replace=replace)


def summarize_sentiment(
    spark: SparkSession,
    extract: str,
    lexicon: DataFrame,
    out: str,
    *,
    by: Sequence[str] = ("family",),
    years: tuple[int, int] = SENTIMENT_YEARS,
    replace: bool = False,
) -> None:
    """Write an extract's shares of positive, neutral and negative reviews for each `by` group."""
    df = (
        read_family_extracts(spark, extract)
        if "family" in by
        else read_reviews(spark, extract)
    )
    with scratch_scope(spark):
        summary = sentiment_summary(df, lexicon, by, years)
        write_table(summary, out, SENTIMENT_SUMMARY, replace=replace)
