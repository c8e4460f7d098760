"""Queries for the cleaned tables and for auditing the cleaning rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.catalog import category_name, price_amount
from shelfscope.operators import audits, cleaning, deliveries
from shelfscope.operators.purchases import with_products
from shelfscope.plans.dataset import Dataset


def clean_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw category to its name under the standard rule and from the full alt text."""
    raw_category = F.col("raw_cat")
    values = _distinct_values(Dataset(spark, data_dir), "main_cat", "raw_cat")
    return values.filter(raw_category.isNotNull()).select(
        raw_category,
        category_name(raw_category).alias("main_cat"),
        category_name(raw_category, full_alt=True).alias("full_cat"),
        "products",
    )


def clean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw price, both without and with support for thousands separators."""
    raw_price = F.col("raw_price")
    return _distinct_values(Dataset(spark, data_dir), "price", "raw_price").select(
        raw_price,
        price_amount(raw_price).alias("price"),
        price_amount(raw_price, thousands=True).alias("price_thousands"),
        "products",
    )


def _distinct_values(data: Dataset, column: str, name: str) -> DataFrame:
    return data.raw_products.groupBy(column).count().toDF(name, "products")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned five-column product catalog."""
    return Dataset(spark, data_dir).products


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reviews with their parsed date, year and month."""
    return cleaning.clean_reviews(Dataset(spark, data_dir).raw_reviews)


def reviews_for_year(spark: SparkSession, data_dir: str, year: int = 2018) -> DataFrame:
    """Return the cleaned reviews for one year."""
    return cleaning.filter_years(Dataset(spark, data_dir).reviews, year)


def reviews_with_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each dated review with the title, brand, category and price of its product."""
    data = Dataset(spark, data_dir)
    return with_products(data.reviews, data.products)


def join_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the reviews that the reports drop or duplicate, by year and cause."""
    data = Dataset(spark, data_dir)
    return audits.join_coverage(
        cleaning.clean_reviews(data.raw_reviews), data.raw_products
    )


def review_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether reviews' Unix timestamps match, contradict or could replace their date text."""
    return audits.date_consistency(clean_reviews(spark, data_dir))


def delivery_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fields and types of the raw input lines for drift from the declared schemas."""
    data = Dataset(spark, data_dir)
    return deliveries.schema_drift(data.product_lines, data.review_lines)
