"""Review extracts for selected brands, joined with their product columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.purchases import with_products
from shelfscope.operators.skew import lookup_join
from shelfscope.schemas import BRAND_KEY, EXTRACT_REQUEST, conform


def select_products(products: DataFrame, category: str, brand: str) -> DataFrame:
    """Filter products by exact category and brand. Quotes are matched literally."""
    return products.filter((F.col("main_cat") == category) & (F.col("brand") == brand))


def brand_reviews(
    reviews: DataFrame, products: DataFrame, category: str, brand: str
) -> DataFrame:
    """Return the reviews for one category and brand, joined with their products."""
    return with_products(reviews, select_products(products, category, brand))


def requested_reviews(
    reviews: DataFrame, products: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return purchases for each requested (category, brand), tagged with its lowest `request_id`."""
    unique_requests = (
        conform(requests, EXTRACT_REQUEST, "extract requests")
        .groupBy(*BRAND_KEY)
        .agg(F.min("request_id").alias("request_id"))
    )
    return with_products(
        reviews, lookup_join(products, unique_requests, BRAND_KEY), "request_id"
    )
