"""Join reviews to the catalog at three levels of granularity.

A purchase is a pair of a review and a catalog row with the same asin, so duplicate catalog rows
multiply purchases. `with_products` returns one row per purchase. The `purchases_by_*` functions
return weighted rows instead, each representing `count` purchases with an exact `sales` total (see
`to_exact_amount`), which is sufficient for aggregation.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import to_exact_amount, exact_multiply, exact_sum
from shelfscope.operators.cleaning import filter_categorized
from shelfscope.operators.skew import join_and_expand_copies, lookup_join
from shelfscope.schemas import BRAND_KEY, PRODUCT, REVIEW, REVIEW_KEY
from shelfscope.sources.sizes import fits_broadcast, materialize_unless_small

# For a single review, the weights are its product's listing count and price total.
_WEIGHT_COLUMN_NAMES = {"listings": "count", "amount": "sales"}


def with_products(
    reviews: DataFrame, products: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return one row per purchase with review and product columns, plus catalog `extra_columns`."""
    grouped_products = filter_categorized(products).groupBy(
        *PRODUCT.names, *extra_columns
    )
    catalog = grouped_products.agg(F.count("*").alias("copies"))
    return join_and_expand_copies(reviews.select(*REVIEW.names), catalog, ["asin"])


def listings(products: DataFrame, *group_columns: str) -> DataFrame:
    """Count catalog `listings` and sum prices into an exact `amount` by asin and `group_columns`."""
    return (
        filter_categorized(products)
        .groupBy("asin", *group_columns)
        .agg(
            F.count("*").alias("listings"),
            exact_sum(to_exact_amount(F.col("price"))).alias("amount"),
        )
    )


def purchases_by_product(
    reviews: DataFrame, products: DataFrame, *group_columns: str
) -> DataFrame:
    """Return weighted purchases with `group_columns`, which should be low-cardinality per product.

    Unless the catalog can be broadcast, reviews are pre-aggregated before the join, so even the most
    reviewed product contributes only a few rows to the shuffle.
    """
    review_columns = [
        "asin",
        *(name for name in group_columns if name not in BRAND_KEY),
    ]
    catalog = materialize_unless_small(
        listings(products, *(name for name in group_columns if name in BRAND_KEY))
    )
    if fits_broadcast(catalog):
        joined = reviews.select(*review_columns).join(F.broadcast(catalog), "asin")
        return joined.withColumnsRenamed(_WEIGHT_COLUMN_NAMES).select(
            *group_columns, "count", "sales"
        )
    joined = reviews.groupBy(*review_columns).count().join(catalog, "asin")
    count = F.col("count")
    sales = exact_multiply(F.col("amount"), count)
    return joined.select(
        *group_columns, (count * F.col("listings")).alias("count"), sales.alias("sales")
    )


def purchases_by_reviewer(
    reviews: DataFrame, products: DataFrame, *columns: str
) -> DataFrame:
    """Return weighted purchases with asin, reviewerID and `columns`, without aggregating reviews."""
    projected_reviews = reviews.select(
        *REVIEW_KEY, *(name for name in columns if name not in BRAND_KEY + REVIEW_KEY)
    )
    catalog = listings(products, *(name for name in columns if name in BRAND_KEY))
    return lookup_join(projected_reviews, catalog, ["asin"]).withColumnsRenamed(
        _WEIGHT_COLUMN_NAMES
    )


def roll_up(purchases: DataFrame, *group_columns: str) -> DataFrame:
    """Sum the `count` and `sales` of weighted purchases by `group_columns`."""
    sales = exact_sum(F.col("sales"))
    return purchases.groupBy(*group_columns).agg(
        F.sum("count").alias("count"), sales.alias("sales")
    )
