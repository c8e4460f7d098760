"""Price history, price bands and sales metrics under alternative pricing rules."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.catalog import known_price
from shelfscope.functions.numbers import (
    exact_to_double,
    to_exact_amount,
    exact_multiply,
    exact_sum,
    sum_if,
)
from shelfscope.operators.cleaning import filter_categorized, clean_products
from shelfscope.operators.deliveries import latest_versions
from shelfscope.operators.products import pooled_ratings, rating_totals
from shelfscope.operators.purchases import listings
from shelfscope.operators.ranking import top_n_per_group, with_cumulative_weight
from shelfscope.operators.skew import lookup_join, selective_join
from shelfscope.schemas import MONTH_KEY
from shelfscope.sources.scratch import materialize
from shelfscope.sources.sizes import materialize_unless_small

PRICE_PERCENTILES = (10, 25, 50, 75, 90, 99)


def price_history(versions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history from each product's latest priced version per day.

    `valid_to` is exclusive, and null for the current period.
    """
    priced_versions = versions.filter(F.col("price") > 0).select(
        "asin",
        "price",
        "delivered_at",
        "line_id",
        F.to_date("delivered_at").alias("valid_from"),
    )
    # Deduplicate by day to keep window partitions small however often a product is delivered.
    daily_prices = latest_versions(priced_versions, ["asin", "valid_from"])
    date_window = Window.partitionBy("asin").orderBy("valid_from")
    return (
        daily_prices.withColumn("previous_price", F.lag("price").over(date_window))
        .filter(~F.col("price").eqNullSafe(F.col("previous_price")))
        .withColumn("valid_to", F.lead("valid_from").over(date_window))
        .select("asin", "valid_from", "valid_to", "price", "previous_price")
    )


def sales_at_historic_prices(
    reviews: DataFrame, products: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute monthly category sales at review-date prices, falling back to the catalog price.

    To avoid a range join, price changes and daily review counts are unioned into one timeline per
    product and the price is forward-filled.
    """
    daily_counts = reviews.groupBy(
        "asin", F.col("reviewTime").alias("day"), *MONTH_KEY
    ).count()
    price_changes = history.select("asin", F.col("valid_from").alias("day"), "price")
    fill_window = Window.partitionBy("asin").orderBy("day", F.asc_nulls_first("count"))
    count, price = F.col("count"), F.col("price")
    total_paid = exact_sum(exact_multiply(to_exact_amount(price), count))
    monthly_totals = (
        daily_counts.unionByName(price_changes, allowMissingColumns=True)
        .withColumn("price", F.last(price, ignorenulls=True).over(fill_window))
        .filter(count.isNotNull())
        .groupBy("asin", *MONTH_KEY, price.isNotNull().alias("is_repriced"))
        .agg(F.sum(count).alias("count"), total_paid.alias("paid"))
    )
    purchase_count = count * F.col("listings")
    repriced_sales = F.when(
        F.col("is_repriced"), exact_multiply(F.col("paid"), F.col("listings"))
    )
    sales = repriced_sales.otherwise(exact_multiply(F.col("amount"), count))
    return (
        monthly_totals.join(listings(products, "main_cat"), "asin")
        .groupBy("main_cat", *MONTH_KEY)
        .agg(
            F.sum(purchase_count).alias("count"),
            sum_if(F.col("is_repriced"), purchase_count).alias("repriced"),
            exact_to_double(exact_sum(sales)).alias("sales"),
        )
    )


def price_change_effects(
    reviews: DataFrame, history: DataFrame, days: int = 90
) -> DataFrame:
    """Compute the review count and mean rating for the `days` before and after each price change.

    The day of the change is the first day of the "after" window.
    """
    price_changes = materialize(
        history.dropna(subset="previous_price").select(
            "asin", F.col("valid_from").alias("reviewTime"), "previous_price", "price"
        )
    )
    ratings = reviews.select("asin", "reviewTime", "overall")
    matched_ratings = selective_join(
        ratings, price_changes.select("asin"), ["asin"], "left_semi"
    )
    timeline = rating_totals(matched_ratings, "reviewTime").unionByName(
        price_changes, allowMissingColumns=True
    )
    day_window = Window.partitionBy("asin").orderBy(F.unix_date("reviewTime"))
    windows = {
        "before": day_window.rangeBetween(-days, -1),
        "after": day_window.rangeBetween(0, days - 1),
    }
    measures = []
    for period, window in windows.items():
        review_count, rating_count, rating_sum = (
            F.sum(name).over(window) for name in ("reviews", "rated", "stars")
        )
        measures.append(F.coalesce(review_count, F.lit(0)).alias(f"reviews_{period}"))
        measures.append(
            F.try_divide(rating_sum, rating_count).alias(f"rating_{period}")
        )
    change_columns = (
        "asin",
        F.col("reviewTime").alias("changed_on"),
        "previous_price",
        "price",
    )
    return timeline.select(*change_columns, *measures).dropna(subset="price")


def corrected_category_sales(reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Compute monthly category sales, correcting the distortions of the standard rules.

    Category names and prices are parsed in full, each asin is deduplicated to its lowest known
    price, and purchases are deduplicated by reviewer, product and day.
    """
    products = filter_categorized(
        clean_products(raw_products, full_alt=True, thousands=True)
    )
    offers = products.select(
        "asin", "main_cat", known_price(F.col("price")).alias("price")
    )
    cheapest_offers = top_n_per_group(
        offers, ["asin"], [F.asc_nulls_last("price"), F.asc("main_cat")], 1
    )
    distinct_purchases = reviews.select(
        "asin", "reviewerID", "reviewTime", *MONTH_KEY
    ).distinct()
    count, price = F.col("count"), F.col("price")
    sales = exact_to_double(exact_sum(exact_multiply(to_exact_amount(price), count)))
    return (
        distinct_purchases.groupBy("asin", *MONTH_KEY)
        .count()
        .join(cheapest_offers, "asin")
        .groupBy("main_cat", *MONTH_KEY)
        .agg(
            F.sum(count).alias("count"),
            sum_if(price.isNotNull(), count).alias("priced"),
            F.coalesce(sales, F.lit(0.0)).alias("sales"),
        )
    )


def price_band_ratings(
    reviews: DataFrame, products: DataFrame, num_bands: int = 4
) -> DataFrame:
    """Aggregate products, reviews and ratings by category and price band (1 is the cheapest).

    Bands hold equal shares of the priced catalog rows, except that equal prices share a band.
    """
    cumulative_counts = with_cumulative_weight(
        _aggregate_by_price(reviews, products), ["main_cat"], "price", "products"
    )
    band = 1 + F.floor(F.col("below") * num_bands / F.col("total")).cast("int")
    return cumulative_counts.groupBy("main_cat", band.alias("band")).agg(
        F.sum("products").alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        *pooled_ratings(),
    )


def _priced_listings(products: DataFrame) -> DataFrame:
    return materialize_unless_small(
        listings(products.filter(F.col("price") > 0), "main_cat", "price")
    )


def _aggregate_by_price(reviews: DataFrame, products: DataFrame) -> DataFrame:
    totals = rating_totals(reviews)
    measures = [name for name in totals.columns if name != "asin"]
    return materialize(
        lookup_join(_priced_listings(products), totals, ["asin"], "left")
        .groupBy("main_cat", "price")
        .agg(
            F.sum("listings").alias("products"),
            *(F.sum(F.col("listings") * F.col(name)).alias(name) for name in measures),
        )
    )


def price_quantiles(
    reviews: DataFrame,
    products: DataFrame,
    percentiles: Sequence[int] = PRICE_PERCENTILES,
) -> DataFrame:
    """Compute percentiles of known prices per category and year, counting each review as one sale.

    Purchases are aggregated into a price histogram. Computing exact nearest-rank percentiles from
    it is cheaper than feeding every purchase to a quantile sketch.
    """
    group_columns = ["main_cat", "reviewYear"]
    yearly_counts = reviews.groupBy("asin", "reviewYear").count()
    histogram = materialize(
        lookup_join(_priced_listings(products), yearly_counts, ["asin"])
        .groupBy(*group_columns, "price")
        .agg(F.sum(F.col("count") * F.col("listings")).alias("count"))
    )
    count_below = F.col("below")
    scaled_rank = F.col("pct") * F.col("total")
    return (
        with_cumulative_weight(histogram, group_columns, "price", "count")
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter(
            (count_below * 100 < scaled_rank)
            & (scaled_rank <= (count_below + F.col("count")) * 100)
        )
        .select(*group_columns, "pct", F.col("total").alias("purchases"), "price")
    )
