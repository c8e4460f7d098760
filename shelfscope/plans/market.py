"""Category, brand, price and product analyses beyond the dashboard reports."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import brands, categories, prices, product_links, products
from shelfscope.operators.deliveries import delivered_products
from shelfscope.plans.dataset import Dataset


def verified_review_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare verified-purchase reviews with other reviews per category and year."""
    data = Dataset(spark, data_dir)
    return categories.verified_metrics(data.reviews, data.products)


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals for every combination of category, brand and year filters."""
    data = Dataset(spark, data_dir)
    return categories.dashboard_totals(data.reviews, data.products)


def category_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled monthly series per category, with trailing totals and growth."""
    data = Dataset(spark, data_dir)
    return categories.category_growth(data.reviews, data.products)


def brand_share_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's yearly share and rank within its category."""
    data = Dataset(spark, data_dir)
    return brands.brand_share_trend(data.reviews, data.products)


def brand_loyalty_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each brand's reviewers who go on to review another of its products."""
    data = Dataset(spark, data_dir)
    return brands.brand_loyalty(data.reviews, data.products)


def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reviewers' brand-to-brand transitions within each category."""
    data = Dataset(spark, data_dir)
    return brands.brand_switching(data.reviews, data.products)


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find brands whose spelling variants are counted separately in the reports."""
    data = Dataset(spark, data_dir)
    return brands.brand_spellings(data.reviews, data.products)


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive price validity periods from successive product deliveries."""
    return prices.price_history(
        delivered_products(Dataset(spark, data_dir).product_lines)
    )


def sales_at_historic_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly category sales using the price in effect on each review date."""
    data = Dataset(spark, data_dir)
    history = product_price_history(spark, data_dir)
    return prices.sales_at_historic_prices(data.reviews, data.products, history)


def price_change_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare review volume and ratings before and after each delivered price change."""
    history = product_price_history(spark, data_dir)
    return prices.price_change_effects(Dataset(spark, data_dir).reviews, history)


def corrected_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly sales with fully parsed names and prices and no double counting."""
    data = Dataset(spark, data_dir)
    return prices.corrected_category_sales(data.reviews, data.raw_products)


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate reviews and ratings by price quartile within each category."""
    data = Dataset(spark, data_dir)
    return prices.price_band_ratings(data.reviews, data.products)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of prices paid per category and year."""
    data = Dataset(spark, data_dir)
    return prices.price_quantiles(data.reviews, data.products)


def product_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalog product with its listings, price, ratings and rank."""
    data = Dataset(spark, data_dir)
    return products.product_scorecard(data.reviews, data.products)


def most_helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's most helpful favorable and critical review."""
    return products.most_helpful_reviews(Dataset(spark, data_dir).reviews)


def rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products with a sustained rise or fall in ratings, and the month of the change."""
    return products.rating_shifts(Dataset(spark, data_dir).reviews)


def variant_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by product variant (size, color or format)."""
    return products.variant_ratings(Dataset(spark, data_dir).raw_reviews)


def category_tree_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up products, reviews and ratings at every level of the category tree."""
    data = Dataset(spark, data_dir)
    return products.category_tree_ratings(data.raw_reviews, data.raw_products)


def also_buy_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's centrality in the catalog's also-bought graph."""
    return product_links.also_buy_influence(Dataset(spark, data_dir).raw_products)


def also_view_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group competing products that shoppers view together."""
    data = Dataset(spark, data_dir)
    return product_links.also_view_groups(data.raw_products, data.raw_reviews)


def device_purchase_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the also-bought hops from the devices to every reachable product."""
    return product_links.device_purchase_reach(Dataset(spark, data_dir).raw_products)
