"""Entry points for individual dashboard reports and their underlying tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import reports
from shelfscope.operators.purchases import purchases_by_product, purchases_by_reviewer
from shelfscope.plans.dataset import Dataset
from shelfscope.schemas import BRAND_KEY, MONTH_KEY


def _purchases(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return purchases_by_product(data.reviews, data.products, *by)


def reviewer_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every name that each reviewer has used."""
    return reports.reviewer_directory(Dataset(spark, data_dir).reviews)


def reviewer_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per reviewer and month."""
    return reports.reviewer_month_counts(Dataset(spark, data_dir).reviews)


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per category, brand and star rating."""
    return reports.rating_histogram(_purchases(spark, data_dir, *BRAND_KEY, "overall"))


def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews per category and month."""
    return reports.category_counts(_purchases(spark, data_dir, "main_cat", *MONTH_KEY))


def sales_per_category_year_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate sales per category and month."""
    return reports.category_sales(_purchases(spark, data_dir, "main_cat", *MONTH_KEY))


def top_5_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most reviewed brands in each category."""
    return reports.top_brands(_purchases(spark, data_dir, *BRAND_KEY))


def top_5_brand_with_5_4_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five category-brand pairs with the most high ratings."""
    return reports.top_rated_brands(
        _purchases(spark, data_dir, *BRAND_KEY, "overall"), "high"
    )


def top_5_brand_with_1_2_3_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five category-brand pairs with the most low ratings."""
    return reports.top_rated_brands(
        _purchases(spark, data_dir, *BRAND_KEY, "overall"), "low"
    )


def top_rated_brands_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five brands by high ratings and top five by low ratings."""
    return reports.top_rated_brands_per_category(
        _purchases(spark, data_dir, *BRAND_KEY, "overall")
    )


def top_5_reviewers_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly review counts for the five most active reviewers."""
    reviews = Dataset(spark, data_dir).reviews
    top_reviewers = reports.active_reviewers(reports.reviewer_totals(reviews))
    return reports.monthly_trend(reports.reviewer_activity(top_reviewers, reviews))


def top_5_loyal_reviewers_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five reviewer-brand pairs with the most reviews in each category."""
    data = Dataset(spark, data_dir)
    purchases = purchases_by_reviewer(data.reviews, data.products, *BRAND_KEY)
    return reports.with_reviewer_names(reports.loyal_reviewers(purchases), data.reviews)


def top_10_most_spent_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten reviewers by total price of reviewed products."""
    data = Dataset(spark, data_dir)
    purchases = purchases_by_reviewer(data.reviews, data.products)
    return reports.with_reviewer_names(reports.top_spenders(purchases), data.reviews)


def top_10_helpful_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten reviewers with the most helpful votes."""
    reviews = Dataset(spark, data_dir).reviews
    return reports.with_reviewer_names(
        reports.helpful_reviewers(reports.reviewer_totals(reviews)), reviews
    )
