"""Models trained on a dataset directory. Predictive models are tested on a held-out year."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.models import (
    catalog_gaps,
    effects,
    forecast,
    helpfulness,
    recommendations,
    segments,
    text_sentiment,
    topics,
)
from shelfscope.operators.cleaning import filter_before_year
from shelfscope.operators.sentiment import SENTIMENT_YEARS
from shelfscope.plans.dataset import Dataset
from shelfscope.plans.reports import category_count

HELD_OUT_YEAR = 2018


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust product ratings for reviewer bias and small sample sizes."""
    return effects.adjusted_ratings(Dataset(spark, data_dir).raw_reviews)


def rating_prediction(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict reviewers' star ratings from earlier ratings."""
    return effects.predict_ratings(Dataset(spark, data_dir).reviews, year)


def sentiment_classifier(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = SENTIMENT_YEARS
) -> DataFrame:
    """Predict the probability that each review is positive, training on earlier star ratings."""
    return text_sentiment.classify_reviews(Dataset(spark, data_dir).reviews, years)


def product_recommendations(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Recommend ten unseen products per reviewer, based on reviews before `year`."""
    return recommendations.recommend_products(
        filter_before_year(Dataset(spark, data_dir).reviews, year)
    )


def helpful_review_prediction(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Predict the probability that each new review is voted helpful."""
    return helpfulness.predict_helpfulness(Dataset(spark, data_dir).reviews, year)


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's category from its text."""
    return catalog_gaps.predict_categories(Dataset(spark, data_dir).raw_products)


def price_estimation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price from similar products."""
    return catalog_gaps.estimate_prices(Dataset(spark, data_dir).raw_products)


def category_volume_forecast(
    spark: SparkSession, data_dir: str, year: int = HELD_OUT_YEAR
) -> DataFrame:
    """Forecast monthly review volume per category a year ahead, alongside the actuals."""
    return forecast.forecast_volume(category_count(spark, data_dir), year)


def reviewer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each reviewer to one of five segments."""
    return segments.segment_reviewers(Dataset(spark, data_dir).raw_reviews)


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract review topics and their yearly weights for each device family."""
    data = Dataset(spark, data_dir)
    return topics.topic_trends(data.reviews, data.devices)
