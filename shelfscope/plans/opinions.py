"""Sentiment and phrase analysis of review text."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.operators import sentiment, sketches
from shelfscope.operators.sentiment import SENTIMENT_YEARS
from shelfscope.plans.dataset import Dataset
from shelfscope.schemas import REVIEW


def review_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every dated review with its lexicon score and sentiment label."""
    data = Dataset(spark, data_dir)
    return sentiment.with_sentiment(data.reviews.select(*REVIEW.names), data.lexicon)


def brand_sentiment_summary(
    spark: SparkSession, data_dir: str, years: tuple[int, int] = SENTIMENT_YEARS
) -> DataFrame:
    """Compute the share of each sentiment class per category and brand."""
    data = Dataset(spark, data_dir)
    return sentiment.brand_sentiment_summary(
        data.reviews, data.products, data.lexicon, years
    )


def sentiment_rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between text sentiment and star ratings per category."""
    data = Dataset(spark, data_dir)
    return sentiment.rating_agreement(data.reviews, data.products, data.lexicon)


def device_aspect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute aspect-level sentiment for each device family."""
    data = Dataset(spark, data_dir)
    aspect_terms = data.table("aspect_terms")
    return sentiment.aspect_sentiment(
        data.reviews, data.devices, data.lexicon, aspect_terms
    )


def device_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most distinctive terms in each device family's low-rated reviews."""
    data = Dataset(spark, data_dir)
    return sentiment.complaint_terms(data.reviews, data.devices)


def approx_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent bigrams in favorable and critical reviews."""
    return sketches.frequent_phrases(Dataset(spark, data_dir).raw_reviews)
