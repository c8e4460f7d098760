"""Audience queries: reviewer profiles, retention and suspicious activity."""

from pyspark.sql import DataFrame, SparkSession

from shelfscope.jobs.audience import (
    estimate_distinct_reviewers,
    store_reviewer_sketches,
)
from shelfscope.operators import co_reviews, products, reviewers, similarity, sketches
from shelfscope.plans.dataset import Dataset
from shelfscope.sources.scratch import scratch_path


def reviewer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per reviewer."""
    return reviewers.reviewer_profiles(Dataset(spark, data_dir).reviews)


def reviewer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reviewer retention by cohort and months since the first review."""
    return reviewers.cohort_retention(Dataset(spark, data_dir).reviews)


def co_reviewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five products most often co-reviewed with each product within 30 days."""
    return co_reviews.co_reviewed_products(Dataset(spark, data_dir).reviews)


def review_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect days on which a product has a suspicious spike in reviews."""
    return products.review_bursts(Dataset(spark, data_dir).reviews)


def similar_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of accounts that review nearly the same products."""
    return similarity.similar_reviewers(Dataset(spark, data_dir).raw_reviews)


def approx_distinct_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct reviewers per category and year from stored monthly sketches."""
    data = Dataset(spark, data_dir)
    sketch_path = scratch_path(spark, "reviewer-sketches")
    store_reviewer_sketches(data.reviews, data.products, sketch_path)
    return estimate_distinct_reviewers(spark, sketch_path)


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reviewers shared by each pair of categories."""
    data = Dataset(spark, data_dir)
    return sketches.audience_overlap(data.reviews, data.products)
