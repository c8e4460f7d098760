"""Data quality audits for reviews that the reports drop, duplicate or may date incorrectly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import sum_if
from shelfscope.functions.reviews import unix_time_to_date
from shelfscope.operators.cleaning import is_reportable


def join_coverage(clean_reviews: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Count reviews by year and catalog join outcome, showing why rows are dropped or fan out."""
    listing_counts = raw_products.groupBy("asin").agg(
        F.count_if(is_reportable()).alias("listings")
    )
    listings = F.col("listings")
    outcome = (
        F.when(F.col("reviewYear").isNull(), "undated")
        .when(F.col("asin").isNull(), "no_asin")
        .when(listings.isNull(), "unlisted")
        .when(listings == 0, "filtered")
        .when(listings == 1, "single")
        .otherwise("multiplied")
    )
    return (
        clean_reviews.groupBy("asin", "reviewYear")
        .count()
        .join(listing_counts, "asin", "left")
        .groupBy("reviewYear", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("reviews"),
            F.count("asin").alias("products"),
            sum_if(F.isnotnull("reviewYear"), F.col("count") * listings).alias(
                "joined_rows"
            ),
        )
    )


def date_consistency(clean_reviews: DataFrame) -> DataFrame:
    """Compare each review's parsed date with its Unix timestamp and count the findings by year.

    `recoverable` reviews are dropped at ingest even though their timestamp could supply a date.
    """
    parsed_date = F.col("reviewTime")
    timestamp_date = unix_time_to_date(F.col("unixReviewTime"))
    finding = (
        F.when(parsed_date.isNull() & timestamp_date.isNull(), "undatable")
        .when(parsed_date.isNull(), "recoverable")
        .when(timestamp_date.isNull(), "unconfirmed")
        .when(parsed_date == timestamp_date, "confirmed")
        .when(F.abs(F.datediff(parsed_date, timestamp_date)) == 1, "one_day_off")
        .otherwise("conflicting")
    )
    year = F.year(F.coalesce(parsed_date, timestamp_date))
    findings = clean_reviews.groupBy(year.alias("reviewYear"), finding.alias("finding"))
    return findings.agg(F.count("*").alias("reviews"))
