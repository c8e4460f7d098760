"""Reviewer activity over time: profiles, cohort retention and sessionization.

A reviewer's rows are reduced to distinct months or days before sorting, so the work per task is
bounded by the date range regardless of how active an account is.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.reviews import (
    month_index,
    month_start,
    rating,
    verified_share,
    vote_count,
)

SESSION_GAP_DAYS = 7


def _active_months() -> Column:
    return F.sort_array(
        F.collect_set(month_index(F.col("reviewYear"), F.col("reviewMonth")))
    )


def _longest_run(numbers: Column) -> Column:
    """Return the length of the longest run of consecutive numbers in a sorted, distinct array."""
    run_starts = F.array_except(
        numbers, F.transform(numbers, lambda number: number + 1)
    )
    run_ends = F.array_except(numbers, F.transform(numbers, lambda number: number - 1))
    return F.array_max(
        F.zip_with(run_starts, run_ends, lambda start, end: end - start + 1)
    )


def reviewer_profiles(reviews: DataFrame) -> DataFrame:
    """Aggregate each reviewer's name, activity, ratings, votes and longest monthly streak."""
    return (
        reviews.dropna(subset="reviewerID")
        .groupBy("reviewerID")
        .agg(
            F.min("reviewerName").alias("reviewerName"),
            F.count("*").alias("reviews"),
            F.count_distinct("asin").alias("products"),
            F.min("reviewTime").alias("first_date"),
            F.max("reviewTime").alias("last_date"),
            F.avg(rating(F.col("overall"))).alias("avg_rating"),
            verified_share().alias("verified_share"),
            F.sum(vote_count(F.col("vote"))).alias("votes"),
            _longest_run(_active_months()).alias("longest_streak"),
        )
    )


def cohort_retention(reviews: DataFrame) -> DataFrame:
    """Compute monthly retention for reviewer cohorts, defined by the month of the first review."""
    months = (
        reviews.dropna(subset="reviewerID")
        .groupBy("reviewerID")
        .agg(_active_months().alias("months"))
        .select(F.get("months", 0).alias("first"), F.explode("months").alias("month"))
    )
    active_counts = months.groupBy(
        month_start(F.col("first")).alias("cohort"),
        (F.col("month") - F.col("first")).alias("months_since"),
    ).agg(F.count("*").alias("reviewers"))
    # The whole cohort is active in its first month, so the maximum count is the cohort size.
    cohort_size = F.max("reviewers").over(Window.partitionBy("cohort"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": F.col("reviewers") / cohort_size}
    )


def daily_intervals(reviews: DataFrame) -> DataFrame:
    """Build one interval per reviewer and active day, as input for `merge_intervals`."""
    day = F.col("reviewTime")
    return (
        reviews.dropna(subset="reviewerID")
        .groupBy("reviewerID", day.alias("first_date"), day.alias("last_date"))
        .agg(F.count("*").alias("reviews"))
    )


def merge_intervals(
    intervals: DataFrame, gap_days: int = SESSION_GAP_DAYS
) -> DataFrame:
    """Merge a reviewer's intervals that overlap or are at most `gap_days` apart into sessions."""
    window = Window.partitionBy("reviewerID").orderBy(F.unix_date("first_date"))
    max_prior_end = F.max("last_date").over(
        window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "after_gap", F.datediff("first_date", max_prior_end) > gap_days
        )
        .withColumn("session", F.count_if("after_gap").over(window))
        .groupBy("reviewerID", "session")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("reviews").alias("reviews"),
        )
        .drop("session")
    )
