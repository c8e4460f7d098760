"""Dashboard reports.

`purchases` are weighted purchases (see `operators.purchases`) that have at least the columns a
report groups by, so one roll-up can feed several reports. `reviews` are the dated clean reviews.
Reviewers are ranked by id; `with_reviewer_names` and `reviewer_activity` then look up details for
only the top-ranked ones. Every ranking breaks ties by its keys, which makes it deterministic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import exact_to_double, to_exact_amount, exact_sum
from shelfscope.functions.reviews import rating_band, extract_vote_digits
from shelfscope.operators.purchases import roll_up
from shelfscope.operators.ranking import ranking_order, top_k, top_n_per_group
from shelfscope.operators.skew import balanced_join, lookup_join
from shelfscope.schemas import BRAND_KEY, MONTH_KEY
from shelfscope.sources.scratch import materialize
from shelfscope.sources.sizes import materialize_unless_small


def rating_histogram(purchases: DataFrame) -> DataFrame:
    """Count purchases per category, brand and star rating."""
    return roll_up(purchases, *BRAND_KEY, "overall").drop("sales")


def category_months(purchases: DataFrame) -> DataFrame:
    """Aggregate count and sales per category and month; each review is one sale at list price."""
    monthly = roll_up(purchases, "main_cat", *MONTH_KEY)
    return monthly.withColumn("sales", exact_to_double(F.col("sales")))


def category_counts(purchases: DataFrame) -> DataFrame:
    """Count purchases per category and month."""
    return category_months(purchases).drop("sales")


def category_sales(purchases: DataFrame) -> DataFrame:
    """Sum sales per category and month; null where no price could be parsed."""
    return category_months(purchases).drop("count")


def top_brands(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` most reviewed brands per category, with line feeds removed from the names."""
    top = top_n_per_group(
        roll_up(purchases, *BRAND_KEY), ["main_cat"], ranking_order("count", "brand"), n
    )
    return top.select(
        "main_cat", F.translate("brand", "\n", "").alias("brand"), "count"
    )


def top_rated_brands(purchases: DataFrame, band: str, k: int = 5) -> DataFrame:
    """Return the `k` category and brand pairs with the most `high` or `low` ratings overall."""
    counts = roll_up(
        purchases.filter(rating_band(F.col("overall")) == band), *BRAND_KEY
    )
    return top_k(counts.drop("sales"), ranking_order("count", *BRAND_KEY), k)


def top_rated_brands_per_category(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Return each category's top `n` brands by number of high ratings and of low ratings."""
    banded = purchases.withColumn("band", rating_band(F.col("overall"))).dropna(
        subset="band"
    )
    counts = roll_up(banded, *BRAND_KEY, "band")
    top = top_n_per_group(
        counts, ["main_cat", "band"], ranking_order("count", "brand"), n
    )
    return top.select("main_cat", "band", "place", "brand", "count")


def reviewer_directory(reviews: DataFrame, *, one_name: bool = False) -> DataFrame:
    """Return each reviewer's distinct names, including null, or the minimum with `one_name`."""
    reviewer_id = F.col("reviewerID").alias("reviewerId")
    if one_name:
        return reviews.groupBy(reviewer_id).agg(
            F.min("reviewerName").alias("reviewerName")
        )
    return reviews.select(reviewer_id, "reviewerName").distinct()


def reviewer_month_counts(reviews: DataFrame) -> DataFrame:
    """Count reviews per reviewer and month."""
    return reviews.groupBy(F.col("reviewerID").alias("reviewerId"), *MONTH_KEY).count()


def reviewer_totals(reviews: DataFrame, *, thousands: bool = False) -> DataFrame:
    """Aggregate review `count` and `votes` per reviewer; `1,234` parses only with `thousands`."""
    # Extract in a separate step so the regex runs once, not once per component of the amount.
    parsed = reviews.withColumn(
        "vote", extract_vote_digits(F.col("vote"), thousands=thousands)
    )
    return (
        parsed.withColumn("vote", to_exact_amount(F.col("vote")))
        .groupBy("reviewerID")
        .agg(F.count("*").alias("count"), exact_sum(F.col("vote")).alias("votes"))
        .withColumn("votes", exact_to_double(F.col("votes")))
    )


def active_reviewers(totals: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` reviewers with the most reviews of all time."""
    return top_k(totals, ranking_order("count", "reviewerID"), k).select("reviewerID")


def helpful_reviewers(totals: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` reviewers with the most helpful votes."""
    return top_k(totals, ranking_order("votes", "reviewerID"), k).select(
        "reviewerID", "votes"
    )


def loyal_reviewers(purchases: DataFrame, n: int = 5) -> DataFrame:
    """Return the `n` reviewer and brand pairs with the most purchases in each category."""
    counts = roll_up(purchases, "reviewerID", *BRAND_KEY)
    top = top_n_per_group(
        counts, ["main_cat"], ranking_order("count", "reviewerID", "brand"), n
    )
    return top.select("reviewerID", "brand", "main_cat", "count")


def top_spenders(purchases: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` reviewers whose reviewed products have the highest total price."""
    expenditure = exact_to_double(exact_sum(F.col("sales"))).alias("expenditure")
    totals = purchases.groupBy("reviewerID").agg(expenditure)
    return top_k(totals, ranking_order("expenditure", "reviewerID"), k)


def reviews_by_reviewers(
    ranked: DataFrame, reviews: DataFrame, *columns: str
) -> DataFrame:
    """Select the reviewer id, name and `columns` of reviews written by the `ranked` reviewers."""
    projected = reviews.select("reviewerID", "reviewerName", *columns)
    return lookup_join(
        projected, ranked.select("reviewerID"), ["reviewerID"], "left_semi"
    )


def with_reviewer_names(
    ranked: DataFrame, reviews: DataFrame, *, one_name: bool = False
) -> DataFrame:
    """Join each `ranked` row to every name of its reviewer, dropping null reviewer ids."""
    ranked = materialize_unless_small(ranked)
    names = reviewer_directory(reviews_by_reviewers(ranked, reviews), one_name=one_name)
    rankings = ranked.withColumnRenamed("reviewerID", "reviewerId")
    return balanced_join(names, rankings, ["reviewerId"])


def reviewer_activity(ranked: DataFrame, reviews: DataFrame) -> DataFrame:
    """Count reviews per `ranked` reviewer, name and month."""
    matched_reviews = reviews_by_reviewers(ranked, reviews, *MONTH_KEY)
    return materialize(matched_reviews.groupBy(*matched_reviews.columns).count())


def monthly_trend(activity: DataFrame, *, one_name: bool = False) -> DataFrame:
    """Return monthly review counts per reviewer in `activity`, repeated for each of their names."""
    by_month = activity.groupBy(F.col("reviewerID").alias("reviewerId"), *MONTH_KEY)
    counts = by_month.agg(F.sum("count").alias("count"))
    trend = balanced_join(
        reviewer_directory(activity, one_name=one_name), counts, ["reviewerId"]
    )
    return trend.select(*counts.columns, "reviewerName")
