"""Totals and trends per category."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import (
    exact_to_double,
    exact_sum,
    sum_if,
    weighted_mean,
)
from shelfscope.functions.reviews import is_verified, month_index, month_start, rating
from shelfscope.operators.purchases import (
    purchases_by_product,
    purchases_by_reviewer,
    roll_up,
)
from shelfscope.operators.skew import repartition_wide
from shelfscope.schemas import BRAND_KEY, MONTH_KEY
from shelfscope.sources.scratch import materialize_with_metric


def verified_metrics(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compare verified purchases with all other reviews, per category and year."""
    group_cols = ["main_cat", "reviewYear"]
    count = F.col("count")
    stars = rating(F.col("overall"))
    segments = {"verified": is_verified(), "other": ~is_verified()}
    measures = {
        "rows": count,
        "rated": F.when(stars.isNotNull(), count),
        "stars": stars * count,
    }
    # Pre-aggregate by reviewer to get both distinct counts without duplicating rows.
    per_reviewer = (
        purchases_by_reviewer(reviews, products, *group_cols, "verified", "overall")
        .groupBy(*group_cols, "reviewerID")
        .agg(
            *(
                sum_if(condition, value).alias(f"{segment}_{measure}")
                for segment, condition in segments.items()
                for measure, value in measures.items()
            )
        )
    )
    verified_rows = F.col("verified_rows")
    total_rows = F.sum(verified_rows + F.col("other_rows"))
    return per_reviewer.groupBy(*group_cols).agg(
        total_rows.alias("reviews"),
        (F.sum(verified_rows) / total_rows).alias("verified_share"),
        F.count("reviewerID").alias("reviewers"),
        F.count(F.when(verified_rows > 0, F.col("reviewerID"))).alias(
            "verified_reviewers"
        ),
        F.try_divide(F.sum("verified_stars"), F.sum("verified_rated")).alias(
            "verified_rating"
        ),
        F.try_divide(F.sum("other_stars"), F.sum("other_rated")).alias("other_rating"),
    )


def dashboard_totals(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Compute a cube of totals over category, brand and year, where null means all values.

    Rows are expanded to the eight grouping sets only after the shuffles that scale with the reviews.
    """
    dimensions = (*BRAND_KEY, "reviewYear")
    rating_totals = roll_up(
        purchases_by_product(reviews, products, *dimensions, "overall"),
        *dimensions,
        "overall",
    )
    # Partition by brand so a task holds aggregation state for its own brands, not nearly all groups.
    by_brand = repartition_wide(rating_totals, ["brand"])
    expanded_totals = by_brand.select(
        _explode_grouping_sets(dimensions), "overall", "count", "sales"
    )
    # Each reviewer's set is collected in one task and is bounded by catalog brands times years.
    per_reviewer = (
        purchases_by_reviewer(
            reviews.dropna(subset="reviewerID"), products, *dimensions
        )
        .groupBy("reviewerID")
        .agg(F.collect_set(F.struct(*dimensions)).alias("cells"))
    )
    reviewer_groups = _distinct_grouping_sets(per_reviewer, "cells", dimensions)
    reviewer_counts = reviewer_groups.groupBy(*dimensions).agg(
        F.count("*").alias("reviewers")
    )
    return (
        expanded_totals.unionByName(reviewer_counts, allowMissingColumns=True)
        .groupBy(*dimensions)
        .agg(
            F.sum("count").alias("reviews"),
            F.coalesce(F.sum("reviewers"), F.lit(0)).alias("reviewers"),
            exact_to_double(exact_sum(F.col("sales"))).alias("sales"),
            weighted_mean(rating(F.col("overall")), F.col("count")).alias("avg_rating"),
        )
    )


def _explode_grouping_sets(columns: Sequence[str]) -> Column:
    """Return a generator column with one row per grouping set, nulling the excluded `columns`."""
    grouping_sets = product(
        *((F.col(name), F.lit(None).alias(name)) for name in columns)
    )
    return F.inline(
        F.array(*(F.struct(*grouping_set) for grouping_set in grouping_sets))
    )


def _distinct_grouping_sets(
    df: DataFrame, array_col: str, fields: Sequence[str]
) -> DataFrame:
    """Expand the structs in `array_col` to every grouping set of `fields`, distinct per input row.

    Deduplication happens within the row, so a task keeps no state across rows. It is sort-based
    because `array_distinct` would compare every pair of structs.
    """
    combinations = product((True, False), repeat=len(fields))
    masks = F.array(*(F.array(*map(F.lit, flags)) for flags in combinations))

    def apply_mask(item: Column) -> Column:
        masked_fields = (
            F.when(F.get("_mask", i), item[name]).alias(name)
            for i, name in enumerate(fields)
        )
        return F.struct(*masked_fields)

    deduplicated = F.filter(
        "_sorted", lambda item, i: ~item.eqNullSafe(F.get("_sorted", i - 1))
    )
    return (
        df.select(array_col, F.explode(masks).alias("_mask"))
        .select(F.sort_array(F.transform(array_col, apply_mask)).alias("_sorted"))
        .select(F.inline(deduplicated))
    )


def category_growth(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's monthly series with trailing 12-month totals and year-over-year growth.

    Each series is gap-filled from the category's first review to the last review in any category.
    """
    purchases = purchases_by_product(reviews, products, "main_cat", *MONTH_KEY)
    indexed = purchases.withColumn("month", month_index(*map(F.col, MONTH_KEY)))
    monthly = roll_up(indexed, "main_cat", "month")
    monthly, last_month = materialize_with_metric(monthly, F.max("month"))
    month_range = F.sequence(F.min("month"), F.lit(last_month).cast("int"))
    calendar = monthly.groupBy("main_cat").agg(F.explode(month_range).alias("month"))
    month_window = Window.partitionBy("main_cat").orderBy("month")
    trailing_window = month_window.rowsBetween(-11, Window.currentRow)
    trailing_sales = exact_to_double(exact_sum(F.col("sales"), over=trailing_window))
    return (
        calendar.join(monthly, ["main_cat", "month"], "left")
        .fillna(0, subset="count")
        .select(
            "main_cat",
            month_start(F.col("month")).alias("month_start"),
            F.col("count").alias("reviews"),
            F.sum("count").over(trailing_window).alias("trailing_reviews"),
            F.coalesce(trailing_sales, F.lit(0.0)).alias("trailing_sales"),
            (F.try_divide("count", F.lag("count", 12).over(month_window)) - 1).alias(
                "growth"
            ),
        )
    )
