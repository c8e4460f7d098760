"""Brand share, loyalty and switching within a category, and spelling variants in the catalog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.catalog import normalize_brand
from shelfscope.functions.numbers import exact_to_double, exact_sum
from shelfscope.operators.cleaning import filter_categorized
from shelfscope.operators.purchases import (
    purchases_by_product,
    purchases_by_reviewer,
    roll_up,
)
from shelfscope.operators.ranking import with_rank
from shelfscope.operators.skew import lookup_join, pair_join
from shelfscope.schemas import BRAND_KEY
from shelfscope.sources.scratch import materialize


def brand_share_trend(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Return each brand's yearly share and rank in its category, plus its prior-year share."""
    market_key = ["main_cat", "reviewYear"]
    purchases = purchases_by_product(reviews, products, *BRAND_KEY, "reviewYear")
    yearly = materialize(roll_up(purchases, *BRAND_KEY, "reviewYear"))
    sales = F.col("sales")
    totals = yearly.groupBy(*market_key).agg(
        F.sum("count").alias("all_reviews"),
        exact_to_double(exact_sum(sales)).alias("all_sales"),
    )
    share = F.col("count") / F.col("all_reviews")
    prev_year_window = (
        Window.partitionBy(*BRAND_KEY).orderBy("reviewYear").rangeBetween(-1, -1)
    )
    return lookup_join(
        with_rank(yearly, market_key, "count"), totals, market_key
    ).select(
        *BRAND_KEY,
        "reviewYear",
        F.col("count").alias("reviews"),
        share.alias("review_share"),
        F.try_divide(F.coalesce(exact_to_double(sales), F.lit(0.0)), "all_sales").alias(
            "sales_share"
        ),
        "place",
        F.max(share).over(prev_year_window).alias("previous_share"),
    )


def brand_loyalty(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count each brand's reviewers, repeat reviewers (more than one product) and exclusive
    reviewers (repeat reviewers who reviewed no other brand in the category)."""
    reviewer_brands = materialize(
        purchases_by_reviewer(reviews.dropna(subset="reviewerID"), products, *BRAND_KEY)
        .groupBy("reviewerID", *BRAND_KEY)
        .agg((F.count_distinct("asin") > 1).alias("came_back"))
    )
    # Only single-brand reviewers pass the filter, so `min` returns their only brand.
    exclusive_counts = (
        reviewer_brands.groupBy("reviewerID", "main_cat")
        .agg(
            F.min("brand").alias("brand"),
            ((F.count("*") == 1) & F.bool_and("came_back")).alias("is_exclusive"),
        )
        .filter("is_exclusive")
        .groupBy(*BRAND_KEY)
        .count()
    )
    return (
        reviewer_brands.groupBy(*BRAND_KEY)
        .agg(
            F.count("*").alias("reviewers"),
            F.count_if("came_back").alias("repeat_reviewers"),
        )
        .join(exclusive_counts, list(BRAND_KEY), "left")
        .withColumn("exclusive_reviewers", F.coalesce("count", F.lit(0)))
        .withColumn("repeat_rate", F.col("repeat_reviewers") / F.col("reviewers"))
        .drop("count")
    )


def brand_switching(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count brand transitions between a reviewer's consecutive review dates in a category."""
    reviewer_key = ["reviewerID", "main_cat"]
    daily_key = [*reviewer_key, "reviewTime"]
    purchases = purchases_by_reviewer(
        reviews.dropna(subset="reviewerID"), products, *BRAND_KEY, "reviewTime"
    )
    daily_brands = materialize(purchases.select(*daily_key, "brand").distinct())
    # The window runs over distinct dates, so the date range bounds each partition's size.
    next_day = F.lead("reviewTime").over(
        Window.partitionBy(*reviewer_key).orderBy("reviewTime")
    )
    date_pairs = (
        daily_brands.select(*daily_key)
        .distinct()
        .withColumn("next_day", next_day)
        .dropna()
    )
    previous_brands = lookup_join(daily_brands, date_pairs, daily_key).select(
        *reviewer_key,
        F.col("next_day").alias("reviewTime"),
        F.col("brand").alias("from_brand"),
    )
    transitions = materialize(
        pair_join(
            daily_brands.withColumnRenamed("brand", "to_brand"),
            previous_brands,
            daily_key,
        )
        .groupBy("main_cat", "from_brand", "to_brand")
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("reviewerID").alias("reviewers"),
        )
    )
    from_key = ["main_cat", "from_brand"]
    totals = transitions.groupBy(*from_key).agg(F.sum("moves").alias("all_moves"))
    share = F.col("moves") / F.col("all_moves")
    return lookup_join(transitions, totals, from_key).select(
        *transitions.columns, share.alias("share")
    )


def brand_spellings(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Find brands that are split in the reports because of spelling variants in the catalog.

    Each variant is returned with its `products` and `reviews` counts and the `usual_spelling`:
    the variant with the most products.
    """
    listings = filter_categorized(products).select("brand", F.lit(1).alias("products"))
    purchases = purchases_by_product(reviews, products, "brand").drop("sales")
    spellings = materialize(
        listings.unionByName(purchases, allowMissingColumns=True)
        .fillna(0)
        .groupBy("brand")
        .agg(F.sum("products").alias("products"), F.sum("count").alias("reviews"))
        .withColumn("letters", normalize_brand(F.col("brand")))
    )
    canonical_spelling = F.min_by("brand", F.struct(-F.col("products"), "brand"))
    inconsistent_brands = (
        spellings.groupBy("letters")
        .agg(
            canonical_spelling.alias("usual_spelling"), F.count("*").alias("spellings")
        )
        .filter((F.col("letters") != "") & (F.col("spellings") > 1))
    )
    variants = lookup_join(spellings, inconsistent_brands, ["letters"])
    return variants.select("brand", "usual_spelling", "products", "reviews")
