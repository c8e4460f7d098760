"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.reviews import rating_band
from shelfscope.functions.text import words
from shelfscope.operators.purchases import purchases_by_reviewer
from shelfscope.schemas import MONTH_KEY

# Standard errors: about 0.8% in at most 16 KB for HLL, and about 0.6% in at most 512 KB for theta.
_HLL_BITS = 14
_THETA_BITS = 15

_CATEGORY_BLOCKS = 4
_SKETCH_MERGE_GROUPS = 512


def _reviewer_hash() -> Column:
    # Hash the id because the sketches would skip an empty string.
    return F.xxhash64("reviewerID")


def monthly_reviewer_sketches(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Count `reviews` exactly and build a HyperLogLog reviewer `sketch` per category and month."""
    return (
        purchases_by_reviewer(
            reviews.dropna(subset="reviewerID"), products, "main_cat", *MONTH_KEY
        )
        .groupBy("main_cat", *MONTH_KEY)
        .agg(
            F.sum("count").alias("reviews"),
            F.hll_sketch_agg(_reviewer_hash(), _HLL_BITS).alias("sketch"),
        )
    )


def distinct_reviewers(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct reviewers per category and year; null keys mark subtotals and the total."""
    return monthly_sketches.cube("main_cat", "reviewYear").agg(
        F.sum("reviews").alias("reviews"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("reviewers"),
    )


def audience_overlap(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate the size of the reviewer union and intersection for every pair of categories.

    Each category is reduced to one theta sketch. The pairwise matrix is computed in tiles, each
    comparing two blocks of categories.
    """
    category_sketches = (
        purchases_by_reviewer(reviews.dropna(subset="reviewerID"), products, "main_cat")
        .withColumn("merge_group", F.spark_partition_id() % _SKETCH_MERGE_GROUPS)
        .groupBy("main_cat", "merge_group")
        .agg(F.theta_sketch_agg(_reviewer_hash(), _THETA_BITS).alias("sketch"))
        .groupBy("main_cat")
        .agg(F.theta_union_agg("sketch", _THETA_BITS).alias("sketch"))
    )
    tiled = category_sketches.select(
        "*",
        F.pmod(F.hash("main_cat"), _CATEGORY_BLOCKS),
        F.explode(F.lit(list(range(_CATEGORY_BLOCKS)))),
    )
    left = tiled.toDF("cat_a", "sketch_a", "block_a", "block_b")
    right = tiled.toDF("cat_b", "sketch_b", "block_b", "block_a")
    union_size = F.theta_sketch_estimate(
        F.theta_union("sketch_a", "sketch_b", _THETA_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("sketch_a", "sketch_b")
    )
    return (
        left.join(right.hint("merge"), ["block_a", "block_b"])
        .filter(F.col("cat_a") < F.col("cat_b"))
        .select(
            "cat_a",
            "cat_b",
            union_size.alias("either_reviewers"),
            F.least(intersection_size, union_size).alias("shared_reviewers"),
        )
    )


def frequent_phrases(reviews: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find bigrams that make up at least `min_share` of all bigrams in high- or low-rated reviews.

    Each task keeps a frequent-items sketch, so no phrase is shuffled. The error in a phrase's
    share is less than a quarter of `min_share`; nothing below half of `min_share` is reported.
    """
    share_cutoff = 0.75 * min_share
    # A sketch that tracks n items has an error of less than 3.5 / n of the total.
    max_items_tracked = math.ceil(16 / min_share)
    band = rating_band(F.col("overall"))
    tokenized = reviews.filter(band.isNotNull()).select(
        band.alias("band"),
        words(F.col("reviewText")).alias("words"),
        (F.spark_partition_id() % _SKETCH_MERGE_GROUPS).alias("merge_group"),
    )
    phrase = F.concat(F.get("words", F.col("position") - 1), F.lit(" "), "word")
    accumulate = F.call_function(
        "approx_top_k_accumulate", F.col("phrase"), F.lit(max_items_tracked)
    )
    combine = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
    )
    estimates = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_items_tracked)
    )
    return (
        tokenized.select("*", F.posexplode_outer("words").alias("position", "word"))
        .filter(F.col("position") > 0)
        .select("band", "merge_group", phrase.alias("phrase"))
        .groupBy("band", "merge_group")
        .agg(accumulate.alias("sketch"), F.count("*").alias("total"))
        .groupBy("band")
        .agg(combine.alias("sketch"), F.sum("total").alias("total"))
        .select("band", F.inline(estimates).alias("phrase", "occurrences"), "total")
        .filter(F.col("occurrences") >= F.col("total") * share_cutoff)
    )
