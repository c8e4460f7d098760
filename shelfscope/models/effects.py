"""Additive rating model: global mean + product effect + reviewer effect."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.numbers import clamp
from shelfscope.functions.reviews import MAX_STARS, MIN_STARS, rating
from shelfscope.operators.cleaning import filter_before_year, filter_years
from shelfscope.operators.skew import SaltedFacts, lookup_join
from shelfscope.schemas import REVIEW_KEY
from shelfscope.sources.scratch import materialize_with_metric
from shelfscope.sources.sizes import materialize_unless_small

# Pseudo-count of zero-residual ratings used to shrink each effect towards 0.
SHRINKAGE = 5

_SWEEPS_PER_PASS = 3


class Effects(NamedTuple):
    """The global mean, and the `effect`, `ratings` and `avg_rating` per asin and per reviewer."""

    mean: float
    products: DataFrame
    reviewers: DataFrame


def pair_ratings(reviews: DataFrame) -> DataFrame:
    """Average the valid star ratings into one `rating` per product and reviewer."""
    valid_ratings = reviews.select(
        *REVIEW_KEY, rating(F.col("overall")).alias("stars")
    ).dropna()
    return valid_ratings.groupBy(*REVIEW_KEY).agg(F.avg("stars").alias("rating"))


def fit_effects(reviews: DataFrame, tolerance: float = 0.0005) -> Effects:
    """Alternately fit reviewer and product effects until each is accurate to `tolerance` stars.

    After eliminating the reviewer effects, the system is diagonally dominant. A product's last
    change, divided by the `slack` of its equation, then bounds the remaining error.
    """
    ratings, mean = materialize_with_metric(pair_ratings(reviews), F.avg("rating"))
    mean = (MIN_STARS + MAX_STARS) / 2 if mean is None else mean
    # Filter null keys explicitly, or Spark infers the filters for only some sweeps and reshuffles.
    ratings = ratings.filter(F.isnotnull("asin") & F.isnotnull("reviewerID"))
    by_product, by_reviewer = (SaltedFacts(ratings, [key]) for key in REVIEW_KEY)

    def solve_effects(key: str, df: DataFrame) -> DataFrame:
        smoothed_count = F.count("*") + SHRINKAGE
        return df.groupBy(key).agg(
            (F.sum(F.col("rating") - mean - F.col("effect")) / smoothed_count).alias(
                "effect"
            ),
            (-F.sum("change") / smoothed_count).alias("change"),
            ((SHRINKAGE + F.sum("shrunk")) / smoothed_count).alias("slack"),
            (SHRINKAGE / smoothed_count).alias("shrunk"),
            F.count("*").alias("ratings"),
            F.avg("rating").alias("avg_rating"),
        )

    def run_sweep(df: DataFrame) -> DataFrame:
        return solve_effects(
            "asin",
            by_reviewer.join(solve_effects("reviewerID", df).hint("shuffle_hash")),
        )

    initial_state = ratings.withColumns(
        dict.fromkeys(["effect", "change", "shrunk"], F.lit(0.0))
    )
    products = run_sweep(initial_state).withColumn("change", F.col("effect"))
    num_sweeps = _SWEEPS_PER_PASS - 1
    while True:
        for _ in range(num_sweeps):
            products = run_sweep(by_product.join(products.hint("shuffle_hash")))
        products, error_bound = materialize_with_metric(
            products, F.max(F.abs("change") / F.col("slack"))
        )
        if error_bound is None or error_bound <= tolerance:
            return Effects(
                mean, products, solve_effects("reviewerID", by_product.join(products))
            )
        num_sweeps = _SWEEPS_PER_PASS


def adjusted_ratings(reviews: DataFrame) -> DataFrame:
    """Adjust product ratings for reviewer bias, shrinking small samples towards the global mean."""
    mean, products, _ = fit_effects(reviews)
    adjusted = (mean + F.col("effect")).alias("adjusted_rating")
    return products.select("asin", "ratings", "avg_rating", adjusted)


def predict_ratings(
    reviews: DataFrame, year: int, tolerance: float = 0.05
) -> DataFrame:
    """Return the `actual` and `predicted` rating for each reviewer and product in `year`.

    The model is trained on earlier years. Unseen reviewers and products get an effect of 0.
    """
    effects = fit_effects(filter_before_year(reviews, year), tolerance)
    pairs = materialize_unless_small(pair_ratings(filter_years(reviews, year)))
    pairs = pairs.withColumn("predicted", F.lit(effects.mean))
    for key, effects_df in zip(REVIEW_KEY, (effects.products, effects.reviewers)):
        joined = lookup_join(pairs, effects_df.select(key, "effect"), [key], "left")
        adjusted = F.col("predicted") + F.coalesce("effect", F.lit(0.0))
        pairs = joined.withColumn("predicted", adjusted).drop("effect")
    predicted = clamp(F.col("predicted"), MIN_STARS, MAX_STARS).alias("predicted")
    return pairs.select(
        "reviewerID", "asin", F.col("rating").alias("actual"), predicted
    )
