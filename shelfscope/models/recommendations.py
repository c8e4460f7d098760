"""Item-to-item recommendations based on consecutively reviewed products.

A candidate's score is the sum of its transition probabilities from the reviewer's products, plus
its share of all reviews. The cost is linear in the review history: there is no reviewer-catalog
cross join and no all-pairs self-join of a reviewer's history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.ranking import ranking_order, top_n_per_group, with_row_number
from shelfscope.operators.skew import explode_range, lookup_join
from shelfscope.schemas import REVIEW_KEY
from shelfscope.sources.scratch import materialize, materialize_with_metric
from shelfscope.sources.sizes import materialize_unless_small

# Added to a product's reviewer count so that a few co-occurrences do not yield a high similarity.
_NEIGHBOR_SHRINKAGE = 500
# Histories longer than this are range-partitioned and sorted across multiple tasks.
STRAND_LENGTH = 10_000


def recommend_products(
    reviews: DataFrame, top_k: int = 10, num_popular: int = 7, num_neighbors: int = 5
) -> DataFrame:
    """Recommend `top_k` products that each reviewer has not reviewed, if that many exist.

    To keep results personalized, only the top `num_popular` products get a popularity boost; the
    rest backfill empty slots. `num_neighbors` sets the model size in neighbors kept per product.
    """
    history = materialize(
        reviews.dropna(subset=REVIEW_KEY)
        .groupBy(*REVIEW_KEY)
        .agg(F.min("reviewTime").alias("day"))
    )
    history_lengths, (max_length, total_reviews) = materialize_with_metric(
        history.groupBy("reviewerID").agg(F.count("*").alias("length")),
        F.struct(F.max("length"), F.sum("length")),
    )
    if not total_reviews:
        return history.select("reviewerID", F.lit(1).alias("place"), "asin")
    product_ranks = with_row_number(
        history.groupBy("asin").count(), ranking_order("count", "asin"), "rank"
    )

    neighbors = _top_neighbors(
        _item_transitions(history, history_lengths, max_length),
        product_ranks,
        num_neighbors,
    )
    related = lookup_join(history, neighbors, ["asin"]).select(
        "neighbor", "reviewerID", "score"
    )
    # Taking the top `length + top_k` products leaves enough after excluding those already reviewed.
    candidate_ranks = explode_range(history_lengths, F.col("length") + top_k, "rank")
    rank = F.col("rank")
    popularity = F.when(
        rank <= num_popular, _to_fixed_point(F.col("count") / total_reviews)
    ).otherwise(-rank)
    top_products = product_ranks.filter(rank <= max_length + top_k).withColumn(
        "score", popularity
    )
    popular = lookup_join(candidate_ranks, top_products, ["rank"], unique=True).select(
        *REVIEW_KEY, "score"
    )
    already_reviewed = history.select(*REVIEW_KEY, F.lit(None))
    candidates = (
        popular.union(related)
        .union(already_reviewed)
        .groupBy(*REVIEW_KEY)
        .agg(
            F.sum("score").alias("score"), F.bool_or(F.isnull("score")).alias("is_own")
        )
        .filter(~F.col("is_own"))
    )
    recommendations = top_n_per_group(
        candidates, ["reviewerID"], ranking_order("score", "asin"), top_k
    )
    return recommendations.select("reviewerID", "place", "asin")


def _to_fixed_point(probability: Column) -> Column:
    """Convert a probability to a fixed-point integer so that sums are order-independent."""
    return (probability * 1e9).cast("bigint")


def _item_transitions(
    history: DataFrame, history_lengths: DataFrame, max_length: int
) -> DataFrame:
    """Pair each `asin` with the next product (`neighbor`) in the reviewer's history."""
    sort_cols = ["day", "asin"]
    next_asin = F.lead("asin").over(
        Window.partitionBy("reviewerID").orderBy(*sort_cols)
    )
    if max_length <= STRAND_LENGTH:
        return history.select("asin", next_asin.alias("neighbor")).dropna()
    skewed_keys = materialize_unless_small(
        history_lengths.filter(F.col("length") > STRAND_LENGTH)
    )
    short_histories = lookup_join(history, skewed_keys, ["reviewerID"], "left_anti")
    long_histories = lookup_join(history, skewed_keys, ["reviewerID"], "left_semi")
    numbered = with_row_number(long_histories, ["reviewerID", *sort_cols], "position")
    successors = numbered.select("reviewerID", F.col("position") - 1, "asin")
    join_keys = ["reviewerID", "position"]
    pairs = numbered.join(successors.toDF(*join_keys, "neighbor"), join_keys)
    return _item_transitions(short_histories, history_lengths, STRAND_LENGTH).union(
        pairs.select("asin", "neighbor")
    )


def _top_neighbors(
    transitions: DataFrame, product_ranks: DataFrame, n: int
) -> DataFrame:
    """Return the `n` products most often reviewed immediately before or after each asin."""
    forward = F.struct("asin", "neighbor")
    backward = F.struct(
        F.col("neighbor").alias("asin"), F.col("asin").alias("neighbor")
    )
    cooccurrences = (
        transitions.select(F.inline(F.array(forward, backward)))
        .groupBy("asin", "neighbor")
        .agg(F.count("*").alias("meetings"))
    )
    neighbors = top_n_per_group(
        cooccurrences, ["asin"], ranking_order("meetings", "neighbor"), n
    )
    similarity = _to_fixed_point(
        F.col("meetings") / (F.col("count") + _NEIGHBOR_SHRINKAGE)
    )
    return neighbors.join(product_ranks, "asin").select(
        "asin", "neighbor", similarity.alias("score")
    )
