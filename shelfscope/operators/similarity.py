"""Exact Jaccard similarity join to find accounts that review nearly the same products.

With all products ordered from rare to popular, two similar sets must share a product within a
prefix of each (prefix filtering: Bayardo, Ma and Srikant, 2007), and two products if the prefixes
are extended by one. Only an account's rarer products are therefore used as blocking keys. The many
small accounts, which may contain only bestsellers, are blocked on product pairs instead. Set sizes
and a bit signature (Sandes, Teodoro and Melo, 2020) prune most candidate pairs early. The overlap
of the remaining pairs is counted exactly.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.numbers import single_bit_mask
from shelfscope.operators.skew import (
    balanced_join,
    lookup_join,
    pair_join,
    selective_join,
)
from shelfscope.schemas import REVIEW_KEY
from shelfscope.sources.scratch import materialize

_SIGNATURE_COLUMNS = ("bits_0", "bits_1", "bits_2", "bits_3")
_POPULARITY_STEPS_PER_DOUBLING = 4
_TIERS_PER_STEP = 32
# Sets up to this size enumerate the product pairs in their prefix, at most about five per product.
_SMALL_SET_THRESHOLD = 32


def similar_reviewers(
    reviews: DataFrame, threshold: float = 0.5, min_products: int = 5
) -> DataFrame:
    """Find all account pairs with at least `min_products` each and `similarity` >= `threshold`."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    exact_threshold = Fraction(str(threshold))
    reviewer_products = materialize(reviews.select(*REVIEW_KEY).dropna().distinct())
    tiered = materialize(
        lookup_join(
            reviewer_products,
            _popularity_tiers(reviewer_products),
            ["asin"],
            unique=True,
        )
    )
    profiles = materialize(_build_set_profiles(tiered, exact_threshold, min_products))
    profiled = balanced_join(tiered, profiles, ["reviewerID"], unique=True)
    # Disable blocking on product pairs if a single shared product can reach the threshold.
    small_set_limit = _SMALL_SET_THRESHOLD if exact_threshold * min_products > 1 else 0
    candidates = materialize(
        _candidate_pairs(
            _blocking_keys(profiled, exact_threshold, small_set_limit), exact_threshold
        )
    )

    smaller_sets = reviewer_products.withColumnRenamed("reviewerID", "other")
    larger_sets = selective_join(
        reviewer_products, candidates, ["reviewerID"], "left_semi"
    )
    union_size = F.col("size") + F.col("other_size") - F.col("shared")
    return (
        selective_join(smaller_sets, candidates, ["other"])
        .join(larger_sets, list(REVIEW_KEY), "left_semi")
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .filter(F.col("shared") >= _ceil_fraction(exact_threshold, union_size))
        .select(
            F.least("reviewerID", "other").alias("reviewer_a"),
            F.greatest("reviewerID", "other").alias("reviewer_b"),
            "shared",
            (F.col("shared") / union_size).alias("similarity"),
        )
    )


def _ceil_fraction(share: Fraction, size: Column) -> Column:
    return F.ceil(size * share.numerator / share.denominator)


def _min_overlap(threshold: Fraction, size: Column, other_size: Column) -> Column:
    return _ceil_fraction(threshold / (1 + threshold), size + other_size)


def _popularity_tiers(reviewer_products: DataFrame) -> DataFrame:
    """Bucket products from rare to popular into a few thousand tiers to avoid sorting each set."""
    step = F.floor(F.log2(F.count("*")) * _POPULARITY_STEPS_PER_DOUBLING)
    tier = step * _TIERS_PER_STEP + F.pmod(F.hash("asin"), _TIERS_PER_STEP)
    return reviewer_products.groupBy("asin").agg(tier.cast("int").alias("tier"))


def _build_set_profiles(
    tiered: DataFrame, threshold: Fraction, min_products: int
) -> DataFrame:
    """Compute each account's set size, bit signature and the tiers at which its prefixes end.

    The smaller set of a pair must share a larger fraction of its products, so a shorter prefix
    is sufficient.
    """
    bit_index = F.pmod(F.xxhash64("asin"), 64 * len(_SIGNATURE_COLUMNS)).cast("int")
    bit_mask = single_bit_mask(bit_index % 64)
    signature = [
        F.bit_xor(
            F.when(F.floor(bit_index / 64) == word_index, bit_mask).otherwise(0)
        ).alias(name)
        for word_index, name in enumerate(_SIGNATURE_COLUMNS)
    ]
    tiers = tiered.groupBy("reviewerID", "tier").agg(
        F.count("*").alias("count"), *signature
    )
    reviewer_window = Window.partitionBy("reviewerID")
    cumulative_counts = tiers.withColumns(
        {
            "size": F.sum("count").over(reviewer_window),
            "from_here_on": F.sum("count").over(
                reviewer_window.orderBy(F.desc("tier"))
            ),
        }
    )
    size = F.col("size")

    def prefix_end_tiers(other_size: Column) -> Column:
        """Return the highest tiers that can contain the first and the second shared product."""
        slack = F.col("from_here_on") - _min_overlap(threshold, size, other_size)
        return F.array(
            *(
                F.max(F.when(slack >= -prior_matches, F.col("tier")))
                for prior_matches in (0, 1)
            )
        )

    return (
        cumulative_counts.filter(size >= min_products)
        .groupBy("reviewerID", "size")
        .agg(
            prefix_end_tiers(
                F.greatest(_ceil_fraction(threshold, size), F.lit(min_products))
            ).alias("long_prefix"),
            prefix_end_tiers(size).alias("short_prefix"),
            *(F.bit_xor(name).alias(name) for name in _SIGNATURE_COLUMNS),
        )
    )


def _blocking_keys(
    profiled: DataFrame, threshold: Fraction, small_set_limit: int
) -> DataFrame:
    """Generate each account's blocking keys, flagged for use `as_larger` or `as_smaller` of a pair.

    A key hashes one product or two; the size of the larger set determines which kind is joined on.
    """
    size, tier = F.col("size"), F.col("tier")
    profile_columns = ["reviewerID", "size", *_SIGNATURE_COLUMNS]

    def select_prefix_keys(
        df: DataFrame, products_per_key: int, may_be_larger: Column
    ) -> DataFrame:
        as_larger = may_be_larger & (
            tier <= F.element_at("long_prefix", products_per_key)
        )
        as_smaller = tier <= F.element_at("short_prefix", products_per_key)
        side_flags = as_larger.alias("as_larger"), as_smaller.alias("as_smaller")
        return df.filter(as_larger | as_smaller).select(
            "point", *profile_columns, *side_flags
        )

    prefixes = materialize(profiled.filter(tier <= F.element_at("long_prefix", 2)))
    single_products = prefixes.filter(
        size >= _ceil_fraction(threshold, F.lit(small_set_limit + 1))
    )
    product_pairs = (
        prefixes.filter(size <= small_set_limit)
        .groupBy(*profile_columns, "long_prefix", "short_prefix")
        .agg(F.sort_array(F.collect_list(F.struct(tier, "asin"))).alias("held"))
        .select("*", F.posexplode("held").alias("place", "second"))
        .select(
            "*",
            "second.tier",
            F.explode(F.slice("held.asin", 1, "place")).alias("first"),
        )
        .withColumn("point", F.xxhash64("first", "second.asin"))
    )
    single_keys = select_prefix_keys(
        single_products.withColumn("point", F.xxhash64("asin")),
        1,
        size > small_set_limit,
    )
    return materialize(
        single_keys.union(select_prefix_keys(product_pairs, 2, F.lit(True)))
    )


def _candidate_pairs(blocking_keys: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs of a larger and a smaller (`other`) set that pass size and signature filters."""
    larger = blocking_keys.filter("as_larger")
    smaller = blocking_keys.filter("as_smaller").select(
        "point",
        F.col("reviewerID").alias("other"),
        *(F.col(name).alias(f"other_{name}") for name in ("size", *_SIGNATURE_COLUMNS)),
    )
    size = F.col("size")
    other_size = F.col("other_size")
    id_tiebreak = F.col("other") < F.col("reviewerID")
    is_ordered = F.when(other_size == size, id_tiebreak).otherwise(other_size < size)
    # Shared products cancel under XOR, so each differing bit implies a product in only one set.
    differences = [
        F.col(name).bitwiseXOR(F.col(f"other_{name}")) for name in _SIGNATURE_COLUMNS
    ]
    hamming_distance = sum(map(F.bit_count, differences))
    max_overlap = F.least(
        other_size, F.floor((size + other_size - hamming_distance) / 2)
    )
    return (
        pair_join(larger, smaller, ["point"])
        .filter(is_ordered & (max_overlap >= _min_overlap(threshold, size, other_size)))
        .select("reviewerID", "other", "size", "other_size")
        .distinct()
    )
