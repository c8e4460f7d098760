"""Find products reviewed by the same accounts within a time window.

A reviewer links two products by reviewing both within the window, and a pair needs at least two
such reviewers. Enumerating an account's links is quadratic in its reviews per window, which is
too expensive for bot accounts. Three optimizations avoid that cost and keep the counts exact:

- Products with a single reviewer are filtered out.
- Products with identical reviewers and days are equivalent (`twin`) and share one representative.
- Heavy accounts skip enumeration. They are only checked against candidate pairs that could reach
  two reviewers: those linked by a regular account, and those shared by two heavy accounts.
  Any number of accounts may be treated as heavy, but only when that is the cheaper strategy.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ranking import ranking_order, top_n_per_group
from shelfscope.operators.skew import balanced_join, lookup_join, pair_join
from shelfscope.schemas import REVIEW_KEY
from shelfscope.sources.scratch import materialize

# Accounts with at most this many reviews per time bucket are never treated as heavy.
BUSY_REVIEWS_PER_SPAN = 300

_PAIR_KEY = ("asin", "other_asin")
_CO_REVIEWER_KEY = ("reviewerID", "witness", "witness_span")


def co_reviewed_products(
    reviews: DataFrame, n: int = 5, within_days: int = 30
) -> DataFrame:
    """Return each product's top `n` co-reviewed products by linking `reviewers` (at least two)."""
    events = materialize(
        reviews.dropna(subset=REVIEW_KEY)
        .select("reviewerID", "asin", F.unix_date("reviewTime").alias("day"))
        .distinct()
    )
    product_groups = materialize(_group_equivalent_products(events))
    representatives = product_groups.filter(F.col("asin") == F.col("twin"))
    events = materialize(
        balanced_join(events, representatives.select("asin"), ["asin"], "left_semi")
    )

    reversed_pair = F.struct(
        F.col("other_asin").alias("asin"), F.col("asin").alias("other_asin")
    )
    pairs = (
        _linked_pairs(events, within_days)
        .filter(F.col("reviewers") >= 2)
        .select(F.inline(F.array(F.struct(*_PAIR_KEY), reversed_pair)), "reviewers")
        .union(representatives.select("asin", "asin", "reviewers"))
    )
    return _expand_top_pairs(pairs, product_groups, n).select(
        "asin", "place", "other_asin", "reviewers"
    )


def _group_equivalent_products(events: DataFrame) -> DataFrame:
    """Map each product (`twin`) with 2+ `reviewers` to the lowest `asin` with identical events."""
    digest = [
        F.bit_xor(F.xxhash64(F.lit(seed), "reviewerID", "day")) for seed in range(2)
    ]
    products = materialize(
        events.groupBy("asin")
        .agg(
            F.count_distinct("reviewerID").alias("reviewers"),
            F.array(*digest).alias("digest"),
        )
        .filter(F.col("reviewers") >= 2)
        .withColumnRenamed("asin", "twin")
    )
    representatives = products.groupBy("digest").agg(F.min("twin").alias("asin"))
    return lookup_join(products, representatives, ["digest"], unique=True).drop(
        "digest"
    )


def _expand_top_pairs(pairs: DataFrame, product_groups: DataFrame, n: int) -> DataFrame:
    """Expand representatives to their group members and return the top `n` pairs per product.

    Intermediate rankings keep `n + 1` rows because self-pairs are only removed at the end.
    """

    def select_top_pairs(candidates: DataFrame, limit: int) -> DataFrame:
        pair_counts = candidates.select(*_PAIR_KEY, "reviewers")
        return top_n_per_group(
            pair_counts, ["asin"], ranking_order("reviewers", "other_asin"), limit
        )

    members = product_groups.select("asin", "twin")
    top_members = top_n_per_group(members, ["asin"], [F.asc("twin")], n + 1).select(
        "asin", "twin"
    )
    top_pairs = materialize(select_top_pairs(pairs, n + 1))
    other_expanded = lookup_join(
        top_pairs, top_members.toDF("other_asin", "twin"), ["other_asin"]
    )
    expanded = lookup_join(
        members,
        select_top_pairs(other_expanded.withColumn("other_asin", F.col("twin")), n + 1),
        ["asin"],
    )
    return select_top_pairs(
        expanded.withColumn("asin", F.col("twin")).filter("asin != other_asin"), n
    )


def _linked_pairs(events: DataFrame, within_days: int) -> DataFrame:
    """Count `reviewers` per ASIN pair, lower ASIN first. Includes every pair with two or more."""
    heavy_accounts = _find_heavy_accounts(events, within_days)
    regular_events = balanced_join(events, heavy_accounts, ["reviewerID"], "left_anti")
    links = _pairs_within_window(regular_events, ["reviewerID"], within_days)
    pairs = links.groupBy(*_PAIR_KEY).agg(F.count("*").alias("reviewers"))
    if heavy_accounts.isEmpty():
        return pairs
    return _add_heavy_account_links(
        pairs, _filter_events_by_accounts(heavy_accounts, events), within_days
    )


def _time_bucket(within_days: int) -> Column:
    """Bucket days so that any two within the window fall in the same or adjacent buckets."""
    return F.floor(F.col("day") / (within_days + 1))


def _explode_time_buckets(within_days: int) -> Column:
    return F.explode(F.array(_time_bucket(within_days), _time_bucket(within_days) - 1))


def _filter_events_by_accounts(accounts: DataFrame, events: DataFrame) -> DataFrame:
    return materialize(balanced_join(events, accounts, ["reviewerID"], "left_semi"))


def _find_heavy_accounts(events: DataFrame, within_days: int) -> DataFrame:
    """Find high-volume accounts that cost more to enumerate (`work`) than to join to each other."""
    pairing_cost = F.sum(F.pow("count", 2))
    bucket_counts = events.groupBy("reviewerID", _time_bucket(within_days)).count()
    bucket_counts = bucket_counts.filter(F.col("count") > BUSY_REVIEWS_PER_SPAN)
    heavy_accounts = materialize(
        bucket_counts.groupBy("reviewerID").agg(pairing_cost.alias("work"))
    )
    if heavy_accounts.isEmpty():
        return heavy_accounts

    def filter_by_cost(counts: DataFrame, alternative_cost: Column) -> DataFrame:
        costs = counts.groupBy("reviewerID").agg(alternative_cost.alias("other"))
        compared = heavy_accounts.join(costs, "reviewerID", "left")
        return materialize(
            compared.filter(F.zeroifnull("other") < F.col("work")).drop("other")
        )

    # Check the cost of finding shared products first, then the cost of pairing them.
    heavy_events = _filter_events_by_accounts(heavy_accounts, events)
    event_fanout = lookup_join(
        heavy_events, heavy_events.groupBy("asin").count(), ["asin"], unique=True
    )
    heavy_accounts = filter_by_cost(event_fanout, F.sum("count"))
    shared_events = _join_co_reviewers(
        _filter_events_by_accounts(heavy_accounts, events), within_days
    )
    return filter_by_cost(
        shared_events.groupBy(*_CO_REVIEWER_KEY, _time_bucket(within_days)).count(),
        pairing_cost,
    )


def _join_co_reviewers(heavy_events: DataFrame, within_days: int) -> DataFrame:
    """Join each event to every higher-ID account (`witness`) that reviewed the same product."""
    co_reviewers = heavy_events.select(
        "asin",
        F.col("reviewerID").alias("witness"),
        _explode_time_buckets(within_days).alias("witness_span"),
    )
    joined = pair_join(heavy_events, co_reviewers.distinct(), ["asin"])
    return joined.filter(F.col("reviewerID") < F.col("witness"))


def _pairs_within_window(
    events: DataFrame, group_cols: Sequence[str], within_days: int
) -> DataFrame:
    """Return each group's distinct ASIN pairs reviewed within the window, lower ASIN first."""
    earlier = events.select(
        *group_cols, "asin", "day", _time_bucket(within_days).alias("span")
    )
    later = events.select(
        *group_cols,
        F.col("asin").alias("other_asin"),
        F.col("day").alias("other_day"),
        _explode_time_buckets(within_days).alias("span"),
    )
    return (
        pair_join(earlier, later, [*group_cols, "span"])
        .filter((F.col("other_day") - F.col("day")).between(0, within_days))
        .filter(F.col("asin") != F.col("other_asin"))
        .select(
            *group_cols,
            F.least(*_PAIR_KEY).alias("asin"),
            F.greatest(*_PAIR_KEY).alias("other_asin"),
        )
        .distinct()
    )


def _add_heavy_account_links(
    pairs: DataFrame, heavy_events: DataFrame, within_days: int
) -> DataFrame:
    """Add links from heavy accounts to the count of every pair that can reach two reviewers."""
    shared_events = materialize(_join_co_reviewers(heavy_events, within_days))
    heavy_pairs = _pairs_within_window(shared_events, _CO_REVIEWER_KEY, within_days)
    candidates = materialize(
        pairs.unionByName(heavy_pairs.select(*_PAIR_KEY, F.lit(0).alias("reviewers")))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("reviewers").alias("reviewers"))
    )

    # Days are distinct per account and product, so the date range bounds the list size.
    days = heavy_events.groupBy("reviewerID", "asin").agg(
        F.collect_list("day").alias("days")
    )
    other_days = days.toDF("reviewerID", "other_asin", "other_days")
    is_within_window = F.exists(
        "days",
        lambda day: F.exists(
            "other_days", lambda other: F.abs(other - day) <= within_days
        ),
    )
    partial_matches = lookup_join(candidates.select(*_PAIR_KEY), days, ["asin"])
    links = lookup_join(
        partial_matches, other_days, ["reviewerID", "other_asin"]
    ).filter(is_within_window)
    return (
        candidates.unionByName(links.select(*_PAIR_KEY, F.lit(1).alias("reviewers")))
        .groupBy(*_PAIR_KEY)
        .agg(F.sum("reviewers").alias("reviewers"))
    )
