"""Define product families by title terms and extract their reviews.

Device rules and table-driven rules both produce a members table with one row per `family` and
`asin`. Its `copies` column counts the matching catalog rows; each review is extracted once per copy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import contains_any
from shelfscope.operators.brand_extracts import select_products
from shelfscope.operators.cleaning import filter_categorized
from shelfscope.operators.skew import (
    join_and_expand_copies,
    lookup_join,
    selective_join,
)
from shelfscope.schemas import BRAND_KEY, FAMILY_RULE, PRODUCT, REVIEW, conform
from shelfscope.sources.sizes import materialize_unless_small


@dataclass(frozen=True)
class Family:
    """Products whose title contains an `include` term and no `exclude` term. Families may overlap."""

    name: str
    include: tuple[str, ...]
    exclude: tuple[str, ...] = ()

    def matches(self, title: Column) -> Column:
        return contains_any(title, self.include) & ~contains_any(title, self.exclude)


# The category and brand of the store's own devices, and the title terms of their families.
DEVICE_CATEGORY = "Amazon Devices"
DEVICE_BRAND = "Amazon"
DEVICE_FAMILIES = (
    Family("echo", ("Echo",)),
    Family("fire_tv_stick", ("Fire TV Stick",)),
    Family("fire_tv", ("Fire TV",), exclude=("Fire TV Stick",)),
    Family("fire_tablets", ("Fire HD", "Fire Tablet")),
    Family("security_cameras", ("Security",)),
    Family("tap", ("Amazon Tap",)),
    Family(
        "kindle",
        (
            "E-reader",
            "E Ink Display",
            "Wireless Reading Device",
            "Kindle Voyage",
            "Kindle Paperwhite",
            "Kindle Oasis",
        ),
    ),
)


def device_products(
    products: DataFrame, families: Sequence[Family] = DEVICE_FAMILIES
) -> DataFrame:
    """Return the catalog's device rows, each with a sorted array of its matching `families`."""
    family_matches = [
        F.when(family.matches(F.col("title")), family.name) for family in families
    ]
    family_names = F.sort_array(
        F.array_compact(F.array(*family_matches).cast("array<string>"))
    )
    devices = select_products(products, DEVICE_CATEGORY, DEVICE_BRAND)
    return devices.select("asin", "title", "price", family_names.alias("families"))


def device_members(
    products: DataFrame, families: Sequence[Family] = DEVICE_FAMILIES
) -> DataFrame:
    """Build the members table for the device families."""
    match_counts = (
        device_products(products, families)
        .withColumn("family", F.explode("families"))
        .groupBy("family", "asin", "title", "price")
        .count()
    )
    return _aggregate_members(
        match_counts,
        F.col("family").isin([family.name for family in families if family.exclude]),
    )


def rule_members(products: DataFrame, rules: DataFrame) -> DataFrame:
    """Build the members table from a table of `include` and `exclude` rules.

    A rule may be global or scoped to a category, a brand or both. Each product is joined on these
    four scope keys, so its title is compared only with the terms that can apply to it.
    """
    rules = conform(rules, FAMILY_RULE, "family rules")
    terms = rules.filter(F.col("effect").isin("include", "exclude")).select(
        F.array(*BRAND_KEY).alias("scope"), "family", "effect", "term"
    )
    wildcard = F.lit(None).cast("string")
    scopes = [
        F.array(category, brand)
        for category in (F.col("main_cat"), wildcard)
        for brand in (F.col("brand"), wildcard)
    ]
    scoped_products = filter_categorized(products).select(
        *PRODUCT.names, F.explode(F.array(scopes)).alias("scope")
    )
    has_exclude_rule = F.bool_or(F.col("effect") == "exclude")
    # A rule matches all duplicates of a catalog row, so any matching rule gives the full row count.
    match_counts = (
        lookup_join(scoped_products, terms.distinct(), ["scope"])
        .filter(F.col("title").contains(F.col("term")))
        .groupBy(*PRODUCT.names, *terms.columns)
        .count()
        .groupBy(*PRODUCT.names, "family")
        .agg(F.max("count").alias("count"), has_exclude_rule.alias("excluded"))
        .filter(~F.col("excluded"))
    )
    exclusion_flags = terms.groupBy("family").agg(
        has_exclude_rule.alias("has_exclusions")
    )
    return _aggregate_members(
        lookup_join(match_counts, exclusion_flags, ["family"]), F.col("has_exclusions")
    )


def _aggregate_members(match_counts: DataFrame, has_exclusions: Column) -> DataFrame:
    # A family with exclusions is a set difference, so duplicate catalog rows count once.
    copies = F.sum(F.when(has_exclusions, 1).otherwise(F.col("count")))
    return match_counts.groupBy("family", "asin").agg(copies.alias("copies"))


def weighted_family_reviews(
    reviews: DataFrame, members: DataFrame, *columns: str
) -> DataFrame:
    """Return one row per family and review, with the given `columns` and `copies` as the weight."""
    return selective_join(
        reviews.select("asin", *columns), materialize_unless_small(members), ["asin"]
    )


def family_reviews(reviews: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per family, catalog row and review, scanning the reviews only once."""
    matched_reviews = join_and_expand_copies(
        reviews.select(*REVIEW.names), members, ["asin"]
    )
    return matched_reviews.select("family", *REVIEW.names)
