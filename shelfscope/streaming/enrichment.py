"""Point-in-time join of reviews to product versions, from two out-of-order streams.

A review matches, in order of precedence: the version that was `current` at its delivery time, the
static `catalog` rows, or the product's first version if delivered within the wait period
(`waited`). Until then it is stored as `unmatched`. A stream-stream join would need a watermark and
drop late data, so each batch instead rejoins the stored reviews that its versions can affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.operators.deliveries import (
    VERSION_COLUMNS,
    delivered_products,
    delivered_reviews,
)
from shelfscope.operators.skew import explode_range, lookup_join, selective_join
from shelfscope.schemas import DELIVERED_LINE, PRODUCT_KEY
from shelfscope.sources.scratch import materialize
from shelfscope.sources.sizes import materialize_unless_small
from shelfscope.sources.steps import Step, StepStore, consolidate_changes, with_weight
from shelfscope.streaming.sinks import create_step_writer

WAIT_DAYS = 90

_REVIEW_COLUMNS = ("line_id", "asin", "reviewTime", "delivered_at")
_PRODUCT_COLUMNS = ("brand", "main_cat", "price")


def both_streams(review_lines: DataFrame, product_lines: DataFrame) -> DataFrame:
    """Union the review and product streams so that they share micro-batches."""
    reviews = review_lines.select(*DELIVERED_LINE.names, F.lit(True).alias("is_review"))
    return reviews.union(product_lines.select(*DELIVERED_LINE.names, F.lit(False)))


def review_enrichment(
    lines: DataFrame, products: DataFrame, store: str, wait_days: int = WAIT_DAYS
) -> DataStreamWriter:
    """Incrementally update the enriched reviews table. `lines` comes from `both_streams`."""
    catalog = materialize_unless_small(
        products.groupBy("asin", *_PRODUCT_COLUMNS).agg(F.count("*").alias("weight"))
    )
    max_wait = F.make_dt_interval(F.lit(wait_days))

    def process_batch(batch: DataFrame, state: StepStore, step: Step) -> None:
        reviews = materialize(
            delivered_reviews(batch.filter("is_review")).select(*_REVIEW_COLUMNS)
        )
        product_updates = delivered_products(batch.filter("NOT is_review")).dropna(
            subset="asin"
        )
        versions = step.add_to_ledger(
            "versions", with_weight(product_updates.drop("title"), 1), PRODUCT_KEY
        )
        if step.is_first:
            changes = _enrich_reviews(reviews, versions, catalog, max_wait)
        else:
            before = materialize(_find_affected_reviews(state, versions, max_wait))
            reviews = materialize(
                reviews.union(before.select(*_REVIEW_COLUMNS).distinct())
            )
            asins = reviews.select("asin")
            history = selective_join(
                state.ledger("versions", asins), asins, ["asin"], "left_semi"
            )
            after = _enrich_reviews(
                reviews, versions.unionByName(history), catalog, max_wait
            )
            changes = consolidate_changes(
                after.unionByName(before.withColumn("weight", -F.col("weight")))
            )
        step.add_to_ledger("enriched", changes, PRODUCT_KEY)

    return create_step_writer(lines, store, process_batch)


def read_enriched_reviews(spark: SparkSession, store: str) -> DataFrame:
    """Read one row per review and matched product. Unmatched reviews have null product columns."""
    current_rows = consolidate_changes(StepStore(spark, store).ledger("enriched"))
    return explode_range(current_rows, F.col("weight"), "copy", spread=False).select(
        "line_id", "asin", "reviewTime", "status", "product_line_id", *_PRODUCT_COLUMNS
    )


def _find_affected_reviews(
    state: StepStore, versions: DataFrame, max_wait: Column
) -> DataFrame:
    """Return the stored enriched reviews whose match the new product versions could change."""
    cutoffs = materialize_unless_small(
        versions.groupBy("asin").agg((F.min("delivered_at") - max_wait).alias("since"))
    )
    stored = selective_join(
        state.ledger("enriched", cutoffs.select("asin")), cutoffs, ["asin"]
    )
    return consolidate_changes(
        stored.filter(F.col("delivered_at") >= F.col("since")).drop("since")
    )


def _enrich_reviews(
    reviews: DataFrame, versions: DataFrame, catalog: DataFrame, max_wait: Column
) -> DataFrame:
    """Join reviews to product data. A catalog match is weighted by its duplicate count."""
    join_keys = ["asin", "delivered_at"]
    timeline = _get_versions_as_of(
        reviews.select(*join_keys).dropna().distinct(), versions
    )
    catalog_asins = catalog.select("asin", F.lit(True).alias("is_listed")).distinct()
    timeline = lookup_join(timeline, catalog_asins, ["asin"], "left")
    status = (
        F.when(F.isnotnull("current"), "current")
        .when(F.col("is_listed"), "catalog")
        .when(F.col("first.delivered_at") <= F.col("delivered_at") + max_wait, "waited")
        .otherwise("unmatched")
    )
    version = F.coalesce("current", F.when(status == "waited", F.col("first")))
    resolved = lookup_join(reviews, timeline, join_keys, "left")
    resolved = resolved.select(
        *_REVIEW_COLUMNS, status.alias("status"), version.alias("version")
    )
    resolved = materialize(resolved)
    uses_catalog = F.col("status") == "catalog"
    stream_rows = resolved.filter(~uses_catalog).select(
        *_REVIEW_COLUMNS,
        "status",
        F.col("version.line_id").alias("product_line_id"),
        *(f"version.{name}" for name in _PRODUCT_COLUMNS),
    )
    catalog_rows = lookup_join(
        resolved.filter(uses_catalog).drop("version"), catalog, ["asin"]
    )
    enriched = with_weight(stream_rows, 1).unionByName(
        catalog_rows, allowMissingColumns=True
    )
    return enriched.withColumn("main_cat", F.nullif("main_cat", F.lit("")))


def _get_versions_as_of(lookup_keys: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the `current` version and the overall `first` version for each asin and timestamp.

    Events are sorted within each day, and days within each product, so no task sorts a product's
    full history.
    """
    updates = versions.select(
        "asin",
        "delivered_at",
        F.struct(*VERSION_COLUMNS, *_PRODUCT_COLUMNS).alias("version"),
    )
    events = lookup_keys.unionByName(updates, allowMissingColumns=True)
    events = materialize(events.withColumn("day", F.to_date("delivered_at")))
    product_window = Window.partitionBy("asin")
    prior_days_window = product_window.orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1
    )
    daily_versions = events.groupBy("asin", "day").agg(
        F.max(F.max("version")).over(prior_days_window).alias("overnight"),
        F.min(F.min("version")).over(product_window).alias("first"),
    )
    same_day_version = F.max("version").over(
        Window.partitionBy("asin", "day").orderBy("delivered_at")
    )
    return materialize(
        events.join(daily_versions, ["asin", "day"])
        .withColumn("current", F.coalesce(same_day_version, "overnight"))
        .filter(F.isnull("version"))
        .select("asin", "delivered_at", "current", "first")
    )
