"""Streaming star ratings, in which an edited review replaces the reviewer's earlier one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.functions.numbers import sum_if
from shelfscope.functions.reviews import rating
from shelfscope.operators.deliveries import (
    VERSION_COLUMNS,
    delivered_reviews,
    latest_versions,
    resolve_versions,
)
from shelfscope.schemas import PRODUCT_KEY, REVIEW_KEY
from shelfscope.sources.scratch import materialize
from shelfscope.sources.steps import Step, StepStore, consolidate_changes, with_weight
from shelfscope.streaming.sinks import create_step_writer


def product_ratings(lines: DataFrame, store: str) -> DataStreamWriter:
    """Update product totals on each batch, retracting superseded ratings and adding new ones.

    State is keyed by product and reviewer, so a popular product cannot skew a single task.
    A batch looks up only its own keys, and writes only the products whose ratings it changes.
    """

    def process_batch(batch: DataFrame, state: StepStore, step: Step) -> None:
        latest = latest_versions(batch, REVIEW_KEY)
        if step.is_first:
            changes = with_weight(latest, 1)
        else:
            latest = materialize(latest)
            existing = state.ledger("standing", latest.select(*REVIEW_KEY))
            changes = resolve_versions(existing, latest, REVIEW_KEY).signed()
        changes = step.add_to_ledger("standing", changes, REVIEW_KEY)
        step.add_to_ledger(
            "ratings",
            consolidate_changes(changes.select("asin", "stars", "weight")),
            PRODUCT_KEY,
        )

    # Use decimals so that retracted ratings cancel exactly, with no floating-point error.
    decimal_stars = rating(F.col("overall")).cast("decimal(16,15)").alias("stars")
    versions = delivered_reviews(lines).select(
        *REVIEW_KEY, *VERSION_COLUMNS, decimal_stars
    )
    return create_step_writer(versions, store, process_batch)


def read_product_ratings(spark: SparkSession, store: str) -> DataFrame:
    """Return each product's `reviewers` count, rating count (`rated`) and `avg_rating`."""
    weight, stars = F.col("weight"), F.col("stars")
    rating_count = sum_if(stars.isNotNull(), weight)
    mean = F.try_divide(F.sum(stars * weight).cast("double"), rating_count)
    return (
        StepStore(spark, store)
        .ledger("ratings")
        .groupBy("asin")
        .agg(
            F.sum(weight).alias("reviewers"),
            rating_count.alias("rated"),
            mean.alias("avg_rating"),
        )
    )
