"""Alerts for four-week windows in which a product family has a high share of negative reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.functions.numbers import sum_if
from shelfscope.functions.reviews import week_start
from shelfscope.operators.cleaning import select_dated_fields
from shelfscope.operators.families import weighted_family_reviews
from shelfscope.operators.sentiment import with_sentiment
from shelfscope.schemas import RAW_REVIEW, project_schema
from shelfscope.sources.sizes import materialize_unless_small
from shelfscope.sources.steps import Step, StepStore
from shelfscope.streaming.sinks import create_step_writer

INPUT_SCHEMA = project_schema(RAW_REVIEW, "asin", "reviewTime", "reviewText")

_WINDOW_WEEKS = 4


def sentiment_alerts(
    raw_reviews: DataFrame,
    members: DataFrame,
    lexicon: DataFrame,
    store: str,
    min_reviews: int = 20,
    min_negative_percent: int = 30,
) -> DataStreamWriter:
    """Maintain per-family sliding windows starting each Monday, and flag highly negative ones.

    Each micro-batch is scored as a static table, with a lexicon of any size, and its counts are
    added to the state: one row per family and week. A review counts in all four of its windows,
    however late it arrives.
    """
    members = materialize_unless_small(members)
    reviews = F.col("reviews")
    negative = F.col("negative")
    copies = F.col("copies")
    is_alert = (reviews >= min_reviews) & (
        negative * 100 >= reviews * min_negative_percent
    )
    window_starts = F.array(
        *(F.date_sub("monday", 7 * week) for week in range(_WINDOW_WEEKS))
    )

    def process_batch(batch: DataFrame, state: StepStore, step: Step) -> None:
        family_reviews = weighted_family_reviews(
            batch, members, "reviewTime", "reviewText"
        )
        counts = (
            with_sentiment(family_reviews, lexicon)
            .groupBy("family", week_start(F.col("reviewTime")).alias("monday"))
            .agg(
                F.sum(copies).alias("reviews"),
                sum_if(F.col("sentiment") == "negative", copies).alias("negative"),
            )
            .select(
                "family",
                F.explode(window_starts).alias("window_start"),
                reviews,
                negative,
            )
        )
        if not step.is_first:
            counts = counts.unionByName(state.snapshot("windows").drop("alert"))
        windows = counts.groupBy("family", "window_start").agg(
            F.sum(reviews).alias("reviews"), F.sum(negative).alias("negative")
        )
        step.write_snapshot("windows", windows.withColumn("alert", is_alert))

    return create_step_writer(
        select_dated_fields(raw_reviews, INPUT_SCHEMA), store, process_batch
    )


def read_sentiment_alerts(spark: SparkSession, store: str) -> DataFrame:
    """Read the current windows with their counts and `alert` flag."""
    return StepStore(spark, store).snapshot("windows")
