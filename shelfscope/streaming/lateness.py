"""Track late-arriving reviews, which are delivered after their week has closed.

Lateness is computed from each record's review and delivery dates. A watermark would instead depend
on arrival order, and would drop the late records that need to be counted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.functions.reviews import week_start
from shelfscope.operators.deliveries import delivered_reviews
from shelfscope.schemas import DELIVERED_LINE
from shelfscope.sources.steps import StepStore
from shelfscope.streaming.sinks import (
    create_checkpointed_writer,
    create_snapshot_writer,
)

WEEK_CLOSES_AFTER_DAYS = 14


def _parse_reviews_with_week(lines: DataFrame) -> DataFrame:
    return delivered_reviews(lines).withColumn(
        "week_start", week_start(F.col("reviewTime"))
    )


def _is_late() -> Column:
    return F.datediff("delivered_at", "week_start") >= WEEK_CLOSES_AFTER_DAYS


def weekly_lateness(lines: DataFrame, store: str) -> DataStreamWriter:
    """Maintain each week's on-time and late review counts and its maximum delay."""
    reviews_by_week = _parse_reviews_with_week(lines).groupBy("week_start")
    counts = reviews_by_week.agg(
        F.count_if(~_is_late()).alias("on_time"),
        F.count_if(_is_late()).alias("late"),
        F.max(F.datediff("delivered_at", "reviewTime")).alias("max_delay_days"),
    )
    return create_snapshot_writer(counts, store, "weeks")


def late_lines(lines: DataFrame, table: str) -> DataStreamWriter:
    """Append the raw late-arriving lines and their `week_start` to a side table."""
    late_df = (
        _parse_reviews_with_week(lines)
        .filter(_is_late())
        .select(*DELIVERED_LINE.names, "week_start")
    )
    return (
        create_checkpointed_writer(late_df, table)
        .format("parquet")
        .option("path", table)
    )


def read_weekly_lateness(spark: SparkSession, store: str) -> DataFrame:
    """Read the current lateness metrics per week."""
    return StepStore(spark, store).snapshot("weeks")
