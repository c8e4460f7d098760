"""Precomputed monthly reviewer sketches for cheap approximate distinct counts over any rollup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType

from shelfscope.operators.sketches import distinct_reviewers, monthly_reviewer_sketches
from shelfscope.schemas import struct_of
from shelfscope.sources.scratch import scratch_scope
from shelfscope.sources.tables import TableLayout, read_table, write_table

REVIEWER_SKETCHES = TableLayout(
    "reviewer sketches",
    struct_of(
        main_cat=StringType(),
        reviewYear=IntegerType(),
        reviewMonth=IntegerType(),
        reviews=LongType(),
        sketch=BinaryType(),
    ),
)


def store_reviewer_sketches(
    reviews: DataFrame, products: DataFrame, table: str, *, replace: bool = False
) -> None:
    """Write one sketch per category and month."""
    with scratch_scope(reviews.sparkSession):
        sketches = monthly_reviewer_sketches(reviews, products)
        write_table(sketches, table, REVIEWER_SKETCHES, replace=replace)


def estimate_distinct_reviewers(spark: SparkSession, table: str) -> DataFrame:
    """Estimate distinct reviewers per category and year and overall, using only stored sketches."""
    return distinct_reviewers(read_table(spark, table, REVIEWER_SKETCHES))
