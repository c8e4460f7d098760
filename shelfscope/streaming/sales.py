"""Monthly category counts and sales from a stream of reviews and a static catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shelfscope.functions.numbers import exact_to_double
from shelfscope.operators.cleaning import select_dated_fields
from shelfscope.operators.purchases import purchases_by_product, roll_up
from shelfscope.schemas import MONTH_KEY, RAW_REVIEW, project_schema
from shelfscope.sources.sizes import materialize_unless_small
from shelfscope.sources.steps import Step, StepStore
from shelfscope.streaming.sinks import create_step_writer

FIELDS = project_schema(RAW_REVIEW, "asin", "reviewTime")

_GROUP_COLUMNS = ("main_cat", *MONTH_KEY)


def category_sales(
    raw_reviews: DataFrame, products: DataFrame, store: str
) -> DataStreamWriter:
    """Merge each batch into the stored report. Late reviews are never dropped.

    Within a batch, reviews can be pre-aggregated before the catalog join, which a streaming
    aggregation does not allow. This avoids join skew on best-selling products.
    """
    catalog = materialize_unless_small(products.select("asin", "main_cat", "price"))

    def process_batch(batch: DataFrame, state: StepStore, step: Step) -> None:
        purchases = purchases_by_product(batch, catalog, *_GROUP_COLUMNS)
        if not step.is_first:
            purchases = purchases.unionByName(state.snapshot("report"))
        step.write_snapshot("report", roll_up(purchases, *_GROUP_COLUMNS))

    return create_step_writer(
        select_dated_fields(raw_reviews, FIELDS), store, process_batch
    )


def read_category_sales(spark: SparkSession, store: str) -> DataFrame:
    """Read the current `count` and `sales` per category and month."""
    report = StepStore(spark, store).snapshot("report")
    return report.withColumn("sales", exact_to_double(F.col("sales")))
