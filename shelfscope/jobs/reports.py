"""Publish the nine dashboard reports from the product and review tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.jobs.concurrency import run_concurrently
from shelfscope.operators import reports
from shelfscope.operators.purchases import (
    purchases_by_product,
    purchases_by_reviewer,
    roll_up,
)
from shelfscope.schemas import BRAND_KEY, MONTH_KEY
from shelfscope.sources.files import Location, join_path
from shelfscope.sources.report_files import write_report
from shelfscope.sources.scratch import materialize, scratch_scope
from shelfscope.sources.tables import read_products, read_reviews

# Sort columns by report name. A leading minus means descending order.
_REPORT_SORT_ORDERS = {
    "category_count": ("main_cat", *MONTH_KEY),
    "sales_per_category_year_month": (*MONTH_KEY, "main_cat"),
    "top_5_brands_per_category": ("main_cat", "-count"),
    "top_5_brand_with_5_4_rating": ("-count",),
    "top_5_brand_with_1_2_3_rating": ("-count",),
    "top_5_reviewers_trend": ("reviewerId", *MONTH_KEY),
    "top_10_helpful_reviewers": ("-votes",),
    "top_5_loyal_reviewers_by_category": ("main_cat", "-count"),
    "top_10_most_spent_reviewers": ("-expenditure",),
}
REPORT_NAMES = tuple(_REPORT_SORT_ORDERS)

_DIMENSIONS = (
    "main_cat string, brand string, reviewerId string, reviewerName string, "
    "reviewYear int, reviewMonth int"
)
_MEASURES = ("count", "sales", "expenditure", "votes")


def report_path(output_dir: str, name: str) -> str:
    """Return the output file path of a report."""
    return join_path(output_dir, f"{name}.json")


def publish_reports(
    spark: SparkSession,
    products: str,
    reviews: str,
    output_dir: str,
    *,
    names: Sequence[str] = REPORT_NAMES,
    replace: bool = False,
) -> None:
    """Compute the dashboard reports and write each as one JSON Lines file under `output_dir`."""
    if not replace:
        for name in names:
            Location.of(spark, report_path(output_dir, name)).require_absent()

    def publish(name: str, report: DataFrame) -> None:
        sort_order = [
            *map(_sort_key, _REPORT_SORT_ORDERS[name]),
            *map(F.asc, report.columns),
        ]
        write_report(report, report_path(output_dir, name), sort_order, replace=replace)

    with scratch_scope(spark):
        results = build_all_reports(
            read_reviews(spark, reviews), read_products(spark, products)
        )
        run_concurrently(
            spark, *(partial(publish, name, results[name]) for name in names)
        )


def build_all_reports(reviews: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """Build the nine reports, keyed by name, from three review aggregates and a reviewer name lookup."""
    sales_keys = (*BRAND_KEY, *MONTH_KEY, "overall")
    reviewer_keys = ("reviewerID", *BRAND_KEY)
    sales, purchases, totals = _materialize_concurrently(
        roll_up(purchases_by_product(reviews, products, *sales_keys), *sales_keys),
        roll_up(
            purchases_by_reviewer(reviews, products, *reviewer_keys), *reviewer_keys
        ),
        reports.reviewer_totals(reviews),
    )
    rankings = _materialize_concurrently(
        reports.active_reviewers(totals),
        reports.helpful_reviewers(totals),
        reports.loyal_reviewers(purchases),
        reports.top_spenders(purchases),
    )
    active, helpful, loyal, spenders = rankings
    top_reviewer_ids = reduce(
        DataFrame.union, (ranking.select("reviewerID") for ranking in rankings)
    )
    activity = reports.reviewer_activity(top_reviewer_ids, reviews)
    most_active = reports.reviews_by_reviewers(active, activity, *MONTH_KEY, "count")
    return {
        "category_count": reports.category_counts(sales),
        "sales_per_category_year_month": reports.category_sales(sales),
        "top_5_brands_per_category": reports.top_brands(sales),
        "top_5_brand_with_5_4_rating": reports.top_rated_brands(sales, "high"),
        "top_5_brand_with_1_2_3_rating": reports.top_rated_brands(sales, "low"),
        "top_5_reviewers_trend": reports.monthly_trend(most_active),
        "top_10_helpful_reviewers": reports.with_reviewer_names(helpful, activity),
        "top_5_loyal_reviewers_by_category": reports.with_reviewer_names(
            loyal, activity
        ),
        "top_10_most_spent_reviewers": reports.with_reviewer_names(spenders, activity),
    }


def read_reports(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read all published reports into one DataFrame, with each row's measure in `value`."""
    schema = ", ".join([_DIMENSIONS, *(f"{name} double" for name in _MEASURES)])
    df = spark.read.schema(schema).json(
        [report_path(output_dir, name) for name in REPORT_NAMES]
    )
    report_name = F.substring_index("_metadata.file_name", ".", 1).alias("report")
    return df.select(report_name, "*", F.coalesce(*_MEASURES).alias("value")).drop(
        *_MEASURES
    )


def _materialize_concurrently(*dfs: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, df) for df in dfs)
    )


def _sort_key(column: str) -> Column:
    return F.desc(column[1:]) if column.startswith("-") else F.asc(column)
