"""Incremental maintenance of monthly category counts and sales as reviews and products change.

The report aggregates a join of reviews and products, so the delta for a batch is
(review changes x old products) + (updated reviews x product changes). Besides the report, the store
keeps only the columns needed to compute that delta; unaffected products are never re-aggregated.
This state is clustered by asin, so a small batch reads only the pages containing its products.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.functions.numbers import (
    exact_to_double,
    to_exact_amount,
    exact_multiply,
    exact_sum,
)
from shelfscope.jobs.concurrency import run_concurrently
from shelfscope.operators.cleaning import filter_categorized
from shelfscope.operators.deliveries import (
    VERSION_COLUMNS,
    delivered_products,
    delivered_reviews,
    latest_versions,
    resolve_versions,
    with_version,
)
from shelfscope.operators.skew import selective_join
from shelfscope.schemas import MONTH_KEY, PRODUCT_KEY, REVIEW_KEY
from shelfscope.sources.scratch import materialize, scratch_scope
from shelfscope.sources.sizes import materialize_unless_small
from shelfscope.sources.steps import Step, StepStore, consolidate_changes, with_weight

_KEY_COLUMNS = {"reviews": REVIEW_KEY, "products": PRODUCT_KEY}
_VALUE_COLUMNS = {"reviews": MONTH_KEY, "products": ("main_cat", "price")}
_GROUP_COLUMNS = ("main_cat", *MONTH_KEY)
# `priced` counts joined rows with a non-null price, to distinguish zero sales from unknown sales.
_COUNT_COLUMNS = ("count", "priced")


def initialize_report(reviews: DataFrame, products: DataFrame, store: str) -> None:
    """Build and store the initial report from dated reviews and cleaned products."""
    spark = reviews.sparkSession
    steps = StepStore(spark, store)
    if steps.next_step() > 0:
        raise FileExistsError(f"{store} already holds a report")
    with steps.step() as step:
        review_rows, product_rows = run_concurrently(
            spark,
            partial(_record_initial_rows, step, "reviews", reviews),
            partial(_record_initial_rows, step, "products", products),
        )
        product_measures = _sum_measures(_offers(product_rows), "asin", "main_cat")
        joined = _net_monthly_reviews(review_rows).join(product_measures, "asin")
        step.write_snapshot(
            "report", _sum_measures(_compute_contributions(joined), *_GROUP_COLUMNS)
        )


def apply_incremental_batch(
    review_lines: DataFrame, product_lines: DataFrame, store: str
) -> None:
    """Apply a batch of input lines to the stored report. Reapplying a line is a no-op."""
    spark = review_lines.sparkSession
    steps = StepStore(spark, store)
    with scratch_scope(spark), steps.step() as step:
        review_changes, product_changes = run_concurrently(
            spark,
            partial(
                _record_changes, steps, step, "reviews", delivered_reviews(review_lines)
            ),
            partial(
                _record_changes,
                steps,
                step,
                "products",
                delivered_products(product_lines),
            ),
        )
        monthly_deltas = materialize_unless_small(_net_monthly_reviews(review_changes))
        measure_deltas = materialize_unless_small(
            _sum_measures(_offers(product_changes), "asin", "main_cat")
        )
        products = steps.ledger("products", review_changes.select("asin"))
        reviews = steps.ledger("reviews", product_changes.select("asin"))
        updated_reviews = reviews.unionByName(review_changes).select(
            "asin", *MONTH_KEY, "weight"
        )
        joined_review_deltas = selective_join(
            _offers(products), monthly_deltas, ["asin"]
        )
        joined_product_deltas = selective_join(
            updated_reviews, measure_deltas, ["asin"]
        )
        contributions = (
            steps.snapshot("report")
            .unionByName(_compute_contributions(joined_review_deltas))
            .unionByName(_compute_contributions(joined_product_deltas))
        )
        step.write_snapshot(
            "report",
            _sum_measures(contributions, *_GROUP_COLUMNS).filter(F.col("count") != 0),
        )


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """Return the current `count` and `sales` per category and month."""
    sales = F.when(F.col("priced") > 0, exact_to_double(F.col("sales")))
    return (
        StepStore(spark, store)
        .snapshot("report")
        .select(*_GROUP_COLUMNS, "count", sales.alias("sales"))
    )


def _select_versioned_columns(name: str, rows: DataFrame) -> DataFrame:
    return with_version(rows).select(
        *_KEY_COLUMNS[name], *_VALUE_COLUMNS[name], *VERSION_COLUMNS
    )


def _record_initial_rows(step: Step, name: str, rows: DataFrame) -> DataFrame:
    return step.add_to_ledger(
        name, with_weight(_select_versioned_columns(name, rows), 1), PRODUCT_KEY
    )


def _record_changes(
    steps: StepStore, step: Step, name: str, versions: DataFrame
) -> DataFrame:
    latest = materialize(
        latest_versions(_select_versioned_columns(name, versions), _KEY_COLUMNS[name])
    )
    changes = resolve_versions(
        steps.ledger(name, latest.select("asin")), latest, _KEY_COLUMNS[name]
    )
    return step.add_to_ledger(name, changes.signed(), PRODUCT_KEY)


def _net_monthly_reviews(reviews: DataFrame) -> DataFrame:
    return consolidate_changes(reviews.select("asin", *MONTH_KEY, "weight"))


def _offers(products: DataFrame) -> DataFrame:
    """Compute each signed product row's per-review contribution to the report measures."""
    weight, price = F.col("weight"), F.col("price")
    return filter_categorized(products).select(
        "asin",
        "main_cat",
        weight.alias("count"),
        F.when(price.isNotNull(), weight).alias("priced"),
        exact_multiply(to_exact_amount(price), weight).alias("sales"),
    )


def _compute_contributions(joined: DataFrame) -> DataFrame:
    weight = F.col("weight")
    counts = ((weight * F.col(name)).alias(name) for name in _COUNT_COLUMNS)
    return joined.select(
        *_GROUP_COLUMNS, *counts, exact_multiply(F.col("sales"), weight).alias("sales")
    )


def _sum_measures(rows: DataFrame, *group_cols: str) -> DataFrame:
    counts = (F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    return rows.groupBy(*group_cols).agg(
        *counts, exact_sum(F.col("sales")).alias("sales")
    )
