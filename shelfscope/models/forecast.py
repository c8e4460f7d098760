"""Forecast next year's monthly review volume per category as level * growth * seasonality.

Growth and seasonality estimates are noisy for small categories, so both are shrunk towards the
pooled estimates across all categories, more strongly for categories with fewer reviews. The full
history is used, with older years exponentially discounted.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfscope.functions.numbers import sum_if
from shelfscope.functions.reviews import month_index
from shelfscope.schemas import MONTH_KEY
from shelfscope.sources.scratch import materialize

_YEARLY_DISCOUNT = 0.8
# Review count at which the per-category and pooled estimates have equal weight.
_POOLING_REVIEWS = 5_000


def forecast_volume(category_counts: DataFrame, year: int) -> DataFrame:
    """Return the `actual` count for each month of `year` and its `forecast` from earlier years."""
    series = materialize(_dense_series(category_counts, year))
    count = F.col("discounted")
    is_past = F.col("years_ago") > 0
    # Year-over-year growth uses only months for which the category has a prior-year value.
    is_comparable = is_past & F.col("year_before").isNotNull()
    pooled_growth, pooled_seasonality = _pooled_growth_and_seasonality(
        series.filter(is_past), is_comparable
    )

    category_window = Window.partitionBy("main_cat")
    month_window = Window.partitionBy("main_cat", "reviewMonth")

    def sum_over(
        condition: Column, value: Column, window: WindowSpec = category_window
    ) -> Column:
        return F.sum(F.when(condition, value).otherwise(0)).over(window)

    def shrink_ratio(
        numerator: Column, denominator: Column, prior: Column | float
    ) -> Column:
        return (numerator + _POOLING_REVIEWS * prior) / (denominator + _POOLING_REVIEWS)

    current_total = sum_over(is_comparable, count)
    previous_total = sum_over(is_comparable, F.col("year_before"))
    growth = shrink_ratio(current_total, previous_total, pooled_growth)
    seasonality = shrink_ratio(
        sum_over(is_past, count, month_window),
        sum_over(is_past, count),
        pooled_seasonality,
    )
    level = sum_over(is_past, count) / sum_over(is_past, F.col("shape"))
    return (
        series.withColumn(
            "shape", seasonality * F.pow(_YEARLY_DISCOUNT / growth, "years_ago")
        )
        .withColumn("forecast", level * F.col("shape"))
        .filter(~is_past)
        .select("main_cat", "reviewMonth", F.col("count").alias("actual"), "forecast")
    )


def _dense_series(category_counts: DataFrame, year: int) -> DataFrame:
    """Build a zero-filled monthly series through `year` for each category seen before `year`."""
    forecast_start = year * 12
    counts = materialize(
        category_counts.select(
            "main_cat", month_index(*map(F.col, MONTH_KEY)).alias("month"), "count"
        )
    )
    calendar = (
        counts.filter(F.col("month") < forecast_start)
        .groupBy("main_cat")
        .agg(
            F.explode(F.sequence(F.min("month"), F.lit(forecast_start + 11))).alias(
                "month"
            )
        )
    )
    by_month = Window.partitionBy("main_cat").orderBy("month")
    years_ago = year - F.floor(F.col("month") / 12)
    discount = F.pow(F.lit(_YEARLY_DISCOUNT), years_ago)
    return (
        calendar.join(counts, ["main_cat", "month"], "left")
        .fillna(0, subset="count")
        .select(
            "main_cat",
            years_ago.alias("years_ago"),
            (F.col("month") % 12 + 1).alias("reviewMonth"),
            "count",
            (discount * F.col("count")).alias("discounted"),
            (discount * F.lag("count", 12).over(by_month)).alias("year_before"),
        )
    )


def _pooled_growth_and_seasonality(
    history: DataFrame, is_comparable: Column
) -> tuple[float, Column]:
    """Return the pooled yearly growth factor and the share of annual volume in each row's month."""
    count = F.col("discounted")
    totals = history.agg(
        sum_if(is_comparable, count),
        sum_if(is_comparable, F.col("year_before")),
        *(sum_if(F.col("reviewMonth") == month, count) for month in range(1, 13)),
    )
    # Add-one smoothing keeps every factor positive.
    current_total, previous_total, *monthly_totals = (
        total + 1 for total in totals.first()
    )
    shares = [total / sum(monthly_totals) for total in monthly_totals]
    return current_total / previous_total, F.element_at(
        F.lit(shares), F.col("reviewMonth")
    )
