"""Clean raw product and review records for all downstream consumers."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfscope.functions.catalog import category_name, price_amount
from shelfscope.functions.reviews import review_date
from shelfscope.schemas import PRODUCT, RAW_PRODUCT, RAW_REVIEW, REVIEW, conform, quoted


def has_category() -> Column:
    """Check whether a raw product has a non-null category. An empty string passes."""
    return F.col("main_cat").isNotNull()


def has_brand() -> Column:
    """Check whether a raw product has a non-empty brand. A whitespace-only string passes."""
    return F.col("brand").isNotNull() & (F.col("brand") != "")


def is_reportable() -> Column:
    """Check whether a raw product passes both `clean_products` and `filter_categorized`."""
    return has_category() & has_brand() & (category_name(F.col("main_cat")) != "")


def clean_products(
    raw: DataFrame, *extra_cols: str, full_alt: bool = False, thousands: bool = False
) -> DataFrame:
    """Clean products with a category and brand, keeping the five catalog columns and `extra_cols`.

    Duplicate rows and ASINs are preserved. See `category_name` and `price_amount` for the options.
    """
    return (
        conform(raw, RAW_PRODUCT, "raw products")
        .filter(has_category() & has_brand())
        .withColumns(_cleaned_product_columns(full_alt, thousands))
        .select(*PRODUCT.names, *extra_cols)
    )


@cache
def _cleaned_product_columns(full_alt: bool, thousands: bool) -> dict[str, Column]:
    """Build the cleaning expressions. Cached because this takes hundreds of JVM calls."""
    return {
        "main_cat": category_name(F.col("main_cat"), full_alt=full_alt),
        "price": price_amount(F.col("price"), thousands=thousands),
    }


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Parse `reviewTime`, add its year and month, and drop `style`. Keep all rows and extra columns."""
    extra_cols = [
        quoted(name) for name in raw.columns if name not in (*REVIEW.names, "style")
    ]
    return _with_date(conform(raw, RAW_REVIEW, "raw reviews")).select(
        *REVIEW.names, *extra_cols
    )


def dated_reviews(raw: DataFrame) -> DataFrame:
    """Return the cleaned reviews with a valid date, which make up the review table."""
    return clean_reviews(raw).filter(F.isnotnull("reviewTime"))


def select_dated_fields(raw: DataFrame, fields: StructType) -> DataFrame:
    """Like `dated_reviews`, but read only `fields`, which must include `reviewTime`."""
    projected = conform(raw, fields, "raw reviews").select(*fields.names)
    return _with_date(projected).filter(F.isnotnull("reviewTime"))


def _with_date(raw: DataFrame) -> DataFrame:
    # `explode` blocks predicate pushdown, so downstream filters do not each reparse the date.
    parsed = raw.withColumn(
        "reviewTime", F.explode(F.array(review_date(F.col("reviewTime"))))
    )
    return parsed.withColumns(
        {"reviewYear": F.year("reviewTime"), "reviewMonth": F.month("reviewTime")}
    )


def filter_categorized(products: DataFrame) -> DataFrame:
    """Return the products used in reports. Empty categories are stored as null, so exclude both."""
    return products.filter(F.col("main_cat") != "")


def filter_years(reviews: DataFrame, start: int, end: int | None = None) -> DataFrame:
    """Filter reviews to one year or an inclusive range. Stored tables scan only those years."""
    return reviews.filter(
        F.col("reviewYear").between(start, start if end is None else end)
    )


def filter_before_year(reviews: DataFrame, year: int) -> DataFrame:
    """Filter reviews to the years before `year`."""
    return reviews.filter(F.col("reviewYear") < year)
