"""Column expressions for parsing scraped product categories and prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.numbers import DECIMAL_DIGITS
from shelfscope.functions.text import regexp_extract_or_null

# A category may be scraped as an image tag, with the name in its alt text.
_IMAGE_TAG = "<img"
_LEADING_ALT_TEXT = 'alt="([A-Za-z ]*)'
_FULL_ALT_TEXT = 'alt="([^"]*)'

_NUMBER = rf"\s*\+?({DECIMAL_DIGITS})\s*"
_SINGLE_PRICE = rf"\A{_NUMBER}\z"
_PRICE_RANGE = rf"\A{_NUMBER}-{_NUMBER}(?:-|\z)"


def category_name(scraped: Column, *, full_alt: bool = False) -> Column:
    """Extract the category from scraped text or an image tag, decoding `&amp;` once.

    By default, alt text is truncated at the first character that is not an ASCII letter or
    space, so `alt="Home &amp; Garden"` yields `"Home "`. `full_alt` reads to the closing quote.
    """
    alt_text = F.regexp_extract(
        scraped, _FULL_ALT_TEXT if full_alt else _LEADING_ALT_TEXT, 1
    )
    return decode_ampersands(
        F.when(scraped.startswith(_IMAGE_TAG), alt_text).otherwise(scraped)
    )


def decode_ampersands(text: Column) -> Column:
    """Replace each `&amp;` with `&` in a single pass, leaving other HTML entities unchanged."""
    return F.replace(text, F.lit("&amp;"), F.lit("&"))


def normalize_brand(brand: Column) -> Column:
    """Lowercase a brand and strip whitespace, punctuation and a leading "by" left by scraping."""
    return F.regexp_replace(F.lower(brand), r"\A\s*by\s|[^\p{L}\p{N}]", "")


def price_amount(scraped: Column, *, thousands: bool = False) -> Column:
    """Parse a scraped price. For a range, return its midpoint rounded half up to cents.

    Missing text or text containing letters yields 0, meaning unknown. Other unparseable text
    yields null, including `$1,299.00` unless `thousands` is set.
    """
    text = F.translate(F.coalesce(scraped, F.lit("")), "$," if thousands else "$", "")
    low, high = (regexp_extract_or_null(text, _PRICE_RANGE, group) for group in (1, 2))
    return (
        F.when(text.rlike(r"\A\z|[A-Za-z]"), 0.0)
        .when(text.contains("-"), _midpoint(low, high))
        .otherwise(regexp_extract_or_null(text, _SINGLE_PRICE).try_cast("double"))
    )


def known_price(price: Column) -> Column:
    """Return the cleaned price if it is positive, otherwise null."""
    return F.when(price > 0, price)


def _midpoint(low: Column, high: Column) -> Column:
    # Doubles round half cents incorrectly, so use them only when a bound overflows the decimal.
    bounds_sum = low.try_cast("decimal(34,16)") + high.try_cast("decimal(34,16)")
    rounded = F.round(bounds_sum * F.lit(0.5).cast("decimal(1,1)"), 2).cast("double")
    return F.coalesce(rounded, (low.try_cast("double") + high.try_cast("double")) / 2)
