"""Column expressions for parsing review dates, ratings and votes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.numbers import DECIMAL_DIGITS
from shelfscope.functions.text import regexp_extract_or_null

MIN_STARS, MAX_STARS = 1.0, 5.0
HIGH_FROM, LOW_UP_TO = 4.0, 3.0

# Month, day and year, as in "09 3, 2015". Year 0 is not a valid calendar year.
_REVIEW_DATE = r"\A[0-9]{1,2} [0-9]{1,2}, (?!0000)[0-9]{4}\z"
# As epoch seconds this is in the year 2286, so larger values must be milliseconds.
_MAX_UNIX_SECONDS = 10**10


def review_date(text: Column) -> Column:
    """Parse a date such as `09 3, 2015`; return null unless the entire string is a valid date.

    The parts are rearranged into ISO order and cast, so session date-parser settings don't apply.
    """
    month = F.substring_index(text, " ", 1)
    day = F.substring_index(F.substring_index(text, ",", 1), " ", -1)
    year = F.substring_index(text, " ", -1)
    return F.when(
        text.rlike(_REVIEW_DATE), F.concat_ws("-", year, month, day).try_cast("date")
    )


def unix_time_to_date(unix_time: Column) -> Column:
    """Convert epoch seconds or milliseconds to a UTC date; 0 and out-of-range values yield null."""
    seconds = F.when(unix_time < _MAX_UNIX_SECONDS, unix_time).otherwise(
        unix_time / 1000
    )
    is_in_range = (seconds > 0) & (seconds < _MAX_UNIX_SECONDS)
    return F.date_from_unix_date((F.when(is_in_range, seconds) / 86_400).cast("int"))


def month_index(year: Column, month: Column) -> Column:
    """Return the number of months since year 0, so consecutive months differ by one."""
    return year * 12 + month - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given `month_index`."""
    return F.make_date(F.floor(index / 12).cast("int"), index % 12 + 1, F.lit(1))


def week_start(day: Column) -> Column:
    """Return the Monday on or before `day`."""
    return F.date_sub(day, F.weekday(day))


def rating(overall: Column) -> Column:
    """Return the star rating if it is between 1 and 5, otherwise null."""
    return F.when(overall.between(MIN_STARS, MAX_STARS), overall)


def rating_band(
    overall: Column, high_from: float = HIGH_FROM, low_up_to: float = LOW_UP_TO
) -> Column:
    """Bucket a rating as `high` or `low`; in-between ratings, NaN and null yield null."""
    # Spark orders NaN above every number.
    is_high = (overall >= high_from) & ~F.isnan(overall)
    return F.when(is_high, "high").when(overall <= low_up_to, "low")


def is_verified() -> Column:
    """Check whether the purchase is verified, treating null as false."""
    return F.col("verified").eqNullSafe(True)


def verified_share() -> Column:
    """Compute the fraction of rows in a group that are verified purchases."""
    return F.count_if(is_verified()) / F.count("*")


def extract_vote_digits(vote: Column, *, thousands: bool = False) -> Column:
    """Return the vote as a numeric string, or null if invalid. `1,234` requires `thousands`."""
    text = F.translate(vote, ",", "") if thousands else vote
    return regexp_extract_or_null(text, rf"\A\s*([+-]?{DECIMAL_DIGITS})\s*\z")


def vote_count(vote: Column) -> Column:
    """Parse a vote count of up to nine digits, ignoring commas and outer spaces; default to 0."""
    digits = regexp_extract_or_null(F.translate(vote, ",", ""), r"\A *([0-9]{1,9}) *\z")
    return F.coalesce(digits.try_cast("bigint"), F.lit(0))
