"""Exact amounts and null-safe arithmetic."""

from collections.abc import Iterable
from decimal import Decimal

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

# Digits with at most one decimal point.
DECIMAL_DIGITS = r"(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)"

# An exact amount is the sum of an integer part, a fraction in trillionths and a residual.
_EXACT_FIELDS = ("whole", "trillionths", "rest")
_INTEGER_TYPE = "decimal(38,0)"


def to_exact_amount(amount: Column) -> Column:
    """Convert a number or numeric string to a fixed-point struct for order-independent sums.

    Up to 26 integer digits and 12 decimal places are stored as integers, so sums and products
    never round. Anything beyond that is kept as a double residual, so no amount is lost.
    """
    fixed_point = amount.try_cast("decimal(38,12)")
    residual = amount.try_cast("double") - F.coalesce(
        fixed_point.cast("double"), F.lit(0.0)
    )
    whole = F.floor(fixed_point)
    trillionths = F.pmod(fixed_point, 1) * 10**12
    return _build_exact_struct(
        [whole.cast(_INTEGER_TYPE), trillionths.cast(_INTEGER_TYPE), residual]
    )


def exact_sum(amounts: Column, over: WindowSpec | None = None) -> Column:
    """Sum `to_exact_amount` structs as an aggregate or over a window, ignoring nulls."""
    sums = (F.sum(amounts[field]) for field in _EXACT_FIELDS)
    return _build_exact_struct(
        total if over is None else total.over(over) for total in sums
    )


def exact_multiply(amount: Column, multiplier: Column) -> Column:
    """Multiply a `to_exact_amount` struct by an integer."""
    return _build_exact_struct(amount[field] * multiplier for field in _EXACT_FIELDS)


def exact_to_double(amount: Column) -> Column:
    """Convert a `to_exact_amount` struct to a double; return null for a sum of only nulls."""
    whole, trillionths, residual = (amount[field] for field in _EXACT_FIELDS)
    fraction = trillionths.try_cast("decimal(24,0)") * F.lit(Decimal("1e-12"))
    combined = (whole.try_cast("decimal(25,0)") + fraction).cast("double")
    return (
        F.coalesce(combined, whole.cast("double") + trillionths * 1e-12, F.lit(0.0))
        + residual
    )


def _build_exact_struct(parts: Iterable[Column]) -> Column:
    return F.struct(*(part.alias(name) for part, name in zip(parts, _EXACT_FIELDS)))


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows matching `condition`, returning 0 if none match."""
    return F.coalesce(F.sum(F.when(condition, amount)), F.lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Aggregate the non-null values into a weighted mean."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the range [`low`, `high`]."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))


def logistic(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def single_bit_mask(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at `position` set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))
