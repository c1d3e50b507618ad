"""Numeric parsing, clipping and rounding."""

import math
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a decimal string with an optional sign, exponent and surrounding spaces. A plain cast
# would also accept values such as "1d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# Match decimal strings that equal zero, and those with at most 19 significant digits (a bigint).
_ZERO_PATTERN = r"\A[ +\-0.]*([eE].*)?\z"
_MAX_19_DIGITS_PATTERN = r"\A[ +\-0.]*+([0-9]\.?){1,19}+[0. ]*([eE].*)?\z"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < math.inf, value)


def parse_number(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse an integral decimal string, such as ``12``, ``12.0`` or ``1.2e1``, as a bigint.

    The result is never converted through a double, so large ids do not lose precision.
    """
    # Within these bounds the decimal cast is exact, and an extreme exponent cannot stall it.
    in_bounds = F.abs(text.try_cast("double")).between(1, 1e19) & text.rlike(
        _MAX_19_DIGITS_PATTERN
    )
    as_decimal = text.try_cast("decimal(38,19)")
    is_integral = in_bounds & (as_decimal % 1 == 0)
    parsed = F.when(text.rlike(_ZERO_PATTERN), 0).when(
        is_integral, as_decimal.try_cast("bigint")
    )
    fast_path = F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))
    return fast_path.when(text.rlike(_DECIMAL_PATTERN), parsed)


def money(value: Column) -> Column:
    """Round a double to cents (half away from zero) and return a decimal, so that sums are exact.

    Values that are not finite or need more than 18 digits become null.
    """
    # Spark casts double to decimal via a string. Skip that conversion for whole-cent values.
    cents = F.rint(value * 100)
    is_whole_cents = (cents / 100 == value) & (F.abs(cents) < 1e14)
    fast_path = cents.try_cast("bigint").try_cast("decimal(15,0)") * Decimal("0.01")
    return F.when(is_whole_cents, fast_path).otherwise(value.try_cast("decimal(18,2)"))


def clip(value: Column, low: float = -math.inf, high: float = math.inf) -> Column:
    """Clip a value to ``[low, high]``. Unlike ``greatest`` and ``least``, this preserves nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide an integer by a positive integer, rounding half away from zero."""
    quotient = F.call_function(
        "div", F.abs(numerator) * 2 + denominator, denominator * 2
    )
    return F.when(numerator < 0, -quotient).otherwise(quotient)
