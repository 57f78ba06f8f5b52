"""Exact arithmetic on vote counts.

Published shares use half-up rounding. Floating-point error can round ties the wrong way, so
rounding uses integer arithmetic and only the result is converted to a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, when

_SAFE_BIGINT = 2**61


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def integer_divide(dividend: Column | str, divisor: Column | str) -> Column:
    """Perform integer division without converting to a double."""
    return call_function("div", _to_column(dividend), _to_column(divisor))


def _divide_round_half_up(dividend: Column, divisor: Column, factor: int) -> Column:
    """Round `factor * dividend / divisor` half up, using decimal only if bigint could overflow."""

    def divide_as(data_type: str) -> Column:
        numerator = dividend.cast(data_type)
        denominator = divisor.cast(data_type)
        return integer_divide(numerator * (2 * factor) + denominator, denominator * 2)

    fits_bigint = (dividend < _SAFE_BIGINT // factor) & (divisor < _SAFE_BIGINT)
    return when(fits_bigint, divide_as("bigint")).otherwise(divide_as("decimal(20, 0)"))


def rounded_ratio(dividend: Column | str, divisor: Column | str, places: int) -> Column:
    """Return the ratio of two positive integers, rounded half up to `places` decimal places."""
    scale = 10**places
    return _divide_round_half_up(
        _to_column(dividend), _to_column(divisor), scale
    ) / float(scale)


def rounded_percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, rounded half up to two decimal places."""
    return _divide_round_half_up(_to_column(part), _to_column(total), 100 * 100) / 100.0


def percent(part: Column | str, total: Column | str) -> Column:
    """Return `part` as an unrounded percentage of `total`."""
    return _to_column(part) * 100.0 / _to_column(total)


def sum_or_zero(value: Column | str) -> Column:
    """Sum `value`, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(value), lit(0))


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum `value` over the rows matching `condition`, returning 0 if none match."""
    return sum_or_zero(when(condition, _to_column(value)))
