"""Ratios and z-scores that are deterministic regardless of partitioning."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, sqrt, try_divide


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return coalesce(F.sum(column), lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Sum each named column, aliased to its original name."""
    return [F.sum(name).alias(name) for name in names]


def safe_divide(
    dividend: Column | str, divisor: Column | str, empty: float | None = None
) -> Column:
    """Return ``dividend / divisor``, or ``empty`` if ``divisor`` is 0 or either input is null."""
    quotient = try_divide(dividend, divisor)
    return quotient if empty is None else coalesce(quotient, lit(empty))


def to_fixed_point(value: Column, decimals: int) -> Column:
    """Convert a value already rounded to ``decimals`` places to a fixed-point integer.

    Unlike doubles, integers sum exactly in any order.
    """
    return rint(value * 10**decimals).cast("bigint")


def exact_square(value: Column) -> Column:
    """Square an integer of up to 18 digits without losing precision."""
    decimal_value = value.cast("decimal(18,0)")
    return decimal_value * decimal_value


def window_moments(value: Column, window: WindowSpec) -> tuple[Column, Column, Column]:
    """Return the count, sum and sum of squares of integers over a window; 0 if there are none."""
    value_sum, square_sum = (
        F.sum(term).over(window) for term in (value, exact_square(value))
    )
    zero = lit(0)
    return (
        F.count(value).over(window),
        coalesce(value_sum, zero),
        coalesce(square_sum, zero),
    )


def z_score(
    value: Column, count: Column, value_sum: Column, square_sum: Column
) -> Column:
    """Compute ``(value - mean) / sample stddev`` from the exact ``window_moments`` of integers.

    Null if the summed values are all equal. Only the final steps use floating point, so a constant
    series has a variance of exactly 0 and a score on a rounding boundary always rounds the same
    way in both full and incremental loads.
    """
    scaled_variance = (count * square_sum - exact_square(value_sum)).cast("double")
    scaled_diff = (count * value - value_sum).cast("double")
    return try_divide(
        scaled_diff * (count - 1), sqrt(scaled_variance * count * (count - 1))
    )
