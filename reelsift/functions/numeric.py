"""Scaling, rounding, exact fraction arithmetic and deterministic random numbers."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    expr,
    lit,
    pmod,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)


def floor_bucket(column: Column, width: int = 10) -> Column:
    """Round an integer down to a multiple of `width`, e.g. a year to its decade."""
    return column - pmod(column, lit(width))


def min_max(column: Column, low: Column | float, high: Column | float) -> Column:
    """Min-max scale from [`low`, `high`] to [0, 1] without clipping. An empty range returns 0."""
    low = lit(low).cast("double")
    high = lit(high).cast("double")
    return when(high > low, (column - low) / (high - low)).when(column.isNotNull(), 0.0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def round_half_even(column: Column, digits: int) -> Column:
    """Scale, round half to even and scale back, matching NumPy and pandas rounding."""
    return rint(column * 10.0**digits) / 10.0**digits


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals to avoid 64-bit integer overflow."""
    return left.cast("decimal(19,0)") * right.cast("decimal(18,0)")


def fraction_at_least(
    numerator: Column, denominator: Column, threshold: float
) -> Column:
    """Compare an integer ratio to `threshold` using exact arithmetic, so 7/100 >= 0.07 is true."""
    exact_threshold = Fraction(str(threshold))
    return (
        numerator.cast("decimal(38,0)") * exact_threshold.denominator
        >= denominator.cast("decimal(38,0)") * exact_threshold.numerator
    )


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build an exact sort key for non-negative fractions with denominators up to 10^24.

    The key contains the integer part and 48 decimal places, computed by long division twelve
    digits at a time.
    """
    dividend = numerator.cast("decimal(38,0)")
    divisor = denominator.cast("decimal(25,0)")
    digit_groups = []
    for _ in range(5):
        digit_groups.append(call_function("div", dividend, divisor))
        dividend = (dividend % divisor) * 10**12
    return array(*digit_groups)


def seeded_hash(seed: int, *columns: Column | str) -> Column:
    """Compute a seeded 64-bit hash of the columns that is deterministic across task retries."""
    return xxhash64(lit(seed), *columns)


def seeded_uniform(seed: int, *columns: Column | str) -> Column:
    """Convert `seeded_hash` to a deterministic uniform value in [0, 1)."""
    return shiftrightunsigned(seeded_hash(seed, *columns), 11) / float(2**53)


def digamma(x: str) -> Column:
    """Approximate the digamma function of a positive SQL expression to about eight decimals.

    Evaluates the asymptotic series at x + 6, then applies the recurrence six times to recover
    the value at x.
    """
    y = f"({x} + 6D)"
    y_squared = f"({y} * {y})"
    series_tail = (
        f"(1 / 12 - (1 / 120 - 1 / 252 / {y_squared}) / {y_squared}) / {y_squared}"
    )
    recurrence_sum = " + ".join(f"1 / ({x} + {step}D)" for step in range(6))
    return expr(f"ln({y}) - 0.5D / {y} - {series_tail} - ({recurrence_sum})")
