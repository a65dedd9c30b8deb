"""Arithmetic expressions that avoid overflow and precision loss on large tables."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import quoted

# Number formats in the export files: optional sign, ASCII digits, no whitespace or exponent.
INTEGER_PATTERN = "[+-]?+[0-9]++"
NUMBER_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]++)?+"


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Return the exact quotient truncated toward zero, or null if ``divisor`` is zero."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def exact_product(left: str, right: str) -> Column:
    """Multiply two integer columns as decimals to avoid overflow when summing the products."""
    return F.expr(f"CAST({quoted(left)} AS DECIMAL(19, 0)) * {quoted(right)}")


def row_sum(names: Iterable[str], null_as_zero: bool = False) -> Column:
    """Sum columns row-wise as a double. Nulls propagate unless ``null_as_zero`` is set.

    The additions form a balanced expression tree, because a chain of several hundred causes a
    stack overflow in Spark's analyzer.
    """
    template = "coalesce({}, 0D)" if null_as_zero else "double({})"
    terms = [template.format(quoted(name)) for name in sorted(names)] or ["0D"]
    while len(terms) > 1:
        terms = [f"({' + '.join(terms[i : i + 2])})" for i in range(0, len(terms), 2)]
    return F.expr(terms[0])


def columns_to_array(names: Sequence[str]) -> Column:
    """Combine the named columns into an array column."""
    return F.expr(f"array({', '.join(map(quoted, names))})")


def ratio_sort_key(numerator: Column, denominator: Column) -> Column:
    """Return a sort key that orders ratios of two counts exactly.

    The key holds the first 36 decimal places, compared with about 16 for a double. This is enough
    to distinguish any two different ratios of counts below 10**18.
    """
    scale = F.lit(10**18).cast("decimal(19, 0)")
    scaled = numerator.cast("decimal(18, 0)") * scale
    remainder = (scaled % denominator).cast("decimal(18, 0)")
    return F.array(
        integer_divide(scaled, denominator),
        integer_divide(remainder * scale, denominator),
    )
