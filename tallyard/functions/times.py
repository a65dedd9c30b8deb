"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND


def micros_between(start: Column, end: Column) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def epoch_micros(timestamp: Column) -> Column:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def month_number(timestamp: Column) -> Column:
    """Return the number of whole calendar months from the start of year 0 to ``timestamp``."""
    date = timestamp.cast("date")
    return F.year(date) * 12 + F.month(date) - 1
