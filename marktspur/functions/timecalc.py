"""Exact time arithmetic on timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# English weekday names, Sunday first (Sunday = 0).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def micros_between(start: Column, end: Column) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Difference in seconds with the microsecond fraction, as a double."""
    return micros_between(start, end).cast("double") / MICROS_PER_SECOND


def utc_day_of_week(ts: Column) -> Column:
    """0 = Sunday ... 6 = Saturday, in UTC (1970-01-01 was a Thursday)."""
    days = F.floor(F.unix_micros(ts) / MICROS_PER_DAY)
    return F.pmod(days + 4, F.lit(7)).cast("int")


def utc_hour(ts: Column) -> Column:
    return F.floor(F.pmod(F.unix_micros(ts), F.lit(MICROS_PER_DAY)) / MICROS_PER_HOUR).cast("int")


def day_name(dow: Column) -> Column:
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), dow + 1)


def round_ratio(numerator: Column, denominator: Column, scale: int, dtype: str) -> Column:
    """numerator / denominator rounded half up to ``scale`` places, exactly.

    Both sides are whole numbers (e.g. summed microseconds and a count), so integer
    division gives the exact result with no intermediate rounding; NULL when the
    denominator is 0.
    """
    p = numerator.cast("decimal(38,0)")
    q = denominator.cast("decimal(38,0)")
    unit = 10 ** scale
    a = p * (2 * unit) + q
    b = q * 2
    # a - pmod(a, b) is a multiple of b, so this division is exact: floor(a / b).
    scaled = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    return F.when(q != 0, (scaled / F.lit(unit)).cast(dtype))
