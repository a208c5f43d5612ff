"""Formatting of counts, percentages and dates for reports."""

import datetime
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Suffixes for thousands, millions, billions and trillions.
MAGNITUDE_SUFFIXES = ("K", "M", "B", "T")


def format_percent(count: Column, total: Column, digits: int) -> Column:
    """Format ``count / total`` as a percentage with ``digits`` decimals, or return null if the total is zero.

    Uses integer arithmetic so that exact halves always round up.
    """
    doubled = count.cast("decimal(20, 0)") * (200 * 10**digits)
    scaled_percent = F.call_function("div", doubled + total, F.nullifzero(total) * 2)
    percent = scaled_percent.cast("decimal(20, 0)") * F.lit(Decimal(1).scaleb(-digits))
    return F.concat(percent.cast("string"), F.lit("%"))


def compact_number(count: Column) -> Column:
    """Abbreviate a count using at most two decimals, e.g. 950, 1.5K, 2.48M."""
    divisor, suffix = F.lit(1), F.lit("")
    for power, letter in enumerate(MAGNITUDE_SUFFIXES, start=1):
        magnitude = 1000**power
        # Also use this unit for counts that would round to 1000 of the smaller unit.
        use_unit = count >= magnitude - magnitude // 200_000
        divisor = F.when(use_unit, magnitude).otherwise(divisor)
        suffix = F.when(use_unit, letter).otherwise(suffix)
    scaled = F.round(count.cast("decimal(19, 0)") / divisor, 2).cast("string")
    return F.concat(F.regexp_replace(scaled, r"(\.0)?0$", ""), suffix)


def group_digits(count: Column) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(count, 0)


def as_of_date(date: datetime.date | str | None = None) -> Column:
    """Return the as-of date column for a result, defaulting to the current date."""
    return F.current_date() if date is None else F.lit(date).cast("date")
