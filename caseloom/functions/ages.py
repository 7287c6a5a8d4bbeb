"""Calculate ages in years from day counts and date intervals."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Source day counts use a 365-day year; date differences use the mean Gregorian year.
DAYS_PER_YEAR = 365
SECONDS_PER_YEAR = 31_556_952


def round_half_even(value: Column, digits: int = 1) -> Column:
    """Round to ``digits`` decimal places by rounding the scaled value half to even, e.g. 8.25 to 8.2.

    Adding zero normalises the -0.0 produced by small negative values to 0.0.
    """
    scale = 10**digits
    return F.rint(value * scale) / scale + 0.0


def years_to_tenths(years: Column) -> Column:
    """Convert years to integer tenths so that equal values compare equal despite floating-point error."""
    return F.rint(years * 10).cast("int")


def days_to_years(days: Column) -> Column:
    """Convert a day count to years, rounded to one decimal place. Negative counts stay negative."""
    return round_half_even(days / DAYS_PER_YEAR)


def age_at_offset(age_days: Column, elapsed_days: Column) -> Column:
    """Return the age in years after ``elapsed_days``, rounding only the sum."""
    return days_to_years(age_days + elapsed_days)


def years_between(start: Column, end: Column, digits: int = 1) -> Column:
    """Return the rounded number of years from ``start`` to ``end``, or null if negative.

    The sign is checked after rounding, so an ``end`` only a few days before ``start`` returns 0.
    """
    years = round_half_even((end - start).cast("long") / SECONDS_PER_YEAR, digits)
    return F.when(years >= 0, years)


def age_after_interval(age_years: Column, start: Column, end: Column) -> Column:
    """Return the age at ``end``, given ``age_years`` at ``start``. Each term is rounded, but the sum is not."""
    return round_half_even(age_years) + years_between(start, end)
