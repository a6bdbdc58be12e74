"""Derived booking measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgestar.functions.text import col_of, text_to_count


def zero_if_null(c) -> Column:
    return F.coalesce(col_of(c), F.lit(0))


def total_nights(week="stays_in_week_nights", weekend="stays_in_weekend_nights") -> Column:
    """Week plus weekend nights, a missing count taken as 0."""
    return (zero_if_null(week) + zero_if_null(weekend)).cast("int")


def total_guests(adults="adults", children="children", babies="babies") -> Column:
    """Adults + children + babies, missing counts and unreadable children as 0.

    ``children`` may be text (the raw extract) or already an integer.
    """
    return (zero_if_null(adults) + text_to_count(children) + zero_if_null(babies)).cast("int")


def revenue(adr="adr", nights="total_stay_nights") -> Column:
    """Room revenue of a booking: daily rate times nights (null if either is)."""
    return col_of(adr) * col_of(nights)


def exact(amount: Column) -> Column:
    """An amount of money as a decimal, whose sums do not depend on row order."""
    return amount.try_cast("decimal(24,6)")
