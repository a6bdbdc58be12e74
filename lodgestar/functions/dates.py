"""Arrival-date rules: English month names and calendar validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lodgestar.functions.text import col_of

# Full English month names, January first; their position is the month number.
MONTH_NAMES = ["January", "February", "March", "April", "May", "June",
               "July", "August", "September", "October", "November", "December"]


def month_number(month_text) -> Column:
    """1..12 for a full English month name after trimming outer spaces, any case.

    Abbreviations ('Jul') and anything else give null.
    """
    pairs = []
    for number, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name.lower()), F.lit(number)]
    return F.try_element_at(F.create_map(*pairs), F.lower(F.trim(col_of(month_text))))


def month_name(number) -> Column:
    """Full English month name of a month number, null outside 1..12."""
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    number = col_of(number).cast("int")
    return F.when(number.between(1, 12), F.try_element_at(names, number))


def safe_date(year, month, day) -> Column:
    """The calendar date of (year, month, day), or null when a part is null or
    the date does not exist (30 February, day 0, month 13).

    Every part is evaluated once: filters and joins repeat whatever a condition
    holds, and methods that grow too long for the JVM to compile run many times slower.
    """
    year, midnight = col_of(year), [F.lit(0)] * 3
    found = F.try_make_timestamp_ntz(year, col_of(month), col_of(day), *midnight)
    return F.when(year.between(1, 9999), found.cast("date"))


def arrival_date(year="arrival_date_year", month_text="arrival_date_month",
                 day="arrival_date_day_of_month") -> Column:
    """Arrival date built from the extract's year, month name and day."""
    return safe_date(year, month_number(month_text), day)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / F.lit(86400)).cast("int"))
