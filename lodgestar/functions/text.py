"""Text comparison rules of the warehouse.

Categorical text compares ignoring case and trailing spaces, the way the
source database's default collation does. Spark's default collation respects
both, so every join, distinct and group works on ``group_key`` and shows
``shown``; the join and aggregate stay plain hash operators on ordinary
strings.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for "no value" in the agent and company codes.
NULL_SENTINEL = "NULL"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def group_key(c) -> Column:
    """Comparison form: lower case, trailing spaces removed; null stays null."""
    return F.lower(F.rtrim(col_of(c)))


def shown(c) -> Column:
    """Display form of a text value: trailing spaces removed."""
    return F.rtrim(col_of(c))


def is_sentinel(c) -> Column:
    """True when the text is 'NULL' after trimming outer spaces, in any case."""
    return F.upper(F.trim(col_of(c))) == F.lit(NULL_SENTINEL)


def null_sentinel_to_null(c) -> Column:
    """Replace the 'NULL' sentinel text by a real null, keeping other values."""
    c = col_of(c)
    return F.when(is_sentinel(c), F.lit(None).cast("string")).otherwise(c)


def digits_only(c) -> Column:
    return F.trim(col_of(c)).rlike("^[0-9]+$")


def text_to_count(c) -> Column:
    """Integer value of text made only of digits (after trimming), else 0.

    Used for the children column, which arrives as text with 'NA', '' and
    nulls mixed in.
    """
    c = col_of(c)
    value = F.trim(c).try_cast("long")
    return (F.when(digits_only(c) & (value <= F.lit(2147483647)), value)
            .otherwise(F.lit(0)).cast("int"))
