"""Fact roll-ups: aggregate the fact on its keys first, then join dimensions.

Catalyst does not push an aggregate below a join, so a plain
``fact.join(dim).groupBy(dim_attr)`` shuffles every fact row. Grouping the fact
on the foreign keys first is a map-side-combined hash aggregate that shrinks
the fact to at most one row per key combination; the dimension join and the
final grouping by (case-insensitive) attributes then run over that small
result. Every measure is kept as mergeable partial state (sums and counts), so
means and rates stay exact.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.measures import exact, revenue
from lodgestar.functions.text import group_key, shown

# Partial state per measure: (expression over fact rows, merge function).
# Built on demand: Column objects need an active session.
PARTIALS: dict[str, tuple[Callable[[], Column], Callable[[str], Column]]] = {
    "bookings": (lambda: F.count(F.lit(1)), F.sum),
    "cancel_sum": (lambda: F.sum("is_canceled"), F.sum),
    "cancel_known": (lambda: F.count("is_canceled"), F.sum),
    "revenue": (lambda: F.sum(exact(revenue())), F.sum),
    "adr_sum": (lambda: F.sum("adr"), F.sum),
    "adr_known": (lambda: F.count("adr"), F.sum),
    "lead_sum": (lambda: F.sum("lead_time"), F.sum),
    "lead_known": (lambda: F.count("lead_time"), F.sum),
    "lead_min": (lambda: F.min("lead_time"), F.min),
    "lead_max": (lambda: F.max("lead_time"), F.max),
}


def pre_aggregate(fact: DataFrame, keys: list[str], partials: list[str]) -> DataFrame:
    return fact.groupBy(*keys).agg(*[PARTIALS[p][0]().alias(p) for p in partials])


def fact_rollup(fact: DataFrame, dims: list[tuple[DataFrame, str]], by: list[str],
                partials: list[str], text_by: list[str] | None = None,
                extra_keys: list[str] | None = None) -> DataFrame:
    """Group facts joined to ``dims`` (inner, on each key) by dimension attributes.

    ``by`` columns group as they are (nulls form one group); ``text_by`` columns
    group ignoring case and trailing spaces and show the smallest trimmed
    spelling of their group. ``extra_keys`` are fact columns grouped as is.
    Facts whose key is null or names no dimension row drop out.
    """
    text_by = text_by or []
    extra_keys = extra_keys or []
    keys = [k for _, k in dims]
    pre = pre_aggregate(fact, keys + extra_keys, partials)
    joined = pre
    for dim, key in dims:
        wanted = [c for c in by + text_by if c in dim.columns and c != key]
        joined = joined.join(dim.select(key, *wanted), key)
    labels = {f"__g_{c}": group_key(c) for c in text_by}
    joined = joined.withColumns(labels)
    out = joined.groupBy(*by, *extra_keys, *labels.keys()).agg(
        *[F.min(shown(c)).alias(c) for c in text_by],
        *[PARTIALS[p][1](p).alias(p) for p in partials])
    return out.drop(*labels.keys())


def finish_rates(df: DataFrame) -> DataFrame:
    """Turn cancel partials into total_cancellations (0 if none) and a rate."""
    return df.withColumns({
        "total_cancellations": F.coalesce(F.col("cancel_sum"), F.lit(0)).cast("long"),
        "cancellation_rate": F.when(F.col("cancel_known") > 0,
                                    F.col("cancel_sum") / F.col("cancel_known")),
    })


def canonical_text(dim: DataFrame, key: str, col: str) -> DataFrame:
    """(key, __g, col) with col replaced by its group's smallest trimmed spelling.

    Meant for small dimensions: a large aggregation can then group by a plain
    string (a hash aggregate) instead of carrying a string minimum, which
    Spark can only compute with a sort-based aggregate, through every row.
    """
    labelled = dim.select(key, group_key(col).alias("__g"), shown(col).alias("__s"))
    canon = labelled.groupBy("__g").agg(F.min("__s").alias(col))
    return labelled.join(canon, "__g", "left").select(key, "__g", col)
