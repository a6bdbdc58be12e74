"""Load validation: counts, orphans, declared constraints and duplicates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.text import group_key
from lodgestar.plans.dimensions import SPECS, lookup_columns, lookup_frame
from lodgestar.sources.warehouse import (DIMENSIONS, FACT_COLUMNS, FOREIGN_KEYS, TABLE_SCHEMAS,
                                         TEXT_LIMITS, Star)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def table_row_counts(star: Star, prefix: str = "dw_") -> DataFrame:
    """Labelled row counts of the eight warehouse tables."""
    return _union([df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                   .select(F.lit(prefix + name).alias("table_name"), "row_count")
                   for name, df in star.tables()])


def orphan_foreign_keys(star: Star) -> DataFrame:
    """Facts whose key is null or names no dimension row, per foreign key.

    The fact is scanned once: its seven keys are unpivoted and counted per
    distinct value (map-side combined), then anti-joined to the dimension keys.
    """
    values = (star.fact.select(*FOREIGN_KEYS)
              .unpivot([], FOREIGN_KEYS, "foreign_key", "key_value")
              .groupBy("foreign_key", "key_value").agg(F.count(F.lit(1)).alias("n")))
    dim_keys = _union([star.dimension(name).select(F.lit(key).alias("foreign_key"),
                                                   F.col(key).alias("key_value"))
                       for name, key in DIMENSIONS])
    orphans = values.join(dim_keys, ["foreign_key", "key_value"], "left_anti")
    per_key = orphans.groupBy("foreign_key").agg(F.sum("n").alias("orphan_rows"))
    names = star.fact.sparkSession.createDataFrame([(k, i) for i, k in enumerate(FOREIGN_KEYS)],
                                                   "foreign_key string, position int")
    return (F.broadcast(names).join(per_key, "foreign_key", "left")
            .select("foreign_key",
                    F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("long").alias("orphan_rows"),
                    "position")
            .orderBy("position").drop("position"))


def _natural_columns(name: str) -> list:
    cols = [n for n, _ in TABLE_SCHEMAS[name][1:]]
    if name == "dim_date":
        cols = ["full_date", "reservation_status_date"]
    text = {n for n, t in TABLE_SCHEMAS[name] if t.typeName() == "string"}
    out = []
    for c in cols:
        expr = F.col(c)
        if name == "dim_guest" and c == "country":
            expr = F.coalesce(expr, F.lit(""))
        if c in text:
            expr = group_key(expr)
        out.append(expr)
    return out


def _fingerprint(columns: list) -> list:
    """96 bits that stand for the values of some columns, nulls included."""
    parts = [*columns, *[c.isNull() for c in columns]]
    return [F.xxhash64(*parts), F.hash(*parts)]


def constraint_audit(star: Star, prefix: str = "dw_") -> DataFrame:
    """Violations per table of: null key, duplicate key, duplicate natural
    attributes (case and trailing spaces ignored) and over-long text.

    Every table is read once: each row reports, per rule, a fingerprint of what must
    be unique or the mere fact that it breaks the rule, and equal reports are counted.
    Hardly any reports are equal, so they are dealt out before they are counted; to
    count them where the table is read would keep all of a file's reports in memory.
    """
    rules = ["key_null", "too_long", "key_duplicate", "natural_duplicate"]
    reports, audited = [], [(name, rule) for name, _ in star.tables() for rule in rules]
    for name, df in star.tables():
        key = F.col(TABLE_SCHEMAS[name][0][0])
        too_long = reduce(lambda a, b: a | b, [F.coalesce(F.length(c) > n, F.lit(False))
                                               for c, n in TEXT_LIMITS[name].items()], F.lit(False))
        natural = _fingerprint(_natural_columns(name))

        def report(rule: str, marks: list) -> Column:
            return F.struct(F.lit(audited.index((name, rule))).alias("place"), marks[0].alias("mark"), marks[1].alias("check"))

        made = F.array_compact(F.array(
            F.when(key.isNull(), report("key_null", natural)), F.when(too_long, report("too_long", natural)),
            F.when(key.isNotNull(), report("key_duplicate", _fingerprint([key]))),
            report("natural_duplicate", natural)))
        reports.append(df.select(F.inline(made)))
    counted = _union(reports).repartition("mark").groupBy("place", "mark", "check").agg(F.count(F.lit(1)).alias("n"))
    single = [i for i, (_, rule) in enumerate(audited) if rule in ("key_null", "too_long")]
    broken = F.when(F.col("place").isin(single) | (F.col("n") > 1), F.col("n"))
    found = counted.groupBy("place").agg(F.sum(broken).alias("violations"))
    every = star.fact.sparkSession.createDataFrame(
        [(i, prefix + name, rule) for i, (name, rule) in enumerate(audited)], "place int, table_name string, rule string")
    return (F.broadcast(every).join(found, "place", "left")
            .select("table_name", "rule", F.coalesce("violations", F.lit(0)).cast("long").alias("violations")))


def sample_rows(star: Star, n: int = 20) -> DataFrame:
    """The n facts with the smallest booking_id, for inspection."""
    return star.fact.orderBy("booking_id").limit(n)


def duplicate_fact_rows(star: Star) -> DataFrame:
    """Groups of facts identical except for booking_id (reported, not removed)."""
    others = [c for c in FACT_COLUMNS if c != "booking_id"]
    groups = star.fact.groupBy(*others).agg(
        F.count(F.lit(1)).alias("copies"), F.min("booking_id").alias("first_booking_id"))
    return groups.where(F.col("copies") >= 2)


def lookup_coverage(extract: DataFrame, dim_hotel: DataFrame) -> DataFrame:
    """How extract rows match the hotel dimension: matches, misses and fan-out.

    Both sides are first counted per comparison key, so fan-out is measured
    as a product of counts and never materialised.
    """
    rows = extract.groupBy(group_key("hotel").alias("__k")).agg(
        F.count(F.lit(1)).alias("__rows"))
    dims = (dim_hotel.where(F.col("hotel_type").isNotNull())
            .groupBy(group_key("hotel_type").alias("__k"))
            .agg(F.count(F.lit(1)).alias("__dims")))
    joined = rows.join(dims, "__k", "left")
    return joined.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).cast("long").alias("staging_rows"),
        F.coalesce(F.sum(F.col("__rows") * F.col("__dims")), F.lit(0)).cast("long")
        .alias("matched_rows"),
        F.coalesce(F.sum(F.when(F.col("__dims").isNull(), F.col("__rows"))), F.lit(0))
        .cast("long").alias("unmatched_rows"))


def lookup_fanout_audit(extract: DataFrame, star: Star) -> DataFrame:
    """Extract rows that each dimension lookup would lose or multiply in a fact load.

    One row per lookup and one, 'all', for a load that joins the seven dimensions.
    Dimension rows are counted per set of lookup attributes, so every extract row
    meets at most one count per dimension: a fan-out is a product of counts and its
    rows are never made.
    """
    small_first = sorted(DIMENSIONS, key=lambda pair: pair[0] in ("dim_guest", "dim_date"))
    names = [table.removeprefix("dim_") for table, _ in small_first]
    looked_up = {}
    for table, _ in small_first:
        looked_up |= lookup_columns(SPECS[table], f"{table}_")
    rows = extract.select(*[value.alias(name) for name, value in looked_up.items()])
    for (table, _), name in zip(small_first, names):
        keys = [f"{table}_{i}" for i in range(len(SPECS[table].attributes))]
        counts = (lookup_frame(star.table(table), SPECS[table], f"{table}_").dropna(subset=keys)
                  .groupBy(*keys).agg(F.count("*").alias(name)))
        rows = rows.join(counts, keys, "left").drop(*keys).withColumn(name, F.coalesce(name, F.lit(0)))
    rows = rows.withColumn("all", reduce(lambda a, b: a * b, [F.col(name) for name in names]))
    results = []
    for name in [*names, "all"]:
        n = F.col(name)
        results.append(F.struct(F.lit(name).alias("lookup"), F.coalesce(F.sum(n), F.lit(0)).alias("matched_rows"),
                                F.count_if(n == 0).alias("unmatched_rows"), F.count_if(n > 1).alias("multiplied_rows"),
                                F.coalesce(F.sum(F.when(n > 1, n - 1)), F.lit(0)).alias("extra_rows")))
    return rows.agg(F.array(*results).alias("results")).select(F.inline("results"))
