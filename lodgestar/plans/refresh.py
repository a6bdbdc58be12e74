"""Full, repeatable warehouse refresh with validate-then-publish.

Each refresh writes a complete new set of tables into its own run folder,
validates them, and only then appends the folder to the warehouse's
publication log. Readers always open the newest published run, so a refresh
that stops or fails part way leaves the previous warehouse readable and
unchanged, and rerunning it simply produces (and publishes) a complete run.
Keys are derived from the data alone, so the same extract
gives identical tables on every run.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.functions.measures import exact
from lodgestar.operators.rollup import fact_rollup
from lodgestar.plans.analytics import total_cancellations
from lodgestar.plans.checks import orphan_foreign_keys
from lodgestar.plans.dimensions import SPECS, build_dimension
from lodgestar.plans.facts import fact_booking, reject_bookings, reject_reason
from lodgestar.sources.warehouse import (DIMENSIONS, FACT, Star, TABLE_SCHEMAS, conform_table,
                                         write_table,
                                         read_existing)

PUBLICATION_LOG = "_published"
REJECTS = "rejects"


class LoadCheckError(RuntimeError):
    """A built warehouse failed validation and was not published."""


def _path(run_dir: str, name: str) -> str:
    return f"{run_dir.rstrip('/')}/{name}"


def write_dimensions(spark: SparkSession, extract: DataFrame, run_dir: str,
                     tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Build and write the dimensions (concurrently), then read them back."""
    tables = tables or [t for t, _ in DIMENSIONS]

    def one(table: str) -> None:
        write_table(build_dimension(extract, SPECS[table]), _path(run_dir, table))

    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        list(pool.map(one, tables))
    return {t: conform_table(spark.read.parquet(_path(run_dir, t)), t) for t in tables}


def read_run(spark: SparkSession, run_dir: str) -> Star:
    return Star(lambda name: conform_table(spark.read.parquet(_path(run_dir, name)), name))


def build_run(spark: SparkSession, extract: DataFrame, run_dir: str) -> Star:
    """Write the seven dimensions, then the fact, into run_dir, and the rejects meanwhile."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        rejects = pool.submit(lambda: write_table(reject_bookings(extract), _path(run_dir, REJECTS)))
        dims = write_dimensions(spark, extract, run_dir)
        write_table(fact_booking(extract, dims), _path(run_dir, FACT))
        rejects.result()
    return read_run(spark, run_dir)


def key_profile(star: Star) -> DataFrame:
    """Per table: rows, distinct keys, smallest and largest key."""
    frames = []
    for name, df in star.tables():
        key = TABLE_SCHEMAS[name][0][0]
        frames.append(df.agg(F.lit(name).alias("table_name"),
                             F.count(F.lit(1)).cast("long").alias("row_count"),
                             F.count_distinct(key).cast("long").alias("distinct_keys"),
                             F.min(key).alias("min_key"), F.max(key).alias("max_key")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def validate_run(spark: SparkSession, extract: DataFrame, run_dir: str) -> list[tuple]:
    """Check a built run; return its (table, row_count) list or raise."""
    star = read_run(spark, run_dir)
    problems = []
    counts = []
    for row in key_profile(star).collect():  # eight rows
        n = row["row_count"]
        counts.append((row["table_name"], n))
        dense = n == 0 or (row["min_key"] == 1 and row["max_key"] == n
                           and row["distinct_keys"] == n)
        if not dense:
            problems.append(f"{row['table_name']}: keys are not 1..{n}")
    orphans = orphan_foreign_keys(star).where(F.col("orphan_rows") > 0).collect()
    problems += [f"fact_booking.{r['foreign_key']}: {r['orphan_rows']} orphan keys"
                 for r in orphans]
    totals = extract.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    rejects = spark.read.parquet(_path(run_dir, REJECTS)).count()
    facts = dict(counts)[FACT]
    if facts + rejects != totals:
        problems.append(f"{facts} facts + {rejects} rejects != {totals} extract rows")
    if problems:
        raise LoadCheckError("; ".join(problems))
    return counts


def publish(spark: SparkSession, warehouse_root: str, run_dir: str) -> None:
    """Append run_dir to the publication log (one small file per publication)."""
    entry = spark.createDataFrame(
        [(run_dir, datetime.now(timezone.utc).replace(tzinfo=None))],
        "run_dir string, published_at timestamp")
    entry.coalesce(1).write.mode("append").parquet(_path(warehouse_root, PUBLICATION_LOG))


def published_run(spark: SparkSession, warehouse_root: str) -> str | None:
    """The newest published run folder of a warehouse, or None."""
    log = read_existing(spark, _path(warehouse_root, PUBLICATION_LOG))
    if log is None:
        return None
    last = log.orderBy(F.desc("published_at"), F.desc("run_dir")).limit(1).collect()
    return last[0]["run_dir"] if last else None


def refresh_warehouse(spark: SparkSession, extract: DataFrame, warehouse_root: str,
                      run_name: str | None = None) -> DataFrame:
    """Rebuild all eight tables from the whole extract, validate, publish.

    Returns one row per table with its row count, read from the published run.
    """
    stamp = run_name or datetime.now(timezone.utc).strftime("run-%Y%m%dT%H%M%S%f")
    run_dir = _path(warehouse_root, stamp)
    build_run(spark, extract, run_dir)
    validate_run(spark, extract, run_dir)
    publish(spark, warehouse_root, run_dir)
    star = read_run(spark, run_dir)
    return reduce(lambda a, b: a.unionByName(b),
                  [df.agg(F.count(F.lit(1)).cast("long").alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in star.tables()])


def load_reconciliation(spark: SparkSession, extract: DataFrame, run_dir: str) -> DataFrame:
    """Build a warehouse from the extract and reconcile it with the flat extract.

    Checks: rows (facts + rejects = extract rows), revenue (rounded to cents),
    cancellations, and orphan keys (expected 0).
    """
    star = build_run(spark, extract, run_dir)
    return reconcile(extract, star, spark.read.parquet(_path(run_dir, REJECTS)))


def reconcile(extract: DataFrame, star: Star, rejects: DataFrame) -> DataFrame:
    """The checks of ``load_reconciliation`` for a warehouse that is already built."""
    spark = extract.sparkSession
    amount = exact(F.col("adr") * (F.col("stays_in_week_nights") + F.col("stays_in_weekend_nights")))
    # One pass over the extract gives all that is expected of the load.
    flat = extract.withColumn("__loads", reject_reason().isNull()).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.when(F.col("__loads"), amount)).alias("revenue"),
        F.sum(F.when(F.col("__loads"), F.col("is_canceled"))).alias("cancellations"))
    expected = flat.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.lit("expected").alias("kind"), F.col(name).cast("double").alias("v"))
        for name in flat.columns])))

    def value(df: DataFrame, name: str, kind: str, column) -> DataFrame:
        return df.select(F.lit(name).alias("check_name"), F.lit(kind).alias("kind"),
                         column.cast("double").alias("v"))

    facts_n = star.fact.agg(F.count(F.lit(1)).alias("n"))
    rejects_n = rejects.agg(F.count(F.lit(1)).alias("n"))
    parts = [
        expected,
        value(facts_n, "rows", "actual", F.col("n")),
        value(rejects_n, "rows", "actual", F.col("n")),
        value(fact_rollup(star.fact, [(star.hotel, "hotel_id")], [], ["revenue"]), "revenue",
              "actual", F.col("revenue")),
        value(total_cancellations(star), "cancellations", "actual",
              F.col("total_cancellations")),
        value(spark.range(1), "orphans", "expected", F.lit(0)),
        value(orphan_foreign_keys(star).agg(F.sum("orphan_rows").alias("o")), "orphans",
              "actual", F.col("o")),
    ]
    values = reduce(lambda a, b: a.unionByName(b), parts)
    order = {"rows": 0, "revenue": 1, "cancellations": 2, "orphans": 3}
    out = values.groupBy("check_name").agg(
        F.sum(F.when(F.col("kind") == "expected", F.col("v"))).alias("expected"),
        F.sum(F.when(F.col("kind") == "actual", F.col("v"))).alias("actual"))
    money = F.col("check_name") == "revenue"
    e = F.when(money, F.round("expected", 2)).otherwise(F.col("expected"))
    a = F.when(money, F.round("actual", 2)).otherwise(F.col("actual"))
    rank = F.create_map(*[x for k, i in order.items() for x in (F.lit(k), F.lit(i))])
    return (out.select("check_name", e.alias("expected"), a.alias("actual"),
                       F.coalesce(e == a, e.isNull() & a.isNull()).alias("passed"),
                       rank[F.col("check_name")].alias("__o"))
            .orderBy("__o").drop("__o"))


def append_capped_load(spark: SparkSession, extract: DataFrame, star: Star, fact_path: str,
                       cap: int = 50_000) -> DataFrame:
    """Append up to ``cap`` facts resolved against ``star``'s dimensions to the
    fact table stored at ``fact_path``, continuing its booking_id sequence.

    Existing fact files are never touched: the new rows land as new files of
    the same table. Returns the appended rows, read back.
    """
    from lodgestar.plans.facts import capped_fact_load

    current = spark.read.parquet(fact_path)
    top = current.agg(F.max("booking_id")).collect()[0][0] or 0
    dims = {name: star.dimension(name) for name, _ in DIMENSIONS}
    new_rows = capped_fact_load(extract, dims, int(top), cap)
    staged = f"{fact_path.rstrip('/')}_append_{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"
    write_table(new_rows, staged)
    appended = spark.read.parquet(staged)
    appended.write.mode("append").parquet(fact_path)
    return spark.read.parquet(fact_path).where(F.col("booking_id") > F.lit(int(top)))
