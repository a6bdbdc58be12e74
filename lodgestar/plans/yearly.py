"""A warehouse whose facts are stored by arrival year, so that one year can be read or replaced alone.

Every write goes to a folder of its own. A manifest then lists the folders that
make up the warehouse, one complete list per version, written as a single small
file. Readers use the newest version: a run that stops before it has written its
manifest changes nothing they see, and the folders of other years stay as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.operators.keys import dense_keys
from lodgestar.plans.dimensions import SPECS, distinct_attributes
from lodgestar.plans.facts import fact_booking, loadable
from lodgestar.plans.growing import unseen_rows
from lodgestar.sources.warehouse import (DIMENSIONS, FACT, FACT_KEY, Star, TABLE_SCHEMAS, read_existing,
                                         table_schema, write_table)

MANIFEST = "_manifest"
PART = "version bigint, table_name string, year int, path string, row_count bigint, largest_key bigint"


class LoadError(RuntimeError):
    """A load lost or multiplied bookings and was not published."""


def _parts(spark: SparkSession, root: str) -> list[dict]:
    """The folders of the newest version; one for each table, year and load of new dimension rows."""
    manifest = read_existing(spark, f"{root}/{MANIFEST}")
    if manifest is None:
        return []
    newest = manifest.agg(F.max("version")).first()[0]
    return [row.asDict() for row in manifest.where(F.col("version") == newest).collect()]


def _publish(spark: SparkSession, root: str, before: list[dict], parts: list[dict]) -> None:
    version = max((part["version"] for part in before), default=0) + 1
    names = [field.split()[0] for field in PART.split(", ")]
    rows = [tuple({**part, "version": version}[name] for name in names) for part in parts]
    spark.createDataFrame(rows, PART).coalesce(1).write.mode("append").parquet(f"{root}/{MANIFEST}")


def _read(spark: SparkSession, parts: list[dict], table: str) -> DataFrame:
    paths = [part["path"] for part in parts if part["table_name"] == table]
    if not paths:
        return spark.createDataFrame([], table_schema(table))
    return spark.read.schema(table_schema(table)).parquet(*paths)


def read_star(spark: SparkSession, root: str, years: list[int] | None = None) -> Star:
    """The warehouse as last published; with ``years`` only the facts of these years are opened."""
    parts = [part for part in _parts(spark, root)
             if years is None or part["table_name"] != FACT or part["year"] in years]
    return Star(lambda table: _read(spark, parts, table))


def _extended_dimensions(spark: SparkSession, lines: DataFrame, folder: str, parts: list[dict]) -> list[dict]:
    """Write the dimension rows that ``lines`` need and ``parts`` lack; return all parts of the dimensions."""
    found = []
    for table, key in DIMENSIONS:
        own = [part for part in parts if part["table_name"] == table]
        fresh = distinct_attributes(lines, SPECS[table])
        if own:
            fresh = unseen_rows(fresh, _read(spark, own, table), SPECS[table])
        largest = max((part["largest_key"] for part in own), default=0)
        keyed = dense_keys(fresh, key, fresh.columns, start=largest)
        path = f"{folder}/{table}"
        write_table(keyed.select(*[F.col(n).cast(t).alias(n) for n, t in TABLE_SCHEMAS[table]]), path)
        rows, largest = spark.read.parquet(path).agg(F.count("*"), F.max(key)).first()
        if rows:
            own.append({"version": 0, "table_name": table, "year": None, "path": path, "row_count": rows,
                        "largest_key": largest})
        found += own
    return found


def _load(spark: SparkSession, lines: DataFrame, root: str, before: list[dict], kept: list[dict]) -> None:
    """Write facts for all loadable ``lines`` and publish them together with the ``kept`` fact parts."""
    folder = f"{root}/load-{uuid.uuid4().hex[:12]}"
    dims = _extended_dimensions(spark, lines, folder, [p for p in before if p["table_name"] != FACT])
    start = max((part["largest_key"] for part in kept), default=0)
    facts = fact_booking(lines, {table: _read(spark, dims, table) for table, _ in DIMENSIONS}, start,
                         keep=["arrival_date_year"]).withColumnRenamed("arrival_date_year", "year")
    # Rebalancing gives each year few large files and splits a year that holds most facts.
    write_table(facts.hint("rebalance", "year"), f"{folder}/{FACT}", partition_by=["year"])
    written = read_existing(spark, f"{folder}/{FACT}")
    years = [] if written is None else written.groupBy("year").agg(
        F.count("*").alias("rows"), F.max(FACT_KEY).alias("largest")).collect()
    expected = loadable(lines).count()
    if (loaded := sum(row["rows"] for row in years)) != expected:
        raise LoadError(f"{loaded} facts written for {expected} loadable lines")
    new = [{"version": 0, "table_name": FACT, "year": row["year"], "path": f"{folder}/{FACT}/year={row['year']}",
            "row_count": row["rows"], "largest_key": row["largest"]} for row in years]
    _publish(spark, root, before, dims + kept + new)


def build_warehouse(spark: SparkSession, extract: DataFrame, root: str) -> None:
    """Build dimensions and facts of all years from the extract and publish them."""
    _load(spark, extract, root, [], [])


def reload_arrival_year(spark: SparkSession, extract: DataFrame, root: str, year: int) -> DataFrame:
    """Replace the facts of one arrival year by those that the extract gives for it.

    Facts of other years keep their files and keys. Dimensions gain the rows that the
    new facts need and lose none. A year without loadable lines disappears. Running
    the job again with the same extract gives the same facts with the same keys.
    Returns the bookings and revenue of every year.
    """
    before = _parts(spark, root)
    kept = [part for part in before if part["table_name"] == FACT and part["year"] != year]
    _load(spark, extract.where(F.col("arrival_date_year") == year), root, before, kept)
    return bookings_by_year(read_star(spark, root))


def bookings_by_year(star: Star) -> DataFrame:
    """Bookings and exact revenue per arrival year, daily rates rounded to four decimals."""
    revenue = F.round("adr", 4).try_cast("decimal(24,4)") * F.col("total_stay_nights")
    by_date = star.fact.groupBy("date_id").agg(F.count("*").alias("bookings"), F.sum(revenue).alias("revenue"))
    return (by_date.join(star.date.select("date_id", "year"), "date_id").groupBy("year")
            .agg(F.sum("bookings").alias("bookings"), F.sum("revenue").cast("decimal(38,4)").alias("total_revenue")))
