"""Totals that must not depend on row order, splits or half-loaded years."""

import datetime

from pyspark.sql import functions as F

from lodgestar import jobs
from lodgestar.plans import forecast, profile, refresh
from lodgestar.plans.analytics import revenue_by_hotel
from lodgestar.session import new_work_dir
from lodgestar.sources.warehouse import FACT, Star, table_schema


def test_reconciliation_finds_a_lost_fact_and_a_changed_rate(spark, sf0001):
    extract = jobs.extract_at(spark, sf0001)
    run_dir = new_work_dir(spark, "reconcile-test")
    star = refresh.build_run(spark, extract, run_dir)
    rejects = spark.read.parquet(f"{run_dir}/rejects")

    def passed(checked):
        return {r["check_name"]: r["passed"] for r in refresh.reconcile(extract, checked, rejects).collect()}

    assert all(passed(star).values())
    lost = passed(star.replace(FACT, star.fact.where("booking_id > 1")))
    assert not lost["rows"] and lost["orphans"]
    dearer = star.fact.withColumn("adr", F.when(F.col("booking_id") == 1, F.col("adr") + 100).otherwise(F.col("adr")))
    assert not passed(star.replace(FACT, dearer.withColumn("total_stay_nights", F.greatest(
        "total_stay_nights", (F.col("booking_id") == 1).cast("int")))))["revenue"]


def test_booking_keys_ignore_the_split_size(spark, sf0001):
    def facts():
        return sorted(map(tuple, jobs.fact_booking(spark, sf0001).select("booking_id", "lead_time", "adr").collect()),
                      key=lambda row: row[0])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    whole = facts()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert facts() == whole
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert [row[0] for row in whole] == list(range(1, len(whole) + 1))


def _star(spark, facts, dates):
    """A star with one hotel; facts are (date_id, adr)."""
    rows = [(i, date_id, 1, None, None, None, None, None, 0, 1, adr, 1, 1) for i, (date_id, adr) in enumerate(facts)]
    return Star.of({FACT: spark.createDataFrame(rows, table_schema(FACT)),
                    "dim_hotel": spark.createDataFrame([(1, "City Hotel")], table_schema("dim_hotel")),
                    "dim_date": spark.createDataFrame(dates, table_schema("dim_date"))})


def test_revenue_is_the_same_in_any_row_order(spark):
    facts = [(1, 0.1), (1, 1e12), (1, 0.3), (1, -1e12), (1, 0.005)] * 20
    totals = set()
    for order in (facts, facts[::-1], sorted(facts)):
        star = _star(spark, order, [])
        totals |= {r["total_revenue"] for r in revenue_by_hotel(star.replace(FACT, star.fact.repartition(7))).collect()}
    assert totals == {8.1}


def test_forecast_leaves_out_months_that_are_not_loaded_yet(spark):
    months = [(2022, m) for m in range(1, 13)] + [(2023, 1)]
    dates = [(i, datetime.date(y, m, 1), y, None, m, None, 1, None) for i, (y, m) in enumerate(months)]
    star = _star(spark, [(i, 50.0) for i in range(len(months)) for _ in range(10)], dates)
    found = forecast.monthly_demand_forecast(star).collect()
    assert {r["month_number"]: r["forecast_bookings"] for r in found} == {m: 10.0 for m in range(1, 13)}


def test_preview_shows_distinct_lines(spark, sf0001):
    extract = jobs.extract_at(spark, sf0001)
    assert profile.transform_preview(extract).count() == 20
    few = extract.limit(3)
    twice = spark.createDataFrame(few.collect() * 2, extract.schema)
    assert profile.transform_preview(twice).count() == 3
