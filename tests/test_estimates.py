"""Estimates, samples, the risk model and the forecast against exact answers."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from lodgestar import jobs
from lodgestar.plans import estimates, forecast
from lodgestar.session import small_scans
from lodgestar.sources.extract import read_extract
from lodgestar.sources.warehouse import read_star
from tests.conftest import data_dir
from tests.helpers import duck

MONTH_CASE = ("CASE lower(trim(arrival_date_month)) " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(
        ["january", "february", "march", "april", "may", "june", "july", "august",
         "september", "october", "november", "december"], start=1)) + " END")


def test_distinct_profiles_within_five_percent(spark):
    root = data_dir("odd")
    exact = dict(((y, m), n) for y, m, n in duck(root).execute(f"""
        WITH d AS (SELECT *, try(make_date(arrival_date_year, {MONTH_CASE},
                                           arrival_date_day_of_month)) AS dt FROM bookings)
        SELECT year(dt), month(dt), count(DISTINCT (lower(rtrim(coalesce(country, ''))),
               lower(rtrim(customer_type)), is_repeated_guest, previous_cancellations,
               previous_bookings_not_canceled, adults,
               CASE WHEN regexp_full_match(trim(children), '[0-9]+')
                    THEN CAST(trim(children) AS INT) ELSE 0 END, coalesce(babies, 0)))
        FROM d WHERE dt IS NOT NULL GROUP BY 1, 2""").fetchall())
    got = {(r.year, r.month_number): r.approx_profiles
           for r in jobs.approx_distinct_guest_profiles_by_month(spark, root).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_quantiles_within_rank_error(spark):
    root = data_dir("sf0.01")
    values = {}
    for hotel, adr in duck(root).execute("""
            SELECT lower(rtrim(h.hotel_type)), f.adr FROM dw_fact_booking f
            JOIN dw_dim_hotel h ON f.hotel_id = h.hotel_id WHERE f.adr IS NOT NULL""").fetchall():
        values.setdefault(hotel, []).append(adr)
    out = jobs.approx_adr_quantiles_by_hotel(spark, root).collect()
    assert {r.hotel_type.lower() for r in out} == set(values)
    for r in out:
        data = sorted(values[r.hotel_type.lower()])
        n = len(data)
        for q, v in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            ranks = [i + 1 for i, x in enumerate(data) if x == v]
            assert ranks, (q, v)
            assert min(abs(k - q * n) for k in ranks) <= 0.01 * n


def test_stratified_sample_sizes_and_seeds(spark):
    root = data_dir("sf0.01")
    extract = read_extract(spark, f"{root}/bookings.parquet")
    sizes = {r.g: r.n for r in extract.groupBy(F.lower(F.rtrim("hotel")).alias("g"))
             .count().withColumnRenamed("count", "n").collect()}
    a = estimates.stratified_booking_sample(extract, seed=1)
    b = estimates.stratified_booking_sample(extract, seed=2)
    got = {r.g: r.n for r in a.groupBy(F.lower(F.col("hotel")).alias("g"))
           .count().withColumnRenamed("count", "n").collect()}
    for g, n in sizes.items():
        k = got.get(g, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2, (g, k, n)
    assert set(map(tuple, a.collect())) != set(map(tuple, b.collect()))


def test_risk_model_auc_on_later_extracts(spark):
    root = data_dir("sf0.01")
    scores = jobs.cancellation_risk_model(spark, root)
    lines = (read_extract(spark, f"{root}/bookings.parquet")
             .where(F.col("is_canceled").isNotNull())
             .dropDuplicates(["extract_file", "source_line"]))
    assert scores.count() == lines.count()
    assert scores.where((F.col("cancel_probability") < 0)
                        | (F.col("cancel_probability") > 1)).count() == 0
    later = (scores.join(lines, ["extract_file", "source_line"])
             .where(F.col("extracted_at") >= "2024-01-01")
             .withColumn("label", F.col("is_canceled").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="cancel_probability",
                                        labelCol="label").evaluate(later)
    assert auc >= 0.70


def test_forecast_back_test_beats_last_year(spark):
    star = read_star(spark, data_dir("sf0.1"))
    actual = (forecast.monthly_history(star).where("year = 2024")
              .select("hotel_type", "month_number", F.col("bookings").alias("actual")))
    fc = forecast.monthly_demand_forecast(star, last_history_year=2023)
    assert {r.year for r in fc.select("year").distinct().collect()} == {2024}
    err = fc.join(actual, ["hotel_type", "month_number"]).agg(
        F.avg(F.abs(F.col("forecast_bookings") - F.col("actual")) / F.col("actual")).alias("f"),
        F.avg(F.abs(F.col("last_year_bookings") - F.col("actual")) / F.col("actual"))
        .alias("n")).collect()[0]
    assert err.f < 0.10 and err.f < err.n


def test_small_scans_read_less_per_task(spark, tmp_path):
    spark.range(2_000_000, numPartitions=1).write.option("parquet.block.size", 1 << 20).parquet(f"{tmp_path}/ids")
    small = small_scans(spark, 1).read.parquet(f"{tmp_path}/ids")
    rows = small.groupBy(F.spark_partition_id()).count().agg(F.sum("count"), F.max("count")).first()
    assert rows[0] == 2_000_000 and rows[1] < 500_000
    assert small.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get("spark.sql.session.timeZone")
