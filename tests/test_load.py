"""Warehouse builds: dimension contents, key density, fact round trip, refresh."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lodgestar.operators.keys import dense_keys
from lodgestar.plans import checks, dimensions, incremental, refresh
from lodgestar.plans.sql import reference_sql
from lodgestar.sources.extract import EXTRACT_SCHEMA, read_extract
from lodgestar.sources.warehouse import DIMENSIONS, read_star
from tests.conftest import data_dir
from tests.helpers import duck
from tests.test_relationships import small_star

MONTH = ("CASE lower(trim(arrival_date_month)) " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(
        ["january", "february", "march", "april", "may", "june", "july", "august",
         "september", "october", "november", "december"], start=1)) + " END")
ADATE = f"try(make_date(arrival_date_year, {MONTH}, arrival_date_day_of_month))"
KIDS = ("CASE WHEN regexp_full_match(trim(children), '[0-9]+') "
        "THEN CAST(trim(children) AS INT) ELSE 0 END")

# Comparison form of each dimension's attributes, in DuckDB over the extract.
DIM_SQL = {
    "dim_hotel": "lower(rtrim(hotel))",
    "dim_market_segment": "lower(rtrim(market_segment)), lower(rtrim(distribution_channel)), "
                          "lower(rtrim(deposit_type))",
    "dim_room": "lower(rtrim(reserved_room_type)), lower(rtrim(assigned_room_type)), "
                "booking_changes",
    "dim_stay": "stays_in_week_nights, stays_in_weekend_nights, "
                "stays_in_week_nights + stays_in_weekend_nights, required_car_parking_spaces, "
                "total_of_special_requests",
    "dim_booking_status": "lower(rtrim(reservation_status)), is_canceled",
    "dim_guest": f"lower(rtrim(coalesce(country, ''))), lower(rtrim(customer_type)), "
                 f"is_repeated_guest, previous_cancellations, previous_bookings_not_canceled, "
                 f"adults, {KIDS}, coalesce(babies, 0)",
}
DIM_SPARK = {
    "dim_hotel": ["lower(rtrim(hotel_type))"],
    "dim_market_segment": ["lower(rtrim(market_segment))", "lower(rtrim(distribution_channel))",
                           "lower(rtrim(deposit_type))"],
    "dim_room": ["lower(rtrim(reserved_room_type))", "lower(rtrim(assigned_room_type))",
                 "booking_changes"],
    "dim_stay": ["week_nights", "weekend_nights", "total_nights", "required_car_parking_spaces",
                 "total_special_requests"],
    "dim_booking_status": ["lower(rtrim(reservation_status))", "cancellation_flag"],
    "dim_guest": ["lower(rtrim(country))", "lower(rtrim(customer_type))", "is_repeated_guest",
                  "previous_cancellations", "previous_not_canceled", "adults", "children",
                  "babies"],
}


def _extract(spark, scale="odd"):
    return read_extract(spark, f"{data_dir(scale)}/bookings.parquet")


def _dense(df, key):
    n = df.count()
    got = df.agg(F.min(key), F.max(key), F.count_distinct(key)).collect()[0]
    assert n == 0 or tuple(got) == (1, n, n), (key, tuple(got), n)


@pytest.mark.parametrize("table", sorted(DIM_SQL))
def test_dimension_matches_distinct_attributes(spark, table):
    extract = _extract(spark)
    dim = dimensions.build_dimension(extract, dimensions.SPECS[table]).cache()
    key = dimensions.SPECS[table].key
    _dense(dim, key)
    expected = set(duck(data_dir("odd")).execute(
        f"SELECT DISTINCT {DIM_SQL[table]} FROM bookings").fetchall())
    actual = [tuple(r) for r in dim.selectExpr(*DIM_SPARK[table]).collect()]
    assert len(actual) == len(set(actual))
    assert set(actual) == expected


def test_date_dimension(spark):
    dim = dimensions.dim_date(_extract(spark)).cache()
    _dense(dim, "date_id")
    expected = {(a, b): w for a, b, w in duck(data_dir("odd")).execute(f"""
        SELECT {ADATE} AS d, reservation_status_date, min(arrival_date_week_number)
        FROM bookings WHERE {ADATE} IS NOT NULL GROUP BY 1, 2""").fetchall()}
    rows = dim.collect()
    assert {(r.full_date, r.reservation_status_date): r.week_number for r in rows} == expected
    for r in rows:
        assert (r.year, r.month_number, r.day_number) == (
            r.full_date.year, r.full_date.month, r.full_date.day)
        assert r.month_name == r.full_date.strftime("%B")


def test_fact_round_trip_and_rejects(spark, tmp_path):
    extract = _extract(spark)
    star = refresh.build_run(spark, extract, str(tmp_path / "run"))
    _dense(star.fact, "booking_id")
    assert star.fact.where(F.concat_ws(",", *[F.col(k).isNull().cast("string")
                                              for _, k in DIMENSIONS]).contains("true")).count() == 0
    joined = star.fact
    for table, key in DIMENSIONS:
        joined = joined.join(star.dimension(table), key)
    got = sorted(tuple(r) for r in joined.selectExpr(
        "full_date", "reservation_status_date", *DIM_SPARK["dim_hotel"],
        *DIM_SPARK["dim_market_segment"], *DIM_SPARK["dim_room"], *DIM_SPARK["dim_stay"],
        *DIM_SPARK["dim_booking_status"], *DIM_SPARK["dim_guest"],
        "is_canceled", "lead_time", "adr", "total_stay_nights", "total_guests").collect())
    con = duck(data_dir("odd"))
    rejected = con.execute(reference_sql()["reject_bookings"]).fetchall()
    keep = con.execute(f"""
        SELECT {ADATE}, reservation_status_date, {DIM_SQL['dim_hotel']},
               {DIM_SQL['dim_market_segment']}, {DIM_SQL['dim_room']}, {DIM_SQL['dim_stay']},
               {DIM_SQL['dim_booking_status']}, {DIM_SQL['dim_guest']}, is_canceled, lead_time,
               adr, CAST(coalesce(stays_in_week_nights, 0) + coalesce(stays_in_weekend_nights, 0)
                         AS INT),
               CAST(coalesce(adults, 0) + {KIDS} + coalesce(babies, 0) AS INT)
        FROM bookings b
        WHERE NOT EXISTS (SELECT 1 FROM ({reference_sql()['reject_bookings']}) r
                          WHERE r.extract_file = b.extract_file
                            AND r.source_line = b.source_line)""").fetchall()
    total = con.execute("SELECT count(*) FROM bookings").fetchone()[0]
    assert len(got) + len(rejected) == total
    assert got == sorted(keep, key=lambda r: tuple((x is None, x) for x in r)) or \
        sorted(map(repr, got)) == sorted(map(repr, keep))


def test_refresh_is_repeatable_and_publishes_after_checks(spark, tmp_path, monkeypatch):
    extract = _extract(spark, "sf0.001")
    root = str(tmp_path / "wh")
    first = refresh.refresh_warehouse(spark, extract, root, "run-a").collect()
    refresh.refresh_warehouse(spark, extract, root, "run-b")
    a, b = refresh.read_run(spark, f"{root}/run-a"), refresh.read_run(spark, f"{root}/run-b")
    for (name, x), (_, y) in zip(a.tables(), b.tables()):
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, name
    assert dict((r.table_name, r.row_count) for r in first)["fact_booking"] == a.fact.count()
    assert refresh.published_run(spark, root).endswith("run-b")

    def broken(*_args, **_kwargs):
        raise refresh.LoadCheckError("planted fault")

    monkeypatch.setattr(refresh, "validate_run", broken)
    with pytest.raises(refresh.LoadCheckError):
        refresh.refresh_warehouse(spark, extract, root, "run-c")
    assert refresh.published_run(spark, root).endswith("run-b")


def test_validation_catches_orphans(spark, tmp_path):
    extract = _extract(spark, "sf0.001")
    run = str(tmp_path / "run")
    star = refresh.build_run(spark, extract, run)
    hotels = star.hotel.where(F.col("hotel_id") != 1)
    hotels.write.mode("overwrite").parquet(f"{run}/dim_hotel_trimmed")
    spark.read.parquet(f"{run}/dim_hotel_trimmed").write.mode("overwrite").parquet(
        f"{run}/dim_hotel")
    with pytest.raises(refresh.LoadCheckError):
        refresh.validate_run(spark, extract, run)


def test_dense_keys_ignore_input_partitioning(spark):
    df = spark.range(0, 500).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    distinct = df.distinct()
    one = dense_keys(distinct.repartition(3), "k", ["a", "b"]).collect()
    two = dense_keys(distinct.repartition(7), "k", ["a", "b"]).collect()
    assert {(r.a, r.b): r.k for r in one} == {(r.a, r.b): r.k for r in two}
    assert sorted(r.k for r in one) == list(range(1, len(one) + 1))


def _rows(spark, records):
    # Made-up bookings for edge cases; fields not given take the base row's values.
    base = dict(extract_file="hb_test.csv", extracted_at=dt.datetime(2016, 7, 5),
                hotel="City Hotel", is_canceled=0, lead_time=10, arrival_date_year=2016,
                arrival_date_month="July", arrival_date_week_number=27,
                arrival_date_day_of_month=1, stays_in_weekend_nights=1,
                stays_in_week_nights=2, adults=2, children="0", babies=0, country="PRT",
                market_segment="Direct", distribution_channel="Direct", is_repeated_guest=0,
                previous_cancellations=0, previous_bookings_not_canceled=0,
                reserved_room_type="A", assigned_room_type="A", booking_changes=0,
                deposit_type="No Deposit", agent=None, company=None, customer_type="Transient",
                adr=100.0, required_car_parking_spaces=0, total_of_special_requests=0,
                reservation_status="Check-Out", reservation_status_date=dt.date(2016, 7, 4))
    out = []
    for i, r in enumerate(records):
        row = dict(base, source_line=i + 2)
        row.update(r)
        out.append(tuple(row[f.name] for f in EXTRACT_SCHEMA.fields))
    return spark.createDataFrame(out, EXTRACT_SCHEMA)


def _load(spark, tmp_path, records):
    extract = _rows(spark, records)
    star = refresh.build_run(spark, extract, str(tmp_path / "run"))
    return extract, star


def test_keys_do_not_depend_on_shuffle_partitions(spark):
    extract = _extract(spark)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    found = []
    try:
        for partitions in ("3", "40"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append([sorted(map(str, dimensions.build_dimension(extract.repartition(int(partitions)), spec).collect()))
                          for spec in (dimensions.GUEST, dimensions.DATE)])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1]


def test_audit_counts_reports_only_after_dealing_them_out(spark):
    """Counting them where a table is read would hold all reports of a file in memory."""
    plan = checks.constraint_audit(small_star(spark))._jdf.queryExecution().executedPlan().toString()
    read = plan[plan.index("Generate"):]
    assert "HashAggregate" not in read and "Exchange hashpartitioning(mark" in plan[:plan.index("Generate")]


def test_new_lines_are_sorted_only_after_dealing_them_out(spark):
    lines = spark.createDataFrame([("a.csv", 1), ("a.csv", 1), ("a.csv", 2)], "extract_file string, source_line long")
    lines = lines.withColumns({"hotel": F.lit("City Hotel"), "agent": F.col("extract_file"), "country": F.col("extract_file")})
    found = incremental.distinct_lines(lines)
    assert sorted(map(tuple, found.select("source_line", "country").collect())) == [(1, "a.csv"), (2, "a.csv")]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):] and "agent" not in found.columns


@pytest.mark.parametrize("table, shown, smallest", [("dim_hotel", "hotel_type", "CITY HOTEL"), ("dim_guest", "country", "PRT")])
def test_dimension_build_does_not_sort_extract_lines(spark, table, shown, smallest):
    """Repeats are dropped by hashing where the lines are read; only distinct spellings may be sorted."""
    lines = _rows(spark, [{}, {"hotel": "city hotel ", "country": "prt"}, {"hotel": "CITY HOTEL", "country": "Prt "}])
    found = dimensions.distinct_attributes(lines, dimensions.SPECS[table])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan[plan.rindex("Exchange"):]
    assert [r[shown] for r in found.collect()] == [smallest]


def test_reconciliation_reads_the_extract_once(spark):
    lines = _rows(spark, [{}, {"is_canceled": 1}, {"adults": None, "is_canceled": 1}, {"adr": None}])
    star = small_star(spark)
    found = refresh.reconcile(lines, star, lines.where(F.col("adults").isNull()))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ExistingRDD[extract_file") == 2  # the extract, and the rejects made from it
    expected = {r.check_name: r.expected for r in found.collect()}
    assert expected == {"rows": 4, "revenue": 600, "cancellations": 1, "orphans": 0}
