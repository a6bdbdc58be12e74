"""How hotels fill: rooms in use per night, bookings on the books, nights without data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions.measures import exact
from lodgestar.operators.rollup import canonical_text
from lodgestar.sources.warehouse import Star

PACE_DAYS = (0, 7, 30, 90, 180, 365)


def nightly_occupancy(star: Star) -> DataFrame:
    """Occupied rooms, guests and room revenue per hotel type and night, from stays that took place.

    Stays of equal length that start on the same date row at the same hotel are summed
    before they are spread over their nights.
    """
    stays = (star.fact.where("is_canceled = 0 and total_stay_nights > 0")
             .groupBy("date_id", "hotel_id", "total_stay_nights")
             .agg(F.count(F.lit(1)).alias("rooms"), F.sum(F.coalesce("total_guests", F.lit(0))).alias("guests"),
                  F.sum(exact(F.col("adr"))).alias("revenue")))
    nights = (stays.join(star.date.select("date_id", "full_date").where("full_date is not null"), "date_id")
              .join(canonical_text(star.hotel, "hotel_id", "hotel_type"), "hotel_id")
              .withColumn("night", F.explode(F.sequence(
                  "full_date", F.date_add("full_date", F.col("total_stay_nights") - 1)))))
    return nights.groupBy("__g", "hotel_type", "night").agg(
        F.sum("rooms").alias("occupied_rooms"), F.sum("guests").alias("guests"),
        F.sum("revenue").cast("double").alias("room_revenue")).drop("__g")


def booking_pace(star: Star, days_before: tuple[int, ...] = PACE_DAYS) -> DataFrame:
    """Bookings and room nights on the books some days before arrival, per hotel type and arrival month.

    A cancelled booking counts until its status date. Facts are first summed by the
    longest of the asked notices that their lead time reaches.
    """
    reached = F.array_max(F.array(*[F.when(F.col("lead_time") >= d, F.lit(d)) for d in days_before]))
    sums = (star.fact.where("lead_time is not null and is_canceled is not null")
            .groupBy("date_id", "hotel_id", (F.col("is_canceled") == 0).alias("stands"), reached.alias("reached"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("total_stay_nights", F.lit(0))).alias("nights")))
    dates = star.date.select("date_id", "full_date", "reservation_status_date").where("full_date is not null")
    dated = (sums.join(dates, "date_id").where("stands or reservation_status_date is not null")
             .join(canonical_text(star.hotel, "hotel_id", "hotel_type"), "hotel_id")
             .withColumn("days_before", F.explode(F.array(*[F.lit(d) for d in days_before]))))
    booked = (F.col("reached") >= F.col("days_before")) & (
        F.col("stands") | (F.col("reservation_status_date") > F.date_sub("full_date", F.col("days_before"))))
    return dated.groupBy("__g", "hotel_type", F.year("full_date").alias("year"),
                         F.month("full_date").alias("month_number"), "days_before").agg(
        F.sum(F.when(booked, F.col("n")).otherwise(0)).alias("bookings"),
        F.sum(F.when(booked, F.col("nights")).otherwise(0)).alias("room_nights")).drop("__g")


def missing_extract_nights(extract: DataFrame) -> DataFrame:
    """Runs of nights for which a source system sent no file, between its first and last one."""
    name = r"^hb_([0-9]{8})_(s[0-9]{3})\.csv\z"
    nights = (extract.select("extract_file").distinct().where(F.col("extract_file").rlike(name))
              .select(F.regexp_extract("extract_file", name, 2).alias("source_system"),
                      F.expr("cast(try_to_timestamp(substring(extract_file, 4, 8), 'yyyyMMdd') as date)").alias("night"))
              .where("night is not null").distinct())
    following = F.lead("night").over(Window.partitionBy("source_system").orderBy("night"))
    return (nights.withColumn("following", following)
            .select("source_system", F.date_add("night", 1).alias("first_missing"),
                    F.date_sub("following", 1).alias("last_missing"),
                    (F.date_diff("following", "night") - 1).alias("nights"))
            .where("nights > 0"))
