"""Monthly demand forecast per hotel type from past monthly bookings.

The forecast for a (hotel type, calendar month) of the coming year is that
month's mean over the hotel's past arrival years. A month in which the hotel had
no bookings counts as zero if any other hotel had some, and not at all if none
had: that month is not loaded yet. Back-tests on the bookings history (forecast the
last year from the earlier ones) gave about half the error of repeating last
year and a quarter of that of a per-month linear trend, whose two or three
points per month make the slope mostly noise. The job is one roll-up of the
fact and two small aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgestar.functions.dates import month_name
from lodgestar.operators.rollup import fact_rollup
from lodgestar.sources.warehouse import Star


def monthly_history(star: Star) -> DataFrame:
    """Bookings per (hotel type, arrival year, month) over facts joining both."""
    return fact_rollup(star.fact, [(star.hotel, "hotel_id"), (star.date, "date_id")],
                       ["year", "month_number"], ["bookings"], text_by=["hotel_type"]).where(
        F.col("year").isNotNull() & F.col("month_number").isNotNull())


def monthly_demand_forecast(star: Star, last_history_year: int | None = None,
                            target_year: int | None = None) -> DataFrame:
    """Forecast bookings per hotel type and month for the year after the history.

    ``last_history_year`` cuts the history (to back-test against a known
    year); ``target_year`` defaults to the year after the latest history year.
    """
    history = monthly_history(star)
    if last_history_year is not None:
        history = history.where(F.col("year") <= last_history_year)
    loaded = (history.select("hotel_type", "year").distinct()
              .join(history.select("year", "month_number").distinct(), "year"))
    columns = ["hotel_type", "year", "month_number"]
    months = (loaded.select(*columns, F.lit(0).cast("long").alias("bookings"))
              .unionByName(history.select(*columns, "bookings"))
              .groupBy(*columns).agg(F.sum("bookings").alias("bookings"))
              .withColumn("last_year", F.max("year").over(Window.partitionBy())))
    fits = months.groupBy("hotel_type", "month_number").agg(
        F.sum("bookings").alias("total"), F.count(F.lit(1)).alias("history_years"),
        F.first("last_year").alias("last_year"),
        F.sum(F.when(F.col("year") == F.col("last_year"), F.col("bookings"))).alias("last_year_bookings"))
    year = F.lit(target_year) if target_year is not None else F.col("last_year") + 1
    return (fits.select("hotel_type", year.cast("int").alias("year"), "month_number",
                        month_name("month_number").alias("month_name"),
                        (F.col("total") / F.col("history_years")).alias("forecast_bookings"),
                        F.col("history_years").cast("int"),
                        F.coalesce(F.col("last_year_bookings"), F.lit(0)).cast("long")
                        .alias("last_year_bookings"))
            .orderBy("hotel_type", "month_number"))
