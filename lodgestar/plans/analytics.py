"""Analytical questions over a loaded star: revenue, demand, cancellations.

All revenue is adr x total_stay_nights with cancelled bookings included; a
product with a null factor adds nothing and a group with no product is null.
Facts whose foreign key is null or names no dimension row drop out of any
query that joins that dimension. Text attributes group ignoring case and
trailing spaces and show one trimmed spelling of the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.text import group_key, shown
from lodgestar.operators.rollup import canonical_text, fact_rollup, finish_rates, pre_aggregate
from lodgestar.sources.warehouse import Star


def revenue_by_hotel(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.hotel, "hotel_id")], [], ["revenue"],
                      text_by=["hotel_type"])
    return (out.select("hotel_type", F.col("revenue").cast("double").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue")))


def bookings_by_hotel(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.hotel, "hotel_id")], [], ["bookings"],
                      text_by=["hotel_type"])
    return out.select("hotel_type", F.col("bookings").cast("long").alias("total_bookings"))


def total_cancellations(star: Star) -> DataFrame:
    """Sum of the cancellation flag over every fact, whatever its keys."""
    return star.fact.agg(F.sum("is_canceled").cast("long").alias("total_cancellations"))


def top_guest_profiles(star: Star, k: int = 5) -> DataFrame:
    """The k guest profiles with most facts (profiles are ids, not persons)."""
    counts = pre_aggregate(star.fact.where(F.col("guest_id").isNotNull()),
                           ["guest_id"], ["bookings"])
    known = counts.join(star.guest.select("guest_id"), "guest_id", "left_semi")
    return (known.select("guest_id", F.col("bookings").cast("long").alias("total_bookings"))
            .orderBy(F.desc("total_bookings"), F.asc("guest_id")).limit(k))


def monthly_bookings(star: Star) -> DataFrame:
    """Bookings per year and month name; a leading space keeps a name apart."""
    out = fact_rollup(star.fact, [(star.date, "date_id")], ["year", "month_number"],
                      ["bookings"], text_by=["month_name"])
    return (out.orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("month_number"),
                        F.asc_nulls_first("month_name"))
            .select("year", "month_name",
                    F.col("bookings").cast("long").alias("total_bookings")))


def cancellations_by_hotel(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.hotel, "hotel_id")], [], ["cancel_sum"],
                      text_by=["hotel_type"])
    return out.select("hotel_type",
                      F.col("cancel_sum").cast("long").alias("total_cancellations"))


def avg_adr_by_month(star: Star) -> DataFrame:
    """Mean rate per month over all years; each booking weighs once."""
    out = fact_rollup(star.fact, [(star.date, "date_id")], ["month_number"],
                      ["adr_sum", "adr_known"], text_by=["month_name"])
    return (out.orderBy(F.asc_nulls_first("month_number"), F.asc_nulls_first("month_name"))
            .select("month_name",
                    F.when(F.col("adr_known") > 0, F.col("adr_sum") / F.col("adr_known"))
                    .alias("avg_adr")))


def bookings_by_segment(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.market_segment, "market_segment_id")], [],
                      ["bookings"], text_by=["market_segment"])
    return (out.select("market_segment",
                       F.col("bookings").cast("long").alias("total_bookings"))
            .orderBy(F.desc("total_bookings")))


def room_type_popularity(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.room, "room_id")], [], ["bookings"],
                      text_by=["reserved_room_type"])
    return (out.select("reserved_room_type",
                       F.col("bookings").cast("long").alias("times_booked"))
            .orderBy(F.desc("times_booked")))


def guest_hotel_segments(star: Star) -> DataFrame:
    """Distinct (guest profile, hotel type, segment) sharing at least one booking."""
    links = (star.fact.select("guest_id", "hotel_id", "market_segment_id")
             .where(F.col("guest_id").isNotNull()).distinct())
    hotels = canonical_text(star.hotel, "hotel_id", "hotel_type").drop("__g")
    segments = canonical_text(star.market_segment, "market_segment_id",
                              "market_segment").drop("__g")
    joined = (links.join(star.guest.select("guest_id"), "guest_id", "left_semi")
              .join(hotels, "hotel_id").join(segments, "market_segment_id"))
    return joined.select("guest_id", "hotel_type", "market_segment").distinct()


def revenue_by_segment(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.market_segment, "market_segment_id")], [],
                      ["revenue"], text_by=["market_segment"])
    return (out.select("market_segment", F.col("revenue").cast("double").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue")))


def revenue_by_country(star: Star) -> DataFrame:
    """Revenue and bookings per guest country; null, '' and 'NULL' stay apart."""
    out = fact_rollup(star.fact, [(star.guest, "guest_id")], [], ["bookings", "revenue"],
                      text_by=["country"])
    return (out.select("country", F.col("bookings").cast("long").alias("total_bookings"),
                       F.col("revenue").cast("double").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue")))


def adr_by_hotel_month(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.hotel, "hotel_id"), (star.date, "date_id")],
                      ["year", "month_number"], ["adr_sum", "adr_known", "bookings"],
                      text_by=["hotel_type"])
    return out.select(
        "hotel_type", "year", "month_number",
        F.when(F.col("adr_known") > 0, F.col("adr_sum") / F.col("adr_known")).alias("avg_adr"),
        F.col("bookings").cast("long").alias("bookings"))


def _rate_columns(df: DataFrame, *lead: str) -> DataFrame:
    return finish_rates(df).select(
        *lead, F.col("bookings").cast("long").alias("total_bookings"),
        "total_cancellations", "cancellation_rate")


def monthly_cancellations_by_hotel(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.hotel, "hotel_id"), (star.date, "date_id")],
                      ["year", "month_number"], ["bookings", "cancel_sum", "cancel_known"],
                      text_by=["hotel_type"])
    return _rate_columns(out, "hotel_type", "year", "month_number")


def cancellation_rate_by_segment_hotel(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.market_segment, "market_segment_id"),
                                  (star.hotel, "hotel_id")], [],
                      ["bookings", "cancel_sum", "cancel_known"],
                      text_by=["market_segment", "hotel_type"])
    return _rate_columns(out, "market_segment", "hotel_type")


def deposit_type_cancellations(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.market_segment, "market_segment_id")], [],
                      ["bookings", "cancel_sum", "cancel_known"], text_by=["deposit_type"])
    return _rate_columns(out, "deposit_type")


def repeat_guest_cancellations(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.guest, "guest_id")], ["is_repeated_guest"],
                      ["bookings", "cancel_sum", "cancel_known"])
    return _rate_columns(out, "is_repeated_guest")


def room_assignment_changes(star: Star) -> DataFrame:
    """Bookings per reserved type and how many got a different type on arrival."""
    pre = pre_aggregate(star.fact, ["room_id"], ["bookings"])
    room = star.room.select(
        "room_id", "reserved_room_type",
        F.when(group_key("assigned_room_type") != group_key("reserved_room_type"), 1)
        .otherwise(0).alias("__moved"))
    joined = pre.join(room, "room_id").withColumn("__g", group_key("reserved_room_type"))
    out = joined.groupBy("__g").agg(
        F.min(shown("reserved_room_type")).alias("reserved_room_type"),
        F.sum("bookings").cast("long").alias("total_bookings"),
        F.sum(F.col("bookings") * F.col("__moved")).cast("long").alias("reassigned_bookings"))
    return out.drop("__g")


def stay_length_distribution(star: Star) -> DataFrame:
    out = pre_aggregate(star.fact, ["total_stay_nights"], ["bookings", "cancel_sum"])
    return (out.select("total_stay_nights",
                       F.col("bookings").cast("long").alias("total_bookings"),
                       F.coalesce(F.col("cancel_sum"), F.lit(0)).cast("long")
                       .alias("total_cancellations"))
            .orderBy(F.asc_nulls_first("total_stay_nights")))


def lead_time_by_segment(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.market_segment, "market_segment_id")], [],
                      ["bookings", "lead_sum", "lead_known", "lead_min", "lead_max"],
                      text_by=["market_segment"])
    return out.select(
        "market_segment", F.col("bookings").cast("long").alias("bookings"),
        F.when(F.col("lead_known") > 0, F.col("lead_sum") / F.col("lead_known"))
        .alias("avg_lead_time"),
        F.col("lead_min").cast("int").alias("min_lead_time"),
        F.col("lead_max").cast("int").alias("max_lead_time"))


def yearly_revenue_by_hotel(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.hotel, "hotel_id"), (star.date, "date_id")],
                      ["year"], ["revenue"], text_by=["hotel_type"])
    return (out.select("year", "hotel_type", F.col("revenue").cast("double").alias("total_revenue"))
            .orderBy(F.asc_nulls_first("year"), F.asc_nulls_first("hotel_type")))


def party_size_by_hotel(star: Star) -> DataFrame:
    out = fact_rollup(star.fact, [(star.hotel, "hotel_id")], [], ["bookings", "cancel_sum"],
                      text_by=["hotel_type"], extra_keys=["total_guests"])
    return out.select("hotel_type", "total_guests",
                      F.col("bookings").cast("long").alias("bookings"),
                      F.coalesce(F.col("cancel_sum"), F.lit(0)).cast("long")
                      .alias("total_cancellations"))


# Lead-time bands (days from booking to arrival), lower bounds in order.
LEAD_TIME_BANDS = [(0, "0-30"), (31, "31-90"), (91, "91-180"), (181, "181-365"),
                   (366, "over 365")]


def lead_time_band(col="lead_time"):
    band = F.lit(None).cast("string")
    for lower, label in LEAD_TIME_BANDS:
        band = F.when(F.col(col) >= lower, F.lit(label)).otherwise(band)
    return band


def cancellation_by_lead_time_band(star: Star) -> DataFrame:
    """Bookings, cancellations and rate per hotel type and lead-time band.

    Lead time is the strongest single driver of cancellation, so this is the
    first table a revenue manager reads when setting deposit rules. Negative
    or missing lead times form a null band.
    """
    fact = star.fact.withColumn("lead_time_band", lead_time_band())
    out = fact_rollup(fact, [(star.hotel, "hotel_id")], [],
                      ["bookings", "cancel_sum", "cancel_known"], text_by=["hotel_type"],
                      extra_keys=["lead_time_band"])
    return _rate_columns(out, "hotel_type", "lead_time_band")


def guest_country_segment_mix(star: Star) -> DataFrame:
    """Bookings and revenue per (guest country, market segment): which markets
    reach which customers, the relationship question of the booking graph."""
    out = fact_rollup(star.fact, [(star.guest, "guest_id"),
                                  (star.market_segment, "market_segment_id")], [],
                      ["bookings", "revenue"], text_by=["country", "market_segment"])
    return (out.select("country", "market_segment",
                       F.col("bookings").cast("long").alias("total_bookings"),
                       F.col("revenue").cast("double").alias("total_revenue"))
            .orderBy(F.desc_nulls_last("total_revenue")))
