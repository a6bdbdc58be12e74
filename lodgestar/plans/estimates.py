"""Quick answers over huge extracts: distinct counts, quantiles, top values, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import arrival_date
from lodgestar.functions.text import group_key, shown, text_to_count
from lodgestar.operators.rollup import canonical_text
from lodgestar.operators.sketches import bernoulli_sample, distinct_estimate, quantiles
from lodgestar.sources.extract import LINE_KEY
from lodgestar.sources.warehouse import Star


def guest_profile_columns() -> list:
    """The guest profile of an extract row, in comparison form."""
    return [group_key(F.coalesce(F.col("country"), F.lit(""))), group_key("customer_type"),
            F.col("is_repeated_guest"), F.col("previous_cancellations"),
            F.col("previous_bookings_not_canceled"), F.col("adults"),
            text_to_count("children"), F.coalesce(F.col("babies"), F.lit(0))]


def approx_distinct_guest_profiles_by_month(extract: DataFrame,
                                            relative_sd: float = 0.01) -> DataFrame:
    """Estimated distinct guest profiles per arrival (year, month)."""
    dated = extract.withColumn("__date", arrival_date()).where(F.col("__date").isNotNull())
    return (dated.groupBy(F.year("__date").alias("year"), F.month("__date").alias("month_number"))
            .agg(distinct_estimate(guest_profile_columns(), relative_sd).alias("approx_profiles"))
            .orderBy("year", "month_number"))


def approx_adr_quantiles_by_hotel(star: Star, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile daily rate per hotel type."""
    hotels = canonical_text(star.hotel, "hotel_id", "hotel_type")
    joined = star.fact.select("hotel_id", "adr").join(hotels, "hotel_id")
    q = quantiles(F.col("adr"), [0.5, 0.9, 0.99], accuracy)
    out = joined.groupBy("__g", "hotel_type").agg(q.alias("__q"))
    return out.select("hotel_type", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                      F.col("__q")[2].alias("p99"))


def approx_top_countries(extract: DataFrame, share: float = 0.01) -> DataFrame:
    """Guest countries holding at least ``share`` of all extract rows.

    Counts are exact per country, from one map-side-combined aggregation. The total
    is a scalar subquery that reads no column.
    """
    country = F.upper(F.trim(F.col("country")))
    counts = extract.groupBy(country.alias("country")).agg(F.count(F.lit(1)).alias("n"))
    total = extract.agg(F.count(F.lit(1))).scalar()
    kept = counts.where(F.col("country").isNotNull() & (F.col("country") != "")
                        & (F.col("country") != "NULL")
                        & (F.col("n") >= F.lit(share) * total))
    return (kept.select("country", F.col("n").cast("double").alias("approx_bookings"))
            .orderBy(F.desc("approx_bookings")))


def stratified_booking_sample(extract: DataFrame, fraction: float = 0.01,
                              seed: int = 42,
                              group_fractions: dict[str, float] | None = None) -> DataFrame:
    """About ``fraction`` of extract rows from every hotel group, each row drawn alone.

    ``group_fractions`` (keyed by lower-case trimmed hotel) overrides the rate
    of chosen groups; every other group, null included, uses ``fraction``.
    """
    rate = F.lit(float(fraction))
    if group_fractions:
        pairs = [x for k, v in group_fractions.items() for x in (F.lit(k), F.lit(float(v)))]
        rate = F.coalesce(F.try_element_at(F.create_map(*pairs), group_key("hotel")), rate)
    sample = bernoulli_sample(extract, rate, seed)
    return sample.select(*LINE_KEY, shown("hotel").alias("hotel"))
