"""How monthly figures grow after month end, because extract files land late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import arrival_date, utc_date
from lodgestar.functions.measures import exact, revenue, total_nights
from lodgestar.plans.facts import reject_reason
from lodgestar.sources.deliveries import first_landings
from lodgestar.sources.extract import LINE_KEY

REPORT_DAYS = (0, 7, 30, 90)


def monthly_revenue_restatement(extract: DataFrame, deliveries: DataFrame,
                                days_after: tuple[int, ...] = REPORT_DAYS) -> DataFrame:
    """Bookings and revenue of each arrival month as reported some days after month end, and in the end.

    A report holds the lines whose file had landed before its day began, in UTC. Lines
    that cannot become facts and files that never landed are left out. Lines are summed
    per file and month before the landing times are looked up.
    """
    lines = (extract.where(reject_reason().isNull())
             .select(*LINE_KEY, F.trunc(arrival_date(), "month").alias("month"),
                     exact(revenue("adr", total_nights())).alias("amount"))
             .dropDuplicates(LINE_KEY))
    per_file = lines.groupBy("extract_file", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("amount").alias("amount"))
    landed = (per_file.join(first_landings(deliveries), "extract_file")
              .groupBy("month", utc_date("landed_at").alias("landed_on"))
              .agg(F.sum("lines").alias("lines"), F.sum("amount").alias("amount")))
    reports = landed.withColumn("days_after", F.explode(F.array(*[F.lit(d) for d in sorted(set(days_after))])))
    in_time = F.col("landed_on") < F.date_add(F.add_months("month", 1), F.col("days_after"))
    return reports.groupBy(F.year("month").alias("year"), F.month("month").alias("month_number"), "days_after").agg(
        F.sum(F.when(in_time, F.col("lines")).otherwise(0)).alias("bookings"),
        F.sum(F.when(in_time, F.col("amount"))).cast("double").alias("total_revenue"),
        F.sum("lines").alias("final_bookings"),
        F.sum("amount").cast("double").alias("final_revenue"))
