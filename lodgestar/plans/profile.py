"""Looking at the extract before loading it: quality, previews, conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import arrival_date, month_number
from lodgestar.functions.measures import total_guests, total_nights
from lodgestar.functions.text import digits_only
from lodgestar.sources.extract import EXTRACT_COLUMNS, LINE_KEY

# Declared text lengths the warehouse will enforce on extract columns.
EXTRACT_TEXT_LIMITS = {
    "country": 5, "reserved_room_type": 10, "assigned_room_type": 10,
    "hotel": 50, "market_segment": 50, "distribution_channel": 50, "deposit_type": 50,
    "customer_type": 50, "reservation_status": 50,
}


def extract_quality_report(extract: DataFrame) -> DataFrame:
    """Per (column, issue): how many extract rows show it; only issues seen.

    Every counter is a conditional count in one aggregation, so the extract is
    scanned once and the result is a single row before it is unpivoted.
    """
    checks = []
    text_cols = [n for n, t in EXTRACT_COLUMNS if t.typeName() == "string"]
    for name, _ in EXTRACT_COLUMNS:
        checks.append((name, "null", F.col(name).isNull()))
    for name in text_cols:
        checks.append((name, "null_text", F.upper(F.trim(F.col(name))) == "NULL"))
        checks.append((name, "empty", F.trim(F.col(name)) == ""))
    checks.append(("children", "not_integer",
                   F.col("children").isNotNull() & ~digits_only("children")))
    checks.append(("arrival_date_month", "unknown_month",
                   F.col("arrival_date_month").isNotNull()
                   & month_number("arrival_date_month").isNull()))
    checks.append(("arrival_date", "impossible_date",
                   F.col("arrival_date_year").isNotNull()
                   & month_number("arrival_date_month").isNotNull()
                   & F.col("arrival_date_day_of_month").isNotNull()
                   & arrival_date().isNull()))
    for name, limit in EXTRACT_TEXT_LIMITS.items():
        checks.append((name, "too_long", F.length(name) > limit))
    counts = extract.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                           for i, (_, _, cond) in enumerate(checks)])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(col).alias("column_name"), F.lit(issue).alias("issue"),
                 F.col(f"c{i}").cast("long").alias("row_count"))
        for i, (col, issue, _) in enumerate(checks)])).alias("r")).select("r.*")
    return stacked.where(F.col("row_count") > 0)


def date_week_conflicts(extract: DataFrame) -> DataFrame:
    """Arrival dates sent with two or more distinct week numbers."""
    dated = (extract.select(arrival_date().alias("full_date"), "arrival_date_week_number")
             .where(F.col("full_date").isNotNull()))
    # Count rows per (date, week) first: the week sets per date are then
    # built from at most ~53 small rows, never from the raw rows of a date.
    per_week = dated.groupBy("full_date", "arrival_date_week_number").agg(
        F.count(F.lit(1)).alias("n"))
    per_date = per_week.groupBy("full_date").agg(
        F.sort_array(F.collect_list("arrival_date_week_number")).alias("week_numbers"),
        F.sum("n").cast("long").alias("row_count"))
    return per_date.where(F.size("week_numbers") >= 2)


def repeated_extract_lines(extract: DataFrame) -> DataFrame:
    """Source lines that occur in two or more extract rows (re-delivered files)."""
    return (extract.groupBy(*LINE_KEY).agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .where(F.col("copies") >= 2))


def enrich_staging(extract: DataFrame) -> DataFrame:
    """Every extract row with its computed arrival date, nights and guests."""
    return extract.select(*LINE_KEY, arrival_date().alias("full_date_calc"),
                          total_nights().alias("total_nights_calc"),
                          total_guests().alias("total_guests_calc"))


PREVIEW_COLUMNS = ["hotel", "arrival_date_year", "arrival_date_month",
                   "arrival_date_day_of_month"]


def transform_preview(extract: DataFrame, n: int = 20) -> DataFrame:
    """n transformed rows of distinct source lines, for checking by eye.

    Any lines will do, so the first rows are tried. Only where these repeat too few
    lines is the whole extract searched; repeated deliveries of a line are identical.
    """
    rows = extract.select(*LINE_KEY, *PREVIEW_COLUMNS,
                          arrival_date().alias("full_date_calc"),
                          total_nights().alias("total_stay_nights_calc"),
                          total_guests().alias("total_guests_calc"), "adr")
    shown = []
    for source in (rows.limit(4 * n), rows):
        if len(shown) < n:
            shown = source.dropDuplicates(LINE_KEY).limit(n).collect()
    return extract.sparkSession.createDataFrame(shown, rows.schema).drop(*LINE_KEY)
