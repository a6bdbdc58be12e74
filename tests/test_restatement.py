"""Monthly figures as they were known some days after month end."""

import datetime

from pyspark.sql import functions as F

from lodgestar import jobs
from lodgestar.plans.restatement import monthly_revenue_restatement


def _line(spark, root):
    """One loadable line of the given tables, moved to 29 February 2024."""
    return (jobs.extract_at(spark, root).where("hotel is not null and reservation_status_date is not null").limit(1)
            .withColumns({"arrival_date_year": F.lit(2024), "arrival_date_month": F.lit("February"),
                          "arrival_date_day_of_month": F.lit(29), "stays_in_week_nights": F.lit(2),
                          "stays_in_weekend_nights": F.lit(0)}))


def test_reports_hold_what_had_landed_before_their_day(spark, sf0001):
    line = _line(spark, sf0001)
    files = [("early", 100.0), ("late", 10.0), ("late", 10.0), ("no rate", None), ("never", 7.0)]
    extract = None
    for name, adr in files:
        row = line.withColumns({"extract_file": F.lit(name), "adr": F.lit(adr).cast("double")})
        extract = row if extract is None else extract.union(row)
    log = [(1, "early", datetime.datetime(2024, 2, 29, 23, 59)), (2, "late", datetime.datetime(2024, 3, 8)),
           (3, "late", datetime.datetime(2024, 3, 9)), (4, "early", datetime.datetime(2024, 9, 1)),
           (5, "no rate", datetime.datetime(2024, 3, 7, 23, 59))]
    deliveries = spark.createDataFrame(log, "delivery_id long, extract_file string, landed_at timestamp")
    found = monthly_revenue_restatement(extract, deliveries, (0, 7, 8)).orderBy("days_after").collect()
    assert [tuple(row) for row in found] == [
        (2024, 2, 0, 1, 200.0, 3, 220.0), (2024, 2, 7, 2, 200.0, 3, 220.0), (2024, 2, 8, 3, 220.0, 3, 220.0)]
    only = monthly_revenue_restatement(extract, deliveries.where("extract_file = 'no rate'"), (0,)).first()
    assert tuple(only) == (2024, 2, 0, 0, None, 1, None)
