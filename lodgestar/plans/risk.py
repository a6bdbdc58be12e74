"""Cancellation risk: learn P(cancel) from what is known at booking time.

Training and scoring are Spark ML stages (distributed fitting over the
partitioned extract). Only booking-time attributes are features: outcome
fields (reservation status and its date, assigned room, later amendments)
would leak the label.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.functions.dates import month_number
from lodgestar.functions.text import null_sentinel_to_null, text_to_count
from lodgestar.session import new_work_dir, small_scans
from lodgestar.sources.extract import LINE_KEY

CATEGORICAL = ["hotel", "country", "market_segment", "distribution_channel",
               "reserved_room_type", "deposit_type", "agent", "company", "customer_type",
               "arrival_month"]
NUMERIC = ["lead_time", "arrival_date_week_number", "stays_in_week_nights",
           "stays_in_weekend_nights", "adults", "children_n", "babies", "is_repeated_guest",
           "previous_cancellations", "previous_bookings_not_canceled", "adr",
           "required_car_parking_spaces", "total_of_special_requests"]
# Categories are hashed into this many columns, so no list of their values is kept.
HASHED_FEATURES = 1 << 14
# Training keeps its rows in memory as vectors, far larger than in the files that they are read from.
TRAINING_MB = 8


def booking_time_features(lines: DataFrame) -> DataFrame:
    """Model inputs: normalised categories and null-filled numbers (plus flags)."""
    def category(c):
        value = F.lower(F.trim(null_sentinel_to_null(c)))
        return F.when(value == "", F.lit("(empty)")).otherwise(F.coalesce(value, F.lit("(none)")))

    cats = {c: category(c) for c in CATEGORICAL if c != "arrival_month"}
    cats["arrival_month"] = F.coalesce(month_number("arrival_date_month").cast("string"),
                                       F.lit("(none)"))
    nums = {"children_n": text_to_count("children")}
    out = lines.withColumns({f"c_{k}": v for k, v in cats.items()}).withColumns(nums)
    filled = {f"n_{c}": F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in NUMERIC}
    flags = {f"m_{c}": F.col(c).isNull().cast("double") for c in NUMERIC}
    shaped = {"n_log_lead": F.log1p(F.greatest(F.col("n_lead_time"), F.lit(0.0))),
              "n_log_adr": F.log1p(F.greatest(F.col("n_adr"), F.lit(0.0)))}
    return out.withColumns(filled).withColumns(flags).withColumns(shaped)


def distinct_labelled_lines(extract: DataFrame) -> DataFrame:
    """One row per source line with a known label (repeated deliveries are copies)."""
    return extract.where(F.col("is_canceled").isNotNull()).dropDuplicates(LINE_KEY)


def cancellation_risk_model(extract: DataFrame,
                            train_before: datetime = datetime(2024, 1, 1),
                            reg_param: float = 0.001) -> DataFrame:
    """Fit on lines extracted before ``train_before``; score every labelled line."""
    spark = extract.sparkSession
    written = f"{new_work_dir(spark, 'risk-features')}/lines"
    numbers = [f"n_{c}" for c in NUMERIC] + [f"m_{c}" for c in NUMERIC] + ["n_log_lead", "n_log_adr"]
    categories = [f"c_{c}" for c in CATEGORICAL]
    (booking_time_features(distinct_labelled_lines(extract))
     .select(*LINE_KEY, "extracted_at", F.col("is_canceled").cast("double").alias("label"), *categories, *numbers)
     .write.option("parquet.block.size", TRAINING_MB << 20).parquet(written))
    hasher = FeatureHasher(inputCols=categories, outputCol="hashed", numFeatures=HASHED_FEATURES)
    assembler = VectorAssembler(inputCols=["hashed", *numbers], outputCol="features")

    def vectors(session: SparkSession) -> DataFrame:
        return assembler.transform(hasher.transform(session.read.parquet(written)))

    classifier = LogisticRegression(featuresCol="features", labelCol="label",
                                    regParam=reg_param, elasticNetParam=0.0, maxIter=100)
    learned = vectors(small_scans(spark, TRAINING_MB)).where(F.col("extracted_at") < F.lit(train_before))
    scored = classifier.fit(learned).transform(vectors(spark))
    return scored.select(*LINE_KEY, vector_to_array("probability")[1].alias("cancel_probability"))
