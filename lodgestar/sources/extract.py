"""The raw booking extract and its typed staging form.

The extract lands as nightly CSV files (one per night and source system) or as
Parquet copies of them. Either way it is read by column name against a
declared schema, so a reordered or widened file still loads and no schema
inference pass runs over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgestar.functions.text import null_sentinel_to_null, text_to_count
from lodgestar.sources.csv_files import MALFORMED, read_csv_files
from lodgestar.sources.warehouse import write_table

# Declared schema of one extract line, in file order.
EXTRACT_COLUMNS = [
    ("extract_file", T.StringType()),
    ("source_line", T.LongType()),
    ("extracted_at", T.TimestampType()),
    ("hotel", T.StringType()),
    ("is_canceled", T.IntegerType()),
    ("lead_time", T.IntegerType()),
    ("arrival_date_year", T.IntegerType()),
    ("arrival_date_month", T.StringType()),
    ("arrival_date_week_number", T.IntegerType()),
    ("arrival_date_day_of_month", T.IntegerType()),
    ("stays_in_weekend_nights", T.IntegerType()),
    ("stays_in_week_nights", T.IntegerType()),
    ("adults", T.IntegerType()),
    ("children", T.StringType()),
    ("babies", T.IntegerType()),
    ("country", T.StringType()),
    ("market_segment", T.StringType()),
    ("distribution_channel", T.StringType()),
    ("is_repeated_guest", T.IntegerType()),
    ("previous_cancellations", T.IntegerType()),
    ("previous_bookings_not_canceled", T.IntegerType()),
    ("reserved_room_type", T.StringType()),
    ("assigned_room_type", T.StringType()),
    ("booking_changes", T.IntegerType()),
    ("deposit_type", T.StringType()),
    ("agent", T.StringType()),
    ("company", T.StringType()),
    ("customer_type", T.StringType()),
    ("adr", T.DoubleType()),
    ("required_car_parking_spaces", T.IntegerType()),
    ("total_of_special_requests", T.IntegerType()),
    ("reservation_status", T.StringType()),
    ("reservation_status_date", T.DateType()),
]

EXTRACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in EXTRACT_COLUMNS])
EXTRACT_NAMES = [n for n, _ in EXTRACT_COLUMNS]

# Columns that identify one source line; repeated deliveries share them.
LINE_KEY = ["extract_file", "source_line"]


def conform(df: DataFrame, keep: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """Select the extract columns by name and cast them to the declared types.

    Columns named in ``keep`` follow as they are.

    Casting uses try_cast so that an unreadable number becomes null instead of
    failing the run.
    """
    present = set(df.columns)
    cols = []
    for name, dtype in EXTRACT_COLUMNS:
        if name in present:
            c = F.col(name)
            if df.schema[name].dataType != dtype:
                c = c.try_cast(dtype)
            cols.append(c.alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols, *keep)


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet",
                 declared: bool = True, null_marker: str | None = None) -> DataFrame:
    """Read extract files (Parquet or headed CSV) by column name.

    For Parquet written with the declared types, ``declared`` hands the schema
    to the reader (no inference job); set it off for files whose physical
    types differ, which are then cast by name. CSV files are read as
    ``read_csv_files`` describes, each by its own header.
    """
    if fmt == "csv":
        return conform(read_csv_files(spark, path, null_marker))
    if declared:
        return conform(spark.read.schema(EXTRACT_SCHEMA).parquet(path))
    return conform(spark.read.parquet(path))


def stage_extract(extract: DataFrame) -> DataFrame:
    """Typed staging: one row per extract row, cleansed but never filtered.

    agent and company lose the 'NULL' sentinel text, children becomes an
    integer (unreadable or missing values as 0); every other column, country
    included, keeps its value.
    """
    return extract.withColumns({
        "agent": null_sentinel_to_null("agent"),
        "company": null_sentinel_to_null("company"),
        "children": text_to_count("children"),
    })


class StagingError(RuntimeError):
    """Delivered files do not arrive whole in the staging table."""


def stage_csv_files(spark: SparkSession, path: str, staging_path: str,
                    null_marker: str | None = None) -> DataFrame:
    """Write the CSV files of a folder as one typed staging table and read it back.

    Every file is read by its own header. Staging fails, before the table is
    used, if a record has more or fewer values than its header names or if the
    table holds another number of rows than the files.
    """
    records = read_csv_files(spark, path, null_marker)
    delivered = records.drop(MALFORMED).count()
    write_table(stage_extract(conform(records, keep=[MALFORMED])), staging_path)
    staged = spark.read.parquet(staging_path)
    written, malformed = staged.agg(F.count("*"), F.count(MALFORMED)).first()
    if malformed:
        example = staged.where(F.col(MALFORMED).isNotNull()).first()[MALFORMED]
        raise StagingError(f"{malformed} of {delivered} records do not fit their header, such as: {example[:200]}")
    if written != delivered:
        raise StagingError(f"{written} rows staged of {delivered} records delivered")
    return staged.drop(MALFORMED)


def staging_row_count(extract: DataFrame) -> DataFrame:
    """Number of extract rows, repeated lines counted each time."""
    return extract.agg(F.count(F.lit(1)).cast("long").alias("staging_rows"))
