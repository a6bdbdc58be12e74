"""Warehouse tables: names, schemas, reading a star and publishing a load."""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Dimension tables in load order, with their surrogate key column.
DIMENSIONS = [
    ("dim_date", "date_id"),
    ("dim_hotel", "hotel_id"),
    ("dim_guest", "guest_id"),
    ("dim_market_segment", "market_segment_id"),
    ("dim_room", "room_id"),
    ("dim_stay", "stay_id"),
    ("dim_booking_status", "booking_status_id"),
]
FACT = "fact_booking"
FACT_KEY = "booking_id"
FOREIGN_KEYS = [key for _, key in DIMENSIONS]
MEASURES = ["is_canceled", "lead_time", "adr", "total_stay_nights", "total_guests"]
FACT_COLUMNS = [FACT_KEY] + FOREIGN_KEYS + MEASURES

TABLE_SCHEMAS = {
    "dim_date": [("date_id", T.LongType()), ("full_date", T.DateType()),
                 ("year", T.IntegerType()), ("month_name", T.StringType()),
                 ("month_number", T.IntegerType()), ("week_number", T.IntegerType()),
                 ("day_number", T.IntegerType()),
                 ("reservation_status_date", T.DateType())],
    "dim_hotel": [("hotel_id", T.LongType()), ("hotel_type", T.StringType())],
    "dim_guest": [("guest_id", T.LongType()), ("country", T.StringType()),
                  ("customer_type", T.StringType()), ("is_repeated_guest", T.IntegerType()),
                  ("previous_cancellations", T.IntegerType()),
                  ("previous_not_canceled", T.IntegerType()), ("adults", T.IntegerType()),
                  ("children", T.IntegerType()), ("babies", T.IntegerType())],
    "dim_market_segment": [("market_segment_id", T.LongType()),
                           ("market_segment", T.StringType()),
                           ("distribution_channel", T.StringType()),
                           ("deposit_type", T.StringType())],
    "dim_room": [("room_id", T.LongType()), ("reserved_room_type", T.StringType()),
                 ("assigned_room_type", T.StringType()), ("booking_changes", T.IntegerType())],
    "dim_stay": [("stay_id", T.LongType()), ("week_nights", T.IntegerType()),
                 ("weekend_nights", T.IntegerType()), ("total_nights", T.IntegerType()),
                 ("required_car_parking_spaces", T.IntegerType()),
                 ("total_special_requests", T.IntegerType())],
    "dim_booking_status": [("booking_status_id", T.LongType()),
                           ("reservation_status", T.StringType()),
                           ("cancellation_flag", T.IntegerType())],
    "fact_booking": [("booking_id", T.LongType()), ("date_id", T.LongType()),
                     ("hotel_id", T.LongType()), ("guest_id", T.LongType()),
                     ("market_segment_id", T.LongType()), ("room_id", T.LongType()),
                     ("stay_id", T.LongType()), ("booking_status_id", T.LongType()),
                     ("is_canceled", T.IntegerType()), ("lead_time", T.IntegerType()),
                     ("adr", T.DoubleType()), ("total_stay_nights", T.IntegerType()),
                     ("total_guests", T.IntegerType())],
}

# Declared text lengths of the warehouse columns (characters).
TEXT_LIMITS = {
    "dim_date": {"month_name": 20},
    "dim_hotel": {"hotel_type": 50},
    "dim_guest": {"country": 5, "customer_type": 50},
    "dim_market_segment": {"market_segment": 50, "distribution_channel": 50,
                           "deposit_type": 50},
    "dim_room": {"reserved_room_type": 10, "assigned_room_type": 10},
    "dim_stay": {},
    "dim_booking_status": {"reservation_status": 50},
    "fact_booking": {},
}


def table_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(n, t, n != TABLE_SCHEMAS[name][0][0])
                         for n, t in TABLE_SCHEMAS[name]])


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """Project a frame onto a warehouse table's columns and types, by name."""
    return df.select(*[F.col(n).cast(t).alias(n) for n, t in TABLE_SCHEMAS[name]])


class Star:
    """The eight tables of one warehouse, each opened on first use.

    Queries touch two or three tables; opening only those saves the file
    listing and footer reads of the others.
    """

    def __init__(self, loader: Callable[[str], DataFrame]):
        self._loader = loader
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, frames: dict[str, DataFrame]) -> "Star":
        return cls(lambda name: frames[name])

    def table(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._loader(name)
        return self._opened[name]

    def replace(self, name: str, df: DataFrame) -> "Star":
        """A star that reads ``df`` for one table and this star for the others."""
        return Star(lambda n: df if n == name else self.table(n))

    def dimension(self, name: str) -> DataFrame:
        return self.table(name if name.startswith("dim_") else f"dim_{name}")

    def tables(self) -> list[tuple[str, DataFrame]]:
        return [(FACT, self.fact)] + [(n, self.dimension(n)) for n, _ in DIMENSIONS]

    fact = property(lambda self: self.table(FACT))
    date = property(lambda self: self.table("dim_date"))
    hotel = property(lambda self: self.table("dim_hotel"))
    guest = property(lambda self: self.table("dim_guest"))
    market_segment = property(lambda self: self.table("dim_market_segment"))
    room = property(lambda self: self.table("dim_room"))
    stay = property(lambda self: self.table("dim_stay"))
    booking_status = property(lambda self: self.table("dim_booking_status"))


def table_path(root: str, name: str, prefix: str = "dw_", suffix: str = ".parquet") -> str:
    return f"{root.rstrip('/')}/{prefix}{name}{suffix}"


def read_table(spark: SparkSession, root: str, name: str, prefix: str = "dw_",
               suffix: str = ".parquet", declared: bool = True) -> DataFrame:
    """Read one table; with ``declared`` the table schema is given to the reader,
    which then skips the footer-reading job that schema inference runs."""
    path = table_path(root, name, prefix, suffix)
    if declared:
        return spark.read.schema(table_schema(name)).parquet(path)
    return conform_table(spark.read.parquet(path), name)


def read_star(spark: SparkSession, root: str, prefix: str = "dw_",
              suffix: str = ".parquet") -> Star:
    """The eight tables stored as ``<root>/<prefix><table><suffix>``, opened lazily."""
    return Star(lambda name: read_table(spark, root, name, prefix, suffix))


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """A Parquet table, or None if nothing has been written there yet.

    Every other error is raised: a table that cannot be read is not an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
