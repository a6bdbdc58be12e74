"""Dimension builds: one row per distinct attribute combination, keys 1..n.

One declarative spec per dimension drives both the build and the fact's key
lookup, so the two can never disagree on what "the same attributes" means.
Text attributes compare ignoring case and trailing spaces and store the
smallest trimmed spelling of their group; other nulls compare equal.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgestar.functions.dates import arrival_date, month_name
from lodgestar.functions.text import group_key, shown, text_to_count
from lodgestar.operators.keys import dense_keys
from lodgestar.sources.warehouse import TABLE_SCHEMAS


@dataclass(frozen=True)
class Attribute:
    name: str
    source: Callable[[], Column]
    text: bool = False

    def lookup_value(self) -> Column:
        """The comparison form of this attribute computed from extract columns."""
        value = self.source()
        return group_key(value) if self.text else value


@dataclass(frozen=True)
class DimensionSpec:
    table: str
    key: str
    attributes: tuple[Attribute, ...]

    def dimension_value(self, attribute: Attribute) -> Column:
        """The comparison form of this attribute read from the dimension table."""
        c = F.col(attribute.name)
        if self.table == "dim_guest" and attribute.name == "country":
            c = F.coalesce(c, F.lit(""))
        return group_key(c) if attribute.text else c


def _c(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


HOTEL = DimensionSpec("dim_hotel", "hotel_id", (Attribute("hotel_type", _c("hotel"), True),))
MARKET_SEGMENT = DimensionSpec("dim_market_segment", "market_segment_id", (
    Attribute("market_segment", _c("market_segment"), True),
    Attribute("distribution_channel", _c("distribution_channel"), True),
    Attribute("deposit_type", _c("deposit_type"), True)))
ROOM = DimensionSpec("dim_room", "room_id", (
    Attribute("reserved_room_type", _c("reserved_room_type"), True),
    Attribute("assigned_room_type", _c("assigned_room_type"), True),
    Attribute("booking_changes", _c("booking_changes"))))
STAY = DimensionSpec("dim_stay", "stay_id", (
    Attribute("week_nights", _c("stays_in_week_nights")),
    Attribute("weekend_nights", _c("stays_in_weekend_nights")),
    # A plain sum: null when either count is null (the fact's measure is not).
    Attribute("total_nights",
              lambda: (F.col("stays_in_week_nights") + F.col("stays_in_weekend_nights"))),
    Attribute("required_car_parking_spaces", _c("required_car_parking_spaces")),
    Attribute("total_special_requests", _c("total_of_special_requests"))))
BOOKING_STATUS = DimensionSpec("dim_booking_status", "booking_status_id", (
    Attribute("reservation_status", _c("reservation_status"), True),
    Attribute("cancellation_flag", _c("is_canceled"))))
GUEST = DimensionSpec("dim_guest", "guest_id", (
    # A missing country is stored as ''; the text 'NULL' stays its own value.
    Attribute("country", lambda: F.coalesce(F.col("country"), F.lit("")), True),
    Attribute("customer_type", _c("customer_type"), True),
    Attribute("is_repeated_guest", _c("is_repeated_guest")),
    Attribute("previous_cancellations", _c("previous_cancellations")),
    Attribute("previous_not_canceled", _c("previous_bookings_not_canceled")),
    Attribute("adults", _c("adults")),
    Attribute("children", lambda: text_to_count(F.col("children"))),
    Attribute("babies", lambda: F.coalesce(F.col("babies"), F.lit(0)))))
# The date dimension is keyed by (arrival date, status date); its other
# columns are derived from the arrival date (see build_dim_date).
DATE = DimensionSpec("dim_date", "date_id", (
    Attribute("full_date", lambda: arrival_date()),
    Attribute("reservation_status_date", _c("reservation_status_date"))))

SPECS = {s.table: s for s in (DATE, HOTEL, GUEST, MARKET_SEGMENT, ROOM, STAY, BOOKING_STATUS)}


def _finish(df: DataFrame, spec: DimensionSpec, order_cols: list[str],
            start: Column | int = 0) -> DataFrame:
    keyed = dense_keys(df, spec.key, order_cols, start=start)
    return keyed.select(*[F.col(n).cast(t).alias(n) for n, t in TABLE_SCHEMAS[spec.table]])


def distinct_attributes(extract: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Distinct attribute combinations with comparison columns ``__n_<name>``.

    Two aggregations: the first removes repeats of (comparison form,
    spelling), which shrinks the input to its distinct values map-side; the
    second picks one spelling per comparison group over that small set. Dealing
    the spellings out in between keeps the planner from merging the two into one
    aggregation, which would sort every extract row.
    """
    if spec.table == "dim_date":
        return distinct_dates(extract)
    exprs = []
    for a in spec.attributes:
        if a.text:
            exprs += [group_key(a.source()).alias(f"__n_{a.name}"),
                      shown(a.source()).alias(a.name)]
        else:
            exprs.append(a.source().alias(a.name))
    spellings = extract.select(*exprs).distinct()
    group_cols = [f"__n_{a.name}" if a.text else a.name for a in spec.attributes]
    text = [a.name for a in spec.attributes if a.text]
    if not text:
        return spellings
    return spellings.repartition(*group_cols).groupBy(*group_cols).agg(*[F.min(t).alias(t) for t in text])


def distinct_dates(extract: DataFrame) -> DataFrame:
    """Distinct (valid arrival date, status date) pairs with their smallest week."""
    valid = (extract.select(arrival_date().alias("full_date"), "reservation_status_date",
                            "arrival_date_week_number")
             .where(F.col("full_date").isNotNull()))
    pairs = valid.groupBy("full_date", "reservation_status_date").agg(
        F.min("arrival_date_week_number").alias("week_number"))
    return pairs.select(
        "full_date", F.year("full_date").alias("year"),
        month_name(F.month("full_date")).alias("month_name"),
        F.month("full_date").alias("month_number"), "week_number",
        F.dayofmonth("full_date").alias("day_number"), "reservation_status_date")


def build_dimension(extract: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Build one dimension from every extract row, keys 1..n."""
    attrs = distinct_attributes(extract, spec)
    if spec.table == "dim_date":
        order = ["full_date", "reservation_status_date"]
    else:
        order = [f"__n_{a.name}" if a.text else a.name for a in spec.attributes]
        order += [a.name for a in spec.attributes if a.text]
    return _finish(attrs, spec, order)


def dim_hotel(extract: DataFrame) -> DataFrame:
    return build_dimension(extract, HOTEL)


def dim_market_segment(extract: DataFrame) -> DataFrame:
    return build_dimension(extract, MARKET_SEGMENT)


def dim_room(extract: DataFrame) -> DataFrame:
    return build_dimension(extract, ROOM)


def dim_stay(extract: DataFrame) -> DataFrame:
    return build_dimension(extract, STAY)


def dim_booking_status(extract: DataFrame) -> DataFrame:
    return build_dimension(extract, BOOKING_STATUS)


def dim_guest(extract: DataFrame) -> DataFrame:
    return build_dimension(extract, GUEST)


def dim_date(extract: DataFrame) -> DataFrame:
    return build_dimension(extract, DATE)


def lookup_frame(dim: DataFrame, spec: DimensionSpec, prefix: str) -> DataFrame:
    """The dimension as (comparison columns ..., key) for an equi-join lookup."""
    return dim.select(*[spec.dimension_value(a).alias(f"{prefix}{i}")
                        for i, a in enumerate(spec.attributes)], spec.key)


def lookup_columns(spec: DimensionSpec, prefix: str) -> dict[str, Column]:
    """The same comparison columns computed from extract rows."""
    return {f"{prefix}{i}": a.lookup_value() for i, a in enumerate(spec.attributes)}
