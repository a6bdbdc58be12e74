"""The warehouse as a property graph: bookings linked to their dimension rows.

Relationship questions (who books what, through which segments) read like
graph patterns; here the graph is two DataFrames, vertices and edges, and the
patterns are joins through the booking itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.operators.graph import bipartite_components, existing_links, star_pagerank
from lodgestar.sources.warehouse import DIMENSIONS, FACT, FOREIGN_KEYS, MEASURES, TABLE_SCHEMAS, Star

# Vertex label of each table.
LABELS = {
    "fact_booking": "Booking", "dim_date": "Date", "dim_hotel": "Hotel", "dim_guest": "Guest",
    "dim_market_segment": "MarketSegment", "dim_room": "Room", "dim_stay": "Stay",
    "dim_booking_status": "BookingStatus",
}


def _properties(columns: list[str]) -> F.Column:
    pairs = []
    for c in columns:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def table_vertices(star: Star, table: str) -> DataFrame:
    """One vertex per row of a table: label, id and the other columns as text properties."""
    key = TABLE_SCHEMAS[table][0][0]
    others = MEASURES if table == FACT else [n for n, _ in TABLE_SCHEMAS[table] if n != key]
    return star.table(table).select(F.lit(LABELS[table]).alias("label"), F.col(key).alias("id"),
                                    _properties(others).alias("properties"))


def graph_vertices(star: Star) -> DataFrame:
    """One vertex per booking and per dimension row, other columns as text properties."""
    return reduce(DataFrame.unionByName, [table_vertices(star, table) for table in LABELS])


def linked_bookings(star: Star) -> DataFrame:
    """Each booking's keys, null where no dimension row has them."""
    return existing_links(star.fact.select("booking_id", *FOREIGN_KEYS),
                          [(key, star.dimension(table)) for table, key in DIMENSIONS])


def graph_edges(star: Star) -> DataFrame:
    """Booking -> dimension row edges, typed by the foreign key column.

    Null and orphan keys give no edge. The keys are checked while each booking is
    still one row, and only then unpivoted.
    """
    return (linked_bookings(star).withColumnRenamed("booking_id", "src")
            .unpivot("src", FOREIGN_KEYS, "relationship", "dst").where(F.col("dst").isNotNull()))


def graph_match(star: Star) -> DataFrame:
    """Per booking, its guest profile, hotel type and market segment neighbours."""
    return (star.fact.select("booking_id", "guest_id", "hotel_id", "market_segment_id")
            .join(star.guest.select("guest_id"), "guest_id", "left_semi")
            .join(star.hotel.select("hotel_id", "hotel_type"), "hotel_id")
            .join(star.market_segment.select("market_segment_id", "market_segment"),
                  "market_segment_id")
            .select("booking_id", "guest_id", F.rtrim("hotel_type").alias("hotel_type"),
                    F.rtrim("market_segment").alias("market_segment")))


def guest_segment_components(star: Star) -> DataFrame:
    """Guest profiles clustered by the market segment rows they share bookings with."""
    links = (star.fact.select("guest_id", "market_segment_id")
             .join(star.guest.select("guest_id"), "guest_id", "left_semi")
             .join(star.market_segment.select("market_segment_id"), "market_segment_id",
                   "left_semi"))
    return bipartite_components(links, "guest_id", "market_segment_id").select(
        F.col("guest_id").cast("long"), F.col("component").cast("long").alias("component_id"))


def relationship_pagerank(star: Star, damping: float = 0.85) -> DataFrame:
    """PageRank over graph_vertices with graph_edges taken in both directions."""
    hubs = [(LABELS[table], star.dimension(table), key) for table, key in DIMENSIONS]
    return star_pagerank(star.fact, "booking_id", hubs, damping=damping)
