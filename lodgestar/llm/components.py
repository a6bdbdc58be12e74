"""Connected components of an edge table, with edges as the only state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.llm.tables import staged


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each vertex's larger (or smaller) neighbours on its smallest neighbour."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    if not larger:
        both = both.where("dst < src")
    least = both.groupBy("src").agg(F.min("dst").alias("low")).withColumn("low", F.least("src", "low"))
    linked = both.join(least, "src")
    if larger:
        hung = linked.where("dst > src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    else:
        own = least.select("src", F.col("low").alias("dst"))
        hung = linked.select(F.col("dst").alias("src"), F.col("low").alias("dst")).unionByName(own)
    return hung.where("src <> dst").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """One row (vertex, component) per vertex that has an edge to another vertex.

    ``edges`` holds two bigint columns src and dst; direction, repeats and loops
    do not matter. ``component`` is the smallest vertex reachable. Vertices are
    re-hung on ever smaller neighbours until nothing changes; every step is
    written to the shared folder, and the number of steps grows with the
    logarithm of the longest chain.
    """
    edges = staged(edges.where("src <> dst").select("src", "dst").distinct(), "edges")
    seen = None
    while True:
        edges = staged(_stars(_stars(edges, larger=True), larger=False), "edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.groupBy(F.col("src").alias("vertex")).agg(F.min("dst").alias("component")) \
                .unionByName(edges.select(F.col("dst").alias("vertex"), F.col("dst").alias("component"))
                             .distinct())
        seen = state
