"""Iterative graph algorithms as DataFrame jobs.

Both algorithms keep only small per-vertex state between iterations and cut
the lineage by writing that state as a table into the session's shared
checkpoint folder and reading it back, so every iteration plans from a plain
file scan and a lost executor never forces a replay from the start. The
driver only sees one number per iteration, the convergence measure.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgestar.session import new_work_dir


class StateStore:
    """Numbered snapshots of iteration state under one fresh shared folder."""

    def __init__(self, spark, purpose: str):
        self.spark = spark
        self.root = new_work_dir(spark, purpose)
        self.count = 0

    def put(self, df: DataFrame) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:05d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def bipartite_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of a bipartite graph given as (left, right) links.

    Returns (left, component) for every left vertex with a link, component
    being the smallest left id reachable through shared right vertices. Labels
    alternate sides: each right vertex takes the smallest label of its left
    neighbours, then each left vertex the smallest label of its right
    neighbours, until no label shrinks. Both steps are partially aggregated,
    so a right vertex linked to a third of all left vertices is no hot spot.
    """
    store = StateStore(links.sparkSession, "components")
    pairs = store.put(links.select(left, right).where(
        F.col(left).isNotNull() & F.col(right).isNotNull()).distinct())
    labels = store.put(pairs.groupBy(left).agg(F.min(left).alias("component")))
    while True:
        right_labels = (pairs.join(labels, left).groupBy(right)
                        .agg(F.min("component").alias("component")))
        new = store.put(pairs.join(right_labels, right).groupBy(left)
                        .agg(F.min("component").alias("component")))
        changed = (new.join(labels.withColumnRenamed("component", "old"), left)
                   .where(F.col("component") < F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            return labels


def existing_links(members: DataFrame, links: list[tuple[str, DataFrame]]) -> DataFrame:
    """Members whose link columns are null where they name no row of their hub frame.

    ``links`` lists (column, hub frame holding that column as its key). All columns
    are checked in one pass over the members.
    """
    out = members
    for column, hub in links:
        known = hub.select(column).distinct().withColumn("__known", F.lit(True))
        out = (out.join(known, column, "left")
               .withColumn(column, F.when(F.col("__known"), F.col(column))).drop("__known"))
    return out


def star_pagerank(members: DataFrame, member_id: str, hubs: list[tuple[str, DataFrame, str]],
                  damping: float = 0.85, tolerance: float = 1e-12, max_updates: int = 1000,
                  member_label: str = "Booking") -> DataFrame:
    """PageRank of an undirected star-shaped bipartite graph.

    ``members`` (bookings) hold up to one link per hub table; ``hubs`` lists
    (label, frame of hub vertices, id column, which the members have too). A link
    counts only when its hub exists. Returns (label, id, rank) for every member and
    hub; ranks sum to 1.

    Vertices without edges all share the teleport value c, which the fixed
    point gives in closed form: c = (1 - d) / (N - d k) for k such vertices.
    An update leads from the hubs to their members and back, reading each member
    once. Only hubs keep state. As the walk back and forth is symmetric up to the
    degrees, its eigenvalues lie between 0 and d squared, and Chebyshev steps over
    that range take less than a third of the updates that plain repetition needs.
    """
    spark = members.sparkSession
    store = StateStore(spark, "pagerank")
    d = float(damping)
    columns = [column for _, _, column in hubs]
    linked = existing_links(members.select(member_id, *columns), [(column, frame) for _, frame, column in hubs])
    degree = reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in columns])
    base = store.put(linked.withColumn("degree", degree))

    # Hubs are known by their table's place in the list and their id.
    links = F.inline(F.array(*[F.struct(F.lit(place).alias("kind"), F.col(column).alias("id"))
                               for place, column in enumerate(columns)]))
    own = store.put(base.select(links).where("id is not null").groupBy("kind", "id")
                    .agg(F.count(F.lit(1)).alias("degree")))
    vertices = reduce(DataFrame.unionAll, [frame.select(F.lit(place).alias("kind"), F.col(column).alias("id"))
                                           for place, (_, frame, column) in enumerate(hubs)])
    hub_state = store.put(vertices.join(own, ["kind", "id"], "left").fillna(0, ["degree"]))

    sizes = [df.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("degree") == 0).alias("k")).first()
             for df in (base, hub_state)]
    n, k = sum(size["n"] for size in sizes), sum(size["k"] for size in sizes)
    if n == 0:
        return spark.createDataFrame([], "label string, id bigint, rank double")
    c = (1.0 - d) / (n - d * k)

    def ranked_members(x: DataFrame) -> DataFrame:
        out, terms = base, []
        for place, column in enumerate(columns):
            part = x.where(F.col("kind") == place).select(F.col("id").alias(column), F.col("x").alias(f"__x{place}"))
            out = out.join(part, column, "left")
            terms.append(F.coalesce(F.col(f"__x{place}"), F.lit(0.0)))
        return out.withColumn("rank", F.lit(c) + F.lit(d) * reduce(lambda a, b: a + b, terms))

    # x is a hub's rank by link, step its last change and gap what it lacked to the fixed point before.
    x = store.put(own.withColumns({"x": F.lit(1.0 / n) / F.col("degree"), "step": F.lit(0.0)}))
    middle, radius = 1 - d * d / 2, d * d / 2
    ratio, keep, gain = radius / middle, 0.0, 1 / middle
    for _ in range(max_updates):
        received = (ranked_members(x).select(links, (F.col("rank") / F.col("degree")).alias("share"))
                    .where("id is not null").groupBy("kind", "id").agg(F.sum("share").alias("received")))
        gap = (F.lit(c) + F.lit(d) * F.col("received")) / F.col("degree") - F.col("x")
        x = store.put(x.drop("gap").join(received, ["kind", "id"]).withColumn("gap", gap)
                      .withColumn("step", F.lit(keep) * F.col("step") + F.lit(gain) * F.col("gap"))
                      .select("kind", "id", "degree", (F.col("x") + F.col("step")).alias("x"), "step", "gap"))
        if (x.agg(F.sum(F.abs("gap") * F.col("degree"))).first()[0] or 0.0) < tolerance:
            break
        following = radius / (2 * middle - radius * ratio)
        ratio, keep, gain = following, following * ratio, 2 / (2 * middle - radius * ratio)
    else:
        raise RuntimeError(f"PageRank did not converge in {max_updates} updates")

    label = F.element_at(F.array(*[F.lit(name) for name, _, _ in hubs]), F.col("kind") + 1)
    return ranked_members(x).select(
        F.lit(member_label).alias("label"), F.col(member_id).cast("long").alias("id"), "rank").unionByName(
        hub_state.join(x.drop("degree"), ["kind", "id"], "left").select(
            label.alias("label"), F.col("id").cast("long").alias("id"),
            F.coalesce(F.col("x") * F.col("degree"), F.lit(c)).alias("rank")))
