"""Graph jobs against brute-force versions computed in Python."""

from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from lodgestar.operators.graph import star_pagerank
from lodgestar.plans import analytics, graph
from lodgestar.sources.warehouse import DIMENSIONS, read_star
from tests.conftest import data_dir
from tests.helpers import duck


def _star(spark, scale):
    return read_star(spark, data_dir(scale))


def test_graph_match_reproduces_guest_hotel_segments(spark):
    star = _star(spark, "odd")
    matched = graph.graph_match(star)
    via_graph = {(r.guest_id, r.hotel_type.lower() if r.hotel_type else None,
                  r.market_segment.lower() if r.market_segment else None)
                 for r in matched.collect()}
    direct = {(r.guest_id, r.hotel_type.lower() if r.hotel_type else None,
               r.market_segment.lower() if r.market_segment else None)
              for r in analytics.guest_hotel_segments(star).collect()}
    assert via_graph == direct


def test_vertices_cover_every_row_and_read_back(spark):
    star = _star(spark, "sf0.001")
    vertices = graph.graph_vertices(star)
    counts = {r.label: r["count"] for r in vertices.groupBy("label").count().collect()}
    assert counts["Booking"] == star.fact.count()
    assert counts["Guest"] == star.guest.count()
    booking = star.fact.orderBy("booking_id").first()
    props = (vertices.where("label = 'Booking' and id = %d" % booking.booking_id)
             .first().properties)
    assert "date_id" not in props
    assert float(props["adr"]) == booking.adr


def _components_brute_force(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for g, s in pairs:
        a, b = find(("g", g)), find(("s", s))
        if a != b:
            parent[a] = b
    groups = defaultdict(list)
    for g, _ in pairs:
        groups[find(("g", g))].append(g)
    return {g: min(members) for members in groups.values() for g in members}


def test_guest_segment_components_brute_force(spark):
    root = data_dir("odd")
    pairs = duck(root).execute("""
        SELECT DISTINCT f.guest_id, f.market_segment_id FROM dw_fact_booking f
        JOIN dw_dim_guest g ON f.guest_id = g.guest_id
        JOIN dw_dim_market_segment m ON f.market_segment_id = m.market_segment_id
    """).fetchall()
    expected = _components_brute_force(pairs)
    actual = {r.guest_id: r.component_id
              for r in graph.guest_segment_components(_star(spark, "odd")).collect()}
    assert actual == expected


def test_guest_segment_components_on_split_graph(spark):
    # Made-up links: two clusters joined only through segment 10, one apart.
    links = spark.createDataFrame(
        [(5, 10), (7, 10), (7, 11), (9, 11), (3, 12), (4, 12), (8, 13)],
        "guest_id long, market_segment_id long")
    from lodgestar.operators.graph import bipartite_components
    out = {r.guest_id: r.component for r in
           bipartite_components(links, "guest_id", "market_segment_id").collect()}
    assert out == {5: 5, 7: 5, 9: 5, 3: 3, 4: 3, 8: 8}


def test_pagerank_matches_power_iteration(spark):
    root = data_dir("sf0.001")
    star = _star(spark, "sf0.001")
    con = duck(root)
    vertices = [("Booking", r[0]) for r in con.execute(
        "SELECT booking_id FROM dw_fact_booking").fetchall()]
    labels = {t: graph.LABELS[t] for t, _ in DIMENSIONS}
    edges = []
    for table, key in DIMENSIONS:
        vertices += [(labels[table], r[0]) for r in con.execute(
            f"SELECT {key} FROM dw_{table}").fetchall()]
        edges += [(r[0], labels[table], r[1]) for r in con.execute(
            f"SELECT booking_id, {key} FROM dw_fact_booking "
            f"WHERE {key} IN (SELECT {key} FROM dw_{table})").fetchall()]
    index = {v: i for i, v in enumerate(vertices)}
    n = len(vertices)
    src = np.array([index[("Booking", b)] for b, _, _ in edges] +
                   [index[(lab, h)] for _, lab, h in edges])
    dst = np.array([index[(lab, h)] for _, lab, h in edges] +
                   [index[("Booking", b)] for b, _, _ in edges])
    degree = np.bincount(src, minlength=n).astype(float)
    rank = np.full(n, 1.0 / n)
    for _ in range(1000):
        share = np.where(degree > 0, rank / np.maximum(degree, 1), 0.0)
        dangling = rank[degree == 0].sum()
        new = 0.15 / n + 0.85 * (np.bincount(dst, weights=share[src], minlength=n) + dangling / n)
        if np.abs(new - rank).sum() < 1e-15:
            rank = new
            break
        rank = new
    actual = {(r.label, r.id): r.rank for r in graph.relationship_pagerank(star).collect()}
    assert len(actual) == n
    got = np.array([actual[v] for v in vertices])
    assert abs(got.sum() - 1.0) < 1e-9
    assert np.max(np.abs(got - rank) / rank) < 1e-6


def test_pagerank_needs_few_updates(spark):
    members = spark.range(1, 301).select(F.col("id").alias("booking_id"), (F.col("id") % 40).alias("guest_id"),
                                         (F.col("id") * 7 % 45).alias("room_id"))
    hubs = [("Guest", spark.range(41).withColumnRenamed("id", "guest_id"), "guest_id"),
            ("Room", spark.range(40).withColumnRenamed("id", "room_id"), "room_id")]
    ranks = star_pagerank(members, "booking_id", hubs, max_updates=30).collect()
    assert len(ranks) == 381 and abs(sum(r["rank"] for r in ranks) - 1) < 1e-9
