"""Patterns in a property graph."""

import pytest
from pyspark.sql import functions as F

from lodgestar.operators.patterns import match_relationships
from lodgestar.plans import relationships as rel
from lodgestar.plans.graph import graph_edges, graph_vertices
from lodgestar.sources.warehouse import DIMENSIONS, FOREIGN_KEYS, Star, read_star, table_schema
from tests.conftest import data_dir

TABLE_OF_KEY = {key: table for table, key in DIMENSIONS}


def test_a_pattern_matches_once_for_every_choice_of_edges(spark):
    edges = spark.createDataFrame(
        [(1, "a", 10), (1, "a", 11), (1, "b", 20), (1, "b", 21), (2, "a", 10), (3, "b", 20), (3, "c", 30), (3, "a", 9)],
        "src bigint, relationship string, dst bigint")
    assert sorted(map(tuple, match_relationships(edges, ["b", "a"]).collect())) == \
        [(1, 20, 10), (1, 20, 11), (1, 21, 10), (1, 21, 11), (3, 20, 9)]
    assert match_relationships(edges, ["c", "b", "a"]).collect() == [(3, 30, 20, 9)]
    assert match_relationships(edges, ["none"]).isEmpty()
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            match_relationships(edges, wrong)


def test_questions_that_users_make_up(spark):
    """Questions outside the given seven, with each pair of relationships in either order."""
    star = read_star(spark, data_dir("odd"))
    vertices, edges = graph_vertices(star).cache(), graph_edges(star).cache()
    for by, measure in [({"room_id": ["reserved_room_type"], "date_id": ["year"]}, "bookings"),
                        ({"date_id": ["month_name"], "hotel_id": ["hotel_type"]}, "adr"),
                        ({"hotel_id": ["hotel_type"], "room_id": ["reserved_room_type"]}, "is_canceled")]:
        question = rel.Question("own", by, measure)
        in_graph = rel.answer_in_graph(vertices, edges, question)
        assert in_graph.count() > 1
        assert rel.differing_answers(in_graph, rel.answer_in_star(star, question)).isEmpty()


def test_wrong_answers_are_noticed(spark):
    star = read_star(spark, data_dir("odd"))
    right = rel.answer_in_star(star, rel.QUESTIONS[1]).cache()
    assert rel.differing_answers(right, right).isEmpty()
    assert rel.differing_answers(right, right.limit(1)).count() == right.count() - 1
    assert rel.differing_answers(right, right.withColumn("answer", F.col("answer") + 1)).count() == right.count()


def small_star(spark):
    """Ten bookings, each linked to one row of every dimension; the last one's keys name no row."""
    kinds = {name: spark.createDataFrame([], table_schema(name)) for name in ("fact_booking", *TABLE_OF_KEY.values())}
    numbers = spark.range(1, 11).withColumn("link", F.when(F.col("id") < 10, 1 + F.col("id") % 3).otherwise(99))
    frames = {}
    for name, empty in kinds.items():
        key = empty.columns[0]
        rows = numbers if name == "fact_booking" else numbers.where("id < 4")
        frames[name] = rows.select(*[
            (F.col("id") if c == key else F.col("link") if c in TABLE_OF_KEY else
             F.to_date(F.lit("2023-01-02")) if kind == "date" else F.col("id") % 4).cast(kind).alias(c)
            for c, kind in empty.dtypes])
    return Star.of(frames)


def test_stored_graph_equals_vertices_and_edges(spark, tmp_path):
    star = small_star(spark)
    vertices, edges = rel.stored_graph(spark, star, str(tmp_path))
    text = F.expr("array_sort(map_entries(properties))").cast("string")
    for stored, expected, n in [(vertices.select("label", "id", text), graph_vertices(star).select("label", "id", text), 31),
                                (edges.select("src", "relationship", "dst"), graph_edges(star), 63)]:
        assert expected.count() == n
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_a_graph_without_edges_has_no_answers(spark, tmp_path):
    star = small_star(spark)
    unlinked = star.fact.withColumns({key: F.lit(None).cast("bigint") for key in FOREIGN_KEYS})
    assert rel.graph_relationship_answers(spark, star.replace("fact_booking", unlinked), str(tmp_path)).isEmpty()
