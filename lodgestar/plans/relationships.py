"""Relationship questions about bookings, answered in the property graph and in the star tables."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.functions.text import group_key, shown
from lodgestar.operators.patterns import match_relationships, with_properties
from lodgestar.operators.rollup import fact_rollup
from lodgestar.plans.graph import LABELS, linked_bookings, table_vertices
from lodgestar.sources.warehouse import DIMENSIONS, FOREIGN_KEYS, Star, write_table

TABLE_OF = {key: table for table, key in DIMENSIONS}
GROUPS = {"guest_id": "bigint", "year": "int", "month_number": "int", "month_name": "string",
          "hotel_type": "string", "market_segment": "string", "reserved_room_type": "string"}


@dataclass(frozen=True)
class Question:
    """Bookings that have all the relationships, counted or measured by attributes of their neighbours.

    ``by`` names for each relationship the attributes to group by; the relationship
    itself stands for the neighbour's key.
    """

    name: str
    by: dict[str, list[str]]
    measure: str = "bookings"
    top: int | None = None
    relationships: list[str] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "relationships", list(self.by))

    @property
    def groups(self) -> list[str]:
        return [column for columns in self.by.values() for column in columns]


QUESTIONS = [
    Question("top_guests", {"guest_id": ["guest_id"]}, top=5),
    Question("monthly_bookings", {"date_id": ["year", "month_number", "month_name"]}),
    Question("hotel_cancellations", {"hotel_id": ["hotel_type"]}, "is_canceled"),
    Question("monthly_adr", {"date_id": ["month_number", "month_name"]}, "adr"),
    Question("segment_bookings", {"market_segment_id": ["market_segment"]}),
    Question("room_bookings", {"room_id": ["reserved_room_type"]}),
    Question("guest_hotel_segments", {"guest_id": ["guest_id"], "hotel_id": ["hotel_type"],
                                      "market_segment_id": ["market_segment"]}),
]


def _laid_out(rows: DataFrame, question: Question) -> DataFrame:
    """The common columns of all answers; a question's highest ones only, if it asks for them."""
    if question.top:
        rows = rows.orderBy(F.desc("answer"), *question.groups).limit(question.top)
    return rows.select(F.lit(question.name).alias("question"),
                       *[(F.col(name) if name in question.groups else F.lit(None)).cast(kind).alias(name)
                         for name, kind in GROUPS.items()], F.col("answer").cast("double").alias("answer"))


def answer_in_graph(vertices: DataFrame, edges: DataFrame, question: Question) -> DataFrame:
    """Answer a question by matching its pattern in the graph.

    Matches are summed per neighbour before the neighbours' properties are looked up.
    """
    matches = match_relationships(edges, question.relationships)
    if question.measure != "bookings":
        value = F.col("properties")[question.measure].cast("double")
        matches = with_properties(matches, "src", vertices, LABELS["fact_booking"], {"value": value})
    else:
        matches = matches.withColumn("value", F.lit(1.0))
    sums = matches.groupBy(*question.relationships).agg(F.sum("value").alias("total"), F.count("value").alias("known"))
    keys = []
    for relationship, columns in question.by.items():
        properties = {name: F.col("properties")[name].cast(GROUPS[name]) for name in columns if name != relationship}
        sums = with_properties(sums, relationship, vertices, LABELS[TABLE_OF[relationship]], properties)
    for name in question.groups:
        keys.append((group_key(name) if GROUPS[name] == "string" else F.col(name)).alias(f"key_{name}"))
    total = F.sum("total") / F.sum("known") if question.measure == "adr" else F.sum("total")
    grouped = sums.groupBy(*keys).agg(
        total.alias("answer"), *[F.min(shown(name)).alias(name) for name in question.groups if GROUPS[name] == "string"])
    plain = [F.col(f"key_{name}").alias(name) for name in question.groups if GROUPS[name] != "string"]
    text = [name for name in question.groups if GROUPS[name] == "string"]
    return _laid_out(grouped.select(*plain, *text, "answer"), question)


def answer_in_star(star: Star, question: Question) -> DataFrame:
    """Answer the same question from the fact and dimension tables."""
    partials = {"bookings": ["bookings"], "is_canceled": ["cancel_sum"], "adr": ["adr_sum", "adr_known"]}[question.measure]
    rolled = fact_rollup(star.fact, [(star.table(TABLE_OF[key]), key) for key in question.relationships],
                         [name for name in question.groups if GROUPS[name] != "string"], partials,
                         text_by=[name for name in question.groups if GROUPS[name] == "string"])
    answer = F.try_divide("adr_sum", "adr_known") if question.measure == "adr" else F.col(partials[0])
    return _laid_out(rolled.withColumn("answer", answer), question)


def differing_answers(left: DataFrame, right: DataFrame) -> DataFrame:
    """Groups that only one side has, or whose answers differ by more than rounding."""
    def keyed(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(F.struct("question", *GROUPS).alias("place"), F.col("answer").alias(name), F.lit(1).alias(f"has_{name}"))
    both = keyed(left, "left").join(keyed(right, "right"), "place", "full")
    close = F.abs(F.col("left") - F.col("right")) <= 1e-9 * F.greatest(F.abs("left"), F.lit(1.0))
    same = F.col("left").eqNullSafe(F.col("right")) | F.coalesce(close, F.lit(False))
    return both.where(F.col("has_left").isNull() | F.col("has_right").isNull() | ~same)


def stored_graph(spark: SparkSession, star: Star, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the vertices and edges of the warehouse's graph and read them back.

    Each label and each relationship is written by itself. One write for all of them
    would make every task sort its rows by folder, edges seven times as many as bookings.
    """
    for table, label in LABELS.items():
        write_table(table_vertices(star, table).drop("label"), f"{folder}/vertices/label={label}")
    write_table(linked_bookings(star), f"{folder}/linked")
    linked = spark.read.parquet(f"{folder}/linked")
    for key in FOREIGN_KEYS:
        write_table(linked.where(F.col(key).isNotNull()).select(F.col("booking_id").alias("src"), F.col(key).alias("dst")),
                    f"{folder}/edges/relationship={key}")
    return spark.read.parquet(f"{folder}/vertices"), spark.read.parquet(f"{folder}/edges")


def graph_relationship_answers(spark: SparkSession, star: Star, folder: str,
                               questions: list[Question] | None = None) -> DataFrame:
    """Store the warehouse as a graph, answer the questions there and confirm them in the star tables."""
    questions = questions or QUESTIONS
    vertices, edges = stored_graph(spark, star, folder)
    found = reduce(DataFrame.unionByName, [answer_in_graph(vertices, edges, q) for q in questions])
    write_table(found, f"{folder}/answers")
    answers = spark.read.schema(found.schema).parquet(f"{folder}/answers")
    expected = reduce(DataFrame.unionByName, [answer_in_star(star, q) for q in questions])
    if wrong := differing_answers(answers, expected).take(3):
        raise RuntimeError(f"graph and star tables disagree, for example on {wrong}")
    return answers
