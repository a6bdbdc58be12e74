"""Matching patterns in a property graph held as two DataFrames.

``vertices`` has label, id and properties (text by name), ``edges`` has src,
relationship and dst. A pattern is a vertex with a list of relationships; it matches
once for every choice of one edge per relationship.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def match_relationships(edges: DataFrame, relationships: list[str]) -> DataFrame:
    """Matches of a pattern: src and, named by its relationship, the id at the end of each edge.

    All joins are on src, so the edges are dealt out once however many there are.
    """
    if not relationships or len(set(relationships)) < len(relationships):
        raise ValueError("a pattern names at least one relationship, each once")
    found = None
    for name in relationships:
        own = edges.where(F.col("relationship") == name).select("src", F.col("dst").alias(name))
        found = own if found is None else found.join(own, "src")
    return found


def with_properties(rows: DataFrame, id_column: str, vertices: DataFrame, label: str,
                    properties: dict[str, Column]) -> DataFrame:
    """Append properties of the vertex that ``id_column`` names.

    ``properties`` maps each new column to an expression over the vertex's columns.
    """
    own = vertices.where(F.col("label") == label).select(
        F.col("id").alias(id_column), *[value.alias(name) for name, value in properties.items()])
    return rows.join(own, id_column)
