"""Merging dimension rows that describe the same thing.

Loads that compared attributes too strictly leave a dimension with several rows
for one hotel or guest profile, and every lookup against it multiplies bookings.
The repair writes a map from each duplicate key to the smallest key of its group,
and one pass over the facts applies all seven maps.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgestar.plans.dimensions import SPECS, DimensionSpec
from lodgestar.sources.warehouse import DIMENSIONS, FACT, FACT_COLUMNS, Star, conform_table, write_table

KEY_MAP = "key_map"


class RepairError(RuntimeError):
    """The repaired tables do not hold what the original ones did."""


def merged_keys(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """(duplicate_key, surviving_key) of every dimension row that equals one with a smaller key.

    Attributes compare as in lookups, and nulls are equal; a date row without an
    arrival date equals no other.
    """
    if spec.table == "dim_date":
        dim = dim.where(F.col("full_date").isNotNull())
    # Fields of a struct compare null-safely and still allow a hash join.
    compared = dim.select(F.struct(*[spec.dimension_value(a).alias(a.name) for a in spec.attributes]).alias("attributes"),
                          F.col(spec.key).alias("duplicate_key"))
    repeated = (compared.groupBy("attributes").agg(F.min("duplicate_key").alias("surviving_key"), F.count("*").alias("n"))
                .where("n > 1"))
    return (compared.join(repeated, "attributes").where("duplicate_key <> surviving_key")
            .select("duplicate_key", "surviving_key"))


def repair_duplicate_dimensions(spark: SparkSession, star: Star, folder: str) -> Star:
    """Write merged dimensions and re-pointed facts into a new folder; return them.

    The given tables stay as they are. Measures and booking keys do not change, null
    keys stay null and keys that name no dimension row stay as they are.
    """
    maps = reduce(DataFrame.unionByName, [merged_keys(star.table(table), SPECS[table]).select(
        F.lit(key).alias("dimension_key"), "duplicate_key", "surviving_key") for table, key in DIMENSIONS])
    write_table(maps, f"{folder}/{KEY_MAP}", partition_by=["dimension_key"])
    stored = spark.read.schema("duplicate_key bigint, surviving_key bigint, dimension_key string").parquet(
        f"{folder}/{KEY_MAP}")
    merged = {row[0] for row in stored.select("dimension_key").distinct().collect()}  # at most seven
    fact = star.fact
    for table, key in DIMENSIONS:
        dim = star.table(table)
        if key in merged:
            # Read back from its own partition, so that the planner knows how large the map is.
            own = stored.where(F.col("dimension_key") == key).select(F.col("duplicate_key").alias(key), "surviving_key")
            dim = dim.join(own, key, "left_anti")
            fact = (fact.join(own, key, "left").withColumn(key, F.coalesce("surviving_key", key))
                    .drop("surviving_key"))
        write_table(dim, f"{folder}/{table}")
    write_table(fact.select(*FACT_COLUMNS), f"{folder}/{FACT}")
    repaired = Star(lambda name: conform_table(spark.read.parquet(f"{folder}/{name}"), name))
    before, after = star.fact.count(), repaired.fact.count()
    if before != after:
        raise RepairError(f"{after} facts written for {before}")
    return repaired
